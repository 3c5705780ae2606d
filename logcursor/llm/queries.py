"""The operators of this package applied to whole tables, with production parameters.

Each function takes (spark, folder of tables) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcursor.llm.bpe import decode, encode
from logcursor.llm.class_model import text_probabilities
from logcursor.llm.html_text import extract
from logcursor.llm.language_id import fit_language
from logcursor.llm.lexical_search import ranked_documents
from logcursor.llm.packing import pack_documents
from logcursor.llm.periodic_runs import periodic_runs, strongest
from logcursor.llm.quality_classifier import fit_quality
from logcursor.llm.quality_rules import fit_rules, passes, statistics
from logcursor.llm.simhash import hexadecimal, near_duplicates
from logcursor.llm.substring_dedup import remove_repeated_passages
from logcursor.llm.tables import fold, read_table
from logcursor.llm.toxicity import fit_toxicity
from logcursor.llm.vector_search import nearest


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def outside_fold(labels: DataFrame, folds: int, held: int) -> DataFrame:
    """Labels that may be learned from: those of all folds but one."""
    return labels.filter(fold(F.col("doc_id"), folds) != held)


def scored(documents: DataFrame, score, threshold: float) -> DataFrame:
    held = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    out = documents.select("doc_id", held.alias("held_out"), score(F.col("text")).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; a fifth of the labels is kept from the model."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(documents, outside_fold(read_table(spark, folder, "labels"), 5, 0))
    return scored(documents, model.score, 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality; a fifth of the labels is kept from the model."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality(documents, outside_fold(read_table(spark, folder, "labels"), 5, 0))
    return scored(documents, model.score, 0.3)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=2)
    return groups.select("doc_id", hexadecimal(F.col("print")).alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(documents, window=50)
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document goes in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), closing_id=2, size=4096)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, whether it fails the base limits, and whether the rules keep it."""
    documents = read_table(spark, folder, "documents")
    rules = fit_rules(documents, read_table(spark, folder, "labels"))
    described = documents.select("doc_id", statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return described.withColumn("base_failed", failed).withColumn("kept", ~failed & passes(rules))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = tokenizer_path("byte_bpe_50k.json")
    encoded = read_table(spark, folder, "documents").select("doc_id", encode(F.col("text"), path).alias("ids"))
    decoded = encoded.withColumn("decoded", decode(F.col("ids"), path))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the labels is kept from the model."""
    documents = read_table(spark, folder, "documents")
    held = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = fit_language(documents, ~held & F.col("doc_id").isNotNull())
    found = documents.select("doc_id", held.alias("held_out"), model.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = read_table(spark, folder, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best vectors for every fiftieth one, by inner product of whole numbers."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, count=5, scale=256)


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the strongest one, and digests of all runs and of what stays without repeats."""
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("top", strongest(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share the most telling terms with each benchmark item."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), count=20)


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a language model; a seventh of the documents is kept from the model."""
    held = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    found = text_probabilities(read_table(spark, folder, "documents"), ~held)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
