"""A training corpus from raw documents, in five stages.

Toxic documents go, then those of poor quality; of near duplicates one stays;
passages that an earlier document has are cut out; what is left is packed into
training sequences. Each stage reads what the one before wrote.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logcursor.llm.packing import pack_documents
from logcursor.llm.quality_classifier import fit_quality
from logcursor.llm.queries import outside_fold, tokenizer_path
from logcursor.llm.simhash import near_duplicates
from logcursor.llm.substring_dedup import remove_repeated_passages
from logcursor.llm.tables import read_table
from logcursor.llm.toxicity import fit_toxicity
from logcursor.workspace import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    model = fit_toxicity(docs, outside_fold(read_table(spark, sf_dir, "labels"), 5, 0))
    return docs.filter(model.score(F.col("text")) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that may well be of good quality: only those under 0.3 go."""
    model = fit_quality(docs, outside_fold(read_table(spark, sf_dir, "labels"), 5, 0))
    return docs.filter(model.score(F.col("text")) >= 0.3)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group: that with the smallest id, rows without an id last.

    Documents are told apart by id and text, so that others with the same id stay.
    """
    text = F.coalesce(F.sha2("text", 256), F.lit(""))
    key = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", F.lit(0)), text)
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle=3, distance=2)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_row_key")).distinct()
    kept = docs.withColumn("_row_key", key).join(first, "_row_key", "left_semi")
    return kept.dropDuplicates(["_row_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words and more that an earlier one has.

    Texts that lose nothing keep their white space; ``n_chars`` follows the text.
    """
    names = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]  # free of the operator's own
    known = docs.toDF(*names)
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col("text"))
    if "n_chars" not in docs.columns:
        return remove_repeated_passages(known, window=50).withColumn("text", text).select(names).toDF(*docs.columns)
    n_chars = names[docs.columns.index("n_chars")]  # left out of the shuffle, since it is counted anew
    cut = remove_repeated_passages(known.drop(n_chars), window=50).withColumn("text", text)
    return cut.withColumn(n_chars, F.length("text").cast(docs.schema["n_chars"].dataType)).select(names).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), closing_id=2, size=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = posixpath.join(work, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
