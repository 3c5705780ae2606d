"""Tokens, packing, page texts, statistics and classifiers. All texts are made up."""

from __future__ import annotations

import gc
import os
import pickle
import random
import tracemalloc
import weakref
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logcursor.llm import packing, tables
from logcursor.llm.bpe import Codec, decode, encode, read_definition
from logcursor.llm.html_text import main_text
from logcursor.llm.language_id import fit_language
from logcursor.llm.packing import pack_documents, pack_histogram
from logcursor.llm.quality_classifier import SLOTS, WIDTH, WordSlots, fit_quality, index_vectors, slots_of, word_vectors
from logcursor.llm.quality_rules import describe, fit_rules, passes, statistics
from logcursor.llm.toxicity import Landmarks, ToxicityModel, fit_toxicity

LETTERS = "aabbtheinoé  \t\n\r\x0b\x1c\x85\xa0　'sreveA1²三́ß😀.,!_"
ODD_TEXTS = [None, "", " \n\t", "<|endoftext|>", "x<|endoftext|> y", "a" * 5000, "the end " * 3000, "😀é\n\n  b"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_automaton_encodes_like_the_library():
    path = tokenizer("byte_bpe_50k.json")
    codec, library, rng = Codec(read_definition(path)), Tokenizer.from_file(path), random.Random(1)
    texts = ["".join(rng.choices(LETTERS, k=rng.randint(0, 60))) for _ in range(3000)] + [t or "" for t in ODD_TEXTS]
    for text in texts:
        ids = np.frombuffer(codec.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False) == text


def test_encoding_columns_round_trip(spark):
    path = tokenizer("byte_bpe_50k.json")
    rows = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    back = rows.select("text", decode(encode(F.col("text"), path), path).alias("back")).collect()
    assert [r.back for r in back] == [r.text or "" for r in back]


def test_packing_places_every_token_once(spark):
    path, rng = tokenizer("word_bpe_49k.json"), random.Random(2)
    library = Tokenizer.from_file(path)
    texts = {i: t for i, t in enumerate(ODD_TEXTS + ["".join(rng.choices(LETTERS, k=rng.randint(0, 300))) for _ in range(60)])}
    pieces = pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path, size=64, with_ids=True).toPandas()
    for doc_id, part in pieces.sort_values("start").groupby("doc_id"):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(part.ids), "<u4").tolist() == ids
        assert part.start.tolist() == [0, *part.length.cumsum()[:-1]] and set(part.doc_tokens) == {len(ids)}
        assert part.ids_crc32.tolist() == [crc32(i) for i in part.ids]
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= 64
    assert set(pieces.doc_id) == set(texts)
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_words_encode_alike_when_the_cache_is_full(monkeypatch):
    monkeypatch.setattr(packing, "WORD_CACHE", 50)
    path, rng = tokenizer("word_bpe_49k.json"), random.Random(4)
    words, library = packing.WordTokens(read_definition(path)), Tokenizer.from_file(path)
    for _ in range(200):
        text = "".join(rng.choices(LETTERS, k=60)) + rng.choice(["", "<|endoftext|>", "É'S"])
        assert np.frombuffer(words.encode([text], b"")[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(words) <= 50 and len(words.parts) <= 50


def test_toxicity_frees_the_words_that_packing_kept():
    """Both run in the same reused processes, one after the other; together their words take too much memory."""
    definition = read_definition(tokenizer("word_bpe_49k.json"))
    words = weakref.ref(tables.keep_in_process(packing.WordTokens, definition))
    assert tables.keep_in_process(packing.WordTokens, definition) is words()  # the next packing task still has them
    ToxicityModel(Landmarks(["idiot"]), np.ones(1), 0.0).scorer()
    gc.collect()
    assert words() is None


def test_landmarks_are_sent_to_tasks_without_their_tables():
    """A driver with little memory would otherwise hold many megabytes for each column that uses them."""
    marks = Landmarks(["clown", "loser"], frozenset({"clown"}), frozenset({"crlown"}))
    sent = pickle.dumps(marks)
    assert len(sent) < 1000
    words = ["clown", "clxown", "crlown", "losers", "other"]
    assert (pickle.loads(sent).similarity(words) == marks.similarity(words)).all()


def test_word_vectors_reach_the_driver_as_one_table(spark):
    """Each task has a table of its own; the driver must not have to hold all of them."""
    rng = random.Random(5)
    texts = [None, "", "one", *(" ".join(rng.choices(["red", "green,", "blue.", "ink", "!"], k=rng.randint(1, 30))) for _ in range(40))]
    index, total = index_vectors(), np.zeros((SLOTS, WIDTH))
    for text in texts:
        word, marks = slots_of(text, WordSlots())
        for i in range(len(word)):
            around = sum((index[word[j]] for j in range(max(0, i - 2), min(len(word), i + 3)) if j != i), index[marks[i]])
            total[word[i]] += around
            total[marks[i]] += index[word[i]]
    total += index
    total[0] = 0
    sample = spark.createDataFrame([(t,) for t in texts], "text string")
    tracemalloc.start()
    try:
        vectors = word_vectors(sample)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(vectors, total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9), atol=1e-6)
    assert most < 6 * vectors.nbytes


def test_histogram_packing_fills_packs():
    rng = np.random.default_rng(3)
    # As with documents, short ones are the most frequent.
    counts = {int(n): int(c / n) + 1 for n, c in zip(range(1, 101), rng.integers(1, 10**8, 100))}
    rows = pack_histogram(counts, 100)
    assert {n: rows[rows[:, 0] == n][:, 2].sum() for n in counts} == counts
    sequences = (rows[:, 3] + rows[:, 2]).max()
    assert sum(n * c for n, c in counts.items()) > 0.98 * 100 * sequences


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a">Menu one</a></li><li><a href="/b">Menu two</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site for many good reasons, please agree to all of them.</div>
<article><header><h1>Head &amp;\n  line</h1></header><p>First <b>bold</b> text that is long enough to count as content here.
<p>Short.<br>Line</p><aside>Also read this</aside><p>Second paragraph with &eacute; and &#8364; in it, long enough as well.</p>
<section class="comments"><p>Reader says something at great length about all of this and more.</p></section></article>
<form>Your name <input> <textarea>text</textarea></form><footer>&copy; someone</footer></body></html>"""


def test_main_text_leaves_the_rest_of_the_page():
    assert main_text(PAGE).split("\n") == [
        "Head & line",
        "First bold text that is long enough to count as content here.",
        "Short. Line",
        "Second paragraph with é and € in it, long enough as well.",
    ]
    assert [main_text(p) for p in (None, "", "<p", "<nav>a</nav>", "plain &lt; text", "<p>open <b>end")] == ["", "", "<p", "", "plain < text", "open end"]


def test_main_text_of_an_article_in_unequal_parts():
    long, short = "A sentence of the longer part. " * 6, "A sentence of the shorter part. " * 4
    want = ["Headline", long.strip(), short.strip()]
    parts = f"<section><p>{long}</p></section><section><p>{short}</p></section>"
    for page in (
        f"<article><h1>Headline</h1>{parts}</article>",
        f"<main><h1>Headline</h1>{parts.replace('section', 'article')}</main>",
        f"<div><h1>Headline</h1>{parts.replace('section', 'div')}</div>",
        f"<h1>Headline</h1><div>{parts}</div>",
    ):
        assert main_text(f"<body><nav>Menu</nav>{page}<footer>End</footer></body>").split("\n") == want


def test_main_text_within_elements_named_like_side_parts():
    text, other = "A sentence of the article. " * 9, "Something that is not the article. " * 3
    article = f"<h1>Headline</h1><p>{text}</p><p>{text}</p>"
    names = ["content-area no-sidebar", "elementor-widget-text-editor", "post category-social-media", "site has-comments", "widget", "comments"]
    for name in names:
        for inner in (article, f"<article>{article}</article>"):
            page = f'<body><div class="{name}">{inner}</div><div class="cookie-notice">{other}</div><div id="site-footer">{other}</div></body>'
            assert main_text(page).split("\n") == ["Headline", text.strip(), text.strip()], name
    inner = f'<article><h1>Headline</h1><p>{other}</p><div class="widget"><p>{text}</p></div></article>'
    assert main_text(f"<body>{inner}</body>").split("\n") == ["Headline", other.strip(), text.strip()]
    advert = '<div class="ad">An advert that is longer than the article.</div>'
    assert main_text(f"<body>{advert}<article><h1>Head</h1><p>Short text.</p></article></body>") == "Head\nShort text."
    thread = f'<ol class="comment-list"><li class="comment"><article class="comment-body"><p>{other * 20}</p></article></li></ol>'
    assert main_text(f'<body><div class="widget">{article}</div>{thread}</body>').split("\n") == ["Headline", text.strip(), text.strip()]


def test_statistics_of_texts():
    found = describe("a b c a b c\n#x\n#x\n\n \xa0y")
    assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"], found["n_repeat_words"]) == (9, 12, 2, 1, 6)
    assert describe("z z z z")["n_repeat_words"] == 4
    assert set(describe(None).values()) == {0}


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented words; insults and marks decide the labels, prefixes the language."""
    rng, rows, labels = random.Random(6), [], []
    for i in range(600):
        lang = "xx" if i % 2 else "yy"
        words = ["".join(rng.choices("bdgkmt" if i % 2 else "lnprsv", k=2)) + "".join(rng.choices("aeiou", k=3)) for _ in range(60)]
        toxic, poor = i % 5 == 0, i % 7 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["idiot", "scum", "moron"])
        if poor:
            words = [w + "%%" for w in words]
        rows.append((i, " ".join(words) + ".", lang, "kept"))
        labels.append((i, int(not poor), int(toxic)))
    odd = [(None, "word", None, ""), (900, None, "xx", ""), (901, "", "yy", ""), (902, "1 2 3", None, ""), (903, "idiot " * 9000, None, "")]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string"), spark.createDataFrame(labels + [(900, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


def accuracy(rows, label) -> float:
    return rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_toxicity_on_unseen_documents(corpus):
    documents, labels = corpus
    model = fit_toxicity(documents, labels.filter("doc_id % 4 > 0"))
    scored = documents.withColumn("predicted", (model.score(F.col("text")) >= 0.5).cast("int"))
    assert scored.count() == documents.count() and scored.filter("predicted IS NULL").count() == 0
    assert accuracy(scored.join(labels.filter("doc_id % 4 = 0 AND toxic IS NOT NULL"), "doc_id"), "toxic") > 0.97
    insults = ["idiot", "moron", "scum", "i d i o t", "m o r o n.", "a m o r o n", "id-i.ot", "idxiot", "morxon", "scuxm", "ixdxixoxt"]
    assert min(model.scorer()([f"bota {w} gima." for w in insults])) > 0.5
    assert max(model.scorer()([f"bota {w} gima." for w in ["", "oron", "idol", "a b c d", "patriot", "idiom"]])) < 0.5


def test_words_of_harmless_texts_are_no_disguise():
    words = ["clown", "clozwn", "cloven", "closer", "loser", "loxser", "lover"]
    marks = Landmarks(["clown", "loser"], frozenset({"clown", "loser"}), frozenset({"loxser"}))
    assert [words[i] for i in np.flatnonzero(marks.compare(words)[1].any(1))] == ["clown", "clozwn", "loser"]


def test_string_kernel_tolerates_gaps():
    alike = Landmarks(["idiot"]).similarity(["idiot", "idiiot", "idxiot", "clown"])[:, 0]
    assert alike[0] == pytest.approx(1) and alike[0] > alike[1] > alike[2] > alike[3] == 0


def test_quality_on_unseen_documents(corpus):
    documents, labels = corpus
    model = fit_quality(documents, labels.filter("doc_id % 4 > 0"))
    scored = documents.withColumn("predicted", (model.score(F.col("text")) >= 0.3).cast("int"))
    assert accuracy(scored.join(labels.filter("doc_id % 4 = 0 AND quality IS NOT NULL"), "doc_id"), "quality") > 0.97


def test_rules_find_the_marks(corpus):
    documents, labels = corpus
    rules = fit_rules(documents, labels)
    assert rules
    kept = documents.select("doc_id", statistics(F.col("text")).alias("s")).select("doc_id", "s.*").withColumn("predicted", passes(rules).cast("int"))
    assert accuracy(kept.join(labels.filter("quality IS NOT NULL"), "doc_id"), "quality") > 0.97


def test_languages_of_unseen_documents(corpus):
    documents, _ = corpus
    model = fit_language(documents, F.col("doc_id") % 4 > 0)
    found = {r.doc_id: (r.lang, r.found.language, r.found.score) for r in documents.select("doc_id", "lang", model.identify(F.col("text")).alias("found")).collect()}
    assert np.mean([found[i][0] == found[i][1] for i in range(0, 600, 4)]) > 0.97
    assert [found[i][1:] for i in (900, 901, 902)] == [("und", 0.0)] * 3


def test_every_language_is_learned(spark):
    """Invented languages, each with letters of its own."""
    names = {f"l{i:03}": "".join(chr(0x4E00 + 3 * i + k) for k in range(3)) for i in range(520)}
    rows = [(i, f"{word} {word}", lang) for i, (lang, word) in enumerate([*names.items()] * 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language(documents, F.lit(True))
    assert model.languages == sorted(names)
    found = model.scorer()([f"{word} {word}" for word in names.values()])
    assert np.mean([f["language"] == lang for f, lang in zip(found, names, strict=True)]) > 0.97


def test_models_without_labels(spark, corpus):
    documents, labels = corpus
    none = labels.filter("doc_id < 0")
    few = documents.limit(3)
    assert [r[0] < 0.01 for r in few.select(fit_toxicity(documents, none).score(F.col("text"))).collect()] == [True] * 3
    assert [r[0] < 0.01 for r in few.select(fit_quality(documents, none).score(F.col("text"))).collect()] == [True] * 3
    assert fit_rules(documents, none) == []
    assert {r[0].language for r in few.select(fit_language(documents, F.lit(False)).identify(F.col("text"))).collect()} == {"und"}
