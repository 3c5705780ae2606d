"""Pages and words that once broke an operator, and the pipeline's stages on repeated ids. All texts are made up."""

from __future__ import annotations

import json
import os
import random
import time

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logcursor.llm import bpe
from logcursor.llm.html_text import main_text
from logcursor.llm.language_id import slot_counts

STORY = "Some plain words that make up the article of this page. " * 4


def test_unknown_sections_are_comments():
    assert main_text(f"<p>{STORY}</p><![foo[x]]><p>{STORY}</p>") == f"{STORY.strip()}\n{STORY.strip()}"


def test_a_page_within_a_form_keeps_its_text():
    page = f"<body><form action='/'><div><p>{STORY}</p><p>{STORY}</p></div><select><option>no</select><button>Go</button></form></body>"
    assert main_text(page) == f"{STORY.strip()}\n{STORY.strip()}"


def test_a_small_form_goes():
    assert main_text(f"<body><article><p>{STORY}</p><form><p>Your address, please</p></form><p>{STORY}</p></article></body>").count("address") == 0


@pytest.mark.parametrize("name", ["gdpr", "cookiebar", "recommended", "outbrain", "trending", "login-form"])
def test_named_side_parts_go(name):
    assert "aside" not in main_text(f"<article><p>{STORY}</p><div class='{name}'><p>Put this aside</p></div><p>{STORY}</p></article>")


def test_lists_of_links_go_whatever_their_name():
    links = "".join(f"<li><a href='/{i}'>Another story, number {i}</a></li>" for i in range(5))
    assert main_text(f"<article><p>{STORY}</p><div class='qx7'><ul>{links}</ul></div><p>{STORY}</p></article>") == f"{STORY.strip()}\n{STORY.strip()}"


@pytest.mark.parametrize("close", ["</div>", ""])
def test_very_deep_pages_take_time_in_proportion(close):
    start = time.process_time()
    assert STORY.strip() in main_text("<body>" + "<div>" * 50_000 + f"<p>{STORY}</p>" + close * 50_000)
    assert time.process_time() - start < 60


def test_numerals_are_no_letters():
    assert all(slot_counts(t) is None for t in ("½ ²", "①②", "Ⅷ", "12", "", None))
    assert slot_counts("½ x") is not None


def test_words_encode_alike_however_little_is_kept(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdeinrst  äß日本語.,!", k=rng.randint(1, 400))) for _ in range(60)] * 2
    monkeypatch.setattr(bpe, "WORD_CACHE", 5_000)
    monkeypatch.setattr(bpe, "ARC_CACHE", 10)
    with open(path, encoding="utf-8") as file:
        codec, own = bpe.Codec(json.dumps(json.load(file))), Tokenizer.from_file(path)
    own.no_truncation()
    for text in texts:
        ids = memoryview(codec.encode(text)).cast("I").tolist()
        assert ids == own.encode(text, add_special_tokens=False).ids
    kept = sum(bpe.ENTRY_BYTES + len(w) + len(i) for words in (codec.cache, codec.cache.before) for w, i in words.items())
    assert kept <= 5_000 + bpe.ENTRY_BYTES + 64 * 5


def test_different_texts_with_one_id_stay(spark):
    first, second = " ".join(f"a{i}" for i in range(90)), " ".join(f"b{i}" for i in range(90))
    rows = [(1, first, "x"), (1, second, "x"), (2, first, "x"), (3, second, "x"), (1, first, "x"), (None, first, "x"), (None, "alone here", "x"), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first, "x"), (1, second, "x"), (None, "alone here", "x"), (4, None, None)], key=str)


def test_repeated_passages_are_cut_and_other_columns_stay(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage, "u"), (2, f"own {passage} words", "v"), (3, " left  alone", None)], "doc_id long, text string, cut string")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    assert sorted(map(tuple, cut.collect())) == [(1, passage, "u"), (2, "own words", "v"), (3, " left  alone", None)]
