"""The tokenizer against its library, trained models on held-out rows, pages, and the whole pipeline."""

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martsync.llm import bpe, html, quality_model, toxicity
from martsync.llm.queries import tokenizer_path

DOCS = "doc_id long, text string, score double, terms string"
LABELS = "doc_id long, quality int, toxic int"


def test_tokens_equal_those_of_the_library():
    own, library = bpe.load(tokenizer_path()), Tokenizer.from_file(tokenizer_path())
    library.no_truncation()
    library.no_padding()
    rng = random.Random(1)
    letters = "aA é́\x1c\x85 　\n\t'sST5٣²ΣςİıßK\U0001f600​,.|<>한"
    texts = ["", " ", "<|startoftext|>x<|endoftext|> <|EndOfText|>", "'ſ 'S'LL", "aaaa " * 5000]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(3000)]
    for text, due, ids in zip(texts, library.encode_batch(texts, add_special_tokens=False), own.encoded(texts)):
        assert ids.tolist() == due.ids, text
        assert own.decode(ids.tolist()) == library.decode(due.ids, skip_special_tokens=False), text


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvwxyz", "aé漢"])
def test_long_words_equal_those_of_the_library(letters):
    library = Tokenizer.from_file(tokenizer_path())
    library.no_truncation()
    library.no_padding()
    rng = random.Random(4)
    text = " ".join("".join(rng.choice(letters) for _ in range(n)) for n in (40, 49, 50, 500, 80_000, 3))
    started = time.monotonic()
    ids = bpe.load(tokenizer_path()).encode(text)
    assert time.monotonic() - started < 10
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_documents_keep_their_rows_when_encoded(spark):
    own = bpe.load(tokenizer_path())
    rows = [(1, "Two words", 0.5, "x"), (1, "Two words", 0.5, "x"), (2, None, 0.5, "x"), (3, "", 0.5, "x"), (None, "long " * 30_000, 0.5, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    due = sorted((str(i), own.encode(text or "")) for i, text, *_ in rows)
    encoded = bpe.encode_documents(docs, tokenizer_path())
    assert sorted((str(r.doc_id), r.token_ids) for r in encoded.collect()) == due
    assert sorted((str(r.doc_id), r.n_tokens) for r in bpe.round_trips(docs, tokenizer_path()).collect()) == [(i, len(ids)) for i, ids in due]
    assert bpe.encode_documents(docs.limit(0), tokenizer_path()).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: an insult makes one toxic, symbols make one bad. Some rows lack an id, a text or a label."""
    rng = random.Random(2)
    docs, labels = [(None, None, 0.0, "x"), (5000, None, 0.0, "x"), (5001, "", 0.0, "x"), (5001, "", 0.0, "x")], [(5000, 1, 0), (None, 1, 1), (7, None, None)]
    for n in range(600):
        words = [f"word{rng.randrange(300)}" for _ in range(60)]
        toxic, good = int(n % 5 == 0), int(n % 3 > 0)
        if toxic:
            words[rng.randrange(60)] = rng.choice(["blockhead", "nitwit"])
        docs.append((n, " ".join(words if good else [f"{w}##$%" for w in words]), 0.0, "x"))
        labels.append((n, good, toxic))
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)


@pytest.mark.parametrize(("score", "remainder", "is_one"), [(toxicity.toxicity, 5, lambda r: r == 0), (quality_model.quality, 3, lambda r: r > 0)])
def test_models_are_right_on_held_out_rows(spark, labelled, score, remainder, is_one):
    docs, labels = labelled
    rows = score(spark, docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert sum(r.predicted == is_one(r.doc_id % remainder) for r in held) > 0.95 * len(held) > 100
    assert score(spark, docs.limit(0), labels).count() == 0
    assert score(spark, docs, labels.limit(0)).count() == docs.count()


def test_every_labelled_text_reaches_its_dictionary():
    texts = [f"<{n:04}>".encode() * 200 for n in range(1200)]
    model = quality_model.train(texts, np.array([n // 2 % 2 for n in range(1200)], float))
    for dictionary, label in ((model.good, 1), (model.bad, 0)):
        assert {int(n) for n in re.findall(rb"<(\d{4})>", dictionary)} == {n for n in range(0, 1200, 2) if n // 2 % 2 == label}
        assert len(dictionary) <= quality_model.DICTIONARY_BYTES


def test_labelled_texts_are_used_whole(spark, monkeypatch):
    texts = {n: f"{n} " * 50_000 for n in range(6)}
    seen = []
    monkeypatch.setattr(quality_model, "train", lambda texts, labels: seen.extend(texts))
    quality_model.fit_quality(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), spark.createDataFrame([(n, 1, 0) for n in texts], LABELS))
    assert sorted(seen) == sorted(t.encode() for n, t in texts.items() if zlib.crc32(str(n).encode()) % 3 != 1)


def test_a_harmless_word_may_be_toxic_beside_another():
    """Made-up texts: "crude" is toxic only beside "folk", whose own share of toxic texts is the average."""
    rng = random.Random(3)

    def text(*chosen):
        return toxicity.terms(" ".join([*(f"word{rng.randrange(300)}" for _ in range(30)), *chosen]))

    kinds = [(("folk", "crude"), 1), (("folk",), 0), (("nitwit", "crude"), 1), (("nitwit",), 1), (("crude",), 0), ((), 0)]
    rows = [(text(*chosen), toxic) for chosen, toxic in [*kinds[:2] * 2, *kinds[2:]] for _ in range(150)]
    model = toxicity.train([t for t, _ in rows], np.array([y for _, y in rows], np.float32))
    for chosen, toxic in kinds:
        scores = model.scores([text(*chosen) for _ in range(100)])
        assert np.mean((scores >= 0.7) == toxic) > 0.9, chosen


def test_toxic_documents_go(spark, labelled):
    docs, labels = labelled
    kept = toxicity.drop_toxic(spark, docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {n for n in range(600) if n % 5} <= ids and len(ids) < 500


def test_main_text_of_pages(spark):
    body = "<h1>Title &amp; more</h1><p>One <b>bold</b> word.\n Next<br>line.</p>"
    around = "<nav><a href='/'>Home</a></nav>{}<div class='comments'><p>First!</p></div><footer>&copy; us</footer>"
    pages = [f"<html><head><title>t</title><script>var a='</p>'</script></head><body>{around.format(x)}</body></html>" for x in (f"<article>{body}</article>", f"<div>{body}</div>")]
    rows = [*enumerate(pages * 10), (98, None), (99, ""), (None, "plain text")]
    found = html.extract_main_text(spark, spark.createDataFrame([(n, "u", h, 1) for n, h in rows], "page_id long, url string, html string, text int")).collect()
    due = {98: "", 99: "", None: "plain text"}
    assert len(found) == len(rows)
    assert all(r.text == due.get(r.page_id, "Title & more One bold word. Next line.") for r in found)


@pytest.mark.parametrize(
    "content",
    [
        "<main><h1>A title of five words</h1><article><p>The text itself is longer.</p></article></main>",
        "<article><p>A first part of the text.</p><article><p>One inside it.</p></article><p>And the last part of all.</p></article>",
        "<main><article><p>A part that is never closed.</p><article><p>And one more part.</p></main>",
    ],
)
def test_nested_elements_are_part_of_the_main_text(content):
    page = f"<body><p>Not this one.</p>{content}<p>Nor this one.</p></body>"
    assert html.main_text(page, {}) == " ".join(re.sub("<[^>]*>", " ", content).split())


def test_pipeline_returns_tokens_of_the_documents_it_keeps(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = corpus_pipeline.run(spark, root)
    assert found.columns == ["doc_id", "n_tokens", "token_ids"]
    assert 0.5 * docs.count() < found.count() < docs.count()
    assert found.join(docs, "doc_id", "left_anti").isEmpty()


@pytest.mark.parametrize("name", ["post-comments", "page-footer", "site-sidebar", "main-menu", "article-share"])
def test_blocks_with_compound_names_are_left_out(name):
    page = f"<body><article><p>{'word ' * 50}</p><div class='{name}'><p>{'other ' * 20}</p></div></article></body>"
    assert html.main_text(page, {}) == " ".join(["word"] * 50)


@pytest.mark.parametrize("name", ["has-sidebar", "with-menu", "sidebar-layout", "post"])
def test_wrappers_named_after_what_they_have_stay(name):
    assert html.main_text(f"<body><div class='{name}'><p>{'word ' * 50}</p></div></body>", {}) == " ".join(["word"] * 50)


def test_unclosed_quotes_cost_one_pass():
    page = "<p>start</p>" + '<p title="x>word</p>' * 50_001
    start = time.process_time()
    assert html.main_text(page, {"p": -0.1, "/p": -0.1}).count("word") > 25_000
    assert time.process_time() - start < 5
