"""Toxicity scores from a factorization machine over hashed terms.

Linear weights add up: they cannot tell that an insult is toxic when it meets the
mention of a group while either alone is not. A factorization machine also gives
each term a short vector; the product of two terms' vectors is the weight of
their meeting in one text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.llm.common import set_apart
from martsync.llm.sampling import held_out, training_rows

TERM_BITS = 18
FACTORS = 8
WORDS_KEPT = 1 << 17
#: Lengths of the word beginnings that count as terms, so that inflected and compound words share some.
STEMS = (3, 4, 5, 6, 7)
#: Least likelihood-ratio statistic of a term against the label; chance reaches it once in 2000 terms.
EVIDENCE = 12.0
WORD = re.compile(r"[^\W\d_]+")


def word_terms(chunk: str) -> tuple[int, ...]:
    """The hashed terms of what stands between blanks: its words, and the first letters of longer ones."""
    words = WORD.findall(chunk)
    names = words + [f"{word[:n]}*" for word in words for n in STEMS if len(word) > n]
    return tuple(zlib.crc32(n.encode("utf-8", "replace")) & ((1 << TERM_BITS) - 1) for n in names)


def terms(text: str, of_word: Callable[[str], tuple[int, ...]] = word_terms) -> np.ndarray:
    """The distinct hashed terms of a text."""
    found = set(chain.from_iterable(map(of_word, set(text.lower().split()))))
    return np.fromiter(sorted(found), np.int32, len(found))


def evidence(count: np.ndarray, ones: np.ndarray, due: np.ndarray) -> np.ndarray:
    """Likelihood-ratio statistic of each term: how far its labels 1 are from the number ``due``."""
    gain = np.zeros(len(count))
    for seen, expected in ((ones, due), (count - ones, count - due)):
        some = seen > 0
        gain[some] += 2 * seen[some] * np.log(seen[some] / expected[some])
    return gain


def telling_terms(docs: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Whether each term's share of label 1 differs from the overall share by more than chance.

    Without this choice a model of few labelled texts learns them by their rare words.
    """
    size = 1 << TERM_BITS
    count = np.bincount(np.concatenate([np.zeros(0, np.int32), *docs]), minlength=size)
    ones = np.bincount(np.concatenate([np.zeros(0, np.int32), *(d for d, y in zip(docs, labels) if y)]), minlength=size)
    return evidence(count, ones, count * (labels.mean() if len(labels) else 0.5)) >= EVIDENCE


def terms_beside(docs: list[np.ndarray], labels: np.ndarray, known: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Whether each further term tells something beside a known one.

    The mention of a group may be harmless by itself and toxic next to an insult.
    Among the documents that hold a known term, such a term's share of label 1
    differs from the ``scores`` that known terms alone give. As each term is tried
    beside every known one, more evidence is asked than of a single term.
    """
    size = 1 << TERM_BITS
    least = EVIDENCE + 2 * np.log(max(1, known.sum()))
    scores = np.clip(scores, 0.001, 0.999)
    # A term's evidence is never more than the sum of its documents' surprises, so few terms need a trial.
    surprise = -2 * np.log(np.where(labels > 0, scores, 1 - scores))
    most = np.bincount(np.concatenate([np.zeros(0, np.int32), *docs]), np.repeat(surprise, [len(d) for d in docs]), size)
    tried = np.flatnonzero(~known & (most >= least))
    place = np.full(size, -1)
    place[tried] = np.arange(len(tried))
    rest = [at[at >= 0] for at in (place[d] for d in docs)]
    holders: dict[int, list[int]] = {}
    for row, doc in enumerate(docs):
        for term in doc[known[doc]].tolist():
            holders.setdefault(term, []).append(row)
    found = np.zeros(size, dtype=bool)
    for rows in holders.values():
        if surprise[rows].sum() >= least:
            ids, sizes = np.concatenate([rest[r] for r in rows]), [len(rest[r]) for r in rows]
            count, ones, due = (np.bincount(ids, np.repeat(x, sizes), len(tried)) for x in (np.ones(len(rows)), labels[rows] > 0, scores[rows]))
            found[tried[evidence(count, ones, due) >= least]] = True
    return found


@dataclass
class FactorizationMachine:
    """Weights of single terms and vectors for pairs, over ``1 << TERM_BITS`` hashed terms.

    Terms that are not ``known`` count for nothing.
    """

    known: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, docs: list[np.ndarray]) -> np.ndarray:
        """Log odds of each document, given its terms."""
        return self._parts(*_flat([d[self.known[d]] for d in docs]))[0]

    def _parts(self, ids: np.ndarray, starts: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = self.vectors[ids]
        sums = np.add.reduceat(own, starts) * scale[:, None]
        pairs = 0.5 * ((sums**2).sum(1) - np.add.reduceat((own**2).sum(1), starts) * scale**2)
        return self.bias + np.add.reduceat(self.weights[ids], starts) + pairs, sums

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        """Probability of the label 1."""
        return 1 / (1 + np.exp(-np.clip(self.margins(docs), -30, 30)))


def _flat(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms in one array, where each document starts, and the scale of its pairs.

    Term 0 opens each document, so that none is empty. Pairs grow with the square
    of a document's terms; the scale keeps long ones comparable.
    """
    ids = np.concatenate([x for d in docs for x in (np.zeros(1, np.int32), d)])
    sizes = np.array([len(d) + 1 for d in docs])
    return ids, np.cumsum(sizes) - sizes, sizes**-0.25


def train(docs: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
    """Fit to the terms that tell by themselves, then again with those that tell beside them."""
    known = telling_terms(docs, labels)
    model = fit(docs, labels, known)
    if known.any():
        beside = terms_beside(docs, labels, known, model.scores(docs))
        if beside.any():
            model = fit(docs, labels, known | beside)
    return model


def fit(docs: list[np.ndarray], labels: np.ndarray, known: np.ndarray, epochs: int = 30, rate: float = 0.1, decay: float = 1e-5, batch: int = 256) -> FactorizationMachine:
    """Fit known terms by logistic loss with steps that shrink for frequent terms (Adagrad)."""
    order = np.random.default_rng(7)
    size = 1 << TERM_BITS
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    docs = [d[known[d]] for d in docs]
    model = FactorizationMachine(known, float(np.log(share / (1 - share))), np.zeros(size, np.float32), order.normal(0, 0.05, (size, FACTORS)).astype(np.float32))
    seen_w, seen_v = np.full(size, 1e-3, np.float32), np.full((size, FACTORS), 1e-3, np.float32)
    for _ in range(epochs if len(docs) else 0):
        for rows in np.array_split(order.permutation(len(docs)), max(1, len(docs) // batch)):
            ids, starts, scale = _flat([docs[r] for r in rows])
            margins, sums = model._parts(ids, starts, scale)
            error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[rows]).astype(np.float32)
            doc = np.repeat(np.arange(len(rows)), np.diff(np.r_[starts, len(ids)]))
            used, at = np.unique(ids, return_inverse=True)
            by_term = np.argsort(at, kind="stable")
            first = np.searchsorted(at[by_term], np.arange(len(used)))
            change = scale[doc, None] * (sums[doc] - model.vectors[ids] * scale[doc, None]) * error[doc, None]
            grad_w = np.add.reduceat(error[doc][by_term], first) / len(rows) + decay * model.weights[used]
            grad_v = np.add.reduceat(change[by_term], first) / len(rows) + decay * model.vectors[used]
            seen_w[used] += grad_w**2
            seen_v[used] += grad_v**2
            model.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            model.vectors[used] -= rate * grad_v / np.sqrt(seen_v[used])
            model.bias -= rate * float(error.mean())
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 6_000) -> FactorizationMachine:
    """Train on at most ``sample`` labelled documents that are not held out.

    The executors turn texts into terms; only these reach Spark's driver.
    """

    @F.pandas_udf("binary")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of_word = lru_cache(maxsize=WORDS_KEPT)(word_terms)
        for texts in batches:
            yield texts.map(lambda t: terms(t, of_word).tobytes())

    rows = training_rows(docs, labels, "toxic", sample, hashed(F.coalesce("text", F.lit(""))).alias("terms")).toPandas()
    return train([np.frombuffer(t, np.int32) for t in rows["terms"]], rows["label"].to_numpy(np.float32))


def toxicity_score(spark: SparkSession, text: Column, model: FactorizationMachine) -> Column:
    """A text's score, from 0 to 1: higher means likelier toxic.

    Every text is read whole; null counts as empty, and an empty text has the score
    of a text without known terms.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = set(np.flatnonzero(shared.value.known).tolist())

        @lru_cache(maxsize=WORDS_KEPT)
        def known_terms(chunk: str) -> tuple[int, ...]:
            return tuple(t for t in word_terms(chunk) if t in known)

        for texts in batches:
            scores = [shared.value.scores([terms(t, known_terms) for t in texts[i : i + 1000]]) for i in range(0, len(texts), 1000)]
            yield pd.Series(np.concatenate([np.zeros(0), *scores]))

    return scored(F.coalesce(text, F.lit("")))


def toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score all documents with a model trained on the labels: doc_id, held_out, score and predicted.

    predicted is 1 from ``threshold`` on. One row per row of ``docs``.
    """
    scores = docs.select("doc_id", toxicity_score(spark, F.col("text"), fit_toxicity(docs, labels)).alias("score"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    apart, _, text = set_apart(docs)
    scored = apart.withColumn("score", toxicity_score(spark, text, fit_toxicity(docs, labels)))
    return scored.filter(F.col("score") < threshold).select(*apart.columns).toDF(*docs.columns)
