"""Quality scores from compression against dictionaries of good and bad text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.llm.sampling import held_out, training_rows

DICTIONARY_BYTES = 64 << 10
PIECE_BYTES = 2 << 10
LEVEL = 3


def pieces(text: bytes) -> list[bytes]:
    """A text in pieces short enough that the dictionary matters throughout."""
    return [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)] or [b""]


@dataclass
class CompressionModel:
    """Two dictionaries and the curve that turns size differences into probabilities."""

    good: bytes
    bad: bytes
    curve: np.ndarray

    def measures(self, texts: list[bytes]) -> np.ndarray:
        """For each text, a constant, the normalised size difference, and how far the text packs at all."""
        packers = [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False, write_dict_id=False)
            for d in (self.good, self.bad)
        ]
        rows = []
        for text in texts:
            good, bad = (sum(len(packer.compress(piece)) for piece in pieces(text)) for packer in packers)
            rows.append((1.0, (bad - good) / (bad + good), min(good, bad) / max(1, len(text)) if text else 1.0))
        return np.array(rows, dtype=np.float64).reshape(-1, 3)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that a text is good."""
        return 1 / (1 + np.exp(-np.clip(expanded(self.measures(texts)) @ self.curve, -30, 30)))


def expanded(measures: np.ndarray) -> np.ndarray:
    """The measures with their squares, so that the curve may bend."""
    return np.c_[measures, measures[:, 1:] ** 2]


def calibrated(measures: np.ndarray, labels: np.ndarray, steps: int = 30, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method. A step that would raise the loss is halved until it doesn't."""
    x = expanded(measures)

    def loss(curve: np.ndarray) -> float:
        z = x @ curve
        return (np.logaddexp(0, z) - labels * z).sum() + ridge / 2 * curve @ curve

    curve = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (labels - p) - ridge * curve
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(curve)), slope)
        while loss(curve + step) > loss(curve) and np.abs(step).max() > 1e-9:
            step /= 2
        curve += step
    return curve


def dictionary_of(texts: list[bytes]) -> bytes:
    """A dictionary to which every text gives an equal share, from a random place."""
    places = np.random.default_rng(7).random(len(texts))
    share = max(1, DICTIONARY_BYTES // max(1, len(texts)) - 1)
    starts = [int(place * (max(0, len(t) - share) + 1)) for t, place in zip(texts, places)]
    return b"\n".join(t[at : at + share] for t, at in zip(texts, starts)).ljust(8, b" ")


def train(texts: list[bytes], labels: np.ndarray) -> CompressionModel:
    """Build the dictionaries from half of the labelled texts and calibrate on the other half."""
    half = np.arange(len(texts)) % 2 == 0

    def dictionary(label: int) -> bytes:
        return dictionary_of([t for t, y, own in zip(texts, labels, half) if own and y == label and t])

    model = CompressionModel(dictionary(1), dictionary(0), np.zeros(5))
    rest = np.flatnonzero(~half)
    if len(rest):
        model.curve = calibrated(model.measures([texts[i] for i in rest]), labels[rest])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6_000) -> CompressionModel:
    """Train on the whole texts of at most ``sample`` labelled documents that are not held out."""
    rows = training_rows(docs, labels, "quality", sample, F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.xxhash64("doc_id").alias("order")).toPandas().sort_values("order")
    return train([bytes(t) for t in rows["text"]], rows["label"].to_numpy(np.float64))


def quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score all documents with a model trained on the labels: doc_id, held_out, score and predicted.

    The score, from 0 to 1, is higher the likelier a text is good; predicted is 1
    from ``threshold`` on. Every text is compressed whole; null counts as empty.
    One row per row of ``docs``.
    """
    shared = spark.sparkContext.broadcast(fit_quality(docs, labels))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores(list(texts)), dtype="float64")

    score = scored(F.coalesce("text", F.lit("")).cast("binary"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
