"""Mine hard negatives: items of another label that score nearly as high as a positive.

Scores are inner products with an anchor. Two anchors that lie close together give any
candidate similar scores: they differ by at most the distance between the anchors times
the candidate's length. A spanning tree over the anchors makes those distances short.
Going down the tree, a candidate's score at the parent bounds its score at the child,
and only candidates whose bounds reach the window of wanted scores are scored there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martsync.llm.common import saved
from martsync.session import new_run_dir

#: Anchors in one tree: what one pass over the items holds in memory.
TREE_ANCHORS = 2048
ITEMS_AT_ONCE = 2048
SCALE = 256
FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
#: Whole numbers up to this are exact as doubles.
EXACT = float(1 << 53)


@dataclass
class AnchorTree:
    """Anchors in an order in which parents come first. The first has no parent (-1)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
    """The minimum spanning tree of the anchors, grown from the first by its nearest neighbour each time."""
    count = len(ids)
    nearest, parent = np.full(count, np.inf), np.full(count, -1)
    outside = np.ones(count, bool)
    order, place = [], np.zeros(count, int)
    node = 0
    for _ in range(count):
        outside[node] = False
        place[node] = len(order)
        order.append(node)
        distance = np.sqrt(((vectors - vectors[node]) ** 2).sum(1))
        closer = outside & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], node
        node = int(np.argmin(np.where(outside, nearest, np.inf)))
    edges = np.where(parent[order] < 0, 0.0, nearest[order])
    return AnchorTree(ids[order], labels[order], vectors[order], np.where(parent[order] < 0, -1, place[parent[order]]), edges)


def exact_scores(items: np.ndarray, longest: float, anchor: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers without rounding: as doubles where these hold them, else as 64-bit numbers."""
    if longest * np.sqrt(anchor @ anchor) < EXACT:
        return (items @ anchor).astype(np.int64)
    return items.astype(np.int64) @ anchor.astype(np.int64)


def walk(tree: AnchorTree, items: np.ndarray, window: Callable[[int], tuple[float, float]], found: Callable[[int, np.ndarray, np.ndarray], None]) -> None:
    """Give ``found`` the items that may score within each anchor's window: anchor, their places and scores.

    Each anchor keeps a lowest and a highest possible score for every item. They are
    equal where the item was scored, and widen by edge and length on the way to a child.
    """
    lengths = np.sqrt((items**2).sum(1))
    longest = lengths.max(initial=0)
    low = np.empty((len(tree.ids), len(items)))
    high = np.empty_like(low)
    for node, parent in enumerate(tree.parents):
        lowest, highest = window(node)
        if parent < 0:
            near = np.arange(len(items))
        else:
            # The margin covers rounding in the lengths and distances.
            reach = tree.edges[node] * lengths * (1 + 1e-9) + 1e-6
            low[node], high[node] = low[parent] - reach, high[parent] + reach
            near = np.flatnonzero((high[node] >= lowest) & (low[node] <= highest))
        if len(near):
            some = items if len(near) == len(items) else items[near]
            scores = exact_scores(some, longest, tree.vectors[node])
            low[node, near] = high[node, near] = scores
            found(node, near, scores)


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores, ties by smaller id."""
    order = np.lexsort((ids, -scores))[:count]
    return ids[order], scores[order]


class Shortlist:
    """The best items found so far for each of a number of wishes."""

    def __init__(self, wishes: int, count: int) -> None:
        self.count = count
        self.ids = [np.zeros(0, np.int64)] * wishes
        self.scores = [np.zeros(0, np.int64)] * wishes

    def add(self, wish: int, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            self.ids[wish], self.scores[wish] = best(np.r_[self.ids[wish], ids], np.r_[self.scores[wish], scores], self.count)

    def least(self, wish: int) -> float:
        """A score below this can no longer be among the best."""
        return int(self.scores[wish][-1]) if len(self.ids[wish]) == self.count else -np.inf


def blocks_of(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of a bounded number of items at a time."""
    for batch in batches:
        for at in range(0, len(batch), ITEMS_AT_ONCE):
            some = batch.iloc[at : at + ITEMS_AT_ONCE]
            yield some["vec_id"].to_numpy(), some["label"].to_numpy(), np.stack(list(some["vector"]))


def find_positives(tree: AnchorTree, count: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each anchor, the best items of its own label in one task's share."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = Shortlist(len(tree.ids), count)
        for ids, labels, vectors in blocks_of(batches):

            def keep(node: int, near: np.ndarray, scores: np.ndarray) -> None:
                fits = (labels[near] == tree.labels[node]) & (ids[near] != tree.ids[node]) & (scores >= listed.least(node))
                listed.add(node, ids[near[fits]], scores[fits])

            walk(tree, vectors, lambda node: (listed.least(node), np.inf), keep)
        sizes = [len(i) for i in listed.ids]
        yield pd.DataFrame({"anchor_id": np.repeat(tree.ids, sizes), "positive_id": np.concatenate(listed.ids), "positive_score": np.concatenate(listed.scores)})

    return search


def find_negatives(tree: AnchorTree, positives: dict[int, list[tuple[int, int]]], count: int, percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For each anchor and positive, the best items of other labels within the window in one task's share."""
    wishes = [(node, positive, score) for node, anchor in enumerate(tree.ids.tolist()) for positive, score in positives.get(anchor, [])]
    by_node: dict[int, list[int]] = {}
    for wish, (node, _, _) in enumerate(wishes):
        by_node.setdefault(node, []).append(wish)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = Shortlist(len(wishes), count)

        def least(wish: int) -> float:
            return max(-(-percent * wishes[wish][2] // 100), listed.least(wish))

        def window(node: int) -> tuple[float, float]:
            mine = by_node.get(node, [])
            return min(map(least, mine), default=np.inf), max((wishes[w][2] for w in mine), default=-np.inf)

        for ids, labels, vectors in blocks_of(batches):

            def keep(node: int, near: np.ndarray, scores: np.ndarray) -> None:
                other = labels[near] != tree.labels[node]
                for wish in by_node.get(node, []):
                    fits = other & (scores >= least(wish)) & (scores <= wishes[wish][2])
                    listed.add(wish, ids[near[fits]], scores[fits])

            walk(tree, vectors, window, keep)
        for wish, (node, positive, score) in enumerate(wishes):
            if len(listed.ids[wish]):
                yield pd.DataFrame({"anchor_id": tree.ids[node], "positive_id": positive, "positive_score": score, "negative_id": listed.ids[wish], "negative_score": listed.scores[wish]})

    return search


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Items that can be scored: vec_id, label and the vector in whole steps of ``1 / scale``."""
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    items = vectors.filter(known & finite).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), steps.alias("vector"))
    return items.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("item")).select("vec_id", "item.*")


def hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    anchor_every: int = 100,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = SCALE,
    tree_anchors: int = TREE_ANCHORS,
) -> DataFrame:
    """Hard negatives for each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and embedding. Anchors are the items whose vec_id is
    divisible by ``anchor_every``. An anchor's positives are the other items of its
    label that score highest with it; its negatives for a positive are the highest of
    other labels that reach ``percent`` of the positive's score without exceeding it.
    Ties go to the smaller vec_id; rank counts from 1. Scores are inner products of the
    components in whole steps of ``1 / scale``, computed exactly.

    Items with a null label or vector, or with a null or non-finite component, take no
    part. Rows that repeat a vec_id are one item, with the lowest label, then vector.
    All vectors must be equally long. An anchor without positives, or a positive without
    negatives, has no rows; an empty table gives an empty result.

    Anchors are stated queries that meet every item. Each pass reads the items once for
    one tree of about ``tree_anchors`` anchors, which bounds what tasks are sent.
    """
    items = saved(spark, whole_vectors(vectors, scale), "vectors")
    anchors = items.filter(F.col("vec_id") % anchor_every == 0)
    trees = -(-anchors.count() // tree_anchors) or 1
    out = new_run_dir(spark, "negatives")
    for number in range(trees):
        rows = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(trees)) == number).orderBy("vec_id").toPandas()
        if len(rows):
            tree = spanning_tree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(list(rows["vector"])))
            mined_by(tree, items, positives, negatives, percent).write.parquet(f"{out}/tree={number}")
    spark.createDataFrame([], MINED).write.parquet(f"{out}/tree={trees}")
    return spark.read.schema(MINED).parquet(out).drop("tree")


def mined_by(tree: AnchorTree, items: DataFrame, positives: int, negatives: int, percent: int) -> DataFrame:
    """The hard negatives of one tree's anchors."""
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = items.mapInPandas(find_positives(tree, positives), "anchor_id long, positive_id long, positive_score long")
    wanted: dict[int, list[tuple[int, int]]] = {}
    for row in found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= positives).collect():
        wanted.setdefault(row["anchor_id"], []).append((row["positive_id"], row["positive_score"]))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = items.mapInPandas(find_negatives(tree, wanted, negatives, percent), FOUND)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
