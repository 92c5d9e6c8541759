"""Near-duplicate detection with SimHash fingerprints and anchor points.

A text's fingerprint has 64 bits; near copies differ in few of them. Comparing
all fingerprints is out of the question, so each is sent to anchor points: the
words of a covering code, chosen so that every bit string lies within the
covering radius of an anchor. A fingerprint is at home at its nearest anchor and
is replicated to every anchor within the covering radius plus the threshold. Two
fingerprints within the threshold then meet at the home anchor of either.

The code is laid over parts of the fingerprint, not over all 64 bits, where the
number of replicas would be in the hundreds of thousands. Two fingerprints that
differ in at most ``t`` bits must differ in at most ``t1``, ``t2`` or ``t3`` bits
of the first, second or third part, for any ``t1 + t2 + t3 + 2 = t``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from martsync.llm.common import saved, set_apart, text_key
from martsync.llm.components import component_roots, contract

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 19
LINKS_HELD = 1 << 21
TILE_ROWS = 2048
CODED_BITS = 15


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        stop = min(n, start + SHINGLES_AT_ONCE)
        runs = [words[start + k : stop + k] for k in range(min(shingle_words, len(words)))]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(HASH_SEED)), np.uint64, stop - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text over its shingles of lower-cased words."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(F.coalesce(text, F.lit("")).cast("binary"))


@dataclass(frozen=True)
class Part:
    """Bits ``shift`` to ``shift + width`` of a fingerprint, and the bits in which they may differ."""

    shift: int
    width: int
    threshold: int

    def patterns(self) -> list[np.ndarray]:
        """By syndrome, the changes that lead from a bit string to the anchors near it, nearest first.

        A part that must match exactly has every bit string as an anchor. Else the
        anchors are the strings whose first 15 bits are a word of the Hamming
        code: radius 1, and one anchor for every 16 strings.
        """
        if not self.threshold:
            return [np.zeros(1, dtype=np.int64)]
        found: list[list[int]] = [[] for _ in range(CODED_BITS + 1)]
        for weight in range(self.threshold + 2):
            for flipped in combinations(range(self.width), weight):
                syndrome = 0
                for bit in flipped:
                    syndrome ^= bit + 1 if bit < CODED_BITS else 0
                found[syndrome].append(sum(1 << bit for bit in flipped))
        return [np.array(x, dtype=np.int64) for x in found]

    def anchors(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of ``prints`` with their anchors, one row of anchors each, the home anchor first."""
        value = (prints.view(np.uint64) >> np.uint64(self.shift)).astype(np.int64) & ((1 << self.width) - 1)
        syndrome = np.zeros(len(prints), dtype=np.int64)
        if self.threshold:
            for bit in range(CODED_BITS):
                syndrome ^= (value >> bit & 1) * (bit + 1)
        for s, changes in enumerate(self.patterns()):
            rows = np.flatnonzero(syndrome == s)
            if len(rows):
                yield rows, value[rows, None] ^ changes[None, :]


def parts_for(max_bits: int) -> list[Part]:
    """Parts of which at least one differs by no more than its own threshold."""
    loose = max(0, min(2, max_bits - 2))
    exact = max_bits + 1 - 2 * loose
    widths = [23] * loose
    rest = 64 - sum(widths)
    widths += [min(48, rest // exact) for _ in range(exact)]
    starts = np.cumsum([0, *widths[:-1]])
    return [Part(int(at), width, int(k < loose)) for k, (at, width) in enumerate(zip(starts, widths))]


def at_anchors(prints: DataFrame, parts: list[Part]) -> DataFrame:
    """Every fingerprint at its home anchor and, as a guest, at all anchors near it."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fp"].to_numpy()
            for k, part in enumerate(parts):
                for rows, anchors in part.anchors(values):
                    key = anchors | k << 56
                    mine = values[rows]
                    yield pd.DataFrame({"anchor": key[:, 0], "fp": mine, "home": True})
                    yield pd.DataFrame({"anchor": key.ravel(), "fp": np.repeat(mine, key.shape[1]), "home": False})

    return prints.select("fp").mapInPandas(place, "anchor long, fp long, home boolean")


def near_pairs(groups: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between home and guest fingerprints of each group, a bounded number of comparisons at a time.

    Rows of a group are adjacent, those at home first.
    """
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[first, len(groups)])
    at_home = np.add.reduceat(home.astype(np.int64), first)
    rows = np.flatnonzero(home)
    guests = np.repeat(sizes - at_home, at_home)
    start = np.repeat(first + at_home, at_home)
    done = np.cumsum(guests)
    at = 0
    while at < len(rows):
        stop = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        count = guests[at:stop]
        left = np.repeat(rows[at:stop], count)
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        right = np.repeat(start[at:stop], count) + offset
        apart = np.bitwise_count((prints[left] ^ prints[right]).view(np.uint64))
        near = (apart > 0) & (apart <= max_bits)
        yield prints[left[near]], prints[right[near]]
        at = stop


def links(spark: SparkSession, prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` of each other.

    Each task compares within its anchors and returns, for the links it found,
    only one link per fingerprint, which joins the same groups. An anchor with
    very many fingerprints is cut into tiles, each with a share of those at home
    and a share of the guests, so that several tasks compare it.
    """
    placed = at_anchors(prints, parts_for(max_bits))
    many = placed.groupBy("anchor").agg(F.count_if("home").alias("at_home"), F.count_if(~F.col("home")).alias("guests"))
    tiles = many.select(
        "anchor",
        F.ceil(F.col("at_home") / TILE_ROWS).cast("int").alias("down"),
        F.ceil(F.col("guests") / TILE_ROWS).cast("int").alias("across"),
    ).filter("down > 1 or (down = 1 and across > 1)")
    tiles = saved(spark, tiles, "anchors")
    down, across = F.coalesce("down", F.lit(1)), F.coalesce("across", F.lit(1))
    own = F.xxhash64("fp")
    tiled = (
        placed.join(tiles, "anchor", "left")
        .withColumn("tile", F.when(F.col("home"), F.transform(F.sequence(F.lit(0), across - 1), lambda j: F.pmod(own, down) * across + j))
                    .otherwise(F.transform(F.sequence(F.lit(0), down - 1), lambda i: i * across + F.pmod(own, across))))
        .select("anchor", "fp", "home", F.explode("tile").alias("tile"))
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile", F.desc("home"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def reduced() -> pd.DataFrame:
            a, b = contract(*map(np.concatenate, zip(*found)))
            found.clear()
            return pd.DataFrame({"a": a, "b": b})

        def search(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            if len(rows):
                anchor, tile = rows["anchor"].to_numpy(), rows["tile"].to_numpy()
                new = np.r_[True, (anchor[1:] != anchor[:-1]) | (tile[1:] != tile[:-1])].cumsum()
                for pair in near_pairs(new, rows["fp"].to_numpy(), rows["home"].to_numpy(), max_bits):
                    if len(pair[0]):
                        found.append(pair)
                    if sum(len(a) for a, _ in found) > LINKS_HELD:
                        yield reduced()

        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            open_group = (rows["anchor"] == rows["anchor"].iloc[-1]) & (rows["tile"] == rows["tile"].iloc[-1])
            rest = rows[open_group]
            yield from search(rows[~open_group])
        if rest is not None:
            yield from search(rest)
        if found:
            yield reduced()

    return tiled.mapInPandas(compare, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: doc_id, text_key (a hash of the text),
    fingerprint (16 hex digits), component_id, the smallest doc_id of the group,
    and group_key, which names the group even where ids repeat or are missing. Texts that are null, empty or blank have fingerprint zero and are
    linked like any other. A null doc_id keeps its row and never names a group
    that has another id. Repeated rows come out as often as they went in. An
    empty table gives an empty result.
    """
    prints = saved(spark, docs.select("doc_id", text_key(F.col("text")).alias("text_key"), fingerprint(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    distinct = saved(spark, prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(spark, links(spark, distinct, max_bits))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = saved(spark, rooted.join(named, "root").select("fp", "component_id", F.col("root").alias("group_key")), "components")
    return prints.join(groups, "fp").select("doc_id", "text_key", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "group_key")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Of rows that share this id, the one with the smallest text hash stays, once.
    Where no row of a group has an id, the group keeps one row as well.
    """
    groups = near_duplicates(spark, docs, shingle_words, max_bits)
    keep = (
        groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("doc_id", "group_key")
        .agg(F.min("text_key").alias("text_key"), F.count("*").alias("rows"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("rows").alias("_rows"))
    )
    keep = saved(spark, keep, "kept")
    apart, doc_id, text = set_apart(docs)
    kept = apart.join(keep, doc_id.eqNullSafe(keep["_id"]) & (text_key(text) == keep["_key"]))
    once = kept.filter("_rows = 1")
    again = kept.filter("_rows > 1").dropDuplicates(["_id", "_key"])
    return once.union(again).select(*apart.columns).toDF(*docs.columns)
