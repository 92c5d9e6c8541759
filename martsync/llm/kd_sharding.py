"""Cut a corpus into shards of equal size with a k-d tree over document metadata."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martsync.llm.common import saved

ROW_BYTES = 8
DIGIT_BITS = 10
DIGITS = 5
BINS = 1 << DIGIT_BITS
ROWS_PER_BLOCK = 50_000
MIN_BLOCKS = 16
DIMENSIONS = ("size_at", "source_at", "lang_at")


@dataclass
class Node:
    """Rows that go to shards ``first`` to ``first + leaves``, and where to cut them."""

    first: int
    leaves: int
    dimension: str = ""
    prefix: int = 0
    target: float = 0.0

    @property
    def left(self) -> int:
        return self.leaves // 2


def located(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Size, checksum and position along each metadata dimension of every document.

    A position has 50 bits. The first 10 place the document along the dimension, by
    the share of all bytes that lies before it, so that widths of different
    dimensions compare. Documents at the same place are told apart by a hash of the
    text, 20 bits, then of the row, so that copies of a text lie side by side and yet
    a cut can pass between any two of them.
    """
    text = F.coalesce("text", F.lit(""))
    known = docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.pmod(F.xxhash64(text), F.lit(1 << 20)) * (1 << 20) + F.pmod(F.xxhash64("doc_id", text), F.lit(1 << 20))).alias("within"),
        *[(F.col(c) if c in docs.columns else F.lit(None).cast("string")).alias(c) for c in ("source", "lang")],
    )
    bins = {
        "size_at": F.least(F.lit(BINS - 1), F.floor(F.log2(F.col("size")) * BINS / 32)),
        "source_at": F.pmod(F.xxhash64("source"), F.lit(BINS)),
        "lang_at": F.pmod(F.xxhash64("lang"), F.lit(BINS)),
    }
    binned = saved(spark, known.select("doc_id", "size", "text_crc32", "within", *[b.cast("int").alias(d) for d, b in bins.items()]), "metadata")
    places = places_by_bytes(binned)
    return binned.select("doc_id", "size", "text_crc32", *[(F.get(F.lit(places[d]), F.col(d)).cast("long") * (1 << 40) + F.col("within")).alias(d) for d in DIMENSIONS])


def places_by_bytes(binned: DataFrame) -> dict[str, list[int]]:
    """For each dimension, the place of each of its 1024 bins: the share of bytes in the bins before it."""
    one = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("bin")) for d in DIMENSIONS]))
    sums = {(r["dimension"], r["bin"]): r["bytes"] for r in binned.select("size", one.alias("x")).groupBy("x.dimension", "x.bin").agg(F.sum("size").alias("bytes")).collect()}
    places = {}
    for d in DIMENSIONS:
        sizes = [sums.get((d, b), 0) for b in range(BINS)]
        before = accumulate(sizes, initial=0)
        places[d] = [at * (BINS - 1) // max(1, sum(sizes)) for at, _ in zip(before, sizes)]
    return places


def widest(rows: DataFrame, nodes: list[Node]) -> None:
    """Choose for each node the dimension along which its rows spread most, and the bytes to go left."""
    top = 1 << DIGIT_BITS * (DIGITS - 1)
    spread = rows.groupBy("node").agg(F.sum("size").alias("bytes"), *[F.floor((F.max(d) - F.min(d)) / top).alias(d) for d in DIMENSIONS])
    found = {r["node"]: r for r in spread.collect()}
    for node in nodes:
        row = found.get(node.first)
        node.dimension = max(DIMENSIONS, key=lambda d: row[d]) if row else DIMENSIONS[0]
        node.target = row["bytes"] * node.left / node.leaves if row else 0.0


def by_node(nodes: list[Node], value) -> Column:
    """``value(node)`` for the node that a row is in."""
    chosen = F.lit(None)
    for node in nodes:
        chosen = F.when(F.col("node") == node.first, value(node)).otherwise(chosen)
    return chosen


def find_medians(rows: DataFrame, nodes: list[Node]) -> None:
    """Find each node's weighted median, digit by digit.

    Every pass adds up bytes by the next digit of the position, below the digits
    already found: at most 1024 sums for each node, whatever the number of rows.
    """
    for digit in reversed(range(DIGITS)):
        shift = DIGIT_BITS * digit
        at = rows.select("node", "size", by_node(nodes, lambda n: F.shiftright(n.dimension, shift)).alias("at"), by_node(nodes, lambda n: F.lit(n.prefix)).alias("prefix"))
        sums = at.filter(F.shiftright("at", DIGIT_BITS) == F.col("prefix")).groupBy("node", "at").agg(F.sum("size").alias("bytes")).collect()
        for node in nodes:
            mine = sorted((r["at"], r["bytes"]) for r in sums if r["node"] == node.first)
            node.prefix <<= DIGIT_BITS
            for value, size in mine:
                node.prefix = value
                if size > node.target or value == mine[-1][0]:
                    break
                node.target -= size
            if mine and not digit and node.target > size / 2:
                node.prefix += 1  # the row at the median fits better on the left


def split_evenly(spark: SparkSession, docs: DataFrame, shards: int) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    A document counts its text's bytes in UTF-8 plus 8; a null text counts as
    empty. The tree halves the shards again and again: each node is cut along its
    widest dimension (size, source or language, measured in bytes) where the bytes below match the
    shards on that side. Returns doc_id, size, text_crc32, shard and slot, the
    row's place in its shard without gaps from 0. Rows with equal texts stay
    together unless a cut must pass through them. Missing source or lang columns
    and nulls in them count as one value. An empty table gives an empty result.
    """
    rows = located(spark, docs)
    placed = rows.withColumn("node", F.lit(0))
    nodes = [Node(0, shards)]
    while nodes := [n for n in nodes if n.leaves > 1]:
        inner = placed.filter(F.col("node").isin([n.first for n in nodes]))
        widest(inner, nodes)
        find_medians(inner, nodes)
        right = by_node(nodes, lambda n: F.when(F.col(n.dimension) >= n.prefix, n.first + n.left))
        placed = saved(spark, placed.withColumn("node", F.coalesce(right, "node")), "halved")
        nodes = [child for n in nodes for child in (Node(n.first, n.left), Node(n.first + n.left, n.leaves - n.left))]
    return numbered(placed.select("doc_id", "size", "text_crc32", F.col("node").alias("shard")), rows.count() // shards)


def numbered(rows: DataFrame, rows_per_shard: int) -> DataFrame:
    """Number the rows of each shard from 0.

    A shard is numbered in blocks, each on its own task, that start where the
    blocks before them end.
    """
    blocks = max(MIN_BLOCKS, rows_per_shard // ROWS_PER_BLOCK)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").agg(F.count("*").alias("rows")).select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return rows.withColumn("n", F.row_number().over(within)).join(starts, ["shard", "block"]).select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("n") - 1).alias("slot"))
