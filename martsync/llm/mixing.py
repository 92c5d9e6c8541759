"""Mix sources of documents to target weights, in blocks of equal size.

A source's documents form one long stream of words in seeded order, cut into blocks
of equal size. Sainte-Lague apportionment hands out the mix block by block: the next
one goes to the source with the highest quotient of its target and 1, 3, 5, ..., so
that every shard of the mix, and every run of shards, keeps the proportions as well as
whole blocks can. A seeded walk over a source's blocks then picks which ones fill its
quota; only when all are used does a second pass begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martsync.llm.common import NOT_BLANK, saved

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
PASSES = 2
SHARDS = 24
BLOCK_WORDS = 32
SEED = 7
#: Parts of a source's stream that are put in order side by side, each by its own task.
PARTS = 4096
#: A prime above any number of blocks, so that steps of this size reach every block of a source once.
STEP = (1 << 31) - 1


def targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """Add each source's place, weight and target to ``sources`` (source, source_size).

    Sources in order of their names, null last, take the weights in turn. Together
    they aim at ``share`` times all words. A target stops at ``passes`` times its
    source's size; what it leaves goes to the others by weight.
    """
    everywhere = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    placed = sources.withColumn("place", F.row_number().over(named) - 1)
    weight = F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights))
    limited = placed.withColumn("weight", weight).withColumn("limit", F.lit(float(passes)) * F.col("source_size"))
    # Fill the sources in the order in which they reach their limits. The words for each unit of weight
    # rise while sources are cut off at their limits and fall afterwards, so the highest value holds for all others.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    left = F.lit(share) * F.sum("source_size").over(everywhere) - F.sum("limit").over(filling) + F.col("limit")
    still = F.sum("weight").over(everywhere) - F.sum("weight").over(filling) + F.col("weight")
    level = F.max("level").over(everywhere)
    return limited.withColumn("level", left / still).withColumn("target", F.least("limit", level * F.col("weight"))).drop("limit", "level")


def quotas(aims: DataFrame, shards: int, block_words: int) -> DataFrame:
    """Blocks of each source in the first 1, 2, ... ``shards`` shards: source, place and the array ``upto``.

    Highest quotients decide. All but a few blocks for each source are certain from
    the proportions alone, so only those few are ranked.
    """
    everywhere = Window.partitionBy()
    total = F.sum("target").over(everywhere)
    known = aims.filter("target > 0").select("source", "place", (F.col("target") / total).alias("part"), total.alias("total"), F.count("*").over(everywhere).alias("sources"))
    houses = known.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    houses = houses.withColumn("blocks", F.round(F.col("total") * F.col("shard") / (shards * block_words)).cast("long"))
    # Rounding moves the sum by half a block a source at most, which bounds each quota from both sides.
    least = F.greatest(F.lit(0), F.floor(F.col("part") * (F.col("blocks") - F.col("sources") / 2) - 0.5))
    most = F.ceil(F.col("part") * (F.col("blocks") + F.col("sources") / 2) + 1.5)
    bounded = houses.withColumn("least", least.cast("long")).withColumn("most", most.cast("long"))
    open_seats = F.col("blocks") - F.sum("least").over(Window.partitionBy("shard"))
    tried = bounded.withColumn("open", open_seats).withColumn("seat", F.explode(F.sequence(F.col("least") + 1, F.col("most") + 1)))
    ranked = Window.partitionBy("shard").orderBy((F.col("part") / (2 * F.col("seat") - 1)).desc(), "place")
    won = (F.row_number().over(ranked) <= F.col("open")).cast("long")
    counted = tried.withColumn("won", won).groupBy("source", "place", "shard").agg((F.first("least") + F.sum("won")).alias("blocks"))
    in_order = F.array_sort(F.collect_list(F.struct("shard", "blocks")))
    return counted.groupBy("source", "place").agg(F.transform(in_order, lambda s: s["blocks"]).alias("upto"))


def pieces(block_words: int, passes: int, seed: int) -> Column:
    """The parts of a document that the mix takes, from its place in its source's stream and the source's quotas."""
    stop = F.col("start") + F.col("size")
    blocks = F.ceil(F.col("source_size") / block_words)
    first = F.floor(F.col("start") / block_words)
    last = F.floor((stop - 1) / block_words)

    def taken(block: Column) -> Column:
        begin = F.greatest(F.col("start"), block * block_words)
        words = F.least(stop, (block + 1) * block_words) - begin
        turn = F.pmod(block * STEP + F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(STEP)), blocks)
        turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), lambda n: turn + n * blocks), lambda t: t < F.element_at("upto", -1))
        return F.transform(turns, lambda t: F.struct(F.size(F.filter("upto", lambda u: u <= t)).alias("shard"), (begin - F.col("start")).alias("first_word"), words.alias("words")))

    some = F.when((F.col("size") > 0) & F.col("upto").isNotNull(), F.flatten(F.transform(F.sequence(first, last), taken)))
    return F.coalesce(some, F.array().cast("array<struct<shard:int,first_word:bigint,words:bigint>>"))


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    passes: int = PASSES,
    shards: int = SHARDS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Choose what a training mix of ``shards`` shards takes from every document.

    Returns a row per row of ``docs``: doc_id, source, size in words, source_size,
    target (its source's), taken and pieces. A piece is a run of ``words`` words from
    ``first_word`` on that goes to ``shard``; taken adds them up. No word is taken more
    than ``passes`` times. A source comes within a few blocks of its target.

    A null text has no words and none are taken. Documents without a source, or all of
    them if the column is missing, form one. Rows that repeat an id and a text are
    separate documents of equal standing. An empty table gives an empty result. The
    same rows and seed give the same mix. Sources are what someone can weigh: one row
    for each passes through a single task, documents never do.
    """
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(NOT_BLANK)).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = saved(spark, docs.select("doc_id", source.alias("source"), size.alias("size"), order.alias("order")).withColumn("part", F.pmod("order", F.lit(PARTS))), "sizes")

    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    parts = parts.withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words"))
    aims = saved(spark, targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, passes), "targets")
    plan = aims.join(quotas(aims, shards, block_words).drop("source"), "place", "left").select("source", "source_size", "target", "upto")
    starts = parts.alias("p").join(plan.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))).select("p.source", "part", "before", "source_size", "target", "upto")

    within = Window.partitionBy("source", "part").orderBy("order", "doc_id", "size")
    streamed = sized.withColumn("reached", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    same_part = F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.part") == F.col("p.part"))
    joined = streamed.alias("d").join(starts.alias("p"), same_part)
    known = joined.select("doc_id", "d.source", "size", "source_size", "target", "upto", (F.col("before") + F.col("reached") - F.col("size")).alias("start"))
    mixed = known.withColumn("pieces", pieces(block_words, passes, seed))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, piece: total + piece["words"])
    return mixed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "pieces")
