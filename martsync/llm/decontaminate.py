"""Find passages of benchmark items inside documents, as a prefix-filtered join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.llm.common import ascii_lower, bind, saved, set_apart, split_words, text_key

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Stands behind the last shingle of every document, so that documents without a match keep a row.
CLOSING = 0
#: Everything in ASCII but digits and letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def shingles(words: Column, size: int) -> Column:
    """A hash of ``size`` words at every position; shorter at the end of the text."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, size)]))


def item_shingles(items: DataFrame, window_words: int) -> DataFrame:
    """Each item's shingles by position, with its number of words and its window and shingle sizes."""
    words = items.select("item_id", split_words(ascii_lower(F.col("text")), SEPARATORS).alias("words")).filter(F.size("words") > 0)
    # Repeated ids stand for items of their own until the ids are reported.
    sized = words.distinct().select(
        "item_id",
        F.xxhash64(F.concat_ws(" ", "words")).alias("item_key"),
        F.size("words").alias("item_words"),
        F.least(F.lit(window_words), F.size("words")).alias("window"),
        F.least(F.lit(SHINGLE_WORDS), F.size("words")).alias("size"),
        "words",
    )
    by_size = F.when(F.col("size") == 1, shingles(F.col("words"), 1))
    for size in range(2, SHINGLE_WORDS + 1):
        by_size = by_size.when(F.col("size") == size, shingles(F.col("words"), size))
    return sized.select("item_id", "item_key", "item_words", "window", "size", F.posexplode(by_size).alias("at", "shingle")).filter(
        F.col("at") <= F.col("item_words") - F.col("size")
    )


def rarest_in_window(spans: DataFrame, seen: DataFrame) -> DataFrame:
    """The rarest shingle of every item window, as (item_id, item_key, at, shingle).

    A window can only occur where all its shingles do, so looking up the one
    that the documents hold least often finds every occurrence.
    """
    known = spans.join(seen, "shingle", "left").withColumn("rarity", F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "at"))
    steps = F.col("window") - F.col("size")
    windows = known.withColumn("starts", F.sequence(F.greatest(F.lit(0), F.col("at") - steps), F.least(F.col("at"), F.col("item_words") - F.col("window"))))
    rarest = windows.select("item_id", "item_key", "rarity", F.explode("starts").alias("start")).groupBy("item_id", "item_key", "start").agg(F.min("rarity").alias("r"))
    return rarest.filter("r.times > 0").select("item_id", "item_key", F.col("r.at").alias("at"), F.col("r.shingle").alias("shingle")).distinct()


def covered_words(spans: Column) -> Column:
    """How many positions the (start, stop) spans cover together."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("until"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda seen, s: F.struct(
            (seen["words"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], seen["until"]))).alias("words"),
            F.greatest(seen["until"], s["stop"]).alias("until"),
        ),
        lambda seen: seen["words"],
    )


def benchmark_hits(spark: SparkSession, docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, share: float = 0.05) -> DataFrame:
    """How much of each document repeats benchmark items word for word.

    A window is ``window_words`` consecutive words of an item, or the whole item
    if it has fewer. A document word inside any occurrence of a window is hit.
    Returns one row per row of ``docs``: doc_id, text_key, n_words, n_hit, n_items
    and item_ids (those with an occurring window, as sorted strings), and
    contaminated: at least one word is hit, and the hit words make up ``share``
    of all. Null and empty texts have no words and are never contaminated; an item
    without words never occurs; an empty table on either side is fine.

    The documents are read once. Their shingles are looked up among those of the
    items, a table small enough to broadcast unless the benchmark is huge; what
    matches is saved with one closing row per document. All further work is on
    these matches: count how often each shingle occurs, look up the rarest one of
    each item window, line the item up with the document there, drop places where
    a window would stick out of either text, and check every shingle in between.
    """
    spans = saved(spark, item_shingles(items, window_words), "item-shingles")
    sizes = [r["size"] for r in spans.select("size").distinct().collect()] or [SHINGLE_WORDS]
    closing = spark.range(1).select(F.lit(CLOSING).cast("long").alias("shingle"))
    wanted = saved(spark, spans.select("shingle").union(closing).distinct().coalesce(1), "shingles")

    words = bind(
        split_words(ascii_lower(F.col("text")), SEPARATORS),
        lambda w: F.struct(F.size(w).alias("n"), F.concat(*[shingles(w, k) for k in sorted(sizes)], F.array(F.lit(CLOSING).cast("long"))).alias("all")),
    )
    listed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), words.alias("w")).select("doc_id", "text_key", F.col("w.n").alias("n_words"), F.posexplode("w.all").alias("at", "shingle"))
    found = saved(spark, listed.join(wanted, "shingle"), "matched-shingles")
    matches = found.filter(F.col("shingle") != CLOSING).withColumn("at", F.expr("at % n_words")).distinct()
    seen = saved(spark, matches.groupBy("shingle").agg(F.count("*").alias("times")), "shingle-counts")
    rare = saved(spark, rarest_in_window(spans, seen), "prefixes")

    doc = ["doc_id", "text_key"]
    placed = matches.join(rare.withColumnRenamed("at", "item_at"), "shingle").select(*doc, "n_words", "item_id", "item_key", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    due = placed.join(spans, ["item_id", "item_key"]).withColumn("at", F.col("shift") + F.col("at")).filter("at >= 0 and at + size <= n_words")
    hit = due.join(matches.select(*[F.col(c).alias(f"m_{c}") for c in (*doc, "at", "shingle")]), [
        F.col("doc_id").eqNullSafe(F.col("m_doc_id")), F.col("text_key") == F.col("m_text_key"), F.col("at") == F.col("m_at"), F.col("shingle") == F.col("m_shingle"),
    ], "left_semi")
    runs = hit.groupBy(*doc, "item_id", "item_key", "shift", "window", "size").agg(F.sort_array(F.collect_set("at")).alias("at"))
    steps = F.col("window") - F.col("size")
    whole = F.filter("at", lambda a, i: F.get(F.col("at"), i + steps) == a + steps)
    spanned = runs.select(*doc, "item_id", F.transform(whole, lambda a: F.struct(a.alias("start"), (a + F.col("window")).alias("stop"))).alias("spans")).filter(F.size("spans") > 0)
    per_doc = spanned.groupBy(*doc).agg(F.flatten(F.collect_list("spans")).alias("spans"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    per_doc = saved(spark, per_doc.select(F.col("doc_id").alias("h_doc_id"), F.col("text_key").alias("h_text_key"), covered_words(F.col("spans")).alias("n_hit"), "item_ids"), "hits")

    every = found.filter(F.col("shingle") == CLOSING).select(*doc, F.col("n_words").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return every.join(per_doc, every["doc_id"].eqNullSafe(per_doc["h_doc_id"]) & (every["text_key"] == per_doc["h_text_key"]), "left").select(
        *doc,
        "n_words",
        n_hit.alias("n_hit"),
        F.size(F.coalesce("item_ids", F.array().cast("array<string>"))).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= F.lit(share).cast("decimal(6,4)") * F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that do not repeat benchmark items."""
    hits = benchmark_hits(spark, docs, items).filter("contaminated").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    hits = saved(spark, hits, "contaminated")
    apart, doc_id, text = set_apart(docs)
    return apart.join(hits, doc_id.eqNullSafe(hits["_id"]) & (text_key(text) == hits["_key"]), "left_anti").toDF(*docs.columns)
