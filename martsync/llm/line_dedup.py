"""Delete runs of lines that repeat an earlier passage.

A suffix array brings equal beginnings of suffixes together, and intervals of
long common prefixes in it are the repeated runs. Prefix doubling builds it by
naming the runs of 1, 2, 4, ... lines that start at each line: a run's name
follows from the names of its halves. Here the names are 64-bit hashes, so every
document works out its own, and any run's identity follows from the two longest
named runs that cover it. Sorting all runs of sufficient length by identity gives
the intervals; each interval keeps its first run and the later copies go.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.llm.common import NOT_BLANK, bind, saved, set_apart, text_key

MIN_WORDS = 50
#: Slots that tell documents to edit from others: 4 MB of bits, whatever the number of documents.
SLOTS = 1 << 25
SLOTS_PER_MAP = 1 << 15


def shortest_runs(lines: Column, min_words: int) -> Column:
    """For each line that starts one, the shortest run of at least ``min_words`` words.

    ``lines`` has structs (at, name, words), each with a word; the result has
    structs (name, first, last), where first and last are positions ``at``.
    """
    levels = (min_words - 1).bit_length()

    def doubled(named: Column, reach: int) -> Column:
        return F.transform(named, lambda x, i: bind(F.get(named, i + reach), lambda y: F.struct(F.xxhash64(x["name"], y["name"]).alias("name"), (x["words"] + y["words"]).alias("words"))))

    def lengthened(table: Column, lines_named: int) -> Callable[[Column], Column]:
        def longer(run: Column, more: Column) -> Column:
            words = run["words"] + more["words"]
            return F.when(words < min_words, F.struct((run["next"] + lines_named).alias("next"), words.alias("words"))).otherwise(run)

        return lambda run: bind(F.get(table, run["next"]), lambda more: longer(run, more))

    def measured(tables: list[Column]) -> Column:
        """Lengthen each run by ever smaller named runs while it stays too short, then by one line."""
        runs = F.transform(tables[0], lambda _, i: F.struct(i.alias("next"), F.lit(0).alias("words")))
        for k in reversed(range(levels + 1)):
            runs = F.transform(runs, lengthened(tables[k], 1 << k))
        return F.transform(runs, lambda r, i: r["next"] + 1 - i)

    def identified(tables: list[Column], length: Column, i: Column) -> Column:
        name = F.when(length == 1, F.get(tables[0], i)["name"])
        for k in range(levels + 1):
            name = name.when(length < 2 << k, F.xxhash64(F.get(tables[k], i)["name"], F.get(tables[k], i + length - (1 << k))["name"], length))
        return name

    def found(tables: list[Column]) -> Column:
        runs = F.transform(measured(tables), lambda n, i: F.struct(identified(tables, n, i).alias("name"), F.get(lines, i)["at"].alias("first"), F.get(lines, i + n - 1)["at"].alias("last")))
        return F.filter(runs, lambda r: r["last"].isNotNull())

    def grown(tables: list[Column]) -> Column:
        if len(tables) > levels:
            return found(tables)
        return bind(doubled(tables[-1], 1 << len(tables) - 1), lambda t: grown([*tables, t]))

    return bind(F.transform(lines, lambda x: F.struct(x["name"].alias("name"), x["words"].alias("words"))), lambda t: grown([t]))


def repeated_runs(spark: SparkSession, docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of at least ``min_words`` words that repeat an earlier one: doc_id, text_key, first and last line.

    Longer repeats are unions of these: each line of one lies in a shortest run
    that starts at a line of it, or in one that ends there.
    """
    split = F.split(F.coalesce("text", F.lit("")), "\n")
    lines = F.filter(F.transform(split, lambda x, i: F.struct(i.alias("at"), F.xxhash64(x).alias("name"), F.regexp_count(x, F.lit(NOT_BLANK)).alias("words"))), lambda x: x["words"] > 0)
    forward = bind(lines, lambda x: shortest_runs(x, min_words))
    backward = bind(F.reverse(lines), lambda x: shortest_runs(x, min_words))
    mirrored = F.transform(backward, lambda r: F.struct(F.bitwise_not(r["name"]).alias("name"), r["last"].alias("first"), r["first"].alias("last")))
    runs = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.explode(F.array_distinct(F.concat(forward, mirrored))).alias("run")).select("doc_id", "text_key", "run.*")
    runs = saved(spark, runs, "runs")
    place = F.struct("doc_id", "text_key", "first", "last")
    intervals = runs.groupBy("name").agg(F.min(place).alias("kept"), F.max(place).alias("final")).filter("kept <> final").select("name", "kept")
    intervals = saved(spark, intervals, "intervals")
    same_text = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))
    return runs.join(intervals, "name").filter(~(same_text & (F.col("first") <= F.col("kept.last")))).select("doc_id", "text_key", "first", "last")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of passages: runs of whole lines with ``min_words`` words or more.

    The first copy stays, by doc_id, then text, then line; null ids come first.
    Copies within one document count too, unless they overlap the first. Blank
    lines neither join nor part a run, and go with it when inside. Returns the
    rows and columns of ``docs`` with text shortened (empty if all of it was a
    copy) and lines_dropped, the number of lines deleted. Null texts stay null.
    Rows that repeat both id and text count as one document and are edited alike.
    """
    gone = repeated_runs(spark, docs, min_words).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    gone = saved(spark, gone.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))).alias("_gone")), "repeated-lines")
    apart, doc_id, whole = set_apart(docs)
    shortened = bind(
        F.split(whole, "\n"),
        lambda x: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("_gone")), lambda i: F.get(x, i)), "\n"),
    )

    def finished(rows: DataFrame, text: Column, lines_dropped: Column) -> DataFrame:
        kept = [(text if name == "text" else rows[at]).alias(name) for at, name in zip(apart.columns, docs.columns) if name != "lines_dropped"]
        return rows.select(*kept, lines_dropped.cast("int").alias("lines_dropped"))

    marked = apart.join(F.broadcast(slot_maps(gone)), slot(doc_id, text_key(whole)).bitwiseAND(-SLOTS_PER_MAP) == F.col("_map"), "left")
    suspect = F.coalesce(has_slot(F.col("_slots"), slot(doc_id, text_key(whole))), F.lit(False))
    edited = marked.where(suspect).drop("_map", "_slots").join(gone, doc_id.eqNullSafe(gone["_id"]) & (text_key(whole) == gone["_key"]), "left")
    edited = finished(edited, F.when(F.col("_gone").isNull(), whole).otherwise(shortened), F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")))
    return finished(marked.where(~suspect), whole, F.lit(0)).unionByName(edited)


def slot(doc_id: Column, key: Column) -> Column:
    """The slot of a document."""
    return F.pmod(F.xxhash64(doc_id, key), F.lit(SLOTS))


def slot_maps(gone: DataFrame) -> DataFrame:
    """The slots of documents to edit as bits, in maps of a fixed size: the first slot of each and its bits.

    Only documents whose slot is set are joined to their edits; the texts of all others
    aren't shuffled. If so many are edited that slots are shared by chance, more take the
    join than need it, with the same result.
    """
    taken = gone.select(slot(gone["_id"], gone["_key"]).alias("slot"))
    return taken.groupBy(F.col("slot").bitwiseAND(-SLOTS_PER_MAP).alias("_map")).agg(F.bitmap_construct_agg(F.col("slot") % SLOTS_PER_MAP).alias("_slots"))


def has_slot(slots: Column, number: Column) -> Column:
    """Whether a slot's bit is set in its map."""
    at = number % SLOTS_PER_MAP
    byte = F.conv(F.hex(F.substring(slots, (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.get(F.transform(F.array(byte), lambda b: F.floor(b / F.pow(F.lit(2), at % 8)) % 2 == 1), F.lit(0))
