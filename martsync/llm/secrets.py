"""Find secrets in documents through an inverted index of trigrams."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.llm.common import ascii_lower, bind, saved, text_key


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; ``group`` must have ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host_token", r"(?:ghp|gho|ghs|ghu|ghr)_[A-Za-z0-9]{36,}"),
)

#: Matches of a text that are added up together.
STEPS_AT_ONCE = 256

#: Ways to match, each a set of trigrams that all must occur. No way: nothing is known.
Query = frozenset[frozenset[str]]


def literal_ways(pattern: str) -> list[list[str]]:
    """The runs of fixed characters in each alternative of a pattern, lower-cased.

    Whatever is not fixed ends a run. Optional characters give two alternatives.
    """

    def walk(items, ways: list[list[str]]) -> list[list[str]]:
        for kind, value in items:
            if kind is op.LITERAL:
                ways = [[*w[:-1], w[-1] + chr(value).lower()] for w in ways]
            elif kind is op.SUBPATTERN:
                ways = walk(value[-1], ways)
            elif kind is op.BRANCH:
                ways = [w for branch in value[1] for w in walk(branch, ways)]
            elif kind is op.MAX_REPEAT and value[0] == 0 and value[1] == 1:
                ways = ways + walk(value[2], ways)
            else:
                ways = [[*w, ""] for w in ways]
        return ways

    return walk(parser.parse(pattern), [[""]])


def trigram_query(pattern: str) -> Query:
    """The Boolean query that every match satisfies: one of the sets, all trigrams of it.

    Empty if some way to match has no trigram, so that texts must be scanned.
    """
    ways = [frozenset(run[i : i + 3] for run in way for i in range(len(run) - 2)) for way in literal_ways(pattern)]
    return frozenset(ways) if all(ways) else frozenset()


def candidates(spark: SparkSession, docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Documents that may hold a secret of a kind with trigrams: doc_id, text_key and kinds.

    The index lists, for every trigram that a query names, the documents whose
    lower-cased text holds it. Intersecting these lists is a grouping by document.
    """
    trigrams = sorted({t for q in queries.values() for way in q for t in way})
    lowered = ascii_lower(F.col("text"))
    held = F.transform(F.array(lowered), lambda x: F.array_compact(F.array(*[F.when(F.contains(x, F.lit(t)), F.lit(n)) for n, t in enumerate(trigrams)])))
    postings = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.explode(F.get(held, F.lit(0))).alias("trigram"))
    postings = saved(spark, postings, "trigram-index")

    def holds(way: frozenset[str]) -> Column:
        return F.size(F.array_except(F.array(*[F.lit(trigrams.index(t)) for t in sorted(way)]), "held")) == 0

    kinds = [F.when(reduce(Column.__or__, [holds(w) for w in q]), F.lit(kind)) for kind, q in queries.items()]
    shared = postings.groupBy("doc_id", "text_key").agg(F.collect_set("trigram").alias("held"))
    return shared.select("doc_id", "text_key", F.array_compact(F.array(*kinds)).alias("kinds")).filter(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule as structs (start, order, kind, stop), counted in characters.

    The text between matches and the matches themselves take turns, so their
    lengths add up to the positions.
    """
    pattern = rule.pattern
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(rule.group)) if rule.group else found
    steps = F.arrays_zip(between.alias("gap"), F.transform(found, F.length).alias("size"), F.transform(value, F.length).alias("value"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,stop:int>>")

    def add(seen: Column, step: Column) -> Column:
        start = seen["at"] + step["gap"]
        stop = start + F.coalesce(step["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.when(step["value"] >= rule.least, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    def add_block(seen: Column, block: Column) -> Column:
        added = F.aggregate(block, F.struct(seen["at"].alias("at"), none.alias("spans")), add)
        return bind(added, lambda x: F.struct(x["at"].alias("at"), F.concat(seen["blocks"], F.array(x["spans"])).alias("blocks")))

    # Adding to a list copies it, so matches are gathered in short lists that are joined in the end.
    blocks = bind(steps, lambda all: F.transform(F.sequence(F.lit(0), F.floor((F.size(all) - 1) / STEPS_AT_ONCE)), lambda n: F.slice(all, n * STEPS_AT_ONCE + 1, F.lit(STEPS_AT_ONCE))))
    scanned = F.flatten(F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array(none).alias("blocks")), add_block, lambda seen: seen["blocks"]))
    return F.when(F.regexp_like(text, F.lit(pattern)), scanned).otherwise(none)


def find_secrets(spark: SparkSession, docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets of each document: doc_id, text_key and spans, sorted by start and rule order.

    Matches of one kind do not overlap; those of different kinds may. Rules with
    necessary trigrams run only on the documents that the index names; the others
    run on all. One row per row of ``docs``; null and empty texts have no spans.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    named = candidates(spark, docs, queries).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "kinds")
    named = saved(spark, named, "secret-candidates")
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), text.alias("text"))
    joined = keyed.join(named, keyed["doc_id"].eqNullSafe(named["_id"]) & (keyed["text_key"] == named["_key"]), "left")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,stop:int>>")
    found = [
        F.when(F.array_contains("kinds", rule.kind), spans(F.col("text"), rule, n)).otherwise(none) if rule.kind in queries else spans(F.col("text"), rule, n)
        for n, rule in enumerate(rules)
    ]
    return joined.select("doc_id", "text_key", F.sort_array(F.concat(*found)).alias("spans"))
