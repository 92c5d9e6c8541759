"""Quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsync.llm.common import NOT_BLANK, bind, split_words

REPEAT_WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
#: Frequent short words of English, German, French and Spanish, as running text holds them.
STOP_WORDS = (
    "a and be for from in is it of on that the this to was with "
    "das der die ein ist mit nicht und von zu "
    "de des en est et la le les que un une "
    "con del el en las los no para por y"
).split()


@dataclass(frozen=True)
class Rule:
    """A document fails if ``value`` is below ``least`` or above ``most``."""

    name: str
    value: str
    least: float | None = None
    most: float | None = None


#: Rules every document must pass.
BASE_RULES = (
    Rule("few_words", "n_words", least=10),
    Rule("repeated_words", "100 * n_repeat_words / nullif(n_words, 0)", most=20),
)
#: Rules on ratios. Short texts vary, so these leave room for any ordinary prose.
RATIO_RULES = (
    Rule("word_length", "word_chars / nullif(n_words, 0)", least=2, most=20),
    Rule("symbols", "n_symbols / nullif(n_words, 0)", most=0.3),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", most=0.5),
    Rule("stop_words", "n_stop_words / if(n_words >= 100, n_words, null)", least=0.02),
)


def repeated_words(words: Column) -> Column:
    """Words in runs of five that the text holds twice or more.

    Each run's hash and position share one number; once sorted, equal runs are
    neighbours.
    """

    def positions(size: Column, space: Column) -> Column:
        runs = F.transform(
            F.slice(words, F.lit(1), size.cast("int")),
            lambda w, i: F.pmod(F.xxhash64(w, *[F.get(words, i + k) for k in range(1, REPEAT_WINDOW)]), space) * size + i,
        )

        def repeats(s: Column) -> Column:
            def run(x: Column) -> Column:
                return x - x % size

            return F.sort_array(
                F.transform(
                    F.filter(s, lambda x, i: (run(x) == run(F.get(s, i + 1))) | (run(x) == run(F.get(s, i - 1)))),
                    lambda x: x % size,
                )
            )

        return bind(F.sort_array(runs), repeats)

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(REPEAT_WINDOW).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(REPEAT_WINDOW).cast("long")))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )

    size = (F.size(words) - (REPEAT_WINDOW - 1)).cast("long")
    return F.when(size < 2, F.lit(0).cast("long")).otherwise(bind(positions(size, F.call_function("div", F.lit(1 << 62), size)), covered))


def measures(text: Column) -> Column:
    """Counts that the rules compare, as one struct."""

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(*sorted(set(STOP_WORDS))))).cast("long").alias("n_stop_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    def of_text(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: F.regexp_like(x, F.lit(NOT_BLANK)))
        return F.struct(
            bind(split_words(t), of_words).alias("words"),
            bind(lines, of_lines).alias("lines"),
            F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        )

    return bind(F.coalesce(text, F.lit("")), of_text)


def failed(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a row of counts fails."""
    tests = []
    for rule in rules:
        value = F.expr(rule.value)
        bad = F.lit(False)
        if rule.least is not None:
            bad = bad | (value < rule.least)
        if rule.most is not None:
            bad = bad | (value > rule.most)
        tests.append(F.when(bad, F.lit(rule.name)))
    return F.array_compact(F.array(*tests))


def apply_rules(docs: DataFrame) -> DataFrame:
    """Measure every document and judge it by the rules, in one projection.

    Returns doc_id, the counts, failed_rules, base_failed (a rule that every text
    must pass fails) and kept (no rule fails). Null texts count as empty, which has
    too few words. A rule whose ratio has no divisor does not fail. One row per row
    of ``docs``.
    """
    counts = docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.words.*", "m.lines.*", "m.n_symbols")
    judged = counts.withColumn("_base", failed(BASE_RULES)).withColumn("_ratio", failed(RATIO_RULES))
    return judged.select(
        *counts.columns,
        F.concat("_base", "_ratio").alias("failed_rules"),
        (F.size("_base") > 0).alias("base_failed"),
        (F.size("_base") + F.size("_ratio") == 0).alias("kept"),
    )
