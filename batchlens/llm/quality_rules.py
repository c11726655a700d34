"""Quality rules over whole texts, applied as a short-circuit cascade.

Each document gets five measures, two base limits on them, and then the rules of a
cascade: a document that one rule rejects is not tested by the next.  The order of
the rules doesn't change which documents are kept, only the work.  So the rules are
first timed on a sample, and those that reject most per second go first.

Everything is a column expression.  The measures are computed inside each row, with
sorted arrays in place of a shuffle, so a text of any length takes n log n steps.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Documents on which the rules are timed, and the tasks that share them.
SAMPLE_ROWS = 2_000
SAMPLE_TASKS = 8
# Times that a rule tests each of them, so that its own work outweighs the start of a job.
SAMPLE_REPEATS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where lambdas inside ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs twice or more in ``words``.

    Each window becomes one number: its hash in the high bits, its position in the
    low ones.  Sorted, equal windows are neighbours.  Different windows of one text
    count as equal only if over 40 bits of their hashes agree.
    """

    def covered(starts: Column) -> Column:
        gaps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)).cast("int")))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def positions(windows: Column, bits: Column) -> Column:
        def same(x: Column, neighbour: Column) -> Column:
            return F.coalesce(F.call_function("shiftright", x, bits) == F.call_function("shiftright", neighbour, bits), F.lit(False))

        repeated = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
        return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)))

    def count(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes).cast("long")))
        packed = F.transform(hashes, lambda h, i: F.call_function("shiftleft", F.call_function("shiftright", h, bits), bits).bitwiseOR(i.cast("long")))
        found = let(bits, lambda b: let(F.sort_array(packed), lambda w: let(positions(w, b), covered)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(found)

    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, words[i + 1], words[i + 2]))
    return let(hashes, count)


def text_measures(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )


def base_failed(measures: Column) -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"])


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects(text, measures)`` holds."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _share(text: Column, pattern: str, measures: Column) -> Column:
    """Characters of ``text`` that ``pattern`` matches, per character of its words."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / F.greatest(measures["word_chars"], F.lit(1))


RULES = (
    Rule("symbols", lambda text, m: m["n_symbols"] > 0.1 * m["n_words"]),
    Rule("word length", lambda text, m: ~(m["word_chars"] / F.greatest(m["n_words"], F.lit(1))).between(2, 20)),
    Rule("repeated lines", lambda text, m: m["n_dup_lines"] > 0.5 * F.size(F.split(text, "\n"))),
    Rule("exclamations", lambda text, m: _share(text, "!+", m) > 0.05),
    Rule("capitals", lambda text, m: _share(text, r"\p{Lu}+", m) > 0.4),
    Rule("digits", lambda text, m: _share(text, "[0-9]+", m) > 0.3),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejected documents per second on a sample of about ``sample_rows`` rows, best first.

    The sample is drawn where the rows lie, from all of them.  With an empty table
    the rules keep their order.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    share = min(1.0, sample_rows / max(1, docs.count()))
    drawn = docs.select(F.col(text_col).cast("string").alias("text")).sample(share, seed=1).repartition(SAMPLE_TASKS)
    sample = drawn.select("text", text_measures(F.col("text")).alias("measures")).persist()
    try:
        sample.count()
        repeated = sample.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_REPEATS))))

        def tested(rejects: Column) -> tuple[int, float]:
            start = time.perf_counter()
            return repeated.select(F.count_if(rejects)).first()[0], time.perf_counter() - start

        idle = min(tested(text.isNull())[1] for _ in range(2))  # what a job takes that tests nothing
        worth = {}
        for rule in rules:
            rejected, seconds = tested(rule.rejects(text, F.col("measures")))
            worth[rule.name] = rejected / max(seconds - idle, 0.001)
        return sorted(rules, key=lambda rule: -worth[rule.name])
    finally:
        sample.unpersist()


def passes(text: Column, measures: Column, rules: Sequence[Rule] = RULES) -> Column:
    """True if no base limit and no rule rejects; stops at the first that does."""
    text = F.coalesce(text, F.lit(""))
    verdict = F.when(base_failed(measures), False)
    for rule in rules:
        verdict = verdict.when(rule.rejects(text, measures), False)
    return verdict.otherwise(True)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the five measures, base_failed and kept.

    A null or empty text has no words and is rejected.  Repeated rows are judged
    each; other columns are ignored.
    """
    ordered = order_rules(docs, rules, text_col)
    measured = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).withColumn("measures", text_measures(F.col("text")))
    return measured.select("doc_id", "measures.*", base_failed(F.col("measures")).alias("base_failed"), passes(F.col("text"), F.col("measures"), ordered).alias("kept"))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns as they were."""
    text = F.col(text_col).cast("string")
    return docs.where(let(text_measures(text), lambda m: passes(text, m, order_rules(docs, rules, text_col))))
