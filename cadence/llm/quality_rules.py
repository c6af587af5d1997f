"""Rule-based document filter, compiled from a threshold table into one Spark projection.

Every measure is an expression over the text alone, so the filter is a narrow, shuffle-free
projection that runs inside the scan's tasks; no user function is involved.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.text import let, replace_each, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "and", "of", "to", "in", "that", "is", "for", "with", "was",
    "der", "die", "und", "das", "den", "von", "mit", "ist", "ein", "nicht",
    "le", "la", "les", "et", "des", "une", "est", "que", "pour", "dans",
    "el", "los", "las", "y", "en", "de", "un", "una", "por", "con",
)

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= numerator / denominator <= high``; 0 / 0 counts as 0."""

    numerator: str
    denominator: str
    low: float | None = None
    high: float | None = None


#: Mean word length, symbols per word, share of function words and of repeated lines.
RULES = (
    Rule("word_chars", "n_words", low=2.0, high=16.0),
    Rule("n_symbols", "n_words", high=0.1),
    Rule("n_stop_words", "n_words", low=0.02),
    Rule("n_dup_lines", "n_lines", high=0.3),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """Number of words lying in windows of ``width`` words that occur twice or more in ``tokens``.

    Windows are compared by a 64-bit hash of their words.  Sorting (hash, position) puts equal
    windows side by side, so the cost is n log n for a text of any length.
    """

    def windows(w: Column) -> Column:
        hashed = F.transform(
            w, lambda x, i: F.struct(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)]).alias("h"), i.alias("i"))
        )
        return F.sort_array(F.slice(hashed, F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(0))))

    def repeated(s: Column) -> Column:
        twin = F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"]))
        return F.sort_array(F.transform(twin, lambda x: x["i"]))

    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(
        let(let(tokens, windows), repeated),
        start,
        lambda a, i: F.struct((a["n"] + i + width - F.greatest(a["end"], i)).alias("n"), (i + width).alias("end")),
    )
    return covered["n"]


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id and the counts that the rules compare.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_stop_words``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words``.  A null or blank text has zeros throughout.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\f\r")) != "")
    tokens = docs.select(F.col(id_col), text.alias("_text"), words(text).alias("_words"), lines.alias("_lines"))
    return tokens.select(
        id_col,
        (F.size("_words")).cast("long").alias("n_words"),
        (F.length(F.concat_ws("", "_words"))).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(replace_each(F.col("_text"), SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS)))).cast("long").alias("n_stop_words"),
        (F.size("_lines")).cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        (repeated_window_words(F.col("_words"))).cast("long").alias("n_repeat_words"),
    )


def passes(rules: Sequence[Rule] = RULES) -> Column:
    """The threshold table as one boolean expression over the columns of :func:`measures`."""
    verdict = F.lit(True)
    for rule in rules:
        top, bottom = F.col(rule.numerator), F.greatest(F.col(rule.denominator), F.lit(1))
        if rule.low is not None:
            verdict = verdict & (top >= bottom * rule.low)
        if rule.high is not None:
            verdict = verdict & (top <= bottom * rule.high)
    return verdict


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures with ``base_failed`` (too short, or mostly repeated word windows) and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return measures(docs, id_col, text_col).withColumns({"base_failed": failed, "kept": ~failed & passes(rules)})
