"""How the corpus operators see a text: its words and its encoded form.

Words are the longest runs without ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return); other Unicode spaces belong to words.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


#: Rows of documents that a Python worker gets at once; Spark's default suits much shorter rows.
BATCH_ROWS = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``BATCH_ROWS``, for plans that pass whole texts to Python."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def replace_each(text: Column, characters: str, by: str) -> Column:
    """``text`` with each of a few characters replaced; a byte search per character, no regex."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def words(text: Column) -> Column:
    """The words of a text in order, as an array; none for a null text."""
    spaced = replace_each(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " ")
    return F.array_remove(F.split(spaced, " "), "")


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in order, as UTF-8; none for a null text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []
