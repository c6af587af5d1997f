"""Loading text into typed columns without losing the values that fit no type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESCUED = "rescued"


def typed_with_rescue(df: DataFrame, conversions: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Add typed columns, and ``rescued``: the texts that did not fit, by the name of their column.

    ``conversions`` maps a text column to the name of the typed one and its expression.  ``rescued``
    is null for a row in which everything fits.
    """
    typed = df.withColumns(dict(conversions.values()))
    lost = F.map_from_entries(F.filter(
        F.array(*(
            F.when(F.col(column).isNotNull() & F.col(name).isNull(), F.struct(F.lit(column).alias("column"), F.col(column).alias("value")))
            for column, (name, _) in conversions.items()
        )),
        lambda entry: entry.isNotNull(),
    ))
    return typed.withColumn(RESCUED, F.when(F.size(lost) > 0, lost))


def count_rescued(stored: DataFrame) -> DataFrame:
    """Rows per column and rescued value of a table with ``rescued``."""
    return stored.select(F.explode(RESCUED).alias("column", "value")).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
