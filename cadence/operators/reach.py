"""Distinct customers over any span of time, from 5-minute summaries that can be combined.

Counts of distinct customers cannot be added up, but their sketches can: a span's estimate is that
of the union of its windows' sketches, so no span needs the sessions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.config import WINDOW_MINUTES
from cadence.functions.timestamps import tumbling_window_start, utc_date
from cadence.operators.sessions import START_TS, normalize_sessions

#: Base-2 logarithm of a sketch's registers; 12 gives a standard error of 1.6%.
SKETCH_SIZE = 12


def customer_summaries(sessions: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Sessions and a sketch of the customers per window; sessions without a start are left out."""
    window = tumbling_window_start(F.col(START_TS), minutes).alias("window_start")
    return normalize_sessions(sessions).groupBy(window).agg(
        F.count(F.lit(1)).alias("sessions"), F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"),
        F.count(START_TS).alias("timed"),
    ).where("timed > 0").drop("timed")


def customer_reach(summaries: DataFrame) -> DataFrame:
    """Sessions and estimated distinct customers per day, per month and overall.

    Days are combined first; months and the whole are combined from the days, one row each.
    """
    def combined(rows: DataFrame, span: str, start) -> DataFrame:
        return rows.groupBy(F.lit(span).alias("span"), start.cast("date").alias("starts_on")).agg(
            F.sum("sessions").alias("sessions"), F.hll_union_agg("customers").alias("customers")
        )

    days = combined(summaries, "day", utc_date(F.col("window_start")))
    months = combined(days, "month", F.trunc("starts_on", "month"))
    every = combined(months, "all", F.lit(None))
    return days.unionByName(months).unionByName(every).withColumn("customers", F.hll_sketch_estimate("customers"))
