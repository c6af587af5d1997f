"""The fact table behind the dashboard: one row per session with its customer, plan and playback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.timestamps import strip_whitespace, utc_date
from cadence.operators.curation import session_dedup
from cadence.operators.sessions import START_TS, normalize_sessions

#: Parts that the sessions of one customer are dealt over when they meet the customer's plans.
CUSTOMER_PARTS = 8
#: The end of an open plan: the last day of the year 9999, in seconds.
FAR_END = 253_402_214_400


def paid_periods(flags: DataFrame) -> DataFrame:
    """Per customer the disjoint periods, in order, in which at least one paid, live plan runs.

    Overlapping plans merge, so an instant lies in at most one period.  A null end is open.
    """
    start, end = F.col("sub_start_ts"), F.col("sub_end_ts")
    plans = flags.where(
        F.col("is_paid") & F.col("is_live") & F.col("customer_id").isNotNull() & start.isNotNull() & (end.isNull() | (end >= start))
    ).select("customer_id", start.alias("start"), F.coalesce(end, F.timestamp_seconds(F.lit(FAR_END))).alias("end"))
    earlier = Window.partitionBy("customer_id").orderBy("start", "end")
    before = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start") > before).cast("int"), F.lit(1))
    return (
        plans.withColumn("begins", begins).withColumn("period", F.sum("begins").over(earlier))
        .groupBy("customer_id", "period").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("periods"))
    )


def playback_totals(events: DataFrame) -> DataFrame:
    """Per session the play events and the milliseconds listened; repeats count by their first arrival."""
    firsts = events.groupBy("event_id").agg(F.min_by(F.struct("session_id", "event_type", "ms_played"), "received_at").alias("e")).select("e.*")
    return firsts.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count_if(F.lower("event_type") == "play").alias("plays"),
        F.coalesce(F.sum(F.when(F.col("ms_played") > 0, F.col("ms_played"))), F.lit(0)).alias("listened_ms"),
    )


def _inside(periods: Column, at: Column) -> Column:
    return F.coalesce(F.exists(periods, lambda p: (p["start"] <= at) & (at <= p["end"])), F.lit(False))


def session_facts(sessions: DataFrame, customers: DataFrame, flags: DataFrame, events: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per session id, from its first delivery.

    No join adds rows: customers, playback totals and dates each have one row per key.  The
    customers' rows are copied ``CUSTOMER_PARTS`` times and their sessions dealt over the copies, so
    an account with very many sessions is no single task's work.
    """
    known = customers.select("customer_id", F.lit(True).alias("known")).distinct()
    holders = known.join(paid_periods(flags), "customer_id", "full_outer").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_PARTS - 1)))
    )
    firsts = normalize_sessions(session_dedup(sessions)).withColumn(
        "part", F.pmod(F.xxhash64("session_id"), F.lit(CUSTOMER_PARTS)).cast("int")
    )
    calendar = dates.select("date_key", "calendar_date")
    return (
        firsts.join(playback_totals(events), "session_id", "left")
        .join(holders, ["customer_id", "part"], "left")
        .withColumn("calendar_date", utc_date(F.col(START_TS)))
        .join(calendar, "calendar_date", "left")
        .select(
            "session_id", "customer_id", START_TS, "date_key", F.lower(strip_whitespace(F.col("device"))).alias("client_kind"),
            "duration_sec", F.coalesce("known", F.lit(False)).alias("known_customer"),
            _inside(F.col("periods"), F.col(START_TS)).alias("paid"),
            F.coalesce("plays", F.lit(0)).alias("plays"), F.coalesce("listened_ms", F.lit(0)).alias("listened_ms"),
        )
    )
