"""The 5-minute session traffic series and what is derived from it.

The series is one row per non-empty epoch-aligned window.  Its size is bounded by
the time span covered (288 windows a day), not by the number of sessions, so the
operators that order the whole series (baselines, gaps, history) run on a small
aggregated table after the one large, partially aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import BASELINE_WINDOWS, SPIKE_PERCENTILE, TOP_N, WINDOW_MINUTES
from cadence.functions.metrics import idiv, rate_per_unit
from cadence.functions.timestamps import tumbling_window_start, utc_date
from cadence.operators.sessions import START_TS, normalize_sessions

COUNT_COLUMNS = ("window_start", "window_end", "sessions", "customers")
ALERT_COLUMNS = COUNT_COLUMNS + ("recent_avg", "recent_p95", "spike_flag")


def window_of(ts: Column, minutes: int = WINDOW_MINUTES) -> Column:
    """Epoch-aligned tumbling window struct (start, end) of ``minutes``."""
    return F.window(ts, f"{minutes} minutes")


def window_counts(timed: DataFrame, exact: bool = True, minutes: int = WINDOW_MINUTES, ts: str = START_TS) -> DataFrame:
    """Rows and distinct non-null customers per window of rows carrying an instant ``ts``.

    ``exact=False`` estimates customers with HyperLogLog++ at 5% relative error,
    keeping the per-window state a fixed size.  Rows without an instant form one
    null group, dropped after the aggregate by a test on an aggregated value: a
    filter on the instant or on the grouping key would be pushed below the
    projection and evaluate the instant's (parsing) expression a second time.
    """
    customers = (
        F.count_distinct("customer_id") if exact else F.approx_count_distinct("customer_id")
    ).alias("customers")
    return (
        timed.groupBy(tumbling_window_start(F.col(ts), minutes).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("sessions"), customers, F.count(F.col(ts)).alias("_timed"))
        .where(F.col("_timed") > 0)
        .select(
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")).alias("window_end"),
            "sessions",
            F.col("customers").cast("bigint").alias("customers"),
        )
    )


def session_counts(sessions: DataFrame, exact: bool = True, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """The batch 5-minute series over all sessions, latest window included."""
    return window_counts(normalize_sessions(sessions), exact=exact, minutes=minutes)


def session_rate(counts: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Add sessions per minute, rounded half up to 2 decimals."""
    return counts.withColumn("sessions_per_min", rate_per_unit(F.col("sessions"), minutes))


def _baseline_stats(values: Column, p: float) -> list[Column]:
    return [F.avg(values).alias("recent_avg"), F.percentile(values, p).alias("recent_p95")]


def spike_alert(counts: DataFrame, n: int = BASELINE_WINDOWS, p: float = SPIKE_PERCENTILE) -> DataFrame:
    """Flag the latest window when its sessions exceed the p-quantile of the latest ``n``.

    The baseline includes the latest window itself.  Only the ``n`` latest windows
    are taken (a top-k, no full sort), then one aggregate yields the row.
    """
    recent = counts.orderBy(F.col("window_start").desc()).limit(n)
    current = F.max_by(F.struct(*(F.col(c) for c in COUNT_COLUMNS)), F.col("window_start"))
    row = recent.agg(current.alias("cur"), *_baseline_stats(F.col("sessions"), p))
    return row.where(F.col("cur").isNotNull()).select(
        "cur.*",
        "recent_avg",
        "recent_p95",
        (F.col("cur.sessions") > F.col("recent_p95")).alias("spike_flag"),
    )


def spike_alert_prior_baseline(
    counts: DataFrame, n: int = BASELINE_WINDOWS, p: float = SPIKE_PERCENTILE
) -> DataFrame:
    """Spike alert whose baseline is the ``n`` windows before the latest one."""
    recent = counts.orderBy(F.col("window_start").desc()).limit(n + 1)
    latest = F.max("window_start").over(Window.partitionBy())
    earlier = F.when(F.col("window_start") < F.col("latest"), F.col("sessions"))
    current = F.max_by(F.struct(*(F.col(c) for c in COUNT_COLUMNS)), F.col("window_start"))
    row = recent.withColumn("latest", latest).agg(current.alias("cur"), *_baseline_stats(earlier, p))
    return row.where(F.col("cur").isNotNull()).select(
        "cur.*",
        "recent_avg",
        "recent_p95",
        (F.col("cur.sessions") > F.col("recent_p95")).alias("spike_flag"),
    )


def spike_history(counts: DataFrame, n: int = BASELINE_WINDOWS, p: float = SPIKE_PERCENTILE) -> DataFrame:
    """The spike test for every window against itself and up to ``n - 1`` earlier windows."""
    trailing = Window.orderBy("window_start").rowsBetween(-(n - 1), 0)
    return counts.select(
        *COUNT_COLUMNS,
        F.avg("sessions").over(trailing).alias("recent_avg"),
        F.percentile("sessions", p).over(trailing).alias("recent_p95"),
    ).withColumn("spike_flag", F.col("sessions") > F.col("recent_p95"))


def feed_gaps(counts: DataFrame, min_gap_minutes: int = 15) -> DataFrame:
    """Silent periods between consecutive non-empty windows lasting at least ``min_gap_minutes``."""
    ordered = Window.orderBy("window_start")
    gaps = counts.select(
        F.lag("window_end").over(ordered).alias("gap_start"),
        F.col("window_start").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    minutes = idiv(F.unix_micros(F.col("gap_end")) - F.unix_micros(F.col("gap_start")), F.lit(60_000_000))
    return gaps.select("gap_start", "gap_end", minutes.alias("minutes")).where(
        F.col("minutes") >= min_gap_minutes
    )


def peak_windows(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` busiest windows; ties go to the earlier window."""
    order = [F.col("sessions").desc(), F.col("window_start").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select("rank", *COUNT_COLUMNS)


def daily_session_traffic(sessions: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Per UTC day: rows, distinct sessions, distinct customers and the busiest window.

    Both the day totals and the per-window counts are derived from one aggregate by
    (window, session, customer), so the sessions are scanned and their starts parsed
    once; the two branches share that aggregate's shuffle.  Rows without a start form
    null groups that are dropped after aggregating (see :func:`window_counts`).
    """
    timed = normalize_sessions(sessions)
    cells = timed.groupBy(
        tumbling_window_start(F.col(START_TS), minutes).alias("ws"), "session_id", "customer_id"
    ).agg(F.count(F.lit(1)).alias("n"), F.count(F.col(START_TS)).alias("timed"))
    totals = (
        cells.groupBy(utc_date(F.col("ws")).alias("day"))
        .agg(
            F.sum("n").alias("sessions"),
            F.count_distinct("session_id").alias("distinct_sessions"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("timed").alias("_timed"),
        )
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )
    per_window = (
        cells.groupBy("ws")
        .agg(F.sum("n").alias("n"), F.sum("timed").alias("_timed"))
        .where(F.col("_timed") > 0)
    )
    peaks = per_window.groupBy(utc_date(F.col("ws")).alias("day")).agg(
        F.min_by(F.struct("ws", "n"), F.struct(-F.col("n"), F.col("ws"))).alias("peak")
    )
    # A null-safe key keeps Catalyst from inferring "day IS NOT NULL" and pushing it
    # down to the scan, where it would parse every start once more; null days are
    # already gone.
    peaks = peaks.withColumnRenamed("day", "peak_day")
    return totals.join(peaks, totals["day"].eqNullSafe(peaks["peak_day"])).select(
        "day",
        F.col("sessions").cast("bigint").alias("sessions"),
        "distinct_sessions",
        "customers",
        F.col("peak.ws").alias("peak_window_start"),
        F.col("peak.n").cast("bigint").alias("peak_sessions"),
    )


def weekday_traffic(windowed: DataFrame, dates: DataFrame, first_day, last_day) -> DataFrame:
    """Mean sessions per calendar day for each weekday of the window, from the date dimension."""
    per_day = windowed.groupBy(utc_date(F.col(START_TS)).alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    calendar = dates.where(
        (F.col("calendar_date") >= F.lit(first_day)) & (F.col("calendar_date") <= F.lit(last_day))
    ).select("calendar_date", "day_of_week", "day_name")
    # Null-safe for the same reason as in daily_session_traffic.
    per_day = per_day.withColumnRenamed("calendar_date", "session_day")
    return (
        calendar.join(per_day, calendar["calendar_date"].eqNullSafe(per_day["session_day"]), "left")
        .groupBy("day_of_week", "day_name")
        .agg(
            F.count(F.lit(1)).cast("int").alias("days"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("sessions"),
        )
        .withColumn("sessions_per_day", F.col("sessions") / F.col("days"))
    )
