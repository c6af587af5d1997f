"""Session operators: normalisation, the analysis-window filter and per-customer counts.

All operators are lazy DataFrame transformations.  Grouped counts rely on Spark's
partial (map-side) aggregation, so a customer holding a large share of all
sessions is combined inside each task before the shuffle and never lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.config import DEFAULT_WINDOW, ENGAGED_MIN_SESSIONS, TOP_CUSTOMERS, AnalysisWindow
from cadence.functions.metrics import percent
from cadence.functions.timestamps import (
    DIGITS_PATTERN,
    digits_to_timestamp,
    session_start_column,
    strip_whitespace,
)

START_TS = "session_start_ts"


def normalize_sessions(sessions: DataFrame, column: str | None = None) -> DataFrame:
    """Add ``session_start_ts``, the instant parsed from the detected start column.

    A table that already stores ``session_start_ts`` as a timestamp keeps it, unless ``column`` is named.
    """
    if column is None and stores_start(sessions):
        return sessions
    return sessions.withColumn(START_TS, session_start_column(sessions, column))


def stores_start(sessions: DataFrame) -> bool:
    """Whether the table holds parsed session starts."""
    return START_TS in sessions.columns and isinstance(sessions.schema[START_TS].dataType, T.TimestampType)


def session_times(sessions: DataFrame, column: str | None = None) -> DataFrame:
    """Session id, customer, raw start text and its normalised instant, every row kept."""
    return normalize_sessions(sessions, column).select(
        "session_id", "customer_id", "start_timestamp", START_TS
    )


def epoch_values(sessions: DataFrame) -> DataFrame:
    """Each distinct all-digit start value beside the instant it encodes."""
    text = strip_whitespace(F.col("start_timestamp"))
    return (
        sessions.select(F.col("start_timestamp").alias("raw"))
        .where(text.rlike(DIGITS_PATTERN))
        .distinct()
        .select("raw", digits_to_timestamp(strip_whitespace(F.col("raw"))).alias("ts"))
    )


def in_window(sessions: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Normalised sessions that start on a UTC day of ``window``; those without a start drop out.

    Stored starts are compared as they are, so the range reaches the Parquet scan.
    """
    inside = window.contains_stored_instant if stores_start(sessions) else window.contains_instant
    return normalize_sessions(sessions).where(inside(F.col(START_TS)))


def sessions_in_window(
    sessions: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Normalised sessions of the analysis window, repeated rows kept.

    ``extra`` names further session columns to carry along.
    """
    return in_window(sessions, window).select("session_id", "customer_id", START_TS, *extra)


def active_customers(windowed: DataFrame) -> DataFrame:
    """Distinct customers of windowed sessions; a null id is one customer of its own."""
    return windowed.select("customer_id").distinct()


def sessions_per_customer(windowed: DataFrame) -> DataFrame:
    """Distinct non-null session ids per customer (the null customer forms one group)."""
    return windowed.groupBy("customer_id").agg(
        F.count_distinct("session_id").alias("sessions_in_window")
    )


def engaged_customers(per_customer: DataFrame, min_sessions: int = ENGAGED_MIN_SESSIONS) -> DataFrame:
    """Customers with at least ``min_sessions`` sessions in the window."""
    return per_customer.where(F.col("sessions_in_window") >= min_sessions)


def top_customers(per_customer: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """The ``n`` customers with most sessions; ties to the smaller id, null id last."""
    top = per_customer.orderBy(
        F.col("sessions_in_window").desc(), F.col("customer_id").asc_nulls_last()
    ).limit(n)
    return _ranked(top, [F.col("sessions_in_window").desc(), F.col("customer_id").asc_nulls_last()]).select(
        "rank", "customer_id", "sessions_in_window"
    )


def sessions_per_period(sessions: DataFrame, window: AnalysisWindow, next_window: AnalysisWindow) -> DataFrame:
    """Customers of ``window`` with their distinct sessions there and in ``next_window``, from one scan.

    The windows must not overlap.  ``next_sessions`` is 0 for a customer without sessions in the next one.
    """
    span = AnalysisWindow(min(window.first_day, next_window.first_day), max(window.last_day, next_window.last_day))
    start = F.col(START_TS)
    period = F.when(window.contains_stored_instant(start), 1).when(next_window.contains_stored_instant(start), 2)
    counts = (
        sessions_in_window(sessions, span).groupBy("customer_id", period.alias("period"))
        .agg(F.count_distinct("session_id").alias("n"))
    )
    return (
        counts.groupBy("customer_id")
        .agg(
            F.max(F.when(F.col("period") == 1, F.col("n"))).alias("sessions_in_window"),
            F.coalesce(F.max(F.when(F.col("period") == 2, F.col("n"))), F.lit(0)).cast("bigint").alias("next_sessions"),
        )
        .where(F.col("sessions_in_window").isNotNull())
    )


def frequency_bucket(count: Column) -> Column:
    """'3+ sessions', '2 sessions', otherwise '1 session'."""
    return (
        F.when(count >= 3, F.lit("3+ sessions"))
        .when(count == 2, F.lit("2 sessions"))
        .otherwise(F.lit("1 session"))
    )


def frequency_distribution(per_customer: DataFrame) -> DataFrame:
    """Customers per frequency bucket; empty buckets have no row."""
    return (
        per_customer.groupBy(frequency_bucket(F.col("sessions_in_window")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def earliest_sessions(sessions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` smallest raw start values (binary order, nulls first) with their parse."""
    order = [
        F.col("start_timestamp").asc_nulls_first(),
        F.col("session_id").asc_nulls_first(),
        F.col("ingested_at").asc_nulls_first(),
    ]
    top = normalize_sessions(sessions).orderBy(*order).limit(n)
    return _ranked(top, order).select("rank", "start_timestamp", START_TS, "session_id", "ingested_at")


def _ranked(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already limited top-k result 1..k in ``order``.

    The input holds at most k rows, so the single-partition window is bounded.
    """
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def device_kind(device: Column) -> Column:
    """Client kind trimmed and lower-cased ('iOS ' and 'ios' are one kind); null stays null."""
    return F.lower(F.trim(device))


def device_share(windowed_with_device: DataFrame) -> DataFrame:
    """Sessions and distinct active customers per client kind in the window.

    ``session_share_pct`` is the kind's share of the window's session rows, rounded
    half up to 2 decimals.  A null device is a kind of its own.
    """
    per_kind = windowed_with_device.groupBy(device_kind(F.col("device")).alias("device")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("customer_id").alias("customers"),
    )
    # A window over one row per kind, so the sessions are read and parsed once.
    total = F.sum("sessions").over(Window.partitionBy())
    return per_kind.select(
        "device", "sessions", "customers", percent(F.col("sessions"), total).alias("session_share_pct")
    )


def session_length_distribution(sessions: DataFrame, longest_sec: int = 86_400) -> DataFrame:
    """Durations per client kind: quartiles and p95 of the plausible ones, and counts of the others.

    Missing, negative, zero and longer than ``longest_sec`` are counted apart.  Repeated
    deliveries of a session count once for each duration; rows without an id count each.
    """
    length, n = F.col("duration_sec"), F.col("n")
    distinct = sessions.groupBy("session_id", device_kind(F.col("device")).alias("client_kind"), "duration_sec").count()
    weight = F.when(F.col("session_id").isNull(), F.col("count")).otherwise(1)
    lengths = distinct.groupBy("client_kind", "duration_sec").agg(F.sum(weight).alias("n"))
    plausible = (length > 0) & (length <= longest_sec)
    tests = {
        "missing": length.isNull(), "negative": length < 0, "zero": length == 0,
        "too_long": length > longest_sec, "plausible": plausible,
    }
    shares = (25, 50, 75, 95)
    return lengths.groupBy("client_kind").agg(
        F.sum(n).alias("sessions"),
        *(F.coalesce(F.sum(F.when(test, n)), F.lit(0)).alias(name) for name, test in tests.items()),
        F.percentile(F.when(plausible, length), [p / 100 for p in shares], n).alias("p"),
    ).select("client_kind", "sessions", *tests, *(F.col("p")[i].alias(f"p{p}_sec") for i, p in enumerate(shares)))
