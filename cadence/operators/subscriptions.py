"""Subscription operators: parse plan periods, classify them and find paid customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.config import DEFAULT_WINDOW, AnalysisWindow
from cadence.functions.metrics import percent
from cadence.functions.subscriptions import is_live, is_paid, overlaps
from cadence.functions.timestamps import iso_to_timestamp, month_text, strip_whitespace

FLAG_COLUMNS = (
    "customer_id",
    "subscription_type",
    "amount_paid",
    "status",
    "sub_start_ts",
    "sub_end_ts",
    "overlaps",
    "is_paid",
    "is_live",
)


def parse_subscription_time(c):
    """ISO text to an instant (no epoch branch); other forms give null."""
    return iso_to_timestamp(strip_whitespace(c))


def normalize_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Add ``sub_start_ts`` and ``sub_end_ts`` parsed from the effective dates."""
    return subscriptions.withColumns(
        {
            "sub_start_ts": parse_subscription_time(F.col("effective_start_date")),
            "sub_end_ts": parse_subscription_time(F.col("effective_end_date")),
        }
    )


def subscription_flags(subscriptions: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Every subscription row with its overlap, paid and live tests (never null)."""
    parsed = normalize_subscriptions(subscriptions)
    return parsed.select(
        "customer_id",
        "subscription_type",
        "amount_paid",
        "status",
        "sub_start_ts",
        "sub_end_ts",
        overlaps(F.col("sub_start_ts"), F.col("sub_end_ts"), window.start_instant(), window.end_instant()).alias(
            "overlaps"
        ),
        is_paid(F.col("subscription_type"), F.col("amount_paid")).alias("is_paid"),
        is_live(F.col("status")).alias("is_live"),
    )


def overlapping_subscriptions(flags: DataFrame) -> DataFrame:
    """Rows whose validity interval overlaps the window."""
    return flags.where(F.col("overlaps"))


def qualifying_subscriptions(flags: DataFrame) -> DataFrame:
    """Rows that overlap, are paid and are live, all on the same row."""
    return flags.where(F.col("overlaps") & F.col("is_paid") & F.col("is_live"))


def paid_customers(flags: DataFrame) -> DataFrame:
    """Distinct customers with a qualifying row; a null id forms one row."""
    return qualifying_subscriptions(flags).select("customer_id").distinct()


def paid_customers_by_type(flags: DataFrame) -> DataFrame:
    """Qualifying rows and customers per plan name (trimmed, lower-cased)."""
    cid = F.col("customer_id")
    return (
        qualifying_subscriptions(flags)
        .groupBy(F.lower(F.trim(F.col("subscription_type"))).alias("plan"))
        .agg(
            F.count(F.lit(1)).alias("qualifying_rows"),
            (F.count_distinct(cid) + F.max(cid.isNull().cast("bigint"))).alias("customers"),
        )
    )


def subscription_quarantine(subscriptions: DataFrame) -> DataFrame:
    """Attach the first failing check to each row; clean rows get a null reason."""
    parsed = normalize_subscriptions(subscriptions)
    start, end = F.col("sub_start_ts"), F.col("sub_end_ts")
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer_id"))
        .when(start.isNull(), F.lit("bad_start"))
        .when(F.col("effective_end_date").isNotNull() & end.isNull(), F.lit("bad_end"))
        .when(end < start, F.lit("end_before_start"))
        .when(F.col("amount_paid") < 0, F.lit("negative_amount"))
    )
    return parsed.withColumn("reason", reason).drop("sub_start_ts", "sub_end_ts")


def churned_customers(flags: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Customers whose last paid, live plan ended in the window, with the time it ended.

    A later paid plan of any status keeps a customer.  Plans without an end run on; rows
    without a customer or a start are ignored.
    """
    start, end = F.col("sub_start_ts"), F.col("sub_end_ts")
    paid = flags.where(F.col("is_paid") & F.col("customer_id").isNotNull() & start.isNotNull())
    ended = (
        paid.where("is_live").groupBy("customer_id")
        .agg(F.max(end).alias("ended_at"), F.count_if(end.isNull()).alias("open_ended"))
        .where((F.col("open_ended") == 0) & window.contains_stored_instant(F.col("ended_at")))
        .select("customer_id", "ended_at")
    )
    later = paid.select(F.col("customer_id").alias("later_id"), "sub_start_ts", "sub_end_ts")
    follows = (start >= F.col("ended_at")) & (end.isNull() | (end > F.col("ended_at")))
    return ended.join(later, (F.col("customer_id") == F.col("later_id")) & follows, "left_anti")


def free_to_paid_conversion(flags: DataFrame) -> DataFrame:
    """Per UTC month: the customers whose first free plan began then, and how many took a paid one later.

    Customers who already had a paid plan by that time are left out.  The status of a plan does not matter.
    """
    start, free = F.col("sub_start_ts"), F.lower("subscription_type").contains("free")
    firsts = (
        flags.where(F.col("customer_id").isNotNull() & start.isNotNull()).groupBy("customer_id")
        .agg(F.min(F.when(free, start)).alias("free_from"), F.min(F.when(F.col("is_paid"), start)).alias("paid_from"))
        .where(F.col("free_from").isNotNull() & (F.col("paid_from").isNull() | (F.col("paid_from") > F.col("free_from"))))
    )
    return (
        firsts.groupBy(month_text(F.col("free_from")).alias("month"))
        .agg(F.count(F.lit(1)).alias("free_starters"), F.count("paid_from").alias("converted"))
        .withColumn("conversion_pct", percent(F.col("converted"), F.col("free_starters")))
    )
