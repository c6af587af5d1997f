"""Customer KPIs: session adoption, engaged share and paid share, plus their trends.

Each headline KPI is one row of numerator, denominator and an exactly rounded
percentage.  Numerator and denominator come from separate one-row aggregates;
they are put side by side with scalar subqueries, so no join is planned for
them.  Trend tables (daily and monthly) derive each customer's first qualifying
day once and then count, so their cost is one pass over sessions, not one pass
per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import (
    DEFAULT_WINDOW,
    ENGAGED_MIN_SESSIONS,
    SESSION_MONTHS,
    AnalysisWindow,
    month_window,
)
from cadence.functions.metrics import percent
from cadence.functions.subscriptions import is_live, is_paid
from cadence.functions.timestamps import month_text, utc_date, utc_midnight
from cadence.operators.sessions import (
    START_TS,
    in_window,
    normalize_sessions,
    sessions_in_window,
    sessions_per_customer,
)
from cadence.operators.subscriptions import normalize_subscriptions, paid_customers, subscription_flags
from cadence.sources.storage import materialize

#: Days over which active customers are counted.
ACTIVE_SPANS = (1, 7, 30)

ADOPTION_METRIC = "Session Adoption Rate (%)"
PAID_METRIC = "Paid Share (%)"


def engaged_metric_name(min_sessions: int = ENGAGED_MIN_SESSIONS) -> str:
    return f"Engaged Users ≥{int(min_sessions)} Sessions (%)"


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_customer_count(customers: DataFrame) -> Column:
    """Scalar subquery: distinct customer ids of the customer table."""
    return customers.agg(F.count_distinct("customer_id")).scalar()


def adoption_rate(active: DataFrame, customers: DataFrame) -> DataFrame:
    """kpi1: active customers over all distinct customers."""
    return (
        _count(active, "customers_with_sessions")
        .select("customers_with_sessions", distinct_customer_count(customers).alias("all_customers"))
        .withColumn(
            "session_adoption_rate_pct", percent(F.col("customers_with_sessions"), F.col("all_customers"))
        )
    )


def engaged_share(per_customer: DataFrame, min_sessions: int = ENGAGED_MIN_SESSIONS) -> DataFrame:
    """kpi2: customers reaching ``min_sessions`` over active customers, in one aggregate."""
    return per_customer.agg(
        F.count_if(F.col("sessions_in_window") >= min_sessions).alias("engaged_users"),
        F.count(F.lit(1)).alias("active_users"),
    ).withColumn("engaged_users_pct", percent(F.col("engaged_users"), F.col("active_users")))


def with_paid(active: DataFrame, paid: DataFrame) -> DataFrame:
    """Active customers with ``is_paid``, true for paid customers and null for others; a null id matches a null id."""
    flags = paid.select(F.col("customer_id").alias("paid_id"), F.lit(True).alias("is_paid"))
    return active.join(flags, active["customer_id"].eqNullSafe(flags["paid_id"]), "left").drop("paid_id")


def paid_share(active: DataFrame, paid: DataFrame, scope: str = "active") -> DataFrame:
    """kpi3: paid customers over active customers.

    ``scope="active"`` counts only paid customers who were active (at most 100%);
    ``scope="all"`` counts every paid customer, active or not.
    """
    if scope == "active":
        counts = with_paid(active, paid).agg(
            F.count_if("is_paid").alias("paid_active_customers"), F.count(F.lit(1)).alias("active_customers")
        )
    elif scope == "all":
        counts = _count(paid, "paid_active_customers").select(
            "paid_active_customers", _count(active, "n").scalar().alias("active_customers")
        )
    else:
        raise ValueError(f"scope must be 'active' or 'all', not {scope!r}")
    return counts.withColumn("paid_share_pct", percent(F.col("paid_active_customers"), F.col("active_customers")))


def inactive_customers(customers: DataFrame, active: DataFrame) -> DataFrame:
    """Known customers with no session in the window."""
    known = customers.select("customer_id").distinct()
    return known.join(active, "customer_id", "left_anti")


def customer_engagement_profile(
    customers: DataFrame,
    windowed: DataFrame,
    paid: DataFrame,
    min_sessions: int = ENGAGED_MIN_SESSIONS,
) -> DataFrame:
    """One record per known customer: window sessions, first/last session and flags."""
    per_customer = windowed.groupBy("customer_id").agg(
        F.count_distinct("session_id").alias("sessions_in_window"),
        F.min(START_TS).alias("first_session_ts"),
        F.max(START_TS).alias("last_session_ts"),
        F.lit(True).alias("active"),
    )
    paid_ids = paid.where(F.col("customer_id").isNotNull()).select("customer_id", F.lit(True).alias("paid"))
    known = customers.select("customer_id").distinct()
    return (
        known.join(per_customer, "customer_id", "left")
        .join(paid_ids, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.col("sessions_in_window"), F.lit(0)).cast("bigint").alias("sessions_in_window"),
            "first_session_ts",
            "last_session_ts",
            F.coalesce(F.col("active"), F.lit(False)).alias("active"),
            F.coalesce(F.col("sessions_in_window") >= min_sessions, F.lit(False)).alias("engaged"),
            F.coalesce(F.col("paid"), F.lit(False)).alias("paid"),
        )
    )


# --- trends ---------------------------------------------------------------------------------

TREND_COLUMNS = (
    "customers_with_sessions",
    "all_customers",
    "session_adoption_rate_pct",
    "engaged_users",
    "active_users",
    "engaged_users_pct",
    "paid_active_customers",
    "paid_share_pct",
)


def _ceil_day(ts: Column) -> Column:
    """The first UTC date whose midnight is at or after ``ts``."""
    day = utc_date(ts)
    return F.when(utc_midnight(day) == ts, day).otherwise(F.date_add(day, 1))


def first_paid_days(subscriptions: DataFrame, window: AnalysisWindow) -> DataFrame:
    """Per customer the first day of ``window`` by whose midnight a paid, live plan has started.

    Plans that ended before the window do not count; customers without such a day are absent.
    """
    start, end = F.col("sub_start_ts"), F.col("sub_end_ts")
    return (
        normalize_subscriptions(subscriptions).where(
            start.isNotNull()
            & is_paid(F.col("subscription_type"), F.col("amount_paid"))
            & is_live(F.col("status"))
            & (end.isNull() | (end >= window.start_instant()))
        )
        .select("customer_id", F.greatest(_ceil_day(start), window.first_lit()).alias("paid_day"))
        .where(F.col("paid_day") <= window.last_lit())
        .groupBy("customer_id")
        .agg(F.min("paid_day").alias("paid_day"))
    )


def _first_days(
    sessions: DataFrame, subscriptions: DataFrame, window: AnalysisWindow, min_sessions: int
) -> DataFrame:
    """Per customer, the first day of ``window`` on which it is active, engaged and paid-active.

    A customer is engaged on day d when its distinct sessions from the window start
    through d reach ``min_sessions``; paid on d when a paid, live plan starts by
    midnight of d and has not ended before the window start.
    """
    days = in_window(sessions, window).select(
        "customer_id", "session_id", utc_date(F.col(START_TS)).alias("day")
    )
    # One aggregate serves both firsts: the first day of each (customer, session) pair,
    # null session ids included as a pair of their own.
    first_seen = days.groupBy("customer_id", "session_id").agg(F.min("day").alias("day"))
    active_day = first_seen.groupBy("customer_id").agg(F.min("day").alias("active_day"))
    running = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # count(session_id) skips the null-session pair; a filter here would be pushed
    # below the shared aggregate and split it into a second scan of the sessions.
    engaged_day = (
        first_seen.groupBy("customer_id", "day")
        .agg(F.count("session_id").alias("new_sessions"))
        .withColumn("cumulative", F.sum("new_sessions").over(running))
        .where(F.col("cumulative") >= min_sessions)
        .groupBy("customer_id")
        .agg(F.min("day").alias("engaged_day"))
    )
    paid_day = first_paid_days(subscriptions, window)
    with_engaged = active_day.join(
        engaged_day.withColumnRenamed("customer_id", "engaged_id"),
        active_day["customer_id"].eqNullSafe(F.col("engaged_id")),
        "left",
    ).drop("engaged_id")
    return with_engaged.join(
        paid_day, with_engaged["customer_id"].eqNullSafe(paid_day["customer_id"]), "left"
    ).select(
        with_engaged["customer_id"],
        "active_day",
        "engaged_day",
        F.when(F.col("paid_day").isNotNull(), F.greatest("active_day", "paid_day")).alias("paid_active_day"),
    )


def daily_kpis(
    sessions: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    min_sessions: int = ENGAGED_MIN_SESSIONS,
) -> DataFrame:
    """For each day d of ``window``, the three KPIs over the window start through d."""
    return daily_trend(_first_days(sessions, subscriptions, window, min_sessions), customers, window)


def daily_trend(firsts: DataFrame, customers: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """The KPIs of each day from every customer's ``active_day``, ``engaged_day`` and ``paid_active_day``."""
    # Each customer contributes up to three (day, kind) events in one pass over its row.
    firsts_as_events = F.explode(
        F.array(
            *(
                F.struct(F.col(column).alias("day"), F.lit(kind).alias("kind"))
                for column, kind in (("active_day", "active"), ("engaged_day", "engaged"), ("paid_active_day", "paid"))
            )
        )
    )
    events = (
        firsts.select(firsts_as_events.alias("e"))
        .where(F.col("e.day").isNotNull())
        .groupBy(F.col("e.day").alias("day"))
        .agg(
            F.count_if(F.col("e.kind") == "active").alias("new_active"),
            F.count_if(F.col("e.kind") == "engaged").alias("new_engaged"),
            F.count_if(F.col("e.kind") == "paid").alias("new_paid"),
        )
    )
    spine = customers.sparkSession.range(1).select(
        F.explode(F.sequence(window.first_lit(), window.last_lit())).alias("day")
    )
    # One row per day of the window: the running sums run over a bounded calendar.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = spine.join(events, "day", "left").select(
        "day",
        *(
            F.sum(F.coalesce(F.col(f"new_{k}"), F.lit(0))).over(upto).cast("bigint").alias(k)
            for k in ("active", "engaged", "paid")
        ),
    )
    return running.withColumn("all_customers", distinct_customer_count(customers)).select(
        "day", *_kpi_columns(F.col("active"), F.col("all_customers"), F.col("engaged"), F.col("paid"))
    )


def _kpi_columns(active: Column, all_customers: Column, engaged: Column, paid: Column) -> list[Column]:
    return [
        active.alias("customers_with_sessions"),
        all_customers.alias("all_customers"),
        percent(active, all_customers).alias("session_adoption_rate_pct"),
        engaged.alias("engaged_users"),
        active.alias("active_users"),
        percent(engaged, active).alias("engaged_users_pct"),
        paid.alias("paid_active_customers"),
        percent(paid, active).alias("paid_share_pct"),
    ]


def monthly_kpis(
    sessions: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    months: Sequence[str] = SESSION_MONTHS,
    min_sessions: int = ENGAGED_MIN_SESSIONS,
) -> DataFrame:
    """The three KPIs for each calendar month, each month its own analysis window."""
    windows = [month_window(m) for m in months]
    span = AnalysisWindow(min(w.first_day for w in windows), max(w.last_day for w in windows))
    day = utc_date(F.col(START_TS))
    month_key = F.format_string("%04d-%02d", F.year(day), F.month(day))
    # Months of the span outside ``months`` (when they are not contiguous) fall away in
    # the join with the month list below; filtering on the derived month here would be
    # pushed below the projection and parse every start once more.
    windowed = in_window(sessions, span).select(
        "customer_id", "session_id", month_key.alias("month")
    )
    per_customer = windowed.groupBy("month", "customer_id").agg(
        F.count_distinct("session_id").alias("sessions_in_window")
    )
    month_bounds = F.array(
        *(
            F.struct(F.lit(m).alias("month"), w.start_instant().alias("s"), w.end_instant().alias("e"))
            for m, w in zip(months, windows)
        )
    )
    subs = normalize_subscriptions(subscriptions)
    start, end = F.col("sub_start_ts"), F.col("sub_end_ts")
    # Each paid, live plan is paired with the fixed list of months (a generator, not a
    # join) and kept for the months it overlaps.
    qualifying = (
        subs.where(
            start.isNotNull() & is_paid(F.col("subscription_type"), F.col("amount_paid")) & is_live(F.col("status"))
        )
        .select("customer_id", "sub_start_ts", "sub_end_ts", F.explode(month_bounds).alias("b"))
        .where((start <= F.col("b.e")) & (F.coalesce(end, F.col("b.e")) >= F.col("b.s")))
    )
    paid = qualifying.select(F.col("b.month").alias("month"), "customer_id").distinct()
    flagged = per_customer.join(
        paid.withColumnRenamed("customer_id", "paid_id").withColumnRenamed("month", "paid_month"),
        (per_customer["month"] == F.col("paid_month")) & per_customer["customer_id"].eqNullSafe(F.col("paid_id")),
        "left",
    )
    counts = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("sessions_in_window") >= min_sessions).alias("engaged"),
        F.count_if(F.col("paid_month").isNotNull()).alias("paid"),
    )
    spine = customers.sparkSession.range(1).select(F.explode(F.array(*(F.lit(m) for m in months))).alias("month"))
    # Null-safe, so no "month IS NOT NULL" is inferred and pushed down to re-parse starts.
    counts = counts.withColumnRenamed("month", "counted_month")
    joined = spine.join(counts, spine["month"].eqNullSafe(counts["counted_month"]), "left").select(
        "month",
        *(F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("active", "engaged", "paid")),
        distinct_customer_count(customers).alias("all_customers"),
    )
    return joined.select(
        "month", *_kpi_columns(F.col("active"), F.col("all_customers"), F.col("engaged"), F.col("paid"))
    )


def window_totals(
    sessions: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    min_sessions: int = ENGAGED_MIN_SESSIONS,
) -> DataFrame:
    """One row with the active, engaged, paid active and all customers of a window, from one scan of the sessions."""
    per_customer = sessions_per_customer(sessions_in_window(sessions, window))
    paid = paid_customers(subscription_flags(subscriptions, window))
    return (
        with_paid(per_customer, paid)
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count_if(F.col("sessions_in_window") >= min_sessions).alias("engaged"),
            F.count_if("is_paid").alias("paid"),
        )
        .withColumn("all_customers", distinct_customer_count(customers))
    )


def kpi_tables(totals: DataFrame, min_sessions: int = ENGAGED_MIN_SESSIONS) -> dict[str, DataFrame]:
    """kpi1, kpi2, kpi3 and their summary as metric/value rows, from the row of :func:`window_totals`."""
    row = totals.select(*_kpi_columns(*(F.col(k) for k in ("active", "all_customers", "engaged", "paid"))))
    rates = {
        ADOPTION_METRIC: "session_adoption_rate_pct",
        engaged_metric_name(min_sessions): "engaged_users_pct",
        PAID_METRIC: "paid_share_pct",
    }
    metrics = F.array(
        *(F.struct(F.lit(name).alias("metric"), F.col(rate).cast("double").alias("value")) for name, rate in rates.items())
    )
    return {
        "kpi1": row.select("customers_with_sessions", "all_customers", "session_adoption_rate_pct"),
        "kpi2": row.select("engaged_users", "active_users", "engaged_users_pct"),
        "kpi3": row.select("paid_active_customers", F.col("active_users").alias("active_customers"), "paid_share_pct"),
        "kpi_summary": row.select(F.inline(metrics)),
    }


def rolling_active_customers(sessions: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Customers active on each day of the window, in the 7 days and in the 30 days ending with it.

    A visit keeps a customer active for that many days or until the next visit begins its
    own span.  So the counts are running sums of spans that begin and end, and no visit is
    copied to all the days that it counts for.  A null customer id is one customer.
    """
    reach = AnalysisWindow(window.first_day - dt.timedelta(days=max(ACTIVE_SPANS) - 1), window.last_day)
    days = in_window(sessions, reach).select("customer_id", utc_date(F.col(START_TS)).alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    edges = F.array(
        *(
            F.struct(day.alias("day"), F.lit(span).alias("span"), F.lit(change).alias("change"))
            for span in ACTIVE_SPANS
            for day, change in ((F.col("day"), 1), (F.least(F.date_add("day", span), "following"), -1))
        )
    )
    changes = (
        days.withColumn("following", following).select(F.inline(edges)).groupBy("day")
        .agg(*(F.sum(F.when(F.col("span") == span, F.col("change"))).alias(f"change_{span}d") for span in ACTIVE_SPANS))
    )
    calendar = sessions.sparkSession.range(1).select(F.explode(F.sequence(reach.first_lit(), reach.last_lit())).alias("day"))
    # The running sums run over a bounded calendar.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    active = calendar.join(changes, "day", "left").select(
        "day", *(F.coalesce(F.sum(f"change_{s}d").over(upto), F.lit(0)).alias(f"active_{s}d") for s in ACTIVE_SPANS)
    )
    return active.where(F.col("day") >= window.first_lit()).withColumn(
        "stickiness_pct", percent(F.col("active_1d"), F.col("active_30d"))
    )


def cohort_retention(
    customers: DataFrame, sessions: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Share of each signup-month cohort active in each later month.

    A customer's cohort is the UTC month of its earliest ``signup_ts`` (null when it
    has none, a cohort of its own).  For every cohort and every month in ``months``
    from the cohort's month on (every month for the null cohort): the cohort's
    customers, those with a session that month, and the percentage.  Sessions of ids
    unknown to customers are not counted.

    ``months`` defaults to those in which some customer has a session in or after its
    signup month, so new months appear as they land and reset clocks add none.
    """
    cohorts = customers.groupBy("customer_id").agg(month_text(F.min("signup_ts")).alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    visits = (
        normalize_sessions(sessions)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", month_text(F.col(START_TS)).alias("month"))
        .distinct()
    )
    # At most one row per cohort and month; kept, as the list of months is taken from it too.
    active = materialize(
        visits.join(cohorts, "customer_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    )
    if months is None:
        month_list = active.where(F.col("month") >= F.col("cohort")).agg(F.collect_set("month")).scalar()
    else:
        month_list = F.array(*(F.lit(m) for m in months))
    grid = sizes.select("cohort", "cohort_customers", F.explode(month_list).alias("month"))
    grid = grid.where(F.col("cohort").isNull() | (F.col("month") >= F.col("cohort")))
    joined = grid.join(
        active.withColumnRenamed("cohort", "a_cohort").withColumnRenamed("month", "a_month"),
        grid["cohort"].eqNullSafe(F.col("a_cohort")) & (grid["month"] == F.col("a_month")),
        "left",
    )
    count = F.coalesce(F.col("active_customers"), F.lit(0)).cast("bigint")
    return joined.select(
        "cohort",
        "month",
        "cohort_customers",
        count.alias("active_customers"),
        percent(count, F.col("cohort_customers")).alias("retention_pct"),
    )


__all__ = [
    "adoption_rate",
    "engaged_share",
    "paid_share",
    "window_totals",
    "kpi_tables",
    "daily_kpis",
    "monthly_kpis",
    "customer_engagement_profile",
    "inactive_customers",
]
