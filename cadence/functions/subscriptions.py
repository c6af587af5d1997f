"""Predicates of the paid-share KPI over subscription rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plan names containing this marker, in any case, are free plans.
FREE_MARKER = "free"
# Status values, compared lower-cased and untrimmed, that keep a plan live.
LIVE_STATUSES = ("active", "trialing")


def overlaps(start: Column, end: Column, window_start: Column, window_end: Column) -> Column:
    """The interval [start, end] touches [window_start, window_end]; a null end is open.

    A null start never overlaps.  The result is never null.
    """
    return F.coalesce(
        start.isNotNull() & (start <= window_end) & (F.coalesce(end, window_end) >= window_start),
        F.lit(False),
    )


def is_paid(subscription_type: Column, amount_paid: Column, free_marker: str = FREE_MARKER) -> Column:
    """The plan type decides when present; only a null type falls back to amount > 0."""
    return F.when(
        subscription_type.isNotNull(),
        ~F.lower(subscription_type).contains(free_marker),
    ).otherwise(F.coalesce(amount_paid.cast("double") > 0, F.lit(False)))


def is_live(status: Column, live_statuses: Sequence[str] = LIVE_STATUSES) -> Column:
    """A null status is live; otherwise the lower-cased status must be a live one."""
    return F.when(status.isNull(), F.lit(True)).otherwise(
        F.coalesce(F.lower(status).isin(*live_statuses), F.lit(False))
    )
