"""Parameters shared by the jobs, with the defaults the engagement reports use."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ENGAGED_MIN_SESSIONS = 80
FORWARD_MIN_SESSIONS = 40
WINDOW_MINUTES = 5
WATERMARK_DELAY = "1 hour"
BASELINE_WINDOWS = 12
SPIKE_PERCENTILE = 0.95
SPLIT_SEED = 42
TRAIN_PERCENT = 80
DEFAULT_THRESHOLD = 80.0
TOP_CUSTOMERS = 20
TOP_N = 10


@dataclass(frozen=True)
class AnalysisWindow:
    """An inclusive range of whole UTC days.

    Sessions count when their UTC date lies within ``first_day`` .. ``last_day``.
    Subscriptions are compared with the instants ``start_instant`` (midnight at the
    start of the first day) and ``end_instant`` (midnight at the start of the last day).
    """

    first_day: dt.date
    last_day: dt.date

    @classmethod
    def of(cls, first: str, last: str) -> AnalysisWindow:
        return cls(dt.date.fromisoformat(first), dt.date.fromisoformat(last))

    def days(self) -> list[dt.date]:
        n = (self.last_day - self.first_day).days + 1
        return [self.first_day + dt.timedelta(days=i) for i in range(n)]

    def first_lit(self) -> Column:
        return F.lit(self.first_day)

    def last_lit(self) -> Column:
        return F.lit(self.last_day)

    def start_instant(self) -> Column:
        return _midnight(self.first_day)

    def end_instant(self) -> Column:
        return _midnight(self.last_day)

    def contains_day(self, day: Column) -> Column:
        return (day >= self.first_lit()) & (day <= self.last_lit())

    def contains_stored_instant(self, ts: Column) -> Column:
        """Whether a stored timestamp column falls on a UTC day of the window.

        Plain comparisons with constant instants, which Parquet scans can use to skip
        row groups when ``ts`` is a column of the file.
        """
        end = _midnight(self.last_day + dt.timedelta(days=1))
        return (ts >= self.start_instant()) & (ts < end)

    def contains_instant(self, ts: Column) -> Column:
        """Whether an instant falls on a UTC day of the window; null stays null.

        Written as |2m - (lo + hi)| <= hi - lo over epoch microseconds, which is the
        same as lo <= m <= hi but refers to ``ts`` once, so an expensive expression
        behind ``ts`` is evaluated once per row.
        """
        lo = _epoch_micros(self.first_day)
        hi = _epoch_micros(self.last_day + dt.timedelta(days=1)) - 1
        m = F.unix_micros(ts)
        return F.abs(F.lit(2) * m - F.lit(lo + hi)) <= F.lit(hi - lo)


def _epoch_micros(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86_400_000_000


def _midnight(day: dt.date) -> Column:
    return F.timestamp_micros(F.lit(_epoch_micros(day)))


DEFAULT_WINDOW = AnalysisWindow.of("2025-07-01", "2025-08-31")
LABEL_WINDOW = AnalysisWindow.of("2025-09-01", "2025-09-30")
# Calendar months of the session span, for month-over-month KPIs.
SESSION_MONTHS = ("2025-06", "2025-07", "2025-08", "2025-09")


def month_window(month: str) -> AnalysisWindow:
    """The whole calendar month ``yyyy-MM`` as an analysis window."""
    year, mon = (int(p) for p in month.split("-"))
    first = dt.date(year, mon, 1)
    nxt = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return AnalysisWindow(first, nxt - dt.timedelta(days=1))
