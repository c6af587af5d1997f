"""Column expressions that turn mixed-format session start values into instants.

Session starts arrive as text in several encodings: ISO-8601 with or without an
offset, a bare date, white-space padding, and all-digit epochs in seconds,
milliseconds, microseconds or nanoseconds.  Everything here is a built-in Spark
expression, so parsing stays inside whole-stage code generation, and the result
never depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column names accepted as the session start, in order of preference.
TIME_COLUMN_CANDIDATES = (
    "session_start",
    "start_time",
    "started_at",
    "session_ts",
    "ts",
    "timestamp",
    "start_timestamp",
)

# ISO-8601 text: a date, an optional time with up to six fraction digits, and an
# optional Z or +hh:mm / -hh:mm offset.
ISO_BODY = r"\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?"
ISO_PATTERN = rf"^{ISO_BODY}$"
DIGITS_PATTERN = r"^[0-9]+$"
# The same shapes with surrounding white space allowed, for raw (unstripped) text.
PADDED_ISO_PATTERN = rf"^\s*{ISO_BODY}\s*$"
PADDED_DIGITS_PATTERN = r"^\s*[0-9]+\s*$"
OFFSET_AT_END = r"(?:Z|[+-]\d{2}:\d{2})\s*$"
WHITESPACE = " \t\n\r\f\u000b"

# Epoch magnitude tiers: below 1e11 seconds, below 1e14 milliseconds, below 1e17
# microseconds, otherwise nanoseconds.
SECONDS_BELOW = 10**11
MILLIS_BELOW = 10**14
MICROS_BELOW = 10**17

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400_000_000


def detect_time_column(columns: Iterable[str], explicit: str | None = None) -> str | None:
    """Return the session-start column among ``columns``, spelled as in the table.

    An explicit name wins when it exists (compared case-insensitively); otherwise the
    first candidate of :data:`TIME_COLUMN_CANDIDATES` that matches is chosen.
    """
    by_lower: dict[str, str] = {}
    for name in columns:
        by_lower.setdefault(name.lower(), name)
    if explicit is not None:
        return by_lower.get(explicit.lower())
    for candidate in TIME_COLUMN_CANDIDATES:
        if candidate in by_lower:
            return by_lower[candidate]
    return None


def require_time_column(df: DataFrame, explicit: str | None = None) -> str:
    """Like :func:`detect_time_column`, but raise ``ValueError`` naming the columns."""
    found = detect_time_column(df.columns, explicit)
    if found is None:
        wanted = explicit if explicit is not None else ", ".join(TIME_COLUMN_CANDIDATES)
        raise ValueError(f"cannot tell when sessions start: none of {wanted} is among the columns {df.columns}")
    return found


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.btrim(c, F.lit(WHITESPACE))


def epoch_to_timestamp(n: Column) -> Column:
    """Interpret a non-negative integer as an epoch, choosing the unit by magnitude.

    Nanoseconds are truncated to microseconds; fractions are never rounded.
    Negative or null input gives null.
    """
    n = n.cast("bigint")
    return (
        F.when(n < 0, F.lit(None).cast("timestamp"))
        .when(n < SECONDS_BELOW, F.timestamp_seconds(n))
        .when(n < MILLIS_BELOW, F.timestamp_millis(n))
        .when(n < MICROS_BELOW, F.timestamp_micros(n))
        .otherwise(F.timestamp_micros(F.call_function("div", n, F.lit(1000))))
    )


def digits_to_timestamp(text: Column) -> Column:
    """All-digit text as an epoch; overflow beyond bigint gives null.

    The cast itself ignores surrounding white space.
    """
    return epoch_to_timestamp(text.try_cast("bigint"))


def _iso_cast(text: Column) -> Column:
    """Validated ISO text to an instant with Spark's own timestamp cast.

    The 'T' separator is unified to a blank, a bare date gets its midnight and a
    missing offset is written as Z, so the wall time is read as UTC whatever the
    session time zone.  The cast rejects impossible dates (and a 60th second),
    giving null.
    """
    t = strip_whitespace(text)
    has_time = F.substring(t, 11, 1).isin(" ", "T")
    body = F.when(has_time, F.translate(t, "T", " ")).otherwise(
        F.concat(F.substring(t, 1, 10), F.lit(" 00:00:00"), F.substring(t, 11, 6))
    )
    zoned = F.when(text.rlike(OFFSET_AT_END), body).otherwise(F.concat(body, F.lit("Z")))
    return zoned.try_cast("timestamp")


def iso_to_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text (surrounding white space allowed) as an instant.

    Without an offset the wall time is UTC; with one it is converted to UTC.  A date
    alone is its midnight.  Impossible dates and any other text give null.
    """
    return F.when(text.rlike(PADDED_ISO_PATTERN), _iso_cast(text))


def text_to_timestamp(raw: Column) -> Column:
    """Mixed-format start text to an instant: digits are epochs, the rest ISO text.

    Each branch is gated by one anchored pattern and then parsed by a cast, so the
    raw text is scanned a fixed, small number of times per row.
    """
    return F.when(raw.rlike(PADDED_DIGITS_PATTERN), digits_to_timestamp(raw)).otherwise(iso_to_timestamp(raw))


def to_instant(c: Column, data_type: T.DataType) -> Column:
    """Normalise a start column of any supported type to a ``TimestampType`` instant."""
    if isinstance(data_type, T.StringType):
        return text_to_timestamp(c)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return epoch_to_timestamp(c)
    if isinstance(data_type, T.TimestampType):
        return c
    if isinstance(data_type, (T.TimestampNTZType, T.DateType)):
        # Wall-clock values without a zone are read as UTC.
        return iso_to_timestamp(c.cast("string"))
    return text_to_timestamp(c.cast("string"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def month_text(ts: Column) -> Column:
    """UTC month of an instant as 'yyyy-MM'; null stays null."""
    day = utc_date(ts)
    return F.when(day.isNotNull(), F.format_string("%04d-%02d", F.year(day), F.month(day)))


def utc_midnight(day: Column) -> Column:
    """The instant of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * MICROS_PER_DAY)


def tumbling_window_start(ts: Column, minutes: int) -> Column:
    """Start of the epoch-aligned window of ``minutes`` that holds ``ts``."""
    size = minutes * 60 * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def session_start_column(df: DataFrame, column: str | None = None) -> Column:
    """The normalised start expression for ``df``'s detected (or named) time column."""
    name = require_time_column(df, column)
    return to_instant(F.col(name), df.schema[name].dataType)
