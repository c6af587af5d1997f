"""Playback events from the current and the legacy client, conformed to one schema.

The two tables conflict in column names and types, so each is mapped to the
conformed schema with ``try_`` casts before a ``unionByName``; no schema merge
is attempted.  Deduplication deals the events by id and then keeps one row of
each by a keyed aggregate (``min_by``), whose two steps share one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.config import DEFAULT_WINDOW, TOP_N, AnalysisWindow
from cadence.functions.timestamps import month_text, strip_whitespace, utc_date

CONFORMED_COLUMNS = (
    "source",
    "event_id",
    "customer_id",
    "session_id",
    "track_id",
    "event_time",
    "event_type",
    "ms_played",
)

# Legacy action names that differ from the current event types.
LEGACY_ACTION_RENAMES = {"finish": "complete"}


def legacy_track_id(song_id: Column) -> Column:
    """Strip white space and one leading 'trk:', then read a decimal integer."""
    text = F.regexp_replace(strip_whitespace(song_id), r"^trk:", "")
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def legacy_ms_played(duration: Column) -> Column:
    """Decimal seconds text (optional trailing 's') to milliseconds, rounded half up."""
    text = F.regexp_replace(strip_whitespace(duration), r"\s*s$", "")
    seconds = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("decimal(38,9)"))
    return F.round(seconds * 1000, 0).try_cast("bigint")


def _legacy_event_type(action: Column) -> Column:
    lowered = F.lower(action)
    out = lowered
    for old, new in LEGACY_ACTION_RENAMES.items():
        out = F.when(lowered == old, F.lit(new)).otherwise(out)
    return out


def conform_current(events: DataFrame) -> DataFrame:
    """Current-schema events in the conformed schema, plus ``received_at`` for ordering."""
    return events.select(
        F.lit("current").alias("source"),
        F.col("event_id").cast("bigint"),
        F.col("customer_id").cast("bigint"),
        F.col("session_id").cast("bigint"),
        F.col("track_id").cast("bigint"),
        F.col("event_time").cast("timestamp"),
        F.lower("event_type").alias("event_type"),
        F.col("ms_played").cast("bigint"),
        F.col("received_at").cast("timestamp"),
    )


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Legacy-schema events in the conformed schema (``received_at`` is unknown)."""
    return legacy.select(
        F.lit("legacy").alias("source"),
        F.col("event_id").cast("bigint"),
        F.col("user_id").try_cast("bigint").alias("customer_id"),
        F.lit(None).cast("bigint").alias("session_id"),
        legacy_track_id(F.col("song_id").cast("string")).alias("track_id"),
        F.timestamp_millis(F.col("ts").try_cast("bigint")).alias("event_time"),
        _legacy_event_type(F.col("action")).alias("event_type"),
        legacy_ms_played(F.col("duration").cast("string")).alias("ms_played"),
        F.lit(None).cast("timestamp").alias("received_at"),
    )


def conformed_scan(events: DataFrame, legacy: DataFrame) -> DataFrame:
    """Every row of both tables in one schema, repeats kept."""
    return conform_current(events).unionByName(conform_legacy(legacy)).select(*CONFORMED_COLUMNS)


def conformed_events(
    events: DataFrame, legacy: DataFrame, columns: Sequence[str] = CONFORMED_COLUMNS
) -> DataFrame:
    """One row per event id: the current row first, earliest arrival among its repeats.

    ``columns`` names those to read and return; ``event_id`` is always returned.
    """
    both = conform_current(events).unionByName(conform_legacy(legacy)).repartition("event_id")
    values = [c for c in columns if c != "event_id"]
    priority = F.struct(
        (F.col("source") != "current").alias("legacy_first"),
        F.col("received_at").isNull().alias("no_arrival"),
        F.col("received_at"),
    )
    row = F.struct(*values)
    return (
        both.groupBy("event_id")
        .agg(F.min_by(row, priority).alias("r"))
        .select("event_id", *(F.col(f"r.{c}").alias(c) for c in values))
    )


def events_in_window(conformed: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    return conformed.where(window.contains_stored_instant(F.col("event_time")))


def customer_listening_time(conformed: DataFrame, window: AnalysisWindow = DEFAULT_WINDOW) -> DataFrame:
    """Events, listened milliseconds (positive plays only) and distinct tracks per customer."""
    ms = F.col("ms_played")
    return (
        events_in_window(conformed, window)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.sum(F.when(ms > 0, ms)), F.lit(0)).cast("bigint").alias("listened_ms"),
            F.count_distinct("track_id").alias("tracks"),
        )
    )


def top_tracks(
    conformed: DataFrame,
    tracks: DataFrame,
    artists: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    n: int = TOP_N,
) -> DataFrame:
    """The ``n`` most played tracks with title and artist; ties to the smaller track id.

    Plays are counted first; the catalog lookups join only the ``n`` winners.
    """
    plays = (
        events_in_window(conformed, window)
        .where((F.col("event_type") == "play") & F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    order = [F.col("plays").desc(), F.col("track_id").asc()]
    top = plays.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    # Track ids are unique in the catalog, so the broadcast side holds at most n rows.
    catalog = tracks.select("track_id", "title", "artist_id")
    names = artists.select("artist_id", F.col("name").alias("artist_name"))
    return (
        top.join(F.broadcast(catalog.join(top.select("track_id"), "track_id", "left_semi")), "track_id", "left")
        .join(names, "artist_id", "left")
        .select("rank", "track_id", "title", "artist_name", "plays")
    )


def listening_by_source(conformed: DataFrame) -> DataFrame:
    """Monthly playback volume per client generation, to follow the migration.

    One row per UTC month of ``event_time`` and source ('current' or 'legacy'):
    events, distinct non-null customers and milliseconds listened over positive
    plays.  Events without a time are left out.
    """
    day = utc_date(F.col("event_time"))
    ms = F.col("ms_played")
    return (
        conformed.where(F.col("event_time").isNotNull())
        .groupBy(F.format_string("%04d-%02d", F.year(day), F.month(day)).alias("month"), "source")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("customer_id").alias("customers"),
            F.coalesce(F.sum(F.when(ms > 0, ms)), F.lit(0)).cast("bigint").alias("listened_ms"),
        )
    )


def artist_monthly_listeners(conformed: DataFrame, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays, distinct listeners and listened milliseconds per UTC month and artist.

    Events whose track has no known artist form a group with a null artist, so none is lost.
    Events are first combined per month, track and customer, so a popular track joins the
    catalog with one row per listener.  Events without a track are dealt by customer in that join,
    as they would all meet in one task otherwise.
    """
    ms, play = F.col("ms_played"), F.col("event_type") == "play"
    per_listener = (
        conformed.where(F.col("event_time").isNotNull())
        .groupBy(month_text(F.col("event_time")).alias("month"), "track_id", "customer_id")
        .agg(F.count_if(play).alias("plays"), F.coalesce(F.sum(F.when(ms > 0, ms)), F.lit(0)).alias("listened_ms"))
    )
    dealt = per_listener.withColumn("dealt_by", F.coalesce("track_id", "customer_id"))
    catalog = tracks.select("track_id", "artist_id", F.col("track_id").alias("dealt_by"))
    per_artist = (
        dealt.join(catalog, ["track_id", "dealt_by"], "left").groupBy("month", "artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.count_distinct(F.when(F.col("plays") > 0, F.col("customer_id"))).alias("listeners"),
            F.sum("listened_ms").alias("listened_ms"),
        )
    )
    names = artists.select("artist_id", F.col("name").alias("artist_name"))
    return per_artist.join(names, "artist_id", "left").select(
        "month", "artist_id", "artist_name", "plays", "listeners", "listened_ms"
    )
