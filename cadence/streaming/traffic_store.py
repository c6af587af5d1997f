"""A stream that keeps the 5-minute series right when sessions arrive late, and raises alerts as it goes.

Windows close once the newest start is an hour past their end.  The plain stream drops what comes
later; here each micro-batch adds its counts per window and customer to a store, and every window
that it closes or changes is counted again from there.  All folders carry the number of the
micro-batch and are replaced when a restart repeats it, so no row is lost or counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.config import BASELINE_WINDOWS, WATERMARK_DELAY, WINDOW_MINUTES
from cadence.functions.timestamps import tumbling_window_start, utc_date
from cadence.operators.sessions import START_TS, normalize_sessions
from cadence.operators.traffic import COUNT_COLUMNS, spike_history
from cadence.sources.storage import child_folders
from cadence.streaming.session_stream import read_session_stream

CELLS = "window_start timestamp, customer_id bigint, sessions bigint, late_sessions bigint, newest timestamp, batch int, day date"
NEWEST = "newest timestamp, batch int"
CHANGES = "window_start timestamp, window_end timestamp, sessions bigint, customers bigint, late_sessions bigint, batch int"
ALERTS = "kind string, window_end timestamp, raised_at timestamp, sessions bigint, recent_p95 double, batch int"


def _minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {n} MINUTES")


@dataclass(frozen=True)
class TrafficStore:
    """Counts, series and alerts below ``location``.

    The series can be read at any time.  An alert states what was known when its window closed;
    later corrections of the series do not change it.
    """

    location: str
    silence_minutes: int = 15

    def _read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        if not child_folders(spark, f"{self.location}/{name}", "batch=*/_SUCCESS"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.location}/{name}")

    def series(self, spark: SparkSession) -> DataFrame:
        """The closed windows as last counted, with the late sessions among theirs."""
        changes = self._read(spark, "changes", CHANGES)
        row = F.struct(*(c for c in changes.columns if c not in ("window_start", "batch")))
        return changes.groupBy("window_start").agg(F.max_by(row, "batch").alias("r")).select("window_start", "r.*")

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Spikes and silences in the order they were raised, one row each."""
        return self._read(spark, "alerts", ALERTS).drop("batch")

    def absorb(self, sessions: DataFrame, batch: int) -> None:
        """Add one micro-batch of session rows; those without a start are ignored."""
        spark = sessions.sparkSession
        closed_before = self._closed(spark, batch - 1)
        end = F.col("window_start") + _minutes(WINDOW_MINUTES)
        cells = (
            normalize_sessions(sessions)
            .groupBy(tumbling_window_start(F.col(START_TS), WINDOW_MINUTES).alias("window_start"), "customer_id")
            .agg(F.count(F.lit(1)).alias("sessions"), F.max(START_TS).alias("newest")).where(F.col("newest").isNotNull())
            .withColumns({"late_sessions": F.when(end <= closed_before, F.col("sessions")).otherwise(0), "day": utc_date(F.col("window_start"))})
        )
        cells.write.mode("overwrite").partitionBy("day").parquet(f"{self.location}/cells/batch={batch}")
        stored = self._read(spark, "cells", CELLS).where(F.col("batch") == batch)
        stored.agg(F.max("newest").alias("newest")).write.mode("overwrite").parquet(f"{self.location}/newest/batch={batch}")
        self._count_windows(spark, batch, closed_before, self._closed(spark, batch))

    def _closed(self, spark: SparkSession, batch: int) -> Column:
        """Up to when windows are closed after ``batch``."""
        newest = self._read(spark, "newest", NEWEST).where(F.col("batch") <= batch).agg(F.max("newest")).first()[0]
        if newest is None:
            return F.timestamp_seconds(F.lit(-(10**10)))  # before any session
        return F.lit(newest) - F.expr(f"INTERVAL {WATERMARK_DELAY}")

    def _count_windows(self, spark: SparkSession, batch: int, before: Column, now: Column) -> None:
        cells = self._read(spark, "cells", CELLS).where(F.col("batch") <= batch).withColumn("window_end", F.col("window_start") + _minutes(WINDOW_MINUTES))
        # The calendar bounds the days; naming them keeps the scan from reading any other.
        days = [r.day for r in cells.where(F.col("batch") == batch).select("day").distinct().collect()]
        touched = F.col("day").isin(days) | (F.col("day") >= F.date_sub(utc_date(before), 1))
        changed = (
            cells.where(touched & (F.col("window_end") <= now)).groupBy("window_start", "window_end")
            .agg(
                F.sum("sessions").alias("sessions"), F.count_distinct("customer_id").alias("customers"),
                F.sum("late_sessions").alias("late_sessions"), F.max("batch").alias("last"),
            )
            .where((F.col("last") == batch) | (F.col("window_end") > before)).drop("last")
        )
        changed.write.mode("overwrite").parquet(f"{self.location}/changes/batch={batch}")
        self._raise_alerts(spark, batch, before, now)

    def _raise_alerts(self, spark: SparkSession, batch: int, before: Column, now: Column) -> None:
        """Alerts for the windows closed by this micro-batch, next to those just before them."""
        known = self._read(spark, "changes", CHANGES)
        new = known.where((F.col("batch") == batch) & (F.col("window_end") > before)).select(*COUNT_COLUMNS)
        recent = self.series(spark).where(F.col("window_end") <= before).orderBy(F.desc("window_start")).limit(BASELINE_WINDOWS)
        windows = recent.select(*COUNT_COLUMNS).unionByName(new)
        spikes = spike_history(windows).where(F.col("spike_flag") & (F.col("window_end") > before)).select(
            F.lit("spike").alias("kind"), "window_end", F.col("window_end").alias("raised_at"), "sessions", "recent_p95"
        )
        due = F.col("window_end") + _minutes(self.silence_minutes)
        following = F.lead("window_start").over(Window.orderBy("window_start"))
        silences = windows.select("window_end", due.alias("raised_at"), following.alias("following")).where(
            (F.coalesce("following", "raised_at") >= F.col("raised_at")) & (F.col("raised_at") <= now) & (F.col("raised_at") > before)
        ).select(F.lit("silence").alias("kind"), "window_end", "raised_at", F.lit(None).cast("bigint").alias("sessions"), F.lit(None).cast("double").alias("recent_p95"))
        spikes.unionByName(silences).coalesce(1).write.mode("overwrite").parquet(f"{self.location}/alerts/batch={batch}")


def run_traffic_store(
    spark: SparkSession, source: str, schema: T.StructType, store: TrafficStore, glob: str | None = None,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
):
    """Take the session files that are new below ``source`` into the store; returns the ended query.

    With ``processing_time`` the query keeps running on that trigger and is returned at once.
    """
    query = (
        read_session_stream(spark, source, schema, glob, max_files_per_trigger).writeStream.foreachBatch(store.absorb)
        .option("checkpointLocation", f"{store.location}/_checkpoint")
        .trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()
    )
    if not processing_time:
        query.awaitTermination()
    return query
