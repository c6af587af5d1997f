"""Loading sessions delivery by delivery: land the rows, merge them, and log what each one changed.

A location holds the landed rows (``sessions/YYYY/MM/``), the versions of the curated table and a
ledger with one row per finished delivery.  The ledger row is written last.  A delivery that failed
halfway has none, so loading it again replaces its landed rows and merges it into the table that the
delivery before it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import month_window
from cadence.functions.timestamps import month_text
from cadence.plans.jobs import curated_sessions, default_buckets, write_merged
from cadence.sources.sinks import land_monthly
from cadence.sources.storage import child_folders, new_work_dir

LEDGER = "delivery string, rows bigint, skipped bigint, inserted bigint, updated bigint, table_rows bigint, version string"


def delivery_log(spark: SparkSession, location: str) -> DataFrame:
    """The finished deliveries at ``location``: rows read, skipped, inserted and updated, and the table's size."""
    if not child_folders(spark, f"{location}/ledger", "*/_SUCCESS"):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).option("recursiveFileLookup", "true").parquet(f"{location}/ledger")


def load_delivery(
    spark: SparkSession, rows: DataFrame, delivery: str, location: str, buckets: int | None = None, database: str = "default"
) -> bool:
    """Land one delivery, merge it into the curated table and log it; whether there was anything to do.

    ``delivery`` names it, for instance by its month, and a finished one is not loaded again.  Names
    must sort in the order of loading.  Corrections come as deliveries of their own.
    """
    location = location.rstrip("/")
    if delivery in child_folders(spark, f"{location}/ledger", "*/_SUCCESS"):
        return False
    land_monthly(rows, f"{location}/sessions", new_work_dir(spark, "delivery_staged"), delivery)
    last = delivery_log(spark, location).agg(F.max_by(F.struct("version", "table_rows"), "delivery").alias("last")).first()["last"]
    stored = curated_sessions(spark, location, database, last.version) if last else None
    version = write_merged(spark, stored, rows, location, buckets or default_buckets(spark), database)
    table_rows = curated_sessions(spark, location, database, version).count()
    read = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("session_id").isNull()).alias("skipped"),
        F.count_distinct("session_id").alias("sessions"),
    ).first()
    inserted = table_rows - (last.table_rows if last else 0)
    entry = [(delivery, read.rows, read.skipped, inserted, read.sessions - inserted, table_rows, version)]
    spark.createDataFrame(entry, LEDGER).coalesce(1).write.mode("overwrite").parquet(f"{location}/ledger/{delivery}")
    return True


def monthly_deliveries(sessions: DataFrame) -> dict[str, DataFrame]:
    """The rows of every UTC month of arrival, in order; only the months' names reach the Spark driver."""
    months = sorted(r.month for r in sessions.select(month_text(F.col("ingested_at")).alias("month")).distinct().collect())
    return {month: sessions.where(month_window(month).contains_stored_instant(F.col("ingested_at"))) for month in months}


def load_months(spark: SparkSession, sessions: DataFrame, location: str, **options) -> DataFrame:
    """Load the rows of every UTC month of arrival as a delivery of its own; returns the log."""
    for month, arrived in monthly_deliveries(sessions).items():
        load_delivery(spark, arrived, month, location, **options)
    return delivery_log(spark, location)
