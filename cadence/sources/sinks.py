"""Publishing gold tables and landing raw files.

Gold tables are written with ``mode("overwrite")`` so that publishing again
replaces rather than appends.  With the default Parquet format the overwrite is
not transactional (a reader during the write may see a partial table); a
transactional table format can be passed as ``fmt`` where one is installed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators.curation import month_folder
from cadence.operators.sessions import START_TS, normalize_sessions
from cadence.sources.storage import child_folders

UNPARSED_FOLDER = "unparsed"


def publish(
    tables: Mapping[str, DataFrame],
    location: str,
    fmt: str = "parquet",
    database: str | None = None,
) -> dict[str, str]:
    """Write each table to ``{location}/{name}``, replacing any earlier version.

    With ``database`` each table is also registered in the catalog as
    ``{database}.{name}`` over that path.  Returns the written paths by name.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{location.rstrip('/')}/{name}"
        writer = df.write.format(fmt).mode("overwrite")
        if database is None:
            writer.save(path)
        else:
            writer.option("path", path).saveAsTable(f"{database}.{name}")
        paths[name] = path
    return paths


def read_gold(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a published table or a file-sink output as a batch table.

    For a streaming file-sink folder the reader follows the sink's commit log, so
    files of an unfinished batch are never visible.
    """
    return spark.read.format(fmt).load(path)


def land_monthly(sessions: DataFrame, root: str, staging: str, delivery: str | None = None) -> None:
    """Add every session row, unchanged, to the files under ``root/YYYY/MM/`` by its UTC start.

    Rows whose start cannot be parsed go under ``root/unparsed/``.  The rows are staged by
    month in one pass, large months spread over several tasks, and each month is then
    written to its folder by Spark; no file is moved, which object stores would copy.

    A named ``delivery`` has folders of its own below the months, so landing it again
    replaces its rows; without a name the rows are added each time.
    """
    spark = sessions.sparkSession
    year, month = month_folder(F.col(START_TS))
    folder = F.when(year.isNotNull(), F.format_string("%04d-%02d", year, month)).otherwise(F.lit(UNPARSED_FOLDER))
    keyed = normalize_sessions(sessions).select(*sessions.columns, folder.alias("_folder"))
    keyed.hint("rebalance", F.col("_folder")).write.partitionBy("_folder").parquet(staging)
    for name in child_folders(spark, staging, "_folder=*/*"):
        target = f"{root.rstrip('/')}/{name.removeprefix('_folder=').replace('-', '/')}"
        rows = spark.read.parquet(f"{staging}/{name}").write
        if delivery is None:
            rows.mode("append").parquet(target)
        else:
            rows.mode("overwrite").parquet(f"{target}/delivery-{delivery}")


def folder_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per ``YYYY/MM`` folder (year and month null for the unparsed one), read back
    recursively from ``root``."""
    df = spark.read.option("recursiveFileLookup", "true").parquet(root)
    pattern = r"/(\d{4})/(\d{2})/(?:delivery-[^/]+/)?[^/]+$"
    path = F.col("_metadata.file_path")
    return (
        df.select(
            F.regexp_extract(path, pattern, 1).alias("y"),
            F.regexp_extract(path, pattern, 2).alias("m"),
        )
        .groupBy("y", "m")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.when(F.col("y") != "", F.col("y").cast("int")).alias("year"),
            F.when(F.col("m") != "", F.col("m").cast("int")).alias("month"),
            "rows",
        )
    )
