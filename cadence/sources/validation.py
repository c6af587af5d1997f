"""Checks run on the raw inputs before any analysis: readability, columns, sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

# Columns the KPI jobs need, per input table.
REQUIRED_COLUMNS = {
    "sessions": ("session_id", "customer_id", "start_timestamp"),
    "customers": ("customer_id",),
    "subscriptions": (
        "customer_id",
        "effective_start_date",
        "effective_end_date",
        "subscription_type",
        "amount_paid",
        "status",
    ),
}

VALIDATION_SCHEMA = "table string, rows bigint, columns int, ok boolean"
PROFILE_SCHEMA = "table string, column string, type string, present boolean, nulls bigint, required boolean"


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet input, or ``None`` when it cannot be resolved or its footers read."""
    try:
        df = spark.read.parquet(path)
        df.schema  # resolve footers now, so a broken input is reported here
        return df
    except (AnalysisException, Py4JJavaError):
        return None


def validate_tables(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """One row per input: row count, top-level column count and whether it is usable.

    Counts run as one union of global aggregates; an unreadable input still gets a
    row, with null counts and ``ok`` false.
    """
    parts = []
    for name, df in tables.items():
        if df is None:
            parts.append(
                spark.range(1).select(
                    F.lit(name).alias("table"),
                    F.lit(None).cast("bigint").alias("rows"),
                    F.lit(None).cast("int").alias("columns"),
                    F.lit(False).alias("ok"),
                )
            )
        else:
            parts.append(
                df.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("table"),
                    "rows",
                    F.lit(len(df.columns)).cast("int").alias("columns"),
                    (F.col("rows") > 0).alias("ok"),
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def profile_columns(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Type, presence and null count of every column, plus rows for missing required ones.

    Null counts of a table come from one aggregate of ``count_if(isnull)`` over all its
    columns, unpivoted into rows.
    """
    parts = []
    for name, df in tables.items():
        wanted = set(required.get(name, ()))
        if df.columns:
            counts = df.agg(
                *(F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns))
            )
            stacked = counts.select(
                F.explode(
                    F.array(
                        *(
                            F.struct(
                                F.lit(c).alias("column"),
                                F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                                F.col(f"n{i}").alias("nulls"),
                                F.lit(c in wanted).alias("required"),
                            )
                            for i, c in enumerate(df.columns)
                        )
                    )
                ).alias("p")
            ).select(
                F.lit(name).alias("table"),
                "p.column",
                "p.type",
                F.lit(True).alias("present"),
                "p.nulls",
                "p.required",
            )
            parts.append(stacked)
        missing = [c for c in required.get(name, ()) if c not in df.columns]
        if missing:
            rows = [(name, c, None, False, None, True) for c in missing]
            parts.append(spark.createDataFrame(rows, PROFILE_SCHEMA))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def source_manifest(df: DataFrame) -> DataFrame:
    """Rows per data file feeding ``df``, as the file reader reports the path."""
    return df.select(F.col("_metadata.file_path").alias("file")).groupBy("file").agg(
        F.count(F.lit(1)).alias("rows")
    )


def time_columns(spark: SparkSession, tables: Mapping[str, DataFrame], explicit: str | None = None) -> DataFrame:
    """The detected session-start column of each table (null when none matches)."""
    from cadence.functions.timestamps import detect_time_column

    rows = [(name, detect_time_column(df.columns, explicit)) for name, df in tables.items()]
    return spark.createDataFrame(rows, T.StructType([
        T.StructField("table", T.StringType()),
        T.StructField("time_column", T.StringType()),
    ]))
