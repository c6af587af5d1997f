"""Reading the landing-zone tables.

A :class:`TableSource` names where each table lives.  Reads are plain Parquet
scans, so column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSION_COLUMNS = ("session_id", "customer_id", "start_timestamp", "device", "duration_sec", "ingested_at")


@dataclass(frozen=True)
class TableSource:
    """Tables stored as ``{root}/{name}{suffix}``: one Parquet file or folder each."""

    root: str
    suffix: str = ".parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def read(self, spark: SparkSession, name: str, recursive: bool = False) -> DataFrame:
        return read_table(spark, self.path(name), recursive=recursive)


def read_table(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Read one Parquet file or folder.

    With ``recursive`` every file under the folder tree is read and folder names add
    no columns (no partition discovery), which suits ``YYYY/MM/`` layouts.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def read_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file under ``root``, each row once, without folder-derived columns."""
    return read_table(spark, root, recursive=True)


def conform_to(df: DataFrame, schema: T.StructType, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: matching columns (after ``renames``, compared
    case-insensitively) are converted with ``try_cast``, so a value of the wrong type
    becomes null instead of failing the read; absent columns are null."""
    renames = {k.lower(): v for k, v in (renames or {}).items()}
    present: dict[str, str] = {}
    for name in df.columns:
        present.setdefault(renames.get(name.lower(), name).lower(), name)
    columns = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        value = F.col(f"`{source}`").try_cast(field.dataType) if source else F.lit(None).cast(field.dataType)
        columns.append(value.alias(field.name))
    return df.select(*columns)


def read_conformed(
    spark: SparkSession,
    paths: Sequence[str],
    schema: T.StructType,
    renames: Mapping[str, str] | None = None,
    source_column: str | None = None,
) -> DataFrame:
    """Read file groups whose schemas disagree (names, types, missing columns) as one table.

    Each group is read with its own footer schema and conformed to ``schema`` before a
    ``unionByName``; no schema merge is attempted, so conflicting types never fail the
    scan.  With ``source_column`` each row records the path it came from.
    """
    parts = []
    for path in paths:
        part = conform_to(read_table(spark, path, recursive=True), schema, renames)
        if source_column:
            part = part.withColumn(source_column, F.lit(path))
        parts.append(part)
    if not parts:
        raise ValueError("no paths to read")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
