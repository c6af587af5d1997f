"""Input checks: unreadable and empty tables, missing required columns, file manifest."""

from __future__ import annotations

import os
import tempfile

from cadence.sources import validation
from cadence.sources.tables import TableSource

from .conftest import data_dir


def test_unreadable_and_empty_inputs_are_reported(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    empty_path = os.path.join(work, "empty.parquet")
    spark.createDataFrame([], "a bigint, b string").write.parquet(empty_path)
    tables = {
        "customers": validation.try_read(spark, TableSource(data_dir("sf0.01")).path("customers")),
        "missing": validation.try_read(spark, os.path.join(work, "nothing_here.parquet")),
        "empty": validation.try_read(spark, empty_path),
    }
    rows = {r.table: r for r in validation.validate_tables(spark, tables).collect()}
    assert rows["customers"].ok and rows["customers"].rows > 0 and rows["customers"].columns == 6
    assert (rows["missing"].rows, rows["missing"].columns, rows["missing"].ok) == (None, None, False)
    assert (rows["empty"].rows, rows["empty"].columns, rows["empty"].ok) == (0, 2, False)


def test_profile_reports_types_nulls_and_missing_columns(spark):
    df = spark.createDataFrame(
        [(1, None, "x"), (None, None, "y"), (3, "a", None)], "session_id bigint, customer_id string, other string"
    )
    rows = {(r.table, r.column): r for r in validation.profile_columns(spark, {"sessions": df}).collect()}
    assert rows[("sessions", "session_id")].type == "bigint" and rows[("sessions", "session_id")].nulls == 1
    assert rows[("sessions", "customer_id")].nulls == 2 and rows[("sessions", "customer_id")].required
    assert not rows[("sessions", "other")].required and rows[("sessions", "other")].present
    missing = rows[("sessions", "start_timestamp")]
    assert (missing.present, missing.type, missing.nulls, missing.required) == (False, None, None, True)


def test_manifest_rows_sum_to_table(spark):
    src = TableSource(data_dir("sf0.01"))
    df = src.read(spark, "sessions")
    manifest = validation.source_manifest(df).collect()
    assert sum(r.rows for r in manifest) == df.count()
    assert all(r.file.endswith(".parquet") for r in manifest)


def test_read_conformed_tolerates_type_and_name_drift(spark):
    from pyspark.sql import types as T

    from cadence.sources.tables import read_conformed

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    old, new = os.path.join(work, "old"), os.path.join(work, "new")
    spark.createDataFrame([("7", "12.5", "x"), ("oops", None, "y")], "user_id string, value string, extra string").write.parquet(old)
    spark.createDataFrame([(8, 3.0)], "customer_id bigint, value double").write.parquet(new)
    schema = T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("missing", T.StringType()),
        ]
    )
    df = read_conformed(spark, [old, new], schema, renames={"user_id": "customer_id"}, source_column="path")
    rows = sorted((r.customer_id, r.value, r.missing, r.path.endswith("new")) for r in df.collect() if r.customer_id)
    assert df.columns == ["customer_id", "value", "missing", "path"]
    assert rows == [(7, 12.5, None, False), (8, 3.0, None, True)]
    assert df.count() == 3
