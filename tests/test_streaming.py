"""The 5-minute stream over successive file drops, on one checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cadence.plans.jobs import stream_session_counts

SCHEMA = "session_id bigint, customer_id bigint, start_timestamp string, device string, duration_sec int, ingested_at timestamp"


def _rows(times, landed, first_id):
    return [
        (first_id + i, 100 + i, f"2025-08-01 {t}:00", "ios", 60, landed)
        for i, t in enumerate(times)
    ]


def _windows(spark, path):
    return {
        (r.window_start.strftime("%H:%M"), r.sessions)
        for r in spark.read.parquet(path).collect()
    }


def test_tables_stored_as_one_file_or_as_nested_folders_stream_alike(spark):
    rows = spark.createDataFrame(_rows(["08:00", "08:01", "12:00"], dt.datetime(2025, 8, 1, 13), 1), SCHEMA)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows.repartition(3).write.parquet(f"{root}/folder/sessions.parquet/2025/08")
    rows.coalesce(1).write.parquet(f"{root}/staged")
    os.mkdir(f"{root}/file")
    part = next(name for name in os.listdir(f"{root}/staged") if name.endswith(".parquet"))
    os.link(f"{root}/staged/{part}", f"{root}/file/sessions.parquet")
    found = [_windows(spark, stream_session_counts(spark, f"{root}/{kind}").paths.output) for kind in ("folder", "file")]
    assert found == [{("08:00", 2)}] * 2
