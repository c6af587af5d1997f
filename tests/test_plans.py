"""Physical plans keep the work in the JVM, prune columns and aggregate before shuffling."""

from __future__ import annotations

import pytest

from cadence.plans import queries

from .conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(queries.adoption_rate(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<customer_id:bigint,start_timestamp:string>" in text
    assert "device" not in text.split("ReadSchema")[1].split("\n")[0]


def test_per_customer_counts_aggregate_before_the_shuffle(spark):
    df = queries.sessions_per_customer(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_count" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", ["adoption_rate", "paid_share", "threshold_sweep", "holdout_metrics", "scored_customers"])
def test_no_cartesian_products(spark, name):
    text = getattr(queries, name)(spark, data_dir("sf0.01"))._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_window_filter_parses_once(spark):
    from pyspark.sql import functions as F

    from cadence.functions.timestamps import text_to_timestamp

    raw = spark.createDataFrame([("2025-07-01",)], "start_timestamp string")
    one_parse = raw.select(text_to_timestamp(F.col("start_timestamp")).alias("t"))
    per_parse = one_parse._jdf.queryExecution().analyzed().toString().count("start_timestamp#")
    df = queries.sessions_in_window(spark, data_dir("sf0.01"))
    total = df._jdf.queryExecution().optimizedPlan().toString().count("start_timestamp#")
    # One parse in the filter and one in the projection, plus the scan's attribute list.
    assert total <= 2 * per_parse + 2


def test_stored_columns_filters_reach_the_scan(spark):
    from cadence.config import DEFAULT_WINDOW
    from cadence.operators import playback
    from cadence.sources.tables import TableSource

    text = plan_text(queries.weekday_traffic(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(calendar_date), GreaterThanOrEqual(calendar_date" in text
    src = TableSource(data_dir("sf0.01"))
    scan = playback.events_in_window(
        playback.conformed_scan(src.read(spark, "listen_events"), src.read(spark, "listen_events_legacy")),
        DEFAULT_WINDOW,
    )
    assert "GreaterThanOrEqual(event_time" in plan_text(scan)


@pytest.mark.parametrize("name", ["kpi_summary", "paid_share", "device_share", "forward_labels"])
def test_sessions_are_scanned_once(spark, name):
    plan = getattr(queries, name)(spark, data_dir("sf0.01"))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("start_timestamp:string") == 1


def test_top_tracks_reads_only_its_columns(spark):
    text = plan_text(queries.top_tracks(spark, data_dir("sf0.01")))
    assert "ms_played" not in text and "session_id" not in text and "customer_id" not in text


def test_window_reaches_the_scan_of_stored_starts(spark, tmp_path):
    from cadence.operators import sessions
    from cadence.sources.tables import TableSource

    raw = TableSource(data_dir("sf0.001")).read(spark, "sessions")
    sessions.normalize_sessions(raw).write.parquet(str(tmp_path / "stored"))
    stored = sessions.sessions_in_window(spark.read.parquet(str(tmp_path / "stored")))
    assert "GreaterThanOrEqual(session_start_ts" in plan_text(stored)
    assert stored.count() == sessions.sessions_in_window(raw).count()
