"""Jobs that write: merges are order-free and idempotent, publishing replaces, landing keeps rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cadence.operators import kpis
from cadence.plans import jobs
from cadence.sources.tables import SESSION_COLUMNS, TableSource, read_recursive

from .conftest import data_dir


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_is_order_free_and_idempotent(spark):
    raw = TableSource(data_dir("odd")).read(spark, "sessions")
    early = raw.where(F.col("ingested_at") < "2025-08-01")
    late = raw.where(F.col("ingested_at") >= "2025-08-01")
    whole = jobs.upsert_sessions(spark, [raw], location=os.path.join(_fresh(), "a"))
    forward = jobs.upsert_sessions(spark, [early, late], location=os.path.join(_fresh(), "b"))
    backward = jobs.upsert_sessions(spark, [late, early], location=os.path.join(_fresh(), "c"))
    again = jobs.upsert_sessions(spark, [raw, raw], location=os.path.join(_fresh(), "d"))
    assert _same(whole.table, forward.table)
    assert _same(whole.table, backward.table)
    assert _same(whole.table, again.table)
    assert whole.table.select("session_id").distinct().count() == whole.table.count()
    assert whole.skipped == [raw.where(F.col("session_id").isNull()).count()]


def test_separate_merges_build_on_the_stored_table(spark):
    raw = TableSource(data_dir("odd")).read(spark, "sessions")
    early, late = raw.where(F.col("ingested_at") < "2025-08-01"), raw.where(F.col("ingested_at") >= "2025-08-01")
    location = os.path.join(_fresh(), "merged")
    for batch in (early, late, late):
        merged = jobs.upsert_sessions(spark, [batch], location=location)
        assert merged.skipped == [batch.where(F.col("session_id").isNull()).count()]
    assert _same(merged.table, jobs.upsert_sessions(spark, [raw], location=os.path.join(_fresh(), "whole")).table)
    log = spark.read.parquet(os.path.join(location, "merges")).orderBy("version").collect()
    assert [r.rows for r in log] == [early.count(), late.count(), late.count()]


def test_a_second_delivery_adds_to_the_landed_rows(spark):
    raw = TableSource(data_dir("odd")).read(spark, "sessions")
    location = os.path.join(_fresh(), "land")
    jobs.land_sessions_monthly(spark, raw.where("session_id % 2 = 0"), location=location)
    landing = jobs.land_sessions_monthly(spark, raw.where("(session_id % 2 = 0) IS NOT TRUE"), location=location)
    assert _same(read_recursive(spark, landing.root), raw)
    assert sum(r.rows for r in landing.folders.collect()) == raw.count()


def test_kpi_publish_replaces_on_rerun(spark):
    src = TableSource(data_dir("sf0.01"))
    location = os.path.join(_fresh(), "gold")
    args = (spark, src.path("sessions"), src.path("customers"), src.path("subscriptions"))
    first = jobs.publish_engagement_kpis(*args, location=location).collect()
    second = jobs.publish_engagement_kpis(*args, location=location).collect()
    assert sorted(first) == sorted(second)
    for name, rows in (("kpi1", 1), ("kpi2", 1), ("kpi3", 1), ("kpi_summary", 3)):
        assert spark.read.parquet(os.path.join(location, name)).count() == rows


def test_daily_kpis_republish_replaces_days(spark):
    src = TableSource(data_dir("odd"))
    location = os.path.join(_fresh(), "daily")
    read = [src.read(spark, n) for n in ("sessions", "customers", "subscriptions")]
    first = jobs.publish_daily_kpis(spark, *read, location=location).collect()
    second = jobs.publish_daily_kpis(spark, *read, location=location)
    assert len(first) == 62 and second.count() == 62
    assert sorted(first) == sorted(second.collect())
    rows = sorted(second.collect(), key=lambda r: r.day)
    for a, b in zip(rows, rows[1:]):
        assert a.customers_with_sessions <= b.customers_with_sessions
        assert a.active_users <= b.active_users
        assert a.paid_active_customers <= b.paid_active_customers


def test_monthly_landing_keeps_every_row_once(spark):
    raw = TableSource(data_dir("odd")).read(spark, "sessions")
    landing = jobs.land_sessions_monthly(spark, raw, location=os.path.join(_fresh(), "land"))
    folders = landing.folders.collect()
    assert sum(r.rows for r in folders) == raw.count()
    assert any(r.year is None and r.month is None for r in folders)
    assert {(r.year, r.month) for r in folders if r.year} >= {(2025, 7), (2025, 8)}
    unparsed = spark.read.parquet(os.path.join(landing.root, "unparsed"))
    assert unparsed.count() == [r.rows for r in folders if r.year is None][0]
    assert not os.path.exists(os.path.join(landing.root, "null"))
    back = read_recursive(spark, landing.root)
    assert back.columns == list(SESSION_COLUMNS)
    assert _same(back, raw)


def test_gold_publish_twice_is_not_doubled(spark):
    src = TableSource(data_dir("sf0.01"))
    read = [src.read(spark, n) for n in ("sessions", "customers", "subscriptions")]
    counts = {r.table: r.rows for r in jobs.publish_gold_tables(spark, *read, data_dir("sf0.01")).collect()}
    assert counts["kpi1"] == counts["kpi2"] == counts["kpi3"] == 1
    assert counts["kpi_summary"] == 3
    assert counts["sessions_alerts"] in (0, 1)
    assert counts["sessions_5m"] > 0


def test_publish_registers_catalog_tables(spark):
    from cadence.sources.sinks import publish

    location = os.path.join(_fresh(), "catalog")
    one = spark.createDataFrame([(1, "a")], "k bigint, v string")
    two = spark.createDataFrame([(2, "b"), (3, "c")], "k bigint, v string")
    publish({"gold_probe": one}, location, database="default")
    assert spark.table("default.gold_probe").count() == 1
    publish({"gold_probe": two}, location, database="default")
    assert sorted(r.k for r in spark.table("default.gold_probe").collect()) == [2, 3]


def test_gold_tables_are_read_back_by_name(spark):
    src = TableSource(data_dir("sf0.001"))
    read = [src.read(spark, n) for n in ("sessions", "customers", "subscriptions")]
    spark.sql("CREATE DATABASE IF NOT EXISTS gold_by_name")
    counts = jobs.publish_gold_tables(spark, *read, data_dir("sf0.001"), location=os.path.join(_fresh(), "gold"), database="gold_by_name")
    rows = {r.table: r.rows for r in counts.collect()}
    assert set(rows) == {"kpi1", "kpi2", "kpi3", "kpi_summary", "sessions_5m", "sessions_alerts"}
    assert {name: spark.table(f"gold_by_name.{name}").count() for name in rows} == rows


def test_session_quarantine_keeps_every_row_in_one_of_two_parts(spark):
    # Rows made up for the test: one clean, one for each reason in the order of the checks, one failing several.
    at = dt.datetime(2025, 7, 1, 12)
    rows = [
        (1, 5, "2025-07-01 11:00:00", "ios", 60, at),
        (None, None, "N/A", "ios", 60, at),
        (2, None, "N/A", "ios", 60, at),
        (3, 5, "2025-02-30", "ios", 60, at),
        (4, 5, "2025-07-01 12:00:01", "ios", 60, at),
    ]
    schema = "session_id long, customer_id long, start_timestamp string, device string, duration_sec int, ingested_at timestamp"
    location = _fresh()
    failing = jobs.quarantine_sessions(spark, spark.createDataFrame(rows, schema), location=location)
    assert sorted((r.session_id or 0, r.reason) for r in failing.collect()) == [
        (0, "missing_session_id"), (2, "missing_customer_id"), (3, "unparseable_start"), (4, "start_after_ingest"),
    ]
    clean = spark.read.parquet(os.path.join(location, "sessions_checked")).where("outcome = 'validated'").collect()
    assert [(r.session_id, r.session_start_ts) for r in clean] == [(1, dt.datetime(2025, 7, 1, 11))]


def test_retention_covers_new_months(spark):
    # Customer 1 signed up in September and came back in October; customer 2 has a reset clock.
    customers = spark.createDataFrame([(1, dt.datetime(2025, 9, 3)), (2, None)], "customer_id long, signup_ts timestamp")
    visits = spark.createDataFrame(
        [(1, "2025-09-04"), (1, "2025-10-05"), (1, "2025-10-06"), (2, "1970-01-01")], "customer_id long, start_timestamp string"
    )
    got = {(r.cohort, r.month): (r.active_customers, r.retention_pct) for r in kpis.cohort_retention(customers, visits).collect()}
    assert got == {
        ("2025-09", "2025-09"): (1, 100.0), ("2025-09", "2025-10"): (1, 100.0),
        (None, "2025-09"): (0, 0.0), (None, "2025-10"): (0, 0.0),
    }


def test_retention_threshold_comes_from_training_customers(spark):
    src = TableSource(data_dir("sf0.001"))
    model = jobs.run_retention_model(spark, src.read(spark, "sessions"))
    rows = model.predictions.collect()
    assert len({r.threshold for r in rows}) == 1
    assert all(r.prediction == (r.sessions_in_window >= r.threshold) for r in rows)

    def f1(threshold):
        train = [(r.label, r.sessions_in_window >= threshold) for r in rows if r.split == "train"]
        hits = sum(label and guess for label, guess in train)
        wrong = sum(bool(label) != guess for label, guess in train)
        return 2 * hits / (2 * hits + wrong) if hits or wrong else 0.0

    counts = sorted(r.sessions_in_window for r in rows if r.split == "train")
    candidates = {next(v for k, v in enumerate(counts, 1) if 20 * k >= i * len(counts)) for i in range(1, 20)}
    assert rows[0].threshold == min(candidates, key=lambda v: (-f1(v), v))
    cells = model.holdout.first()
    assert cells.TP + cells.FP + cells.TN + cells.FN == sum(r.split == "test" for r in rows)
