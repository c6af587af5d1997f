"""Repeatable loading, the tables behind the dashboard and streams that are stopped and started again."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cadence.operators import facts, reach, sessions
from cadence.operators.milestones import Milestones
from cadence.operators.subscriptions import subscription_flags
from cadence.plans import deliveries, jobs
from cadence.sources.releases import Releases
from cadence.sources.tables import TableSource, read_recursive
from cadence.streaming.traffic_store import TrafficStore, run_traffic_store

from .conftest import as_multiset, data_dir


SESSIONS = "session_id bigint, customer_id bigint, start_timestamp string, device string, duration_sec int, ingested_at timestamp"


@pytest.fixture()
def location():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/work"


@pytest.fixture(scope="module")
def raw(spark):
    return TableSource(data_dir("odd")).read(spark, "sessions")


def same(a, b):
    return as_multiset(a.collect()) == as_multiset(b.collect())


def test_merges_into_equally_named_folders_stay_apart(spark, location):
    rows = {place: spark.createDataFrame([(n, n, "2025-07-01", "ios", 1, dt.datetime(2025, 7, 1))], SESSIONS) for n, place in enumerate(("eu", "us"))}
    for place, batch in rows.items():
        jobs.upsert_sessions(spark, [batch], location=f"{location}/{place}/curated")
    for place, batch in rows.items():
        merged = jobs.upsert_sessions(spark, [batch.limit(0)], location=f"{location}/{place}/curated")
        assert merged.skipped == [0]
        assert [r.session_id for r in merged.table.collect()] == [r.session_id for r in batch.collect()]


def test_a_delivery_that_failed_halfway_is_loaded_again(spark, raw, location, monkeypatch):
    months = deliveries.monthly_deliveries(raw)
    first, second, *_ = months
    deliveries.load_delivery(spark, months[first], first, location)
    with monkeypatch.context() as patched:
        def fail(*args, **kwargs):
            raise OSError("the job is lost")

        patched.setattr(deliveries, "write_merged", fail)
        with pytest.raises(OSError):
            deliveries.load_delivery(spark, months[second], second, location)
    assert deliveries.load_delivery(spark, months[second], second, location)
    assert not deliveries.load_delivery(spark, months[second], second, location)
    loaded = months[first].unionByName(months[second])
    assert same(read_recursive(spark, f"{location}/sessions"), loaded)
    assert same(jobs.curated_sessions(spark, location), jobs.upsert_sessions(spark, [loaded], location=location + "-whole").table)
    log = deliveries.delivery_log(spark, location).orderBy("delivery").collect()
    assert [r.delivery for r in log] == [first, second]
    assert log[-1].table_rows == sum(r.inserted for r in log)


def test_paid_periods_merge_and_facts_replace(spark, location):
    at = dt.datetime(2025, 7, 1)
    plans = [
        (1, "2025-01-01", "2025-03-01", "Premium"), (1, "2025-02-01", "2025-02-10", "Family"), (1, "2025-03-01", "2025-04-01", "Duo"),
        (1, "2025-06-01", None, "Premium"), (1, "2025-07-01", "2025-06-01", "Premium"), (2, "2025-01-01", None, "Free"), (None, "2025-01-01", None, "Duo"),
    ]
    subs = spark.createDataFrame(
        [(c, s, e, t, 5.0, "active", "EUR", at) for c, s, e, t in plans],
        "customer_id bigint, effective_start_date string, effective_end_date string, subscription_type string, amount_paid double, status string, currency string, updated_at timestamp",
    )
    periods = {r.customer_id: [p.start.date().isoformat() for p in r.periods] for r in facts.paid_periods(subscription_flags(subs)).collect()}
    assert periods == {1: ["2025-01-01", "2025-06-01"]}
    # Sessions made up for the test; one account holds most of them.
    days = ["2025-04-01", "2025-04-02", "2025-07-05", "N/A"]
    rows = [(n, 1 if n % 10 else 2, days[n % 4], " iOS\t", 1, at) for n in range(400)] + [(1, 3, days[0], "web", 1, dt.datetime(2025, 8, 1))]
    table = spark.createDataFrame(rows, SESSIONS)
    src = TableSource(data_dir("sf0.001"))
    events, dates = src.read(spark, "listen_events").limit(0), src.read(spark, "date_dimension")
    customers = spark.createDataFrame([(1,), (1,)], "customer_id bigint")
    for _ in range(2):
        stored = jobs.publish_session_facts(spark, table, customers, subs, events, dates, "facts_test", location)
    found = stored.collect()
    assert len(found) == 400
    for r in found:
        assert r.known_customer == (r.customer_id == 1) and r.client_kind == "ios"
        assert r.paid == (r.customer_id == 1 and days[r.session_id % 4] in ("2025-04-01", "2025-07-05"))


def test_reach_estimates_distinct_customers(spark, raw):
    found = {(r.span, r.starts_on): r for r in reach.customer_reach(reach.customer_summaries(raw)).collect()}
    timed = sessions.normalize_sessions(raw).where("session_start_ts is not null").withColumn("day", F.to_date("session_start_ts"))
    exact = {}
    for span, start in (("day", F.col("day")), ("month", F.trunc("day", "month").cast("date")), ("all", F.lit(None).cast("date"))):
        for r in timed.groupBy(start.alias("s")).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c")).collect():
            exact[span, r.s] = r
    assert found.keys() == exact.keys()
    for key, r in found.items():
        assert r.sessions == exact[key].n
        assert abs(r.customers - exact[key].c) <= max(2, 0.1 * exact[key].c)


def test_milestones_grow_by_days_without_earlier_sessions(spark, raw, location):
    days = [dt.date(2025, 7, 3), dt.date(2025, 7, 4), dt.date(2025, 7, 9)]
    whole, grown = (Milestones(f"{location}/{name}", min_sessions=3) for name in ("whole", "grown"))
    whole.add_days(raw, days[-1])
    timed = sessions.normalize_sessions(raw)
    for last in days:
        covered = grown.through(spark)
        recent = timed.where(F.to_date("session_start_ts") > F.lit(covered)) if covered else timed
        assert grown.add_days(recent, last)
        assert not grown.add_days(recent, last)
    assert same(whole.state(spark), grown.state(spark))
    assert grown.state(spark).where("engaged_day > '2025-07-03'").count() > 0


def test_a_failed_release_leaves_readers_on_the_last_one(spark, location):
    releases = Releases(location, "releases_test")

    def tables(n, fail=False):
        yield "first_table", spark.range(n).withColumn("n", F.lit(n))
        if fail:
            raise OSError("the job is lost")
        yield "second_table", spark.range(2 * n)

    def seen():
        return [spark.table(f"releases_test.{name}").count() for name in ("first_table", "second_table")]

    assert releases.publish(spark, tables(3)) == 1 and seen() == [3, 6]
    with pytest.raises(OSError):
        releases.publish(spark, tables(4, fail=True))
    assert seen() == [3, 6]
    assert releases.publish(spark, tables(5)) == 3 and seen() == [5, 10]
    assert spark.table("releases_test.first_table").columns == ["id", "n"]


def test_store_keeps_alerts_and_windows_across_restarts(spark, location):
    """A spike, a silence and a late session, each arriving while the stream is stopped."""
    def minute(n):
        return (dt.datetime(2025, 7, 1) + dt.timedelta(minutes=n)).strftime("%Y-%m-%d %H:%M:%S")

    arrivals = [
        [minute(n) for n in range(0, 60, 5)] + [minute(61)] * 9 + [minute(130)],  # steady, then a spike, then silence
        [minute(7), minute(200)],  # the first is late for a closed window
        [],
    ]
    store, counts = TrafficStore(f"{location}/store"), []
    for number, starts in enumerate(arrivals):
        rows = [(n, n, start, "ios", 1, dt.datetime(2025, 7, 2)) for n, start in enumerate(starts)]
        if rows:
            spark.createDataFrame(rows, SESSIONS).write.parquet(f"{location}/arrived/{number}")
        run_traffic_store(spark, f"{location}/arrived", spark.createDataFrame([], SESSIONS).schema, store)
        counts.append({(r.kind, r.raised_at.strftime("%H:%M")) for r in store.alerts(spark).collect()})
    assert counts[0] == {("spike", "01:05")}
    assert counts[1] == counts[2] == {("spike", "01:05"), ("silence", "01:20")}
    series = {r.window_start.strftime("%H:%M"): (r.sessions, r.late_sessions) for r in store.series(spark).collect()}
    assert series["00:05"] == (2, 1) and series["00:10"] == (1, 0) and series["01:00"] == (9, 0)
    assert len(series) == 14
