"""Small hand-built inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.config import AnalysisWindow
from cadence.functions.metrics import percent
from cadence.functions.timestamps import detect_time_column, require_time_column, text_to_timestamp, to_instant
from cadence.operators import classifier, kpis, sessions, subscriptions, traffic

SESSION_SCHEMA = "session_id bigint, customer_id bigint, start_timestamp string"
SUB_SCHEMA = (
    "customer_id bigint, effective_start_date string, effective_end_date string, "
    "subscription_type string, amount_paid double, status string"
)
WINDOW = AnalysisWindow.of("2025-07-01", "2025-08-31")


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("1751328000", ts("2025-07-01 00:00:00")),
        ("1751328000123", ts("2025-07-01 00:00:00.123")),
        ("1751328000123456", ts("2025-07-01 00:00:00.123456")),
        ("1751328000123456789", ts("2025-07-01 00:00:00.123456")),
        ("2025-07-01T02:00:00+02:00", ts("2025-07-01 00:00:00")),
        ("2025-06-30T21:00:00-03:00", ts("2025-07-01 00:00:00")),
        ("2025-07-01T00:00:00Z", ts("2025-07-01 00:00:00")),
        ("2025-07-01", ts("2025-07-01 00:00:00")),
        ("  2025-07-01 10:11:12.5 ", ts("2025-07-01 10:11:12.5")),
        ("\t2025-07-01 10:11:12\n", ts("2025-07-01 10:11:12")),
        ("99999999999999999999", None),
        ("junk", None),
        ("N/A", None),
        ("", None),
        ("-1", None),
        ("1e12", None),
        ("2025-13-45 25:61:00", None),
        ("0000-00-00 00:00:00", None),
        ("2025-02-29", None),
        ("2025-07-01 23:59:60", None),
        ("2025-07-01T10:00:00.1234567", None),
        ("07/01/2025", None),
        (None, None),
    ],
)
def test_start_text_parsing(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    got = df.select(text_to_timestamp(F.col("s")).alias("t")).first()["t"]
    assert got == expected


def test_parsing_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2025-07-01 00:00:00",), ("1751328000",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        micros = [r[0] for r in df.select(F.unix_micros(text_to_timestamp(F.col("s")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert micros == [1751328000 * 1_000_000, 1751328000 * 1_000_000]


def test_typed_start_columns(spark):
    df = spark.createDataFrame([(1751328000123,)], "ts bigint")
    got = df.select(to_instant(F.col("ts"), df.schema["ts"].dataType).alias("t")).first()["t"]
    assert got == ts("2025-07-01 00:00:00.123")


def test_time_column_choice_and_error(spark):
    assert detect_time_column(["id", "Start_Time", "ts"]) == "Start_Time"
    assert detect_time_column(["id", "TS"]) == "TS"
    assert detect_time_column(["id", "ts"], explicit="id") == "id"
    assert detect_time_column(["id", "value"]) is None
    df = spark.createDataFrame([(1, 2)], "id int, value int")
    with pytest.raises(ValueError, match="cannot tell when sessions start"):
        require_time_column(df)


def _kpi_inputs(spark):
    sess = spark.createDataFrame(
        [
            (1, 1, "2025-07-01 00:00:00"),
            (2, 1, "2025-07-15 12:00:00"),
            (2, 1, "2025-07-15 12:00:00"),
            (3, 1, "2025-08-31 23:59:59"),
            (4, 2, "2025-08-01 08:00:00"),
            (5, 2, "2025-08-02 08:00:00"),
            (6, 3, "2025-08-10 09:00:00"),
            (7, 4, "2025-06-30 23:59:59"),
            (8, 4, "2025-09-01 00:00:00"),
        ],
        SESSION_SCHEMA,
    )
    customers = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (5,)], "customer_id bigint")
    subs = spark.createDataFrame(
        [
            (1, "2025-06-01", None, "Premium", 0.0, "Active"),
            (1, "2025-07-10", "2025-08-10", "Family", 14.99, None),
            (2, "2025-07-01", None, "Free Trial", 9.99, "active"),
            (2, "2025-06-01", "2025-07-01", None, 4.99, "trialing"),
            (3, "2025-08-31 10:00:00", None, "Premium", 9.99, "active"),
            (3, "2025-07-01", "2025-07-31", "Premium", 9.99, "cancelled"),
            (3, "2025-07-01", None, None, None, "active"),
            (3, None, None, "Premium", 9.99, "active"),
            (4, "2025-08-31", None, "Premium", 9.99, "active"),
            (5, "2025-01-01", None, "Premium", 9.99, "active"),
            (5, "2025-01-01", "2025-06-30", "Premium", 9.99, "active"),
        ],
        SUB_SCHEMA,
    )
    return sess, customers, subs


def test_headline_kpis(spark):
    sess, customers, subs = _kpi_inputs(spark)
    windowed = sessions.sessions_in_window(sess, WINDOW)
    active = sessions.active_customers(windowed)
    per_customer = sessions.sessions_per_customer(windowed)
    paid = subscriptions.paid_customers(subscriptions.subscription_flags(subs, WINDOW))
    assert tuple(kpis.adoption_rate(active, customers).first()) == (3, 5, 60.0)
    assert tuple(kpis.engaged_share(per_customer, 3).first()) == (1, 3, 33.33)
    assert tuple(kpis.paid_share(active, paid, "active").first()) == (2, 3, 66.67)
    assert tuple(kpis.paid_share(active, paid, "all").first()) == (4, 3, 133.33)
    buckets = {r["bucket"]: r["count"] for r in sessions.frequency_distribution(per_customer).collect()}
    assert buckets == {"3+ sessions": 1, "2 sessions": 1, "1 session": 1}


def test_null_customer_counts_as_one_active_customer(spark):
    sess, customers, _ = _kpi_inputs(spark)
    extra = spark.createDataFrame([(9, None, "2025-07-05 10:00:00")], SESSION_SCHEMA)
    windowed = sessions.sessions_in_window(sess.unionByName(extra), WINDOW)
    assert tuple(kpis.adoption_rate(sessions.active_customers(windowed), customers).first()) == (4, 5, 80.0)


def test_kpis_without_sessions_are_null(spark):
    _, customers, subs = _kpi_inputs(spark)
    empty = spark.createDataFrame([], SESSION_SCHEMA)
    windowed = sessions.sessions_in_window(empty, WINDOW)
    active = sessions.active_customers(windowed)
    paid = subscriptions.paid_customers(subscriptions.subscription_flags(subs, WINDOW))
    assert kpis.engaged_share(sessions.sessions_per_customer(windowed)).first()["engaged_users_pct"] is None
    assert kpis.paid_share(active, paid).first()["paid_share_pct"] is None


def test_percent_rounds_exactly(spark):
    df = spark.createDataFrame([(201, 20000), (1, 3), (2, 3), (5, 0)], "n bigint, d bigint")
    got = [r[0] for r in df.select(percent(F.col("n"), F.col("d"))).collect()]
    assert got == [1.01, 33.33, 66.67, None]


def test_daily_trend_ends_at_window_kpis(spark):
    sess, customers, subs = _kpi_inputs(spark)
    daily = kpis.daily_kpis(sess, customers, subs, WINDOW, 3).orderBy("day").collect()
    assert len(daily) == 62
    last = daily[-1]
    assert (last.customers_with_sessions, last.engaged_users, last.paid_active_customers) == (3, 1, 2)
    assert daily[0].customers_with_sessions == 1
    for a, b in zip(daily, daily[1:]):
        assert a.customers_with_sessions <= b.customers_with_sessions
        assert a.paid_active_customers <= b.paid_active_customers


def _series(spark, counts):
    start = dt.datetime(2025, 8, 1, 0, 0)
    rows = [
        (start + dt.timedelta(minutes=5 * i), start + dt.timedelta(minutes=5 * i + 5), n, n)
        for i, n in enumerate(counts)
    ]
    return spark.createDataFrame(
        rows, "window_start timestamp, window_end timestamp, sessions bigint, customers bigint"
    )


@pytest.mark.parametrize(
    "counts,avg,p95,flag",
    [
        ([10] * 11 + [20], 10.833333, 14.5, True),
        ([10] * 10 + [20, 20], 11.666667, 20.0, False),
        ([99] + [10] * 11 + [20], 10.833333, 14.5, True),
        ([7], 7.0, 7.0, False),
    ],
)
def test_spike_alert(spark, counts, avg, p95, flag):
    row = traffic.spike_alert(_series(spark, counts)).collect()
    assert len(row) == 1
    assert round(row[0].recent_avg, 6) == avg
    assert round(row[0].recent_p95, 6) == p95
    assert row[0].spike_flag is flag
    history = traffic.spike_history(_series(spark, counts)).orderBy("window_start").collect()
    assert history[-1].spike_flag is flag
    assert round(history[-1].recent_p95, 6) == p95


def test_spike_alert_on_empty_series(spark):
    assert traffic.spike_alert(_series(spark, [])).count() == 0
    prior = traffic.spike_alert_prior_baseline(_series(spark, [7])).collect()
    assert prior[0].recent_avg is None and prior[0].spike_flag is None


def _labelled(spark, counts, cut=80):
    rows = [(i, c, int(c >= cut)) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "customer_id bigint, sessions_in_window bigint, label int")


@pytest.mark.parametrize(
    "threshold,cells,metrics",
    [
        (50, (3, 2, 1, 0), (0.6, 1.0, 0.75, 0.666667)),
        (80, (3, 0, 3, 0), (1.0, 1.0, 1.0, 1.0)),
        (90, (2, 0, 3, 1), (1.0, 0.666667, 0.8, 0.833333)),
        (200, (0, 0, 3, 3), (0.0, 0.0, 0.0, 0.5)),
    ],
)
def test_confusion_and_metrics(spark, threshold, cells, metrics):
    labelled = _labelled(spark, [10, 50, 79, 80, 90, 120])
    got = classifier.with_metrics(classifier.confusion_matrix(labelled, threshold)).first()
    assert tuple(got[c] for c in classifier.CELL_COLUMNS) == cells
    assert tuple(round(got[c], 6) for c in classifier.METRIC_COLUMNS) == metrics


def test_sweep_matches_single_threshold_evaluation(spark):
    labelled = _labelled(spark, [10, 50, 79, 80, 90, 120, 120, 3, 80])
    candidates = classifier.candidate_thresholds_exact(labelled)
    sweep = {r.threshold: r for r in classifier.threshold_sweep(labelled, candidates).collect()}
    assert sweep
    for thr, row in sweep.items():
        single = classifier.confusion_matrix(labelled, thr).first()
        assert tuple(row[c] for c in classifier.CELL_COLUMNS) == tuple(single)
    best = classifier.best_threshold(classifier.threshold_sweep(labelled, candidates)).first()
    assert best.threshold == 80.0 and best.f1 == 1.0


def test_exact_candidates_by_brute_force(spark):
    values = [1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 55, 55, 89]
    labelled = _labelled(spark, values)
    got = sorted(r.threshold for r in classifier.candidate_thresholds_exact(labelled).collect())
    n = len(values)
    want = sorted({float(min(v for v in values if 20 * sum(x <= v for x in values) >= i * n)) for i in range(1, 20)})
    assert got == want


def test_model_selection_ties_and_defaults(spark):
    zeros = _labelled(spark, [1, 2, 3, 4], cut=1000)
    cands = classifier.candidate_thresholds_exact(zeros)
    best = classifier.best_threshold(classifier.threshold_sweep(zeros, cands)).first()
    assert best.threshold == 1.0 and best.f1 == 0.0
    empty = _labelled(spark, [])
    best = classifier.best_threshold(classifier.threshold_sweep(empty, classifier.candidate_thresholds_exact(empty))).first()
    assert (best.threshold, best.f1) == (80.0, 0.0)


def test_approximate_candidates_are_observed_values(spark):
    values = list(range(1, 500)) + [7] * 100
    labelled = _labelled(spark, values)
    got = [r.threshold for r in classifier.candidate_thresholds(labelled).collect()]
    assert 0 < len(got) <= 19
    assert set(got) <= {float(v) for v in values}


def test_split_is_stable_and_by_key(spark):
    labelled = _labelled(spark, list(range(200)))
    a = {r.customer_id: r.split for r in classifier.train_test_split(labelled).collect()}
    b = {r.customer_id: r.split for r in classifier.train_test_split(labelled.repartition(7)).collect()}
    assert a == b
    one = spark.createDataFrame([(1000048611, 5, 0)], "customer_id bigint, sessions_in_window bigint, label int")
    bucket = one.select(classifier.split_bucket(F.col("customer_id"))).first()[0]
    assert bucket == int("f0a68ef1", 16) % 100


def test_scores_divide_by_test_maximum(spark):
    test = _labelled(spark, [0, 0])
    model = spark.createDataFrame([(80.0,)], "threshold double")
    rows = classifier.scored_customers(test, model).collect()
    assert [r.probability_like for r in rows] == [0.0, 0.0]


def test_random_split_option(spark):
    labelled = _labelled(spark, list(range(2000)))
    rows = classifier.train_test_split(labelled, method="random").groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in rows}
    assert set(counts) == {"train", "test"}
    assert 0.75 < counts["train"] / 2000 < 0.85
    with pytest.raises(ValueError):
        classifier.train_test_split(labelled, method="other")


@pytest.mark.parametrize(
    "sql_type,value",
    [
        ("bigint", "CAST(1751328000 AS BIGINT)"),
        ("date", "DATE '2025-07-01'"),
        ("timestamp", "TIMESTAMP '2025-07-01 00:00:00 UTC'"),
        ("timestamp_ntz", "TIMESTAMP_NTZ '2025-07-01 00:00:00'"),
        ("string", "'2025-07-01 00:00:00'"),
    ],
)
@pytest.mark.parametrize(
    "name", ["session_start", "start_time", "started_at", "session_ts", "ts", "timestamp", "start_timestamp"]
)
def test_start_column_of_any_type_and_name(spark, sql_type, value, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql(f"SELECT 1 AS session_id, 7 AS customer_id, {value} AS `{name}`")
        got = sessions.normalize_sessions(df).select(F.unix_micros("session_start_ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == 1751328000 * 1_000_000
