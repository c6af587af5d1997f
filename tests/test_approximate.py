"""Reports whose values are estimates, checked against their exact forms."""

from __future__ import annotations

import pytest

from cadence.operators import classifier
from cadence.plans import queries

from .conftest import data_dir


def _close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 2 if exact < 20 else abs(estimate - exact) <= 0.15 * exact


def test_approximate_window_counts(spark):
    folder = data_dir("sf0.01")
    exact = {r.window_start: r for r in queries.session_counts(spark, folder).collect()}
    approx = {r.window_start: r for r in queries.session_counts_approx(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        assert approx[key].sessions == row.sessions and approx[key].window_end == row.window_end
        assert approx[key].customers >= 0 and _close(approx[key].customers, row.customers)


def test_approximate_active_customers(spark):
    for folder in (data_dir("sf0.01"), data_dir("odd")):
        ids = [r.customer_id for r in queries.active_customers(spark, folder).collect()]
        exact = len([i for i in ids if i is not None])
        estimate = queries.active_customers_approx(spark, folder).first().customers
        assert _close(estimate, exact)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approximate_candidates_meet_rank_bounds(spark, name):
    folder = data_dir(name)
    train = [r.sessions_in_window for r in classifier.training_rows(queries.train_test_split(spark, folder)).collect()]
    n = len(train)
    got = [r.threshold for r in queries.candidate_thresholds(spark, folder).collect()]
    assert 0 < len(got) <= 19 and len(set(got)) == len(got)
    observed = {float(v) for v in train}
    probs = [i / 20 for i in range(1, 20)]
    for v in got:
        assert v in observed
        below = sum(x < v for x in train)
        at_most = sum(x <= v for x in train)
        assert any(below <= (p + 0.01) * n and at_most >= (p - 0.01) * n for p in probs)


def test_approximate_stream_and_alert(spark):
    folder = data_dir("sf0.01")
    exact = {r.window_start: r for r in queries.stream_session_counts_exact(spark, folder).collect()}
    approx_rows = queries.session_traffic_stream(spark, folder).collect()
    approx = {r.window_start: r for r in approx_rows}
    assert exact.keys() == approx.keys() and len(approx_rows) == len(approx)
    for key, row in exact.items():
        assert approx[key].sessions == row.sessions and _close(approx[key].customers, row.customers)
    alert = queries.sessions_alert_publish(spark, folder).collect()
    latest = max(exact)
    assert len(alert) == 1 and alert[0].window_start == latest
    recent = sorted(exact)[-12:]
    values = sorted(exact[k].sessions for k in recent)
    pos = 0.95 * (len(values) - 1)
    lo = int(pos)
    p95 = values[lo] + (values[min(lo + 1, len(values) - 1)] - values[lo]) * (pos - lo)
    assert abs(alert[0].recent_p95 - p95) < 1e-9
    assert abs(alert[0].recent_avg - sum(values) / len(values)) < 1e-9
    assert alert[0].spike_flag == (exact[latest].sessions > p95)


def test_time_column_detection_report(spark):
    rows = {r.table: r.time_column for r in queries.time_column_detect(spark, data_dir("sf0.01")).collect()}
    assert rows == {"sessions": "start_timestamp", "listen_events": None, "listen_events_legacy": "ts"}
