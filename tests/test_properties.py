"""Laws that tie the reports together on the sample tables."""

from __future__ import annotations

from cadence.operators import classifier, kpis, sessions, traffic
from cadence.plans import queries
from cadence.sources.tables import TableSource

from .conftest import as_multiset, data_dir


def _tables(spark, folder):
    src = TableSource(data_dir(folder))
    return src.read(spark, "sessions"), src.read(spark, "customers"), src.read(spark, "subscriptions")


def test_results_do_not_depend_on_partitioning(spark):
    raw, customers, subs = _tables(spark, "odd")
    for shuffled in (raw.repartition(13), raw.repartition(3, "customer_id"), raw.coalesce(1)):
        for build in (
            lambda s: sessions.sessions_per_customer(sessions.sessions_in_window(s)),
            lambda s: traffic.session_counts(s),
            lambda s: classifier.train_test_split(
                classifier.engagement_labels(sessions.sessions_per_customer(sessions.sessions_in_window(s)))
            ),
        ):
            assert as_multiset(build(raw).collect()) == as_multiset(build(shuffled).collect())


def test_confusion_cells_sum_to_rows(spark):
    labelled = queries.engagement_labels(spark, data_dir("odd"))
    n = labelled.count()
    for threshold in (1, 40, 80, 1000):
        cells = classifier.confusion_matrix(labelled, threshold).first()
        assert cells.TP + cells.FP + cells.TN + cells.FN == n
    train = classifier.training_rows(classifier.train_test_split(labelled))
    n_train = train.count()
    for row in classifier.threshold_sweep(train, classifier.candidate_thresholds_exact(train)).collect():
        assert row.TP + row.FP + row.TN + row.FN == n_train


def test_daily_trend_ends_at_window_kpis(spark):
    folder = data_dir("sf0.01")
    raw, customers, subs = _tables(spark, "sf0.01")
    last = kpis.daily_kpis(raw, customers, subs).orderBy("day").collect()[-1]
    k1 = queries.adoption_rate(spark, folder).first()
    k2 = queries.engaged_share(spark, folder).first()
    k3 = queries.paid_share(spark, folder).first()
    assert (last.customers_with_sessions, last.all_customers, last.session_adoption_rate_pct) == tuple(k1)
    assert (last.engaged_users, last.active_users, last.engaged_users_pct) == tuple(k2)
    assert (last.paid_active_customers, last.active_users, last.paid_share_pct) == tuple(k3)


def test_history_ends_at_alert_and_traffic_sums(spark):
    folder = data_dir("sf0.01")
    history = queries.spike_history(spark, folder).orderBy("window_start").collect()
    alert = queries.spike_alert(spark, folder).first()
    assert tuple(history[-1]) == tuple(alert)
    daily = queries.daily_session_traffic(spark, folder).collect()
    counts = queries.session_counts(spark, folder).collect()
    assert sum(r.sessions for r in daily) == sum(r.sessions for r in counts)


def test_inactive_and_active_partition_known_customers(spark):
    folder = data_dir("odd")
    k1 = queries.adoption_rate(spark, folder).first()
    active = {r.customer_id for r in queries.active_customers(spark, folder).collect()}
    known = {r.customer_id for r in TableSource(data_dir("odd")).read(spark, "customers").collect()}
    inactive = queries.inactive_customers(spark, folder).count()
    assert inactive == k1.all_customers - len(known & active)
