"""Ready-to-run reports over a folder of landing-zone tables.

Each function takes a Spark session and the folder holding the tables
(``{folder}/{table}.parquet``) and returns a DataFrame, using the default
analysis window (2025-07-01 through 2025-08-31) and the default thresholds.
Jobs that publish or stream write under a fresh folder in the session's shared
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.config import DEFAULT_WINDOW, ENGAGED_MIN_SESSIONS, LABEL_WINDOW
from cadence.functions.timestamps import month_text
from cadence.operators import classifier, kpis, playback, sessions, subscriptions, traffic
from cadence.plans import deliveries, jobs
from cadence.sources import validation
from cadence.sources.storage import new_work_dir
from cadence.sources.tables import TableSource
from cadence.streaming.traffic_store import TrafficStore, run_traffic_store

INPUT_TABLES = ("customers", "sessions", "subscriptions", "artists", "tracks", "date_dimension")


def _src(root: str) -> TableSource:
    return TableSource(root)


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return _src(root).read(spark, "sessions")


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return _src(root).read(spark, "customers")


def _subscriptions(spark: SparkSession, root: str) -> DataFrame:
    return _src(root).read(spark, "subscriptions")


def _windowed(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessions_in_window(_sessions(spark, root), DEFAULT_WINDOW)


def _per_customer(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessions_per_customer(_windowed(spark, root))


def _flags(spark: SparkSession, root: str) -> DataFrame:
    return subscriptions.subscription_flags(_subscriptions(spark, root), DEFAULT_WINDOW)


def _paid(spark: SparkSession, root: str) -> DataFrame:
    return subscriptions.paid_customers(_flags(spark, root))


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return classifier.engagement_labels(_per_customer(spark, root), ENGAGED_MIN_SESSIONS)


def _split(spark: SparkSession, root: str) -> DataFrame:
    return classifier.train_test_split(_labels(spark, root))


def _counts(spark: SparkSession, root: str, exact: bool = True) -> DataFrame:
    return traffic.session_counts(_sessions(spark, root), exact=exact)


def _conformed_scan(spark: SparkSession, root: str) -> DataFrame:
    src = _src(root)
    return playback.conformed_scan(src.read(spark, "listen_events"), src.read(spark, "listen_events_legacy"))


def _conformed(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    src = _src(root)
    events, legacy = src.read(spark, "listen_events"), src.read(spark, "listen_events_legacy")
    return playback.conformed_events(events, legacy, columns or playback.CONFORMED_COLUMNS)


# --- timestamps and the analysis window ---------------------------------------------------------


def time_column_detect(spark: SparkSession, root: str) -> DataFrame:
    """The detected session-start column of sessions and both playback tables (null when none matches)."""
    src = _src(root)
    tables = {name: src.read(spark, name) for name in ("sessions", "listen_events", "listen_events_legacy")}
    return validation.time_columns(spark, tables)


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct all-digit start value beside the instant it encodes, the unit chosen by magnitude."""
    return sessions.epoch_values(_sessions(spark, root))


def normalize_session_times(spark: SparkSession, root: str) -> DataFrame:
    """Every session row with its start text parsed into ``session_start_ts``."""
    return sessions.session_times(_sessions(spark, root))


def earliest_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The ten smallest raw start values (nulls first) beside their parse, as a parsing check."""
    return sessions.earliest_sessions(_sessions(spark, root))


def sessions_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Session rows whose UTC start day lies in the analysis window."""
    return _windowed(spark, root)


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers with a session in the window (a null id is one customer)."""
    return sessions.active_customers(_windowed(spark, root))


def active_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null active customers, for cheap dashboard counts."""
    return _windowed(spark, root).agg(F.approx_count_distinct("customer_id").cast("bigint").alias("customers"))


def sessions_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions per active customer in the window."""
    return _per_customer(spark, root)


def engaged_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with at least 80 sessions in the window."""
    return sessions.engaged_customers(_per_customer(spark, root), ENGAGED_MIN_SESSIONS)


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The 20 customers with most sessions in the window, ranked."""
    return sessions.top_customers(_per_customer(spark, root))


def device_share(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, active customers and share of session rows per client kind in the window."""
    return sessions.device_share(sessions.sessions_in_window(_sessions(spark, root), DEFAULT_WINDOW, ("device",)))


def session_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Session durations per client kind, implausible ones counted apart."""
    return sessions.session_length_distribution(_sessions(spark, root))


def frequency_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Active customers per frequency bucket (1 session, 2 sessions, 3+ sessions)."""
    return sessions.frequency_distribution(_per_customer(spark, root))


# --- subscriptions --------------------------------------------------------------------------


def normalize_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Every subscription row with its effective dates parsed into instants."""
    return subscriptions.normalize_subscriptions(_subscriptions(spark, root)).select(
        "customer_id", "effective_start_date", "effective_end_date", "sub_start_ts", "sub_end_ts"
    )


def subscription_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every subscription row with its overlap, paid and live tests for the window."""
    return _flags(spark, root)


def subscription_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Subscription rows whose validity interval overlaps the window."""
    return subscriptions.overlapping_subscriptions(_flags(spark, root))


def paid_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers holding a paid, live plan that overlaps the window."""
    return _paid(spark, root)


def paid_customers_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying plan rows and paid customers per normalised plan name."""
    return subscriptions.paid_customers_by_type(_flags(spark, root))


def subscription_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Subscription rows failing validation, with the first failing reason, as written to the quarantine table."""
    return jobs.quarantine_subscriptions(spark, _subscriptions(spark, root))


def subscription_churn(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose last paid, live plan ended in the window with no later paid plan."""
    return subscriptions.churned_customers(_flags(spark, root))


def free_to_paid_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers who began on a free plan and later took a paid one, by starting month."""
    return subscriptions.free_to_paid_conversion(_flags(spark, root))


# --- KPIs ------------------------------------------------------------------------------------


def adoption_rate(spark: SparkSession, root: str) -> DataFrame:
    """kpi1: share of all known customers with a session in the window."""
    return kpis.adoption_rate(sessions.active_customers(_windowed(spark, root)), _customers(spark, root))


def engaged_share(spark: SparkSession, root: str) -> DataFrame:
    """kpi2: share of active customers with at least 80 sessions."""
    return kpis.engaged_share(_per_customer(spark, root), ENGAGED_MIN_SESSIONS)


def paid_share(spark: SparkSession, root: str) -> DataFrame:
    """kpi3: share of active customers holding a paid, live plan in the window."""
    return kpis.paid_share(sessions.active_customers(_windowed(spark, root)), _paid(spark, root), "active")


def paid_share_all(spark: SparkSession, root: str) -> DataFrame:
    """kpi3 counting every paid customer, active or not, over active customers."""
    return kpis.paid_share(sessions.active_customers(_windowed(spark, root)), _paid(spark, root), "all")


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """The three KPI percentages as metric/value rows."""
    totals = kpis.window_totals(_sessions(spark, root), _customers(spark, root), _subscriptions(spark, root))
    return kpis.kpi_tables(totals)["kpi_summary"]


def inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    """Known customers without a session in the window, for re-engagement."""
    return kpis.inactive_customers(_customers(spark, root), sessions.active_customers(_windowed(spark, root)))


def customer_engagement_profile(spark: SparkSession, root: str) -> DataFrame:
    """One record per known customer: window sessions, first/last session and active, engaged, paid flags."""
    return kpis.customer_engagement_profile(_customers(spark, root), _windowed(spark, root), _paid(spark, root))


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The three KPIs for each calendar month of the session span."""
    return kpis.monthly_kpis(_sessions(spark, root), _customers(spark, root), _subscriptions(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each signup-month cohort with a session in each later month of the span."""
    return kpis.cohort_retention(_customers(spark, root), _sessions(spark, root))


def rolling_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Daily, 7-day and 30-day active customers and their ratio for each day of the window."""
    return kpis.rolling_active_customers(_sessions(spark, root))


def daily_kpi_publish(spark: SparkSession, root: str) -> DataFrame:
    """The three KPIs from the window start through each day, as written to the daily KPI table."""
    return jobs.publish_daily_kpis(
        spark, _sessions(spark, root), _customers(spark, root), _subscriptions(spark, root)
    )


def engagement_kpi_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish kpi1-3 and the summary from all files under the inputs; returns the summary."""
    src = _src(root)
    return jobs.publish_engagement_kpis(
        spark, src.path("sessions"), src.path("customers"), src.path("subscriptions")
    )


# --- traffic series ---------------------------------------------------------------------------


def session_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and exact distinct customers per 5-minute window over all sessions."""
    return _counts(spark, root, exact=True)


def session_counts_approx(spark: SparkSession, root: str) -> DataFrame:
    """The 5-minute series with distinct customers estimated by HyperLogLog++."""
    return _counts(spark, root, exact=False)


def session_rate(spark: SparkSession, root: str) -> DataFrame:
    """The 5-minute series with sessions per minute."""
    return traffic.session_rate(_counts(spark, root))


def spike_alert(spark: SparkSession, root: str) -> DataFrame:
    """The latest window flagged against the p95 of the latest 12 windows, itself included."""
    return traffic.spike_alert(_counts(spark, root))


def spike_alert_prior_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The latest window flagged against the 12 windows before it."""
    return traffic.spike_alert_prior_baseline(_counts(spark, root))


def spike_history(spark: SparkSession, root: str) -> DataFrame:
    """The spike test for every window against its trailing 12-window baseline."""
    return traffic.spike_history(_counts(spark, root))


def peak_windows(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest 5-minute windows."""
    return traffic.peak_windows(_counts(spark, root))


def feed_heartbeat_alert(spark: SparkSession, root: str) -> DataFrame:
    """Silent periods of at least 15 minutes in the 5-minute feed, as written to the feed_gaps table."""
    return jobs.publish_feed_gaps(spark, _counts(spark, root))


def daily_session_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: rows, distinct sessions and customers, and the busiest 5-minute window."""
    return traffic.daily_session_traffic(_sessions(spark, root))


def weekday_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Mean sessions per calendar day for each weekday of the window."""
    return traffic.weekday_traffic(
        _windowed(spark, root),
        _src(root).read(spark, "date_dimension"),
        DEFAULT_WINDOW.first_day,
        DEFAULT_WINDOW.last_day,
    )


# --- streaming ------------------------------------------------------------------------------


def session_traffic_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the 5-minute stream (approximate customers) and read back its closed windows."""
    return jobs.stream_session_counts(spark, root, exact=False).output


def stream_session_counts_exact(spark: SparkSession, root: str) -> DataFrame:
    """Run the 5-minute stream with exact customers and read back its closed windows."""
    return jobs.stream_session_counts(spark, root, exact=True).output


def gold_readback(spark: SparkSession, root: str) -> DataFrame:
    """The committed output of the exact 5-minute stream read as a batch table."""
    return jobs.stream_session_counts(spark, root, exact=True).output


def stream_restart_resume(spark: SparkSession, root: str) -> DataFrame:
    """The stream run three times on one checkpoint; each closed window appears once."""
    return jobs.stream_restart(spark, root, runs=3).output


def sessions_alert_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the spike alert computed on the stored 5-minute stream output."""
    return jobs.publish_sessions_alert(spark, jobs.stream_session_counts(spark, root, exact=False).output)


# --- classifier -----------------------------------------------------------------------------


def engagement_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per active customer: window sessions and whether they reach the engagement cut-off."""
    return _labels(spark, root)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """The labelled customers with a reproducible 80/20 split by key hash."""
    return _split(spark, root)


def candidate_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5%..95% quantiles of the training session counts."""
    return classifier.candidate_thresholds(classifier.training_rows(_split(spark, root)))


def candidate_thresholds_exact(spark: SparkSession, root: str) -> DataFrame:
    """Exact 5%..95% quantile candidates of the training session counts."""
    return classifier.candidate_thresholds_exact(classifier.training_rows(_split(spark, root)))


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells and metrics of every exact candidate on the training split."""
    train = classifier.training_rows(_split(spark, root))
    return classifier.threshold_sweep(train, classifier.candidate_thresholds_exact(train))


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The candidate threshold with the highest training F1."""
    train = classifier.training_rows(_split(spark, root))
    return classifier.best_threshold(classifier.threshold_sweep(train, classifier.candidate_thresholds_exact(train)))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion cells of the default threshold over all labelled customers."""
    return classifier.confusion_matrix(_labels(spark, root))


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Cells and metrics of the fitted threshold on the test split."""
    return jobs.fit_engagement_model(spark, _sessions(spark, root)).holdout


def scored_customers(spark: SparkSession, root: str) -> DataFrame:
    """Test customers with predictions and a score relative to the test maximum."""
    return jobs.fit_engagement_model(spark, _sessions(spark, root)).scored


def engagement_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train, evaluate and score, writing holdout metrics and predictions; returns the stored scores."""
    return jobs.run_engagement_model(spark, _sessions(spark, root)).scored


def prediction_writeback(spark: SparkSession, root: str) -> DataFrame:
    """The predictions table as read back, with the fitted threshold on every row."""
    return jobs.run_engagement_model(spark, _sessions(spark, root)).predictions


def forward_labels(spark: SparkSession, root: str) -> DataFrame:
    """Window session counts paired with whether each customer stays engaged next month."""
    return classifier.forward_labels(sessions.sessions_per_period(_sessions(spark, root), DEFAULT_WINDOW, LABEL_WINDOW))


def retention_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict who stays engaged in September from July and August; returns the stored predictions."""
    return jobs.run_retention_model(spark, _sessions(spark, root)).predictions.select(
        "customer_id", "sessions_in_window", "label", "split", "threshold", "prediction"
    )


# --- playback events ------------------------------------------------------------------------


def conformed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every playback event of both client generations in one schema, repeats kept."""
    return _conformed_scan(spark, root)


def listen_events_conform(spark: SparkSession, root: str) -> DataFrame:
    """One conformed row per playback event id, as written to the conformed events table."""
    return jobs.publish_conformed_events(spark, _conformed(spark, root))


def listening_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Monthly playback volume per client generation."""
    return playback.listening_by_source(
        _conformed(spark, root, "source", "customer_id", "event_time", "ms_played")
    )


def customer_listening_time(spark: SparkSession, root: str) -> DataFrame:
    """Events, listened milliseconds and distinct tracks per customer in the window."""
    return playback.customer_listening_time(
        _conformed(spark, root, "customer_id", "track_id", "event_time", "ms_played")
    )


def artist_monthly_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Listeners, plays and listening time of every artist by month."""
    src = _src(root)
    events = _conformed(spark, root, "customer_id", "track_id", "event_time", "event_type", "ms_played")
    return playback.artist_monthly_listeners(events, src.read(spark, "tracks"), src.read(spark, "artists"))


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played tracks of the window with title and artist."""
    src = _src(root)
    plays = _conformed(spark, root, "track_id", "event_time", "event_type")
    return playback.top_tracks(plays, src.read(spark, "tracks"), src.read(spark, "artists"))


# --- curation and loading -------------------------------------------------------------------


def session_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Session rows failing validation, with the reason, as written to the quarantine table."""
    return jobs.quarantine_sessions(spark, _sessions(spark, root))


def sessions_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The curated sessions table after merging every session row by session id."""
    return jobs.upsert_sessions(spark, [_sessions(spark, root)]).table


def sessions_monthly_layout(spark: SparkSession, root: str) -> DataFrame:
    """Land sessions under YYYY/MM folders by start; rows per folder written."""
    return jobs.land_sessions_monthly(spark, _sessions(spark, root)).folders


def source_load_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per input table: readable, row count, column count."""
    src = _src(root)
    tables = {name: validation.try_read(spark, src.path(name)) for name in INPUT_TABLES}
    return validation.validate_tables(spark, tables)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, presence and null count of every column the KPI jobs read."""
    tables = {
        "sessions": _sessions(spark, root),
        "customers": _customers(spark, root),
        "subscriptions": _subscriptions(spark, root),
    }
    return validation.profile_columns(spark, tables)


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows per data file feeding the sessions table."""
    return validation.source_manifest(_sessions(spark, root))


def publish_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Publish the six gold tables twice by overwrite and report the rows a reader sees."""
    return jobs.publish_gold_tables(
        spark, _sessions(spark, root), _customers(spark, root), _subscriptions(spark, root), root
    )


# --- loading and the dashboard's tables ----------------------------------------------------------


def sessions_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """What each monthly delivery of sessions changed in the curated table; the last is delivered twice."""
    location = new_work_dir(spark, "sessions_deliveries")
    for _ in range(2):
        log = deliveries.load_months(spark, _sessions(spark, root), location)
    return log.drop("version")


def session_facts_publish(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's fact table: every session with its date, customer, plan state and playback totals."""
    src = _src(root)
    tables = [src.read(spark, name) for name in ("sessions", "customers", "subscriptions", "listen_events", "date_dimension")]
    return jobs.publish_session_facts(spark, *tables, database="gold")


def customer_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per day, month and overall, from stored 5-minute summaries."""
    return jobs.publish_customer_reach(spark, _sessions(spark, root))


def customer_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's first active, engaged and paid day; the window's last day is added on its own."""
    src, location = _src(root), new_work_dir(spark, "customer_milestones")
    tables = [src.read(spark, name) for name in ("sessions", "customers", "subscriptions")]
    for last_day in DEFAULT_WINDOW.days()[-2:]:
        table = jobs.publish_milestones(spark, *tables, last_day, location)
    return table


def rescued_values(spark: SparkSession, root: str) -> DataFrame:
    """Texts of sessions, subscriptions and legacy events that fit no type, with the rows that hold them."""
    return jobs.load_with_rescue(spark, _sessions(spark, root), _subscriptions(spark, root), _src(root).read(spark, "listen_events_legacy"))


# --- streams that follow what arrives ------------------------------------------------------------


def stream_monthly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """5-minute windows by the stream run that appended them, as July, August and later folders arrive."""
    raw = _sessions(spark, root)
    month = month_text(F.col(sessions.START_TS))
    rows = sessions.normalize_sessions(raw).withColumn("arrival", F.when(month <= "2025-07", 1).when(month == "2025-08", 2).otherwise(3))
    return jobs.stream_arrivals(spark, [rows.where(F.col("arrival") == n).select(*raw.columns) for n in (1, 2, 3)])


def stream_late_correction(spark: SparkSession, root: str) -> DataFrame:
    """The closed 5-minute windows after all monthly deliveries, late sessions put back into theirs."""
    monthly = deliveries.monthly_deliveries(_sessions(spark, root))
    return jobs.correct_late_windows(spark, list(monthly.values())).series(spark)


def live_traffic_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Spikes and silences of the session feed, raised while the stream reads it."""
    store = TrafficStore(new_work_dir(spark, "traffic_alerts"))
    run_traffic_store(spark, root, _sessions(spark, root).schema, store, glob=jobs.SESSIONS_GLOB)
    return store.alerts(spark)
