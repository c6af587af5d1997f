"""End-to-end jobs: compute, publish to the gold layer and read back what a reader sees.

Every job writes under a fresh run folder inside the session's shared checkpoint
directory (see :mod:`cadence.sources.storage`) unless a location is given, and
returns the table as read back from storage, so the result reflects exactly
what was committed.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cadence.config import DEFAULT_WINDOW, ENGAGED_MIN_SESSIONS, LABEL_WINDOW, AnalysisWindow
from cadence.functions.timestamps import text_to_timestamp
from cadence.operators import classifier, curation, facts, kpis, playback, reach, rescue, sessions, subscriptions, traffic
from cadence.operators.milestones import Milestones
from cadence.sources.sinks import folder_counts, land_monthly, publish, read_gold
from cadence.sources.storage import child_folders, materialize, new_work_dir
from cadence.sources.tables import read_table
from cadence.streaming.session_stream import StreamPaths, entries_of, run_session_counts
from cadence.streaming.traffic_store import TrafficStore, run_traffic_store

SESSIONS_GLOB = "sessions.parquet"


def _write_and_read(
    spark: SparkSession, df: DataFrame, name: str, location: str | None = None,
    fmt: str = "parquet", database: str | None = None,
) -> DataFrame:
    location = location or new_work_dir(spark, name)
    path = publish({name: df}, location, fmt, database)[name]
    return read_gold(spark, path, fmt)


# --- validation -------------------------------------------------------------------------------


def quarantine_sessions(spark: SparkSession, raw: DataFrame, location: str | None = None) -> DataFrame:
    """Split raw sessions into validated rows and quarantined rows with reasons, in one pass.

    Both are partitions of the table ``{location}/sessions_checked``: ``outcome=validated`` holds
    the clean rows with their parsed start, ``outcome=quarantined`` the failing ones.  Returns
    the quarantined rows as read back, with the columns of ``raw`` and the reason.
    """
    path = f"{location or new_work_dir(spark, 'session_quarantine')}/sessions_checked"
    outcome = F.when(F.col("reason").isNull(), F.lit("validated")).otherwise(F.lit("quarantined"))
    classified = curation.classify_sessions(raw).withColumn("outcome", outcome)
    classified.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = spark.read.schema(classified.schema).parquet(path)
    return stored.where(F.col("outcome") == "quarantined").select(*raw.columns, "reason")


def quarantine_subscriptions(spark: SparkSession, raw: DataFrame, location: str | None = None) -> DataFrame:
    """Write subscription rows failing validation, with the reason, and read them back."""
    failing = subscriptions.subscription_quarantine(raw).where(F.col("reason").isNotNull())
    return _write_and_read(spark, failing, "subscriptions_quarantine", location)


# --- KPIs ------------------------------------------------------------------------------------


def publish_engagement_kpis(
    spark: SparkSession,
    sessions_path: str,
    customers_path: str,
    subscriptions_path: str,
    window: AnalysisWindow = DEFAULT_WINDOW,
    min_sessions: int = ENGAGED_MIN_SESSIONS,
    location: str | None = None,
    fmt: str = "parquet",
    database: str | None = None,
) -> DataFrame:
    """Read every file under the inputs, compute kpi1-3 and the summary, publish them.

    Publishing overwrites, so a rerun leaves the same tables, in the format ``fmt`` and,
    with ``database``, in the catalog too.  Returns the published summary.
    """
    location = location or new_work_dir(spark, "engagement_kpis")
    raw = read_table(spark, sessions_path, recursive=True)
    customers = read_table(spark, customers_path, recursive=True)
    subs = read_table(spark, subscriptions_path, recursive=True)
    totals = materialize(kpis.window_totals(raw, customers, subs, window, min_sessions))
    paths = publish(kpis.kpi_tables(totals, min_sessions), location, fmt, database)
    return read_gold(spark, paths["kpi_summary"], fmt)


def publish_daily_kpis(
    spark: SparkSession,
    raw_sessions: DataFrame,
    customers: DataFrame,
    subs: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    min_sessions: int = ENGAGED_MIN_SESSIONS,
    location: str | None = None,
) -> DataFrame:
    """Write the daily KPI trend partitioned by day; recomputed days replace their rows."""
    location = location or new_work_dir(spark, "daily_kpis")
    daily = kpis.daily_kpis(raw_sessions, customers, subs, window, min_sessions)
    path = f"{location}/daily_kpis"
    (
        daily.repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )
    stored = read_gold(spark, path)
    return stored.select("day", *kpis.TREND_COLUMNS)


# --- traffic ---------------------------------------------------------------------------------


@dataclass
class StreamRun:
    output: DataFrame
    paths: StreamPaths
    appended: list[int] = field(default_factory=list)


def stream_session_counts(
    spark: SparkSession,
    source_dir: str,
    exact: bool = False,
    glob: str | None = SESSIONS_GLOB,
    paths: StreamPaths | None = None,
    max_files_per_trigger: int | None = None,
    run: int | None = None,
) -> StreamRun:
    """Run the 5-minute stream over the session files available now and read its output.

    ``max_files_per_trigger`` bounds the input of each micro-batch, so a large
    backlog is processed in steps of predictable size.
    """
    if paths is None:
        work = new_work_dir(spark, "sessions_5m")
        paths = StreamPaths(source=source_dir, output=f"{work}/sessions_5m", checkpoint=f"{work}/_checkpoint", glob=glob)
    schema = _session_schema(spark, source_dir, glob)
    report = run_session_counts(spark, paths, schema, exact=exact, max_files_per_trigger=max_files_per_trigger, run=run)
    return StreamRun(read_gold(spark, paths.output), paths, [report.appended])


def _session_schema(spark: SparkSession, source_dir: str, glob: str | None):
    return read_table(spark, entries_of(source_dir, glob), recursive=True).schema


def stream_restart(spark: SparkSession, source_dir: str, runs: int = 2, exact: bool = True) -> StreamRun:
    """Start the stream ``runs`` times on one checkpoint; later runs find nothing new.

    ``appended`` lists the rows each run wrote; the output holds every closed
    window exactly once.
    """
    first = stream_session_counts(spark, source_dir, exact=exact)
    appended = list(first.appended)
    schema = _session_schema(spark, source_dir, first.paths.glob)
    for _ in range(runs - 1):
        appended.append(run_session_counts(spark, first.paths, schema, exact=exact).appended)
    return StreamRun(read_gold(spark, first.paths.output), first.paths, appended)


def stream_arrivals(spark: SparkSession, arrivals: Sequence[DataFrame], location: str | None = None) -> DataFrame:
    """Land sessions in month folders and run the stream after each arrival, on one checkpoint.

    Every run reads only the files that are new to it.  Returns the closed windows with exact
    customers and the number of the run, from 1, that appended them.
    """
    location = location or new_work_dir(spark, "stream_arrivals")
    paths = StreamPaths(f"{location}/sessions", f"{location}/sessions_5m", f"{location}/_checkpoint")
    for run, rows in enumerate(arrivals, 1):
        land_monthly(rows, paths.source, new_work_dir(spark, "landing_staged"))
        stream = stream_session_counts(spark, paths.source, exact=True, glob=None, paths=paths, run=run)
    return stream.output


def correct_late_windows(spark: SparkSession, deliveries: Sequence[DataFrame], location: str | None = None) -> TrafficStore:
    """Stream each delivery into one store, in which late sessions correct the windows they belong to."""
    location = location or new_work_dir(spark, "corrected_windows")
    store = TrafficStore(f"{location}/store")
    for number, rows in enumerate(deliveries):
        rows.write.mode("overwrite").parquet(f"{location}/arrived/{number:05d}")
        run_traffic_store(spark, f"{location}/arrived", rows.schema, store)
    return store


def publish_sessions_alert(
    spark: SparkSession, counts: DataFrame, location: str | None = None,
    fmt: str = "parquet", database: str | None = None,
) -> DataFrame:
    """Compare the latest stored window with its recent baseline and publish the alert."""
    return _write_and_read(spark, traffic.spike_alert(counts), "sessions_alerts", location, fmt, database)


def publish_feed_gaps(spark: SparkSession, counts: DataFrame, min_gap_minutes: int = 15,
                      location: str | None = None) -> DataFrame:
    """Write the silent periods of the 5-minute feed as the feed_gaps table."""
    return _write_and_read(spark, traffic.feed_gaps(counts, min_gap_minutes), "feed_gaps", location)


def gold_tables(
    spark: SparkSession, raw_sessions: DataFrame, customers: DataFrame, subs: DataFrame, source_dir: str,
    glob: str | None = SESSIONS_GLOB,
) -> dict[str, DataFrame]:
    """kpi1-3, kpi_summary, sessions_5m (streamed from ``source_dir``) and sessions_alerts by name."""
    totals = materialize(kpis.window_totals(raw_sessions, customers, subs))
    stream = stream_session_counts(spark, source_dir, exact=False, glob=glob)
    return {
        **kpis.kpi_tables(totals),
        "sessions_5m": stream.output,
        "sessions_alerts": traffic.spike_alert(stream.output),
    }


def publish_gold_tables(
    spark: SparkSession,
    raw_sessions: DataFrame,
    customers: DataFrame,
    subs: DataFrame,
    source_dir: str,
    location: str | None = None,
    glob: str | None = SESSIONS_GLOB,
    fmt: str = "parquet",
    database: str | None = None,
) -> DataFrame:
    """Publish kpi1-3, kpi_summary, sessions_5m and sessions_alerts by overwrite, twice,
    and report the rows a reader sees in each.

    With ``database`` the six tables are also registered there under these names.
    """
    location = location or new_work_dir(spark, "gold")
    tables = gold_tables(spark, raw_sessions, customers, subs, source_dir, glob)
    for _ in range(2):
        paths = publish(tables, location, fmt, database)
    counts = [
        read_gold(spark, path, fmt).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, path in paths.items()
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# --- classifier ------------------------------------------------------------------------------


@dataclass
class EngagementModel:
    features: DataFrame
    model: DataFrame
    sweep: DataFrame
    holdout: DataFrame
    scored: DataFrame
    predictions: DataFrame | None = None


def fit_engagement_model(
    spark: SparkSession,
    raw_sessions: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    min_sessions: int = ENGAGED_MIN_SESSIONS,
    exact: bool = True,
) -> EngagementModel:
    """Label, split, choose the threshold on training F1, evaluate and score the test split.

    The labelled, split feature table is materialised once; every later step reads it.
    """
    per_customer = sessions.sessions_per_customer(sessions.sessions_in_window(raw_sessions, window))
    features = materialize(classifier.train_test_split(classifier.engagement_labels(per_customer, min_sessions)))
    train = classifier.training_rows(features)
    test = classifier.test_rows(features)
    candidates = (
        classifier.candidate_thresholds_exact(train) if exact else classifier.candidate_thresholds(train)
    )
    sweep = classifier.threshold_sweep(train, candidates)
    model = materialize(classifier.best_threshold(sweep))
    return EngagementModel(
        features=features,
        model=model,
        sweep=sweep,
        holdout=classifier.holdout_metrics(test, model),
        scored=classifier.scored_customers(test, model),
    )


def run_engagement_model(
    spark: SparkSession, raw_sessions: DataFrame, location: str | None = None, exact: bool = True
) -> EngagementModel:
    """Fit the model, publish holdout metrics and write the scores as the predictions table."""
    location = location or new_work_dir(spark, "engagement_model")
    fitted = fit_engagement_model(spark, raw_sessions, exact=exact)
    threshold = fitted.model.select("threshold").scalar()
    publish(
        {
            "holdout_metrics": fitted.holdout,
            "predictions": fitted.scored.withColumn("threshold", threshold),
        },
        location,
    )
    fitted.predictions = read_gold(spark, f"{location}/predictions")
    fitted.scored = fitted.predictions.drop("threshold")
    return fitted


@dataclass
class RetentionModel:
    predictions: DataFrame
    holdout: DataFrame


def run_retention_model(
    spark: SparkSession,
    raw_sessions: DataFrame,
    window: AnalysisWindow = DEFAULT_WINDOW,
    next_window: AnalysisWindow = LABEL_WINDOW,
    location: str | None = None,
) -> RetentionModel:
    """Learn from the sessions of ``window`` which customers stay engaged in ``next_window``.

    The threshold is chosen on the training customers alone.  Writes the predictions for all
    customers as ``retention_predictions`` and the cells and metrics of the test customers as
    ``retention_holdout``, replacing both.
    """
    location = location or new_work_dir(spark, "retention_model")
    labelled = classifier.forward_labels(sessions.sessions_per_period(raw_sessions, window, next_window))
    features = materialize(classifier.train_test_split(labelled.drop("future_sessions")))
    train = classifier.training_rows(features)
    model = materialize(classifier.best_threshold(classifier.threshold_sweep(train, classifier.candidate_thresholds_exact(train))))
    threshold = model.select("threshold").scalar()
    predicted = classifier.predict(features.withColumn("threshold", threshold), F.col("threshold"))
    holdout = classifier.holdout_metrics(classifier.test_rows(features), model)
    paths = publish({"retention_predictions": predicted, "retention_holdout": holdout}, location)
    return RetentionModel(*(read_gold(spark, path) for path in paths.values()))


# --- playback events and curation -------------------------------------------------------------


def publish_conformed_events(spark: SparkSession, conformed: DataFrame, location: str | None = None) -> DataFrame:
    """Write the deduplicated, conformed playback events table and read it back."""
    return _write_and_read(spark, conformed, "listen_events_conformed", location)


@dataclass
class UpsertResult:
    table: DataFrame
    path: str
    skipped: list[int]
    buckets: int


def _curated_table(location: str, version: str, database: str) -> str:
    """The catalog name of a version; the hash keeps equally named folders apart."""
    place = hashlib.sha256(location.encode()).hexdigest()[:16]
    return f"{database}.sessions_curated_{place}_{version}"


def curated_sessions(
    spark: SparkSession, location: str, database: str = "default", version: str | None = None
) -> DataFrame | None:
    """A complete version of the curated table at ``location``, the latest by default; None before the first merge.

    Where the catalog knows the version its bucketing is used, otherwise its files are read.
    """
    location = location.rstrip("/")
    complete = child_folders(spark, location, "v[0-9]*/_SUCCESS")
    version = version or (complete[-1] if complete else None)
    if version is None:
        return None
    table = _curated_table(location, version, database)
    return spark.table(table) if spark.catalog.tableExists(table) else spark.read.parquet(f"{location}/{version}")


def write_merged(
    spark: SparkSession, stored: DataFrame | None, batch: DataFrame, location: str, buckets: int, database: str = "default"
) -> str:
    """Merge ``batch`` into ``stored`` and write the result as the next version at ``location``."""
    begun = child_folders(spark, location, "v[0-9]*/*")
    version = f"v{int(begun[-1][1:]) + 1 if begun else 0:05d}"
    table = _curated_table(location, version, database)
    if spark.catalog.tableExists(table):  # an entry left from files that are gone; dropping it touches no file
        spark.sql(f"DROP TABLE {table}")
    merged = curation.merge_sessions(stored, batch, partitions=buckets)
    (
        merged.write.mode("errorifexists")
        .bucketBy(buckets, "session_id")
        .sortBy("session_id")
        .option("path", f"{location}/{version}")
        .saveAsTable(table)
    )
    return version


def default_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def upsert_sessions(
    spark: SparkSession,
    batches: Sequence[DataFrame],
    location: str | None = None,
    buckets: int | None = None,
    database: str = "default",
) -> UpsertResult:
    """Merge each incoming batch into the curated sessions table stored at ``location``.

    Each merge reads the latest complete version there and writes the next one, bucketed
    and sorted by ``session_id`` into ``buckets`` files and registered in the catalog: the
    join on ``session_id`` then reuses the stored bucketing and shuffles only the batch.  A
    version counts once it is complete, so a failed merge changes nothing for readers.  A
    stored row changes only when a later-ingested delivery arrives; merging the same rows
    again, or none, reproduces the same table.  Earlier versions stay until their owner removes them.

    ``{location}/merges`` gets a row per merge: the version, the batch's rows and those
    skipped for a null session id.  ``buckets`` defaults to the session's shuffle
    partitions; keep it fixed for the life of a table.
    """
    if not batches:
        raise ValueError("no batches to merge")
    buckets = buckets or default_buckets(spark)
    location = (location or new_work_dir(spark, "sessions_curated")).rstrip("/")
    skipped = []
    for batch in batches:
        counts = Observation()
        observed = batch.observe(
            counts, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("session_id").isNull()).alias("skipped_rows")
        )
        version = write_merged(spark, curated_sessions(spark, location, database), observed, location, buckets, database)
        seen = {} if batch.isEmpty() else counts.get  # a plan without input observes nothing
        skipped.append(seen.get("skipped_rows") or 0)
        log = [(version, seen.get("rows") or 0, skipped[-1])]
        spark.createDataFrame(log, "version string, rows bigint, skipped_rows bigint").write.mode("append").parquet(f"{location}/merges")
    return UpsertResult(curated_sessions(spark, location, database), f"{location}/{version}", skipped, buckets)


@dataclass
class Landing:
    folders: DataFrame
    root: str


def land_sessions_monthly(spark: SparkSession, raw_sessions: DataFrame, location: str | None = None) -> Landing:
    """Add raw sessions to the folders ``sessions/YYYY/MM/`` and report the rows of each folder.

    A further delivery to the same ``location`` leaves the rows landed before as they are.
    """
    location = location or new_work_dir(spark, "landing")
    root = f"{location}/sessions"
    land_monthly(raw_sessions, root, new_work_dir(spark, "landing_staged"))
    return Landing(folder_counts(spark, root), root)


# --- tables behind the dashboard ----------------------------------------------------------------


def publish_session_facts(
    spark: SparkSession, sessions_table: DataFrame, customers: DataFrame, subs: DataFrame, events: DataFrame, dates: DataFrame,
    database: str, location: str | None = None, fmt: str = "parquet",
) -> DataFrame:
    """Replace the table ``session_facts`` of a catalog database and read it back by name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = facts.session_facts(sessions_table, customers, subscriptions.subscription_flags(subs), events, dates)
    publish({"session_facts": rows}, location or new_work_dir(spark, "session_facts"), fmt, database)
    return spark.table(f"{database}.session_facts")


def publish_customer_reach(spark: SparkSession, sessions_table: DataFrame, location: str | None = None) -> DataFrame:
    """Store the 5-minute customer summaries and answer every span from them."""
    return reach.customer_reach(_write_and_read(spark, reach.customer_summaries(sessions_table), "customer_summaries", location))


def publish_milestones(
    spark: SparkSession, sessions_table: DataFrame, customers: DataFrame, subs: DataFrame, last_day: dt.date,
    location: str,
) -> DataFrame:
    """Extend the stored customer milestones through ``last_day`` and write the daily KPIs from them.

    Returns each customer's first active, engaged and paid day.
    """
    stored = Milestones(f"{location}/milestones")
    stored.add_days(sessions_table, last_day)
    table = stored.with_paid_day(subs)
    paid_active = F.when(F.col("paid_day").isNotNull(), F.greatest("active_day", "paid_day"))
    window = AnalysisWindow(stored.first_day, stored.through(spark))
    publish({"daily_kpis": kpis.daily_trend(table.withColumn("paid_active_day", paid_active), customers, window)}, location)
    return table


def load_with_rescue(
    spark: SparkSession, sessions_table: DataFrame, subs: DataFrame, legacy_events: DataFrame, location: str | None = None
) -> DataFrame:
    """Store sessions, subscriptions and legacy events with typed columns and count the values that fit no type.

    Every row is kept, and each such value stays beside its row in the column ``rescued``.
    """
    location = location or new_work_dir(spark, "typed_tables")
    time = subscriptions.parse_subscription_time
    typed = {
        "sessions": (sessions_table, {"start_timestamp": (sessions.START_TS, text_to_timestamp(F.col("start_timestamp")))}),
        "subscriptions": (subs, {
            "effective_start_date": ("sub_start_ts", time(F.col("effective_start_date"))),
            "effective_end_date": ("sub_end_ts", time(F.col("effective_end_date"))),
        }),
        "listen_events_legacy": (legacy_events, {
            "song_id": ("track_id", playback.legacy_track_id(F.col("song_id"))),
            "duration": ("ms_played", playback.legacy_ms_played(F.col("duration"))),
        }),
    }
    paths = publish({name: rescue.typed_with_rescue(df, columns) for name, (df, columns) in typed.items()}, location)
    counts = [
        rescue.count_rescued(read_gold(spark, path)).select(F.lit(name).alias("table"), "column", "value", "rows")
        for name, path in paths.items()
    ]
    return functools.reduce(DataFrame.unionByName, counts)
