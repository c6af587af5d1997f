"""Expected results as SQL (DuckDB dialect): what each report returns.

Each constant is a self-contained query over the raw tables registered as views
under their own names (``sessions``, ``customers``, ``subscriptions``,
``listen_events``, ``listen_events_legacy``, ``tracks``, ``artists``,
``date_dimension``).  They are written independently of the Spark code, from the
report definitions, and serve as its executable specification in the tests.
Timestamps are returned as UTC wall-clock ``TIMESTAMP`` values.
"""

from __future__ import annotations


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _epoch(s: str) -> str:
    n = f"TRY_CAST({s} AS BIGINT)"
    return (
        f"CASE WHEN {n} IS NULL THEN NULL "
        f"WHEN {n} < 100000000000 THEN make_timestamp({n} * 1000000) "
        f"WHEN {n} < 100000000000000 THEN make_timestamp({n} * 1000) "
        f"WHEN {n} < 100000000000000000 THEN make_timestamp({n}) "
        f"ELSE make_timestamp({n} // 1000) END"
    )


ISO_RE = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?"


def _iso(s: str) -> str:
    has_time = f"substr({s}, 11, 1) IN (' ', 'T')"
    clock = f"CASE WHEN {has_time} THEN substr({s}, 12, 8) ELSE '00:00:00' END"
    wall = f"try_strptime(substr({s}, 1, 10) || ' ' || {clock}, '%Y-%m-%d %H:%M:%S')"
    frac = f"regexp_extract({s}, '\\.(\\d{{1,6}})', 1)"
    frac_us = f"CASE WHEN {frac} = '' THEN 0 ELSE CAST(rpad({frac}, 6, '0') AS BIGINT) END"
    off = f"regexp_extract({s}, '([+-]\\d{{2}}:\\d{{2}})$', 1)"
    off_s = (
        f"CASE WHEN {off} = '' THEN 0 ELSE (CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({off}, 2, 2) AS BIGINT) * 3600 + CAST(substr({off}, 5, 2) AS BIGINT) * 60) END"
    )
    sec_ok = f"(NOT {has_time} OR CAST(substr({s}, 18, 2) AS INTEGER) < 60)"
    return (
        f"CASE WHEN regexp_full_match({s}, '{ISO_RE}') AND {sec_ok} THEN "
        f"make_timestamp(epoch_us({wall}) + {frac_us} - {off_s} * 1000000) END"
    )


def start_ts(column: str = "start_timestamp") -> str:
    """SQL for the normalised session start of a raw text column."""
    s = _strip(column)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN {_epoch(s)} ELSE {_iso(s)} END)"


def iso_ts(column: str) -> str:
    """SQL for ISO text only (subscription dates): no epoch branch."""
    return f"({_iso(_strip(column))})"


def utc(column: str) -> str:
    """A stored instant as a UTC wall-clock TIMESTAMP."""
    return f"make_timestamp(epoch_us({column}))"


def pct(num: str, den: str) -> str:
    return f"(CASE WHEN {den} > 0 THEN ((20000 * {num} + {den}) // (2 * {den})) / 100.0 END)"


T = start_ts()

NORMALIZED = f"""norm AS (
    SELECT session_id, customer_id, start_timestamp, device, duration_sec,
           {utc('ingested_at')} AS ingested_at, {T} AS session_start_ts
    FROM sessions)"""

WINDOWED = f"""{NORMALIZED},
win AS (
    SELECT session_id, customer_id, session_start_ts FROM norm
    WHERE CAST(session_start_ts AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-08-31')"""

PER_CUSTOMER = f"""{WINDOWED},
per_customer AS (
    SELECT customer_id, count(DISTINCT session_id) AS sessions_in_window FROM win GROUP BY customer_id)"""

FLAGS = f"""flags AS (
    SELECT customer_id, subscription_type, amount_paid, status,
           {iso_ts('effective_start_date')} AS sub_start_ts,
           {iso_ts('effective_end_date')} AS sub_end_ts
    FROM subscriptions),
flagged AS (
    SELECT customer_id, subscription_type, amount_paid, status, sub_start_ts, sub_end_ts,
           coalesce(sub_start_ts IS NOT NULL AND sub_start_ts <= TIMESTAMP '2025-08-31 00:00:00'
                    AND coalesce(sub_end_ts, TIMESTAMP '2025-08-31 00:00:00') >= TIMESTAMP '2025-07-01 00:00:00',
                    false) AS "overlaps",
           CASE WHEN subscription_type IS NOT NULL THEN NOT contains(lower(subscription_type), 'free')
                ELSE coalesce(amount_paid > 0, false) END AS is_paid,
           (status IS NULL OR lower(status) IN ('active', 'trialing')) AS is_live
    FROM flags),
paid AS (SELECT DISTINCT customer_id FROM flagged WHERE "overlaps" AND is_paid AND is_live)"""

COUNTS = f"""{NORMALIZED},
bucketed AS (
    SELECT *, epoch_us(session_start_ts) - (((epoch_us(session_start_ts) % 300000000) + 300000000) % 300000000)
              AS ws_us
    FROM norm WHERE session_start_ts IS NOT NULL),
counts AS (
    SELECT make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 300000000) AS window_end,
           count(*) AS sessions, count(DISTINCT customer_id) AS customers
    FROM bucketed GROUP BY ws_us)"""

SPLIT = f"""{PER_CUSTOMER},
labels AS (
    SELECT customer_id, sessions_in_window, CAST(sessions_in_window >= 80 AS INTEGER) AS label FROM per_customer),
split AS (
    SELECT *, CASE WHEN customer_id IS NULL
                     OR CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 80
                   THEN 'train' ELSE 'test' END AS split
    FROM labels),
train AS (SELECT * FROM split WHERE split = 'train'),
test AS (SELECT * FROM split WHERE split = 'test')"""

CANDIDATES = f"""{SPLIT},
hist AS (SELECT sessions_in_window AS v, count(*) AS c FROM train GROUP BY 1),
cum AS (SELECT v, sum(c) OVER (ORDER BY v) AS cum, (SELECT count(*) FROM train) AS n FROM hist),
idx AS (SELECT i FROM range(1, 20) t(i)),
candidates AS (
    SELECT DISTINCT CAST((SELECT min(v) FROM cum WHERE 20 * cum >= i * n) AS DOUBLE) AS threshold
    FROM idx WHERE (SELECT count(*) FROM train) > 0)"""


def _metrics(tp: str, fp: str, tn: str, fn: str) -> str:
    def ratio(a: str, b: str) -> str:
        return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE CAST({a} AS DOUBLE) / ({b}) END"

    return (
        f"{ratio(tp, f'{tp} + {fp}')} AS precision, {ratio(tp, f'{tp} + {fn}')} AS recall, "
        f"{ratio(f'2 * {tp}', f'2 * {tp} + {fp} + {fn}')} AS f1, "
        f"{ratio(f'{tp} + {tn}', f'{tp} + {fp} + {tn} + {fn}')} AS accuracy"
    )


SWEEP = f"""{CANDIDATES},
sweep_cells AS (
    SELECT c.threshold,
           CAST(count(*) FILTER (WHERE t.label = 1 AND t.sessions_in_window >= c.threshold) AS BIGINT) AS TP,
           CAST(count(*) FILTER (WHERE t.label = 0 AND t.sessions_in_window >= c.threshold) AS BIGINT) AS FP,
           CAST(count(*) FILTER (WHERE t.label = 0 AND t.sessions_in_window < c.threshold) AS BIGINT) AS TN,
           CAST(count(*) FILTER (WHERE t.label = 1 AND t.sessions_in_window < c.threshold) AS BIGINT) AS FN
    FROM candidates c, train t GROUP BY c.threshold),
sweep AS (SELECT threshold, TP, FP, TN, FN, {_metrics('TP', 'FP', 'TN', 'FN')} FROM sweep_cells),
best AS (
    SELECT coalesce((SELECT threshold FROM sweep ORDER BY f1 DESC, threshold ASC LIMIT 1), 80.0) AS threshold,
           coalesce((SELECT f1 FROM sweep ORDER BY f1 DESC, threshold ASC LIMIT 1), 0.0) AS f1)"""

SCORED = f"""{SWEEP},
scored AS (
    SELECT customer_id, sessions_in_window, label,
           CAST(sessions_in_window >= (SELECT threshold FROM best) AS INTEGER) AS prediction,
           sessions_in_window / CAST(coalesce(nullif((SELECT max(sessions_in_window) FROM test), 0), 1) AS DOUBLE)
               AS probability_like
    FROM test)"""


def _cells(source: str, threshold: str) -> str:
    return (
        f"CAST(count(*) FILTER (WHERE label = 1 AND sessions_in_window >= {threshold}) AS BIGINT) AS TP, "
        f"CAST(count(*) FILTER (WHERE label = 0 AND sessions_in_window >= {threshold}) AS BIGINT) AS FP, "
        f"CAST(count(*) FILTER (WHERE label = 0 AND sessions_in_window < {threshold}) AS BIGINT) AS TN, "
        f"CAST(count(*) FILTER (WHERE label = 1 AND sessions_in_window < {threshold}) AS BIGINT) AS FN "
        f"FROM {source}"
    )


def _legacy_track(col: str) -> str:
    text = f"regexp_replace({_strip(col)}, '^trk:', '')"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def _legacy_ms(col: str) -> str:
    text = f"regexp_replace({_strip(col)}, '\\s*s$', '')"
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
        f"THEN TRY_CAST(round(TRY_CAST({text} AS DECIMAL(38, 9)) * 1000, 0) AS BIGINT) END"
    )


CONFORMED_ALL = f"""conformed_all AS (
    SELECT 'current' AS source, event_id, customer_id, session_id, track_id, {utc('event_time')} AS event_time,
           lower(event_type) AS event_type, ms_played, {utc('received_at')} AS received_at
    FROM listen_events
    UNION ALL
    SELECT 'legacy', event_id, user_id, CAST(NULL AS BIGINT), {_legacy_track('song_id')},
           CASE WHEN ts IS NULL THEN NULL ELSE make_timestamp(ts * 1000) END,
           CASE WHEN lower(action) = 'finish' THEN 'complete' ELSE lower(action) END,
           {_legacy_ms('duration')}, CAST(NULL AS TIMESTAMP)
    FROM listen_events_legacy)"""

CONFORMED = f"""{CONFORMED_ALL},
conformed AS (
    SELECT event_id, source, customer_id, session_id, track_id, event_time, event_type, ms_played
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                                        ORDER BY source = 'legacy', received_at NULLS LAST) AS rn
          FROM conformed_all)
    WHERE rn = 1)"""

KPI1 = f"""{WINDOWED},
kpi1 AS (
    SELECT a.n AS customers_with_sessions, c.n AS all_customers, {pct('a.n', 'c.n')} AS session_adoption_rate_pct
    FROM (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id FROM win)) a,
         (SELECT count(DISTINCT customer_id) AS n FROM customers) c)"""

KPIS = f"""{PER_CUSTOMER},
{FLAGS},
active AS (SELECT DISTINCT customer_id FROM win),
kpi1 AS (
    SELECT a.n AS customers_with_sessions, c.n AS all_customers, {pct('a.n', 'c.n')} AS session_adoption_rate_pct
    FROM (SELECT count(*) AS n FROM active) a, (SELECT count(DISTINCT customer_id) AS n FROM customers) c),
kpi2 AS (
    SELECT e.n AS engaged_users, a.n AS active_users, {pct('e.n', 'a.n')} AS engaged_users_pct
    FROM (SELECT count(*) AS n FROM per_customer WHERE sessions_in_window >= 80) e,
         (SELECT count(*) AS n FROM per_customer) a),
kpi3 AS (
    SELECT p.n AS paid_active_customers, a.n AS active_customers, {pct('p.n', 'a.n')} AS paid_share_pct
    FROM (SELECT count(*) AS n FROM active WHERE EXISTS
            (SELECT 1 FROM paid WHERE paid.customer_id IS NOT DISTINCT FROM active.customer_id)) p,
         (SELECT count(*) AS n FROM active) a),
kpi3_all AS (
    SELECT p.n AS paid_active_customers, a.n AS active_customers, {pct('p.n', 'a.n')} AS paid_share_pct
    FROM (SELECT count(*) AS n FROM paid) p, (SELECT count(*) AS n FROM active) a),
summary AS (
    SELECT 'Session Adoption Rate (%)' AS metric, CAST(session_adoption_rate_pct AS DOUBLE) AS value FROM kpi1
    UNION ALL SELECT 'Engaged Users ≥80 Sessions (%)', engaged_users_pct FROM kpi2
    UNION ALL SELECT 'Paid Share (%)', paid_share_pct FROM kpi3)"""


NORMALIZE_SESSION_TIMES_SQL = f"""WITH {NORMALIZED}
SELECT session_id, customer_id, start_timestamp, session_start_ts FROM norm"""

EPOCH_TO_TIMESTAMP_SQL = f"""SELECT DISTINCT start_timestamp AS raw, {_epoch(_strip('start_timestamp'))} AS ts
FROM sessions WHERE regexp_full_match({_strip('start_timestamp')}, '[0-9]+')"""

EARLIEST_SESSIONS_SQL = f"""WITH {NORMALIZED}
SELECT CAST(row_number() OVER (ORDER BY start_timestamp NULLS FIRST, session_id NULLS FIRST, ingested_at) AS INTEGER)
           AS rank, start_timestamp, session_start_ts, session_id, ingested_at
FROM norm ORDER BY start_timestamp NULLS FIRST, session_id NULLS FIRST, ingested_at LIMIT 10"""

SESSIONS_IN_WINDOW_SQL = f"WITH {WINDOWED} SELECT * FROM win"

ACTIVE_CUSTOMERS_SQL = f"WITH {WINDOWED} SELECT DISTINCT customer_id FROM win"

SESSIONS_PER_CUSTOMER_SQL = f"WITH {PER_CUSTOMER} SELECT * FROM per_customer"

ENGAGED_CUSTOMERS_SQL = f"WITH {PER_CUSTOMER} SELECT * FROM per_customer WHERE sessions_in_window >= 80"

TOP_CUSTOMERS_SQL = f"""WITH {PER_CUSTOMER}
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY sessions_in_window DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
           customer_id, sessions_in_window FROM per_customer)
WHERE rank <= 20"""

FREQUENCY_DISTRIBUTION_SQL = f"""WITH {PER_CUSTOMER}
SELECT CASE WHEN sessions_in_window >= 3 THEN '3+ sessions' WHEN sessions_in_window = 2 THEN '2 sessions'
            ELSE '1 session' END AS bucket, count(*) AS count
FROM per_customer GROUP BY 1"""

ADOPTION_RATE_SQL = f"WITH {KPIS} SELECT * FROM kpi1"
ENGAGED_SHARE_SQL = f"WITH {KPIS} SELECT * FROM kpi2"
PAID_SHARE_SQL = f"WITH {KPIS} SELECT * FROM kpi3"
PAID_SHARE_ALL_SQL = f"WITH {KPIS} SELECT * FROM kpi3_all"
KPI_SUMMARY_SQL = f"WITH {KPIS} SELECT * FROM summary"
ENGAGEMENT_KPI_PUBLISH_SQL = KPI_SUMMARY_SQL

INACTIVE_CUSTOMERS_SQL = f"""WITH {WINDOWED}
SELECT DISTINCT customer_id FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM win WHERE customer_id IS NOT NULL)"""

CUSTOMER_ENGAGEMENT_PROFILE_SQL = f"""WITH {WINDOWED}, {FLAGS},
agg AS (SELECT customer_id, count(DISTINCT session_id) AS n, min(session_start_ts) AS first_ts,
               max(session_start_ts) AS last_ts FROM win GROUP BY customer_id),
known AS (SELECT DISTINCT customer_id FROM customers)
SELECT k.customer_id, coalesce(a.n, 0) AS sessions_in_window, a.first_ts AS first_session_ts,
       a.last_ts AS last_session_ts, a.customer_id IS NOT NULL AS active, coalesce(a.n >= 80, false) AS engaged,
       k.customer_id IN (SELECT customer_id FROM paid WHERE customer_id IS NOT NULL) AS paid
FROM known k LEFT JOIN agg a ON a.customer_id = k.customer_id"""

NORMALIZE_SUBSCRIPTIONS_SQL = f"""SELECT customer_id, effective_start_date, effective_end_date,
       {iso_ts('effective_start_date')} AS sub_start_ts, {iso_ts('effective_end_date')} AS sub_end_ts
FROM subscriptions"""

SUBSCRIPTION_FLAGS_SQL = f"WITH {FLAGS} SELECT * FROM flagged"
SUBSCRIPTION_OVERLAP_SQL = f"WITH {FLAGS} SELECT * FROM flagged WHERE \"overlaps\""
PAID_CUSTOMERS_SQL = f"WITH {FLAGS} SELECT * FROM paid"

PAID_CUSTOMERS_BY_TYPE_SQL = f"""WITH {FLAGS}
SELECT lower(trim(subscription_type)) AS plan, count(*) AS qualifying_rows,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers
FROM flagged WHERE "overlaps" AND is_paid AND is_live GROUP BY 1"""

SUBSCRIPTION_QUARANTINE_SQL = f"""WITH parsed AS (
    SELECT *, {iso_ts('effective_start_date')} AS s, {iso_ts('effective_end_date')} AS e FROM subscriptions),
reasons AS (
    SELECT customer_id, effective_start_date, effective_end_date, subscription_type, amount_paid, status, currency,
           {utc('updated_at')} AS updated_at,
           CASE WHEN customer_id IS NULL THEN 'missing_customer_id'
                WHEN s IS NULL THEN 'bad_start'
                WHEN effective_end_date IS NOT NULL AND e IS NULL THEN 'bad_end'
                WHEN e < s THEN 'end_before_start'
                WHEN amount_paid < 0 THEN 'negative_amount' END AS reason
    FROM parsed)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

SESSION_COUNTS_SQL = f"WITH {COUNTS} SELECT * FROM counts"

SESSION_RATE_SQL = f"""WITH {COUNTS}
SELECT *, ((200 * sessions + 5) // 10) / 100.0 AS sessions_per_min FROM counts"""

SPIKE_ALERT_SQL = f"""WITH {COUNTS},
recent AS (SELECT * FROM counts ORDER BY window_start DESC LIMIT 12)
SELECT c.*, s.recent_avg, s.recent_p95, c.sessions > s.recent_p95 AS spike_flag
FROM (SELECT * FROM counts ORDER BY window_start DESC LIMIT 1) c,
     (SELECT avg(sessions) AS recent_avg, quantile_cont(sessions, 0.95) AS recent_p95 FROM recent) s"""

SPIKE_ALERT_PRIOR_BASELINE_SQL = f"""WITH {COUNTS},
latest AS (SELECT * FROM counts ORDER BY window_start DESC LIMIT 1),
prior AS (SELECT * FROM counts WHERE window_start < (SELECT window_start FROM latest)
          ORDER BY window_start DESC LIMIT 12)
SELECT c.*, s.recent_avg, s.recent_p95, c.sessions > s.recent_p95 AS spike_flag
FROM latest c, (SELECT avg(sessions) AS recent_avg, quantile_cont(sessions, 0.95) AS recent_p95 FROM prior) s"""

SPIKE_HISTORY_SQL = f"""WITH {COUNTS}
SELECT *, sessions > recent_p95 AS spike_flag FROM (
    SELECT *, avg(sessions) OVER w AS recent_avg, quantile_cont(sessions, 0.95) OVER w AS recent_p95
    FROM counts WINDOW w AS (ORDER BY window_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW))"""

PEAK_WINDOWS_SQL = f"""WITH {COUNTS}
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY sessions DESC, window_start) AS INTEGER) AS rank, * FROM counts)
WHERE rank <= 10"""

FEED_HEARTBEAT_ALERT_SQL = f"""WITH {COUNTS},
pairs AS (SELECT lag(window_end) OVER (ORDER BY window_start) AS gap_start, window_start AS gap_end FROM counts)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS minutes
FROM pairs WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 >= 15"""

CLOSED_WINDOWS = f"""{COUNTS},
closed AS (SELECT * FROM counts
           WHERE window_end <= (SELECT max(session_start_ts) FROM norm) - INTERVAL 1 HOUR)"""

STREAM_SESSION_COUNTS_EXACT_SQL = f"WITH {CLOSED_WINDOWS} SELECT * FROM closed"
GOLD_READBACK_SQL = STREAM_SESSION_COUNTS_EXACT_SQL
STREAM_RESTART_RESUME_SQL = STREAM_SESSION_COUNTS_EXACT_SQL

DAILY_SESSION_TRAFFIC_SQL = f"""WITH {COUNTS},
days AS (SELECT CAST(session_start_ts AS DATE) AS day, count(*) AS sessions,
                count(DISTINCT session_id) AS distinct_sessions, count(DISTINCT customer_id) AS customers
         FROM norm WHERE session_start_ts IS NOT NULL GROUP BY 1),
peaks AS (SELECT day, window_start, sessions FROM (
              SELECT CAST(window_start AS DATE) AS day, window_start, sessions,
                     row_number() OVER (PARTITION BY CAST(window_start AS DATE)
                                        ORDER BY sessions DESC, window_start) AS rn
              FROM counts) WHERE rn = 1)
SELECT d.day, d.sessions, d.distinct_sessions, d.customers, p.window_start AS peak_window_start,
       p.sessions AS peak_sessions
FROM days d JOIN peaks p USING (day)"""

LATE_SESSION_REPORT_SQL = f"""WITH {NORMALIZED}
SELECT CAST(session_start_ts AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(session_start_ts) > 3600000000) AS late_rows,
       max(epoch_us(ingested_at) - epoch_us(session_start_ts)) // 1000000 AS max_delay_sec
FROM norm WHERE session_start_ts IS NOT NULL GROUP BY 1"""

WEEKDAY_TRAFFIC_SQL = f"""WITH {WINDOWED},
per_day AS (SELECT CAST(session_start_ts AS DATE) AS d, count(*) AS n FROM win GROUP BY 1)
SELECT dd.day_of_week, dd.day_name, CAST(count(*) AS INTEGER) AS days, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS sessions,
       coalesce(sum(p.n), 0) / count(*) AS sessions_per_day
FROM date_dimension dd LEFT JOIN per_day p ON p.d = dd.calendar_date
WHERE dd.calendar_date BETWEEN DATE '2025-07-01' AND DATE '2025-08-31'
GROUP BY dd.day_of_week, dd.day_name"""

MONTHLY_KPIS_SQL = f"""WITH {NORMALIZED},
months AS (SELECT * FROM (VALUES ('2025-06', DATE '2025-06-01', DATE '2025-06-30'),
                                 ('2025-07', DATE '2025-07-01', DATE '2025-07-31'),
                                 ('2025-08', DATE '2025-08-01', DATE '2025-08-31'),
                                 ('2025-09', DATE '2025-09-01', DATE '2025-09-30')) t(month, first_day, last_day)),
flags AS (
    SELECT customer_id, {iso_ts('effective_start_date')} AS s, {iso_ts('effective_end_date')} AS e,
           CASE WHEN subscription_type IS NOT NULL THEN NOT contains(lower(subscription_type), 'free')
                ELSE coalesce(amount_paid > 0, false) END AS is_paid,
           (status IS NULL OR lower(status) IN ('active', 'trialing')) AS is_live
    FROM subscriptions),
paid AS (SELECT DISTINCT m.month, f.customer_id FROM months m, flags f
         WHERE f.is_paid AND f.is_live AND f.s IS NOT NULL AND f.s <= CAST(m.last_day AS TIMESTAMP)
           AND coalesce(f.e, CAST(m.last_day AS TIMESTAMP)) >= CAST(m.first_day AS TIMESTAMP)),
per_customer AS (SELECT m.month, n.customer_id, count(DISTINCT n.session_id) AS sessions_in_window
                 FROM months m JOIN norm n
                   ON CAST(n.session_start_ts AS DATE) BETWEEN m.first_day AND m.last_day
                 GROUP BY m.month, n.customer_id),
agg AS (SELECT m.month,
               count(pc.month) AS active,
               count(*) FILTER (WHERE pc.sessions_in_window >= 80) AS engaged,
               count(*) FILTER (WHERE pc.month IS NOT NULL AND EXISTS (
                   SELECT 1 FROM paid p WHERE p.month = pc.month AND p.customer_id IS NOT DISTINCT FROM pc.customer_id))
                   AS paid
        FROM months m LEFT JOIN per_customer pc ON pc.month = m.month GROUP BY m.month),
allc AS (SELECT count(DISTINCT customer_id) AS n FROM customers)
SELECT month, active AS customers_with_sessions, allc.n AS all_customers,
       {pct('active', 'allc.n')} AS session_adoption_rate_pct, engaged AS engaged_users, active AS active_users,
       {pct('engaged', 'active')} AS engaged_users_pct, paid AS paid_active_customers,
       {pct('paid', 'active')} AS paid_share_pct
FROM agg, allc"""

DAILY_KPI_PUBLISH_SQL = f"""WITH {NORMALIZED},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-07-01', DATE '2025-09-01', INTERVAL 1 DAY) t(d)),
flags AS (
    SELECT customer_id, {iso_ts('effective_start_date')} AS s, {iso_ts('effective_end_date')} AS e,
           CASE WHEN subscription_type IS NOT NULL THEN NOT contains(lower(subscription_type), 'free')
                ELSE coalesce(amount_paid > 0, false) END AS is_paid,
           (status IS NULL OR lower(status) IN ('active', 'trialing')) AS is_live
    FROM subscriptions),
paid AS (SELECT DISTINCT d.day, f.customer_id FROM days d, flags f
         WHERE f.is_paid AND f.is_live AND f.s IS NOT NULL AND f.s <= CAST(d.day AS TIMESTAMP)
           AND coalesce(f.e, CAST(d.day AS TIMESTAMP)) >= TIMESTAMP '2025-07-01 00:00:00'),
per_customer AS (SELECT d.day, n.customer_id, count(DISTINCT n.session_id) AS sessions_in_window
                 FROM days d JOIN norm n
                   ON CAST(n.session_start_ts AS DATE) BETWEEN DATE '2025-07-01' AND d.day
                 GROUP BY d.day, n.customer_id),
agg AS (SELECT d.day,
               count(pc.day) AS active,
               count(*) FILTER (WHERE pc.sessions_in_window >= 80) AS engaged,
               count(*) FILTER (WHERE pc.day IS NOT NULL AND EXISTS (
                   SELECT 1 FROM paid p WHERE p.day = pc.day AND p.customer_id IS NOT DISTINCT FROM pc.customer_id))
                   AS paid
        FROM days d LEFT JOIN per_customer pc ON pc.day = d.day GROUP BY d.day),
allc AS (SELECT count(DISTINCT customer_id) AS n FROM customers)
SELECT day, active AS customers_with_sessions, allc.n AS all_customers,
       {pct('active', 'allc.n')} AS session_adoption_rate_pct, engaged AS engaged_users, active AS active_users,
       {pct('engaged', 'active')} AS engaged_users_pct, paid AS paid_active_customers,
       {pct('paid', 'active')} AS paid_share_pct
FROM agg, allc"""

ENGAGEMENT_LABELS_SQL = f"WITH {SPLIT} SELECT customer_id, sessions_in_window, label FROM labels"
TRAIN_TEST_SPLIT_SQL = f"WITH {SPLIT} SELECT * FROM split"
CANDIDATE_THRESHOLDS_EXACT_SQL = f"WITH {CANDIDATES} SELECT * FROM candidates"
THRESHOLD_SWEEP_SQL = f"WITH {SWEEP} SELECT * FROM sweep"
BEST_THRESHOLD_SQL = f"WITH {SWEEP} SELECT * FROM best"

CONFUSION_MATRIX_SQL = f"WITH {SPLIT} SELECT {_cells('labels', '80')}"

HOLDOUT_METRICS_SQL = f"""WITH {SWEEP},
cells AS (SELECT (SELECT threshold FROM best) AS threshold, {_cells('test', '(SELECT threshold FROM best)')})
SELECT threshold, TP, FP, TN, FN, {_metrics('TP', 'FP', 'TN', 'FN')} FROM cells"""

SCORED_CUSTOMERS_SQL = f"WITH {SCORED} SELECT * FROM scored"
ENGAGEMENT_MODEL_JOB_SQL = SCORED_CUSTOMERS_SQL
PREDICTION_WRITEBACK_SQL = f"WITH {SCORED} SELECT *, (SELECT threshold FROM best) AS threshold FROM scored"

FORWARD_LABELS_SQL = f"""WITH {PER_CUSTOMER},
future AS (SELECT customer_id, count(DISTINCT session_id) AS n FROM norm
           WHERE CAST(session_start_ts AS DATE) BETWEEN DATE '2025-09-01' AND DATE '2025-09-30' GROUP BY 1)
SELECT p.customer_id, p.sessions_in_window, coalesce(f.n, 0) AS future_sessions,
       CAST(coalesce(f.n, 0) >= 40 AS INTEGER) AS label
FROM per_customer p LEFT JOIN future f ON f.customer_id IS NOT DISTINCT FROM p.customer_id"""

CONFORMED_SCAN_SQL = f"""WITH {CONFORMED_ALL}
SELECT source, event_id, customer_id, session_id, track_id, event_time, event_type, ms_played FROM conformed_all"""

LISTEN_EVENTS_CONFORM_SQL = f"WITH {CONFORMED} SELECT * FROM conformed"

CUSTOMER_LISTENING_TIME_SQL = f"""WITH {CONFORMED}
SELECT customer_id, count(*) AS events, CAST(coalesce(sum(ms_played) FILTER (WHERE ms_played > 0), 0) AS BIGINT)
           AS listened_ms, count(DISTINCT track_id) AS tracks
FROM conformed
WHERE customer_id IS NOT NULL AND CAST(event_time AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-08-31'
GROUP BY customer_id"""

TOP_TRACKS_SQL = f"""WITH {CONFORMED},
plays AS (SELECT track_id, count(*) AS plays FROM conformed
          WHERE event_type = 'play' AND track_id IS NOT NULL
            AND CAST(event_time AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-08-31' GROUP BY 1),
top AS (SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY plays DESC, track_id) AS INTEGER) AS rank, *
                       FROM plays) WHERE rank <= 10)
SELECT top.rank, top.track_id, t.title, a.name AS artist_name, top.plays
FROM top LEFT JOIN tracks t USING (track_id) LEFT JOIN artists a ON a.artist_id = t.artist_id"""

SESSION_DEDUP_SQL = f"""SELECT session_id, customer_id, start_timestamp, device, duration_sec, ingested_at FROM (
    SELECT session_id, customer_id, start_timestamp, device, duration_sec, {utc('ingested_at')} AS ingested_at,
           row_number() OVER (PARTITION BY session_id ORDER BY ingested_at NULLS LAST, start_timestamp NULLS LAST,
                                                                customer_id NULLS LAST, device NULLS LAST,
                                                                duration_sec NULLS LAST) AS rn
    FROM sessions WHERE session_id IS NOT NULL)
WHERE rn = 1"""

SESSIONS_UPSERT_SQL = f"""SELECT session_id, customer_id, start_timestamp, {T} AS session_start_ts, device, duration_sec,
       ingested_at FROM (
    SELECT session_id, customer_id, start_timestamp, device, duration_sec, {utc('ingested_at')} AS ingested_at,
           row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC NULLS LAST,
                                                                start_timestamp DESC NULLS LAST,
                                                                customer_id ASC NULLS LAST,
                                                                device DESC NULLS LAST,
                                                                duration_sec DESC NULLS LAST) AS rn
    FROM sessions WHERE session_id IS NOT NULL)
WHERE rn = 1"""

SESSION_QUARANTINE_SQL = f"""WITH {NORMALIZED},
reasons AS (
    SELECT session_id, customer_id, start_timestamp, device, duration_sec, ingested_at,
           CASE WHEN session_id IS NULL THEN 'missing_session_id'
                WHEN customer_id IS NULL THEN 'missing_customer_id'
                WHEN session_start_ts IS NULL THEN 'unparseable_start'
                WHEN session_start_ts > ingested_at THEN 'start_after_ingest' END AS reason
    FROM norm)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

ORPHAN_SESSIONS_SQL = """SELECT customer_id, count(*) AS sessions FROM sessions
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
GROUP BY customer_id"""

SESSIONS_MONTHLY_LAYOUT_SQL = f"""WITH {NORMALIZED}
SELECT CAST(year(session_start_ts) AS INTEGER) AS year, CAST(month(session_start_ts) AS INTEGER) AS month,
       count(*) AS rows
FROM norm GROUP BY 1, 2"""

RECURSIVE_SCAN_SQL = f"""SELECT session_id, customer_id, start_timestamp, device, duration_sec,
       {utc('ingested_at')} AS ingested_at FROM sessions"""

SOURCE_LOAD_VALIDATION_SQL = """SELECT 'customers' AS "table", count(*) AS rows, 6 AS columns, count(*) > 0 AS ok FROM customers
UNION ALL SELECT 'sessions', count(*), 6, count(*) > 0 FROM sessions
UNION ALL SELECT 'subscriptions', count(*), 8, count(*) > 0 FROM subscriptions
UNION ALL SELECT 'artists', count(*), 5, count(*) > 0 FROM artists
UNION ALL SELECT 'tracks', count(*), 7, count(*) > 0 FROM tracks
UNION ALL SELECT 'date_dimension', count(*), 10, count(*) > 0 FROM date_dimension"""

PUBLISH_ROUNDTRIP_SQL = f"""WITH {CLOSED_WINDOWS}
SELECT 'kpi1' AS "table", 1 AS rows UNION ALL SELECT 'kpi2', 1 UNION ALL SELECT 'kpi3', 1
UNION ALL SELECT 'kpi_summary', 3
UNION ALL SELECT 'sessions_5m', (SELECT count(*) FROM closed)
UNION ALL SELECT 'sessions_alerts', CASE WHEN (SELECT count(*) FROM closed) > 0 THEN 1 ELSE 0 END"""


DEVICE_SHARE_SQL = f"""WITH {NORMALIZED},
win AS (SELECT * FROM norm
        WHERE CAST(session_start_ts AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-08-31')
SELECT lower(trim(device)) AS device, count(*) AS sessions, count(DISTINCT customer_id) AS customers,
       {pct('count(*)', '(SELECT count(*) FROM win)')} AS session_share_pct
FROM win GROUP BY 1"""

LISTENING_BY_SOURCE_SQL = f"""WITH {CONFORMED}
SELECT strftime(event_time, '%Y-%m') AS month, source, count(*) AS events, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(ms_played) FILTER (WHERE ms_played > 0), 0) AS BIGINT) AS listened_ms
FROM conformed WHERE event_time IS NOT NULL GROUP BY 1, 2"""


COHORT_RETENTION_SQL = f"""WITH {NORMALIZED},
cohorts AS (SELECT customer_id, strftime({utc('min(signup_ts)')}, '%Y-%m') AS cohort FROM customers GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_customers FROM cohorts GROUP BY 1),
visits AS (SELECT DISTINCT customer_id, strftime(session_start_ts, '%Y-%m') AS month FROM norm
           WHERE customer_id IS NOT NULL AND session_start_ts IS NOT NULL),
active AS (SELECT c.cohort, v.month, count(*) AS n FROM visits v JOIN cohorts c USING (customer_id)
           GROUP BY 1, 2),
months AS (SELECT DISTINCT month FROM active WHERE month >= cohort)
SELECT s.cohort, m.month, s.cohort_customers, coalesce(a.n, 0) AS active_customers,
       {pct('coalesce(a.n, 0)', 's.cohort_customers')} AS retention_pct
FROM sizes s JOIN months m ON s.cohort IS NULL OR m.month >= s.cohort
LEFT JOIN active a ON a.cohort IS NOT DISTINCT FROM s.cohort AND a.month = m.month"""


SUBSCRIPTION_CHURN_SQL = f"""WITH {FLAGS},
bought AS (SELECT * FROM flagged WHERE is_paid AND customer_id IS NOT NULL AND sub_start_ts IS NOT NULL),
ended AS (SELECT customer_id, max(sub_end_ts) AS ended_at FROM bought WHERE is_live GROUP BY 1
          HAVING count(*) = count(sub_end_ts))
SELECT * FROM ended e WHERE CAST(ended_at AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-08-31'
AND NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = e.customer_id AND b.sub_start_ts >= e.ended_at
                AND coalesce(b.sub_end_ts > e.ended_at, true))"""

FREE_TO_PAID_CONVERSION_SQL = f"""WITH {FLAGS},
known AS (SELECT * FROM flagged WHERE customer_id IS NOT NULL AND sub_start_ts IS NOT NULL),
began AS (SELECT customer_id, min(sub_start_ts) AS f FROM known WHERE subscription_type ILIKE '%free%' GROUP BY 1),
judged AS (SELECT f, EXISTS (SELECT 1 FROM known k WHERE k.customer_id = b.customer_id AND is_paid AND sub_start_ts > f) AS later
           FROM began b WHERE NOT EXISTS
           (SELECT 1 FROM known k WHERE k.customer_id = b.customer_id AND is_paid AND sub_start_ts <= f))
SELECT strftime(f, '%Y-%m') AS month, count(*) AS free_starters, count(*) FILTER (WHERE later) AS converted,
       {pct('count(*) FILTER (WHERE later)', 'count(*)')} AS conversion_pct FROM judged GROUP BY 1"""

ROLLING_ACTIVE_CUSTOMERS_SQL = f"""WITH {NORMALIZED},
seen AS (SELECT DISTINCT coalesce(customer_id, -1) AS c, CAST(session_start_ts AS DATE) AS d FROM norm
         WHERE session_start_ts IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2025-08-31', INTERVAL 1 DAY)) AS DATE) AS day),
counted AS (SELECT day, count(DISTINCT c) FILTER (WHERE d = day) AS a, count(DISTINCT c) FILTER (WHERE d > day - 7) AS b,
            count(DISTINCT c) AS m FROM days LEFT JOIN seen ON d <= day AND d > day - 30 GROUP BY day)
SELECT day, a AS active_1d, b AS active_7d, m AS active_30d, {pct('a', 'm')} AS stickiness_pct FROM counted"""

_LENGTH = "duration_sec > 0 AND duration_sec <= 86400"
SESSION_LENGTH_DISTRIBUTION_SQL = f"""WITH kinds AS (SELECT session_id, lower(trim(device)) AS client_kind, duration_sec FROM sessions),
counted AS (SELECT DISTINCT * FROM kinds WHERE session_id IS NOT NULL UNION ALL SELECT * FROM kinds WHERE session_id IS NULL)
SELECT client_kind, count(*) AS sessions, count(*) FILTER (WHERE duration_sec IS NULL) AS missing,
       count(*) FILTER (WHERE duration_sec < 0) AS negative, count(*) FILTER (WHERE duration_sec = 0) AS zero,
       count(*) FILTER (WHERE duration_sec > 86400) AS too_long, count(*) FILTER (WHERE {_LENGTH}) AS plausible,
       {", ".join(f"quantile_cont(duration_sec, 0.{p}) FILTER (WHERE {_LENGTH}) AS p{p}_sec" for p in (25, 50, 75, 95))}
FROM counted GROUP BY 1"""

ARTIST_MONTHLY_LISTENERS_SQL = f"""WITH {CONFORMED}
SELECT strftime(event_time, '%Y-%m') AS month, t.artist_id, any_value(a.name) AS artist_name,
       count(*) FILTER (WHERE event_type = 'play') AS plays,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'play') AS listeners,
       CAST(coalesce(sum(ms_played) FILTER (WHERE ms_played > 0), 0) AS BIGINT) AS listened_ms
FROM conformed LEFT JOIN tracks t USING (track_id) LEFT JOIN artists a ON a.artist_id = t.artist_id
WHERE event_time IS NOT NULL GROUP BY 1, 2"""


# Report name -> expected SQL.
SESSIONS_INCREMENTAL_LOAD_SQL = """WITH arrived AS (
    SELECT session_id, strftime(make_timestamp(epoch_us(ingested_at)), '%Y-%m') AS delivery FROM sessions),
firsts AS (SELECT session_id, min(delivery) AS first FROM arrived WHERE session_id IS NOT NULL GROUP BY 1),
log AS (
    SELECT delivery, count(*) AS rows, count(*) FILTER (WHERE session_id IS NULL) AS skipped,
           count(DISTINCT session_id) FILTER (WHERE first = delivery) AS inserted,
           count(DISTINCT session_id) FILTER (WHERE first < delivery) AS updated
    FROM arrived LEFT JOIN firsts USING (session_id) GROUP BY 1)
SELECT *, CAST(sum(inserted) OVER (ORDER BY delivery) AS BIGINT) AS table_rows FROM log"""

SESSION_FACTS_PUBLISH_SQL = f"""WITH {FLAGS},
firsts AS (SELECT *, {T} AS ts FROM ({SESSION_DEDUP_SQL})),
events AS (
    SELECT session_id, lower(event_type) AS event_type, ms_played
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM listen_events) WHERE rn = 1),
played AS (
    SELECT session_id, count(*) FILTER (WHERE event_type = 'play') AS plays,
           CAST(coalesce(sum(ms_played) FILTER (WHERE ms_played > 0), 0) AS BIGINT) AS listened_ms
    FROM events GROUP BY 1)
SELECT f.session_id, f.customer_id, f.ts AS session_start_ts, d.date_key, lower({_strip('f.device')}) AS client_kind,
       f.duration_sec, coalesce(f.customer_id IN (SELECT customer_id FROM customers), false) AS known_customer,
       EXISTS (SELECT 1 FROM flagged s WHERE s.customer_id = f.customer_id AND s.is_paid AND s.is_live
               AND s.sub_start_ts <= f.ts AND (s.sub_end_ts IS NULL OR s.sub_end_ts >= f.ts)) AS paid,
       coalesce(p.plays, 0) AS plays, coalesce(p.listened_ms, 0) AS listened_ms
FROM firsts f LEFT JOIN played p USING (session_id) LEFT JOIN date_dimension d ON d.calendar_date = CAST(f.ts AS DATE)"""

RESCUED_VALUES_SQL = f"""WITH found AS (
    SELECT 'sessions' AS "table", 'start_timestamp' AS "column", start_timestamp AS value FROM sessions WHERE {T} IS NULL
    UNION ALL SELECT 'subscriptions', 'effective_start_date', effective_start_date FROM subscriptions
              WHERE {iso_ts('effective_start_date')} IS NULL
    UNION ALL SELECT 'subscriptions', 'effective_end_date', effective_end_date FROM subscriptions
              WHERE {iso_ts('effective_end_date')} IS NULL
    UNION ALL SELECT 'listen_events_legacy', 'song_id', song_id FROM listen_events_legacy
              WHERE NOT regexp_full_match(regexp_replace({_strip('song_id')}, '^trk:', ''), '[+-]?[0-9]+')
    UNION ALL SELECT 'listen_events_legacy', 'duration', duration FROM listen_events_legacy
              WHERE NOT regexp_full_match(regexp_replace({_strip('duration')}, '\\s*s$', ''), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'))
SELECT "table", "column", value, count(*) AS rows FROM found WHERE value IS NOT NULL GROUP BY ALL"""


STREAM_MONTHLY_ARRIVALS_SQL = f"""WITH {CLOSED_WINDOWS},
newest AS (
    SELECT max(session_start_ts) FILTER (WHERE session_start_ts < TIMESTAMP '2025-08-01') AS first,
           max(session_start_ts) FILTER (WHERE session_start_ts < TIMESTAMP '2025-09-01') AS second FROM norm)
SELECT closed.*, CASE WHEN window_end <= first - INTERVAL 1 HOUR THEN 1
                      WHEN window_end <= second - INTERVAL 1 HOUR THEN 2 ELSE 3 END AS run
FROM closed, newest"""

STREAM_LATE_CORRECTION_SQL = f"""WITH {CLOSED_WINDOWS},
arrived AS (SELECT *, date_trunc('month', ingested_at) AS delivery FROM bucketed),
newest AS (
    SELECT delivery, lag(newest) OVER (ORDER BY delivery) AS before
    FROM (SELECT delivery, max(max(session_start_ts)) OVER (ORDER BY delivery) AS newest FROM arrived GROUP BY delivery)),
late AS (
    SELECT make_timestamp(ws_us) AS window_start, count(*) AS late_sessions FROM arrived JOIN newest USING (delivery)
    WHERE make_timestamp(ws_us + 300000000) <= before - INTERVAL 1 HOUR GROUP BY 1)
SELECT closed.*, coalesce(late_sessions, 0) AS late_sessions FROM closed LEFT JOIN late USING (window_start)"""

LIVE_TRAFFIC_ALERTS_SQL = f"""WITH {COUNTS},
until AS (SELECT max(session_start_ts) - INTERVAL 1 HOUR AS closed FROM norm),
history AS (SELECT * FROM ({SPIKE_HISTORY_SQL})),
gaps AS (SELECT * FROM ({FEED_HEARTBEAT_ALERT_SQL}))
SELECT 'spike' AS kind, window_end, window_end AS raised_at, sessions, recent_p95
FROM history, until WHERE spike_flag AND window_end <= closed
UNION ALL SELECT 'silence', gap_start, gap_start + INTERVAL 15 MINUTE, NULL, NULL
FROM gaps, until WHERE gap_start + INTERVAL 15 MINUTE <= closed"""


CUSTOMER_MILESTONES_SQL = f"""WITH {WINDOWED},
{FLAGS},
firsts AS (SELECT customer_id, session_id, min(CAST(session_start_ts AS DATE)) AS day FROM win GROUP BY 1, 2),
numbered AS (SELECT customer_id, day, count(session_id) OVER (PARTITION BY customer_id ORDER BY day) AS n FROM firsts),
days AS (
    SELECT customer_id, min(day) AS active_day, min(day) FILTER (WHERE n >= 80) AS engaged_day FROM numbered GROUP BY 1),
paid_days AS (
    SELECT customer_id, greatest(DATE '2025-07-01', min(CAST(sub_start_ts + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS DATE)))
           AS paid_day
    FROM flagged WHERE is_paid AND is_live AND sub_start_ts IS NOT NULL
                   AND (sub_end_ts IS NULL OR sub_end_ts >= TIMESTAMP '2025-07-01') GROUP BY 1)
SELECT d.customer_id, active_day, engaged_day, CASE WHEN paid_day <= DATE '2025-08-31' THEN paid_day END AS paid_day
FROM days d LEFT JOIN paid_days p ON d.customer_id IS NOT DISTINCT FROM p.customer_id"""


EXPECTED_SQL = {
    "subscription_churn": SUBSCRIPTION_CHURN_SQL,
    "free_to_paid_conversion": FREE_TO_PAID_CONVERSION_SQL,
    "rolling_active_customers": ROLLING_ACTIVE_CUSTOMERS_SQL,
    "session_length_distribution": SESSION_LENGTH_DISTRIBUTION_SQL,
    "artist_monthly_listeners": ARTIST_MONTHLY_LISTENERS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "device_share": DEVICE_SHARE_SQL,
    "listening_by_source": LISTENING_BY_SOURCE_SQL,
    "normalize_session_times": NORMALIZE_SESSION_TIMES_SQL,
    "epoch_to_timestamp": EPOCH_TO_TIMESTAMP_SQL,
    "earliest_sessions": EARLIEST_SESSIONS_SQL,
    "sessions_in_window": SESSIONS_IN_WINDOW_SQL,
    "active_customers": ACTIVE_CUSTOMERS_SQL,
    "sessions_per_customer": SESSIONS_PER_CUSTOMER_SQL,
    "engaged_customers": ENGAGED_CUSTOMERS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "frequency_distribution": FREQUENCY_DISTRIBUTION_SQL,
    "adoption_rate": ADOPTION_RATE_SQL,
    "engaged_share": ENGAGED_SHARE_SQL,
    "paid_share": PAID_SHARE_SQL,
    "paid_share_all": PAID_SHARE_ALL_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "engagement_kpi_publish": ENGAGEMENT_KPI_PUBLISH_SQL,
    "inactive_customers": INACTIVE_CUSTOMERS_SQL,
    "customer_engagement_profile": CUSTOMER_ENGAGEMENT_PROFILE_SQL,
    "normalize_subscriptions": NORMALIZE_SUBSCRIPTIONS_SQL,
    "subscription_flags": SUBSCRIPTION_FLAGS_SQL,
    "subscription_overlap": SUBSCRIPTION_OVERLAP_SQL,
    "paid_customers": PAID_CUSTOMERS_SQL,
    "paid_customers_by_type": PAID_CUSTOMERS_BY_TYPE_SQL,
    "subscription_quarantine": SUBSCRIPTION_QUARANTINE_SQL,
    "session_counts": SESSION_COUNTS_SQL,
    "session_rate": SESSION_RATE_SQL,
    "spike_alert": SPIKE_ALERT_SQL,
    "spike_alert_prior_baseline": SPIKE_ALERT_PRIOR_BASELINE_SQL,
    "spike_history": SPIKE_HISTORY_SQL,
    "peak_windows": PEAK_WINDOWS_SQL,
    "feed_heartbeat_alert": FEED_HEARTBEAT_ALERT_SQL,
    "stream_session_counts_exact": STREAM_SESSION_COUNTS_EXACT_SQL,
    "gold_readback": GOLD_READBACK_SQL,
    "stream_restart_resume": STREAM_RESTART_RESUME_SQL,
    "daily_session_traffic": DAILY_SESSION_TRAFFIC_SQL,
    "weekday_traffic": WEEKDAY_TRAFFIC_SQL,
    "monthly_kpis": MONTHLY_KPIS_SQL,
    "daily_kpi_publish": DAILY_KPI_PUBLISH_SQL,
    "engagement_labels": ENGAGEMENT_LABELS_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "candidate_thresholds_exact": CANDIDATE_THRESHOLDS_EXACT_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "best_threshold": BEST_THRESHOLD_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "holdout_metrics": HOLDOUT_METRICS_SQL,
    "scored_customers": SCORED_CUSTOMERS_SQL,
    "engagement_model_job": ENGAGEMENT_MODEL_JOB_SQL,
    "prediction_writeback": PREDICTION_WRITEBACK_SQL,
    "forward_labels": FORWARD_LABELS_SQL,
    "conformed_scan": CONFORMED_SCAN_SQL,
    "listen_events_conform": LISTEN_EVENTS_CONFORM_SQL,
    "customer_listening_time": CUSTOMER_LISTENING_TIME_SQL,
    "top_tracks": TOP_TRACKS_SQL,
    "sessions_upsert": SESSIONS_UPSERT_SQL,
    "session_quarantine": SESSION_QUARANTINE_SQL,
    "sessions_monthly_layout": SESSIONS_MONTHLY_LAYOUT_SQL,
    "recursive_scan": RECURSIVE_SCAN_SQL,
    "source_load_validation": SOURCE_LOAD_VALIDATION_SQL,
    "publish_roundtrip": PUBLISH_ROUNDTRIP_SQL,
    "sessions_incremental_load": SESSIONS_INCREMENTAL_LOAD_SQL,
    "session_facts_publish": SESSION_FACTS_PUBLISH_SQL,
    "rescued_values": RESCUED_VALUES_SQL,
    "stream_monthly_arrivals": STREAM_MONTHLY_ARRIVALS_SQL,
    "stream_late_correction": STREAM_LATE_CORRECTION_SQL,
    "live_traffic_alerts": LIVE_TRAFFIC_ALERTS_SQL,
    "customer_milestones": CUSTOMER_MILESTONES_SQL,
}
