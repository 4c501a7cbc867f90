"""Reference SQL (DuckDB dialect) for the deterministic feature and label jobs.

Each constant states, over the raw tables registered as views under their
own names, what the matching job in ``features_jobs`` returns. The test suite
runs both and compares them. Times are compared in epoch microseconds so the
statements do not depend on the DuckDB session time zone.
"""

from lapse import WINDOWS

DAY_US = 86_400_000_000

EVENTS_CTE = """events AS (
  SELECT event_id, user_id, event_ts, event_type,
         CASE WHEN is_purchase = 1 THEN 1 ELSE 0 END AS is_purchase,
         CASE WHEN isnan(order_value) THEN NULL ELSE order_value END AS order_value
  FROM (SELECT DISTINCT ON (event_id) * FROM user_events WHERE event_ts IS NOT NULL))"""

EVENTS_WITH_NULL_TIMES_CTE = """all_events AS (
  SELECT event_id, user_id, event_ts,
         CASE WHEN is_purchase = 1 THEN 1 ELSE 0 END AS is_purchase,
         CASE WHEN isnan(order_value) THEN NULL ELSE order_value END AS order_value
  FROM (SELECT DISTINCT ON (event_id) * FROM user_events))"""

PENULTIMATE_ANCHORS_CTE = """ranked AS (
  SELECT user_id, event_ts, row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC) AS pos FROM events),
anchors AS (
  SELECT user_id, coalesce(max(event_ts) FILTER (WHERE pos = 2), max(event_ts)) AS as_of_ts,
         CASE WHEN max(pos) < 2 THEN 1 ELSE 0 END AS fewer_than_n
  FROM ranked WHERE pos <= 2 GROUP BY user_id)"""

HISTORY_CTE = """history AS (
  SELECT a.user_id, a.as_of_ts, e.event_id, e.event_ts, e.is_purchase, e.order_value
  FROM anchors a JOIN events e ON a.user_id = e.user_id AND e.event_ts <= a.as_of_ts)"""


def _in_window(w: int, strict: bool) -> str:
    lo = f"epoch_us(event_ts) {'>=' if strict else '>'} epoch_us(as_of_ts) - {w} * {DAY_US}"
    hi = "event_ts < as_of_ts" if strict else "event_ts <= as_of_ts"
    return f"is_purchase = 1 AND {lo} AND {hi}"


def window_aggregates_sql(strict: bool) -> str:
    parts = [
        "count(event_ts) AS n_events_total",
        "min(event_ts) FILTER (WHERE is_purchase = 1) AS first_order_ts",
        "max(event_ts) FILTER (WHERE is_purchase = 1) AS last_order_ts",
    ]
    days = f"count(DISTINCT epoch_us(event_ts) // {DAY_US}) FILTER (WHERE {_in_window(60, strict)}) / 60.0"
    parts.append(f"{days if strict else f'least({days}, 1.0)'} AS pct_active_60d")
    for w in WINDOWS:
        cond = _in_window(w, strict)
        avg = f"avg(order_value) FILTER (WHERE {cond})"
        parts += [
            f"count(*) FILTER (WHERE {cond}) AS num_orders_{w}d",
            f"coalesce(sum(order_value) FILTER (WHERE {cond}), 0.0) AS sum_amount_{w}d",
            f"{avg if strict else f'coalesce({avg}, 0.0)'} AS avg_amount_{w}d",
            f"coalesce(stddev_samp(order_value) FILTER (WHERE {cond}), 0.0) AS std_amount_{w}d",
        ]
    return ",\n  ".join(parts)


def _window_list() -> str:
    return ", ".join(f"num_orders_{w}d, sum_amount_{w}d, avg_amount_{w}d, std_amount_{w}d" for w in WINDOWS)


SCAN_EVENTS = f"WITH {EVENTS_CTE} SELECT * FROM events"

EVENT_QUALITY_REPORT = f"""
WITH per_event AS (
  SELECT event_id, count(*) AS copies, any_value(event_ts) AS event_ts, any_value(ingest_ts) AS ingest_ts,
         any_value(event_type) AS event_type, any_value(is_purchase) AS is_purchase,
         any_value(order_value) AS order_value
  FROM user_events GROUP BY event_id)
SELECT sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_events, (sum(copies) - count(*))::BIGINT AS n_copies,
  count(*) FILTER (WHERE event_ts IS NULL) AS null_event_ts,
  count(*) FILTER (WHERE is_purchase IS NULL) AS null_flag,
  count(*) FILTER (WHERE isnan(order_value)) AS nan_value,
  count(*) FILTER (WHERE is_purchase = 1 AND (order_value IS NULL OR isnan(order_value))) AS purchase_no_value,
  count(*) FILTER (WHERE (coalesce(is_purchase, 0) = 1) <> (event_type = 'purchase')) AS flag_type_mismatch,
  count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > {DAY_US}) AS late_1d,
  count(*) FILTER (WHERE event_ts > ingest_ts) AS ahead_of_ingest
FROM per_event"""

INFER_PURCHASES = """
SELECT 'user_events' AS source, CASE WHEN is_purchase = 1 THEN 1 ELSE 0 END AS is_purchase, count(*) AS n_rows,
  count(*) FILTER (WHERE order_value IS NOT NULL AND NOT isnan(order_value)) AS n_with_value,
  sum(order_value) FILTER (WHERE order_value IS NOT NULL AND NOT isnan(order_value)) AS sum_value
FROM user_events GROUP BY 2
UNION ALL
SELECT 'legacy_events', CASE WHEN order_value IS NOT NULL AND NOT isnan(order_value) THEN 1 ELSE 0 END, count(*),
  count(*) FILTER (WHERE order_value IS NOT NULL AND NOT isnan(order_value)),
  sum(order_value) FILTER (WHERE order_value IS NOT NULL AND NOT isnan(order_value))
FROM legacy_events GROUP BY 2"""

_PARSE_TS = r"""CASE
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
      THEN timezone('UTC', try_strptime(substr(s, 1, 10) || ' ' || substr(s, 12, 8) || '+00:00', '%Y-%m-%d %H:%M:%S%z'))
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}')
      THEN timezone('UTC', try_strptime(substr(s, 1, 10) || ' ' || substr(s, 12, 8) || substr(s, 20, 6), '%Y-%m-%d %H:%M:%S%z'))
    WHEN regexp_full_match(s, '[0-9]{1,18}') THEN
      CASE WHEN s::BIGINT > 1000000000000 AND s::BIGINT <= 253402300799999 THEN make_timestamp(s::BIGINT * 1000)
           WHEN s::BIGINT <= 1000000000000 THEN make_timestamp(s::BIGINT * 1000000) END
  END"""

COERCE_TIMESTAMPS = f"""
WITH t AS (SELECT ts AS raw_ts, trim(ts) AS s, count(*) AS n_rows FROM legacy_events GROUP BY ts)
SELECT raw_ts, {_PARSE_TS} AS event_ts, n_rows FROM t"""

INGEST_LEGACY_EVENTS = f"""
WITH d AS (SELECT DISTINCT user_id, ts, order_value, event_type FROM legacy_events),
p AS (SELECT *, trim(ts) AS s FROM d),
q AS (SELECT user_id, {_PARSE_TS} AS event_ts, event_type, order_value FROM p)
SELECT user_id, event_ts, event_type,
  CASE WHEN order_value IS NOT NULL AND NOT isnan(order_value) THEN 1 ELSE 0 END AS is_purchase,
  CASE WHEN isnan(order_value) THEN NULL ELSE order_value END AS order_value
FROM q WHERE user_id IS NOT NULL AND event_ts IS NOT NULL"""

_EPOCH = "make_timestamp(CASE WHEN {c} > 1000000000000 THEN {c} * 1000 ELSE {c} * 1000000 END)"

REPAIR_EPOCH_TIMESTAMPS = f"""
WITH v AS (SELECT last_order_ts AS raw_value, count(*) AS n_rows FROM feature_snapshots
           WHERE last_order_ts IS NOT NULL GROUP BY last_order_ts)
SELECT raw_value, CASE WHEN raw_value > 1000000000000 THEN 'ms' ELSE 's' END AS unit,
  {_EPOCH.format(c='raw_value')} AS last_order_ts, n_rows FROM v"""

CONFORM_FEATURE_TYPES = """
SELECT user_id::BIGINT AS user_id, event_ts, created_ts, orders_30d::DOUBLE AS orders_30d,
  avg_order_value::DOUBLE AS avg_order_value, last_order_ts FROM feature_snapshots"""

REPAIR_FEATURE_SNAPSHOTS = f"""
SELECT user_id::BIGINT AS user_id, event_ts, created_ts, orders_30d::DOUBLE AS orders_30d,
  avg_order_value::DOUBLE AS avg_order_value, {_EPOCH.format(c='last_order_ts')} AS last_order_ts
FROM feature_snapshots"""

LAST_EVENT_ANCHOR = f"WITH {EVENTS_CTE} SELECT user_id, max(event_ts) AS as_of_ts FROM events GROUP BY user_id"

NTH_FROM_LAST_ANCHOR = f"WITH {EVENTS_CTE}, {PENULTIMATE_ANCHORS_CTE} SELECT * FROM anchors"

HISTORY_JOIN = f"""
WITH {EVENTS_CTE}, {PENULTIMATE_ANCHORS_CTE}, {HISTORY_CTE}
SELECT user_id, as_of_ts, event_id, event_ts, is_purchase, order_value,
  (epoch_us(as_of_ts) - epoch_us(event_ts)) / {DAY_US}.0 AS delta_days,
  DATE '1970-01-01' + CAST(epoch_us(event_ts) // {DAY_US} AS INTEGER) AS event_day
FROM history"""

TRAILING_WINDOWS_STRICT = f"""
WITH {EVENTS_CTE}, {PENULTIMATE_ANCHORS_CTE}, {HISTORY_CTE},
w AS (SELECT user_id, as_of_ts,
  {window_aggregates_sql(True)}
  FROM history GROUP BY user_id, as_of_ts)
SELECT user_id, as_of_ts, n_events_total, first_order_ts, last_order_ts, pct_active_60d, {_window_list()} FROM w"""

TRAILING_WINDOWS_INCLUSIVE = f"""
WITH {EVENTS_WITH_NULL_TIMES_CTE},
anchors AS (SELECT user_id, max(event_ts) AS as_of_ts FROM all_events WHERE event_ts IS NOT NULL GROUP BY user_id),
history AS (SELECT a.user_id, a.as_of_ts, e.event_ts, e.is_purchase, e.order_value
            FROM anchors a JOIN all_events e ON a.user_id = e.user_id AND e.event_ts <= a.as_of_ts),
w AS (SELECT user_id, as_of_ts,
  {window_aggregates_sql(False)}
  FROM history GROUP BY user_id, as_of_ts)
SELECT user_id, as_of_ts, n_events_total, last_order_ts, pct_active_60d, {_window_list()} FROM w"""

WINDOW_ACTIVITY = f"""
WITH {EVENTS_CTE}, {PENULTIMATE_ANCHORS_CTE}, {HISTORY_CTE},
sizes(window_days) AS (VALUES {", ".join(f"({w})" for w in WINDOWS)})
SELECT h.user_id, h.as_of_ts, s.window_days::INTEGER AS window_days,
  count(DISTINCT epoch_us(event_ts) // {DAY_US}) FILTER (WHERE is_purchase = 1
    AND epoch_us(event_ts) >= epoch_us(as_of_ts) - s.window_days * {DAY_US} AND event_ts < as_of_ts) AS active_days,
  max(event_ts) FILTER (WHERE is_purchase = 1
    AND epoch_us(event_ts) >= epoch_us(as_of_ts) - s.window_days * {DAY_US} AND event_ts < as_of_ts) AS last_purchase_ts
FROM history h CROSS JOIN sizes s GROUP BY h.user_id, h.as_of_ts, s.window_days"""

GLOBAL_VALUE_STATS = f"""
WITH {EVENTS_CTE}, {PENULTIMATE_ANCHORS_CTE}, {HISTORY_CTE},
w AS (SELECT user_id, as_of_ts, {window_aggregates_sql(True)} FROM history GROUP BY user_id, as_of_ts)
SELECT
  (SELECT quantile_cont(order_value, 0.9) FROM history WHERE is_purchase = 1 AND order_value IS NOT NULL) AS q90_amount,
  (SELECT quantile_cont(avg_amount_60d, 0.5) FROM w) AS median_avg_60d,
  (SELECT quantile_cont(coalesce(avg_amount_30d, avg_amount_60d), 0.5) FROM w) AS median_avg_30d_filled"""

LIFETIME_ROLLUP = f"""
WITH {EVENTS_CTE}
SELECT user_id, max(event_ts) AS event_ts, count(*) FILTER (WHERE is_purchase = 1) AS orders_30d,
  avg(order_value) AS avg_order_value, max(event_ts) AS last_order_ts
FROM events GROUP BY user_id"""

NEXT_PURCHASE_CTE = f"""next_purchase AS (
  SELECT r.request_id, r.user_id, r.as_of_ts, min(e.event_ts) AS next_purchase_ts,
    (epoch_us(min(e.event_ts)) - epoch_us(r.as_of_ts)) / {DAY_US}.0 AS days_to_next
  FROM (SELECT * FROM entity_rows WHERE as_of_ts IS NOT NULL) r
  LEFT JOIN events e ON e.user_id = r.user_id AND e.is_purchase = 1 AND e.event_ts > r.as_of_ts
  GROUP BY r.request_id, r.user_id, r.as_of_ts)"""

NEXT_PURCHASE = f"WITH {EVENTS_CTE}, {NEXT_PURCHASE_CTE} SELECT * FROM next_purchase"

CHURN_LABEL = f"""
WITH {EVENTS_CTE}, {NEXT_PURCHASE_CTE}
SELECT request_id, user_id, as_of_ts, days_to_next,
  CASE WHEN days_to_next IS NULL OR days_to_next > 30 THEN 1 ELSE 0 END AS label
FROM next_purchase"""

FEATURES_AT_REQUESTS = f"""
WITH {EVENTS_CTE},
history AS (
  SELECT r.request_id, r.user_id, r.as_of_ts, e.event_ts, e.is_purchase, e.order_value
  FROM (SELECT * FROM entity_rows WHERE as_of_ts IS NOT NULL) r
  LEFT JOIN events e ON e.user_id = r.user_id AND e.event_ts <= r.as_of_ts),
w AS (SELECT request_id, user_id, as_of_ts, {window_aggregates_sql(True)}
      FROM history GROUP BY request_id, user_id, as_of_ts)
SELECT request_id, user_id, as_of_ts, n_events_total, last_order_ts, num_orders_7d, num_orders_30d, num_orders_90d,
  sum_amount_30d, avg_amount_30d, std_amount_30d, pct_active_60d FROM w"""
