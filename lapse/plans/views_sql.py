"""Reference SQL (DuckDB dialect) for the feature-view jobs."""

DAY_US = 86_400_000_000

_REPAIRED = """repaired AS (
  SELECT user_id::BIGINT AS user_id, event_ts, created_ts, orders_30d::DOUBLE AS orders_30d,
    avg_order_value::DOUBLE AS avg_order_value,
    make_timestamp(CASE WHEN last_order_ts > 1000000000000 THEN last_order_ts * 1000
                        ELSE last_order_ts * 1000000 END) AS last_order_ts
  FROM feature_snapshots)"""

POINT_IN_TIME_FEATURES = f"""
WITH {_REPAIRED},
c AS (
  SELECT r.request_id, r.user_id, r.as_of_ts, s.event_ts, s.orders_30d, s.avg_order_value, s.last_order_ts,
    row_number() OVER (PARTITION BY r.request_id ORDER BY s.event_ts DESC NULLS LAST, s.created_ts DESC NULLS LAST) AS rn
  FROM entity_rows r LEFT JOIN repaired s ON s.user_id = r.user_id
    AND epoch_us(s.event_ts) <= epoch_us(r.as_of_ts)
    AND epoch_us(s.event_ts) >= epoch_us(r.as_of_ts) - 90 * {DAY_US})
SELECT request_id, user_id, as_of_ts, event_ts AS feature_ts, orders_30d, avg_order_value, last_order_ts
FROM c WHERE rn = 1"""

LATEST_FEATURE_SNAPSHOT = f"""
WITH {_REPAIRED},
c AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts DESC, created_ts DESC) AS rn FROM repaired)
SELECT user_id, event_ts, created_ts, orders_30d, avg_order_value, last_order_ts FROM c WHERE rn = 1"""

MATERIALIZE_INCREMENTAL = LATEST_FEATURE_SNAPSHOT

_PURCHASES = """purchases AS (
  SELECT event_id, any_value(user_id) AS user_id, any_value(event_ts) AS event_ts, any_value(ingest_ts) AS ingest_ts,
    any_value(CASE WHEN NOT isnan(order_value) THEN order_value END) AS order_value
  FROM user_events WHERE is_purchase = 1 AND event_ts IS NOT NULL GROUP BY event_id)"""

BACKFILL_FEATURE_VIEW = f"""
WITH {_PURCHASES},
users AS (SELECT user_id, min(event_ts) AS first_ts FROM user_events WHERE event_ts IS NOT NULL GROUP BY user_id),
months AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(first_ts) FROM users))::TIMESTAMP,
    (SELECT max(ingest_ts) FROM user_events)::TIMESTAMP, INTERVAL 1 MONTH)) AS event_ts),
grid AS (SELECT user_id, event_ts FROM users JOIN months ON first_ts <= event_ts),
rows AS (
  SELECT g.user_id, g.event_ts, count(*) FILTER (p.event_ts < g.event_ts AND p.event_ts >= g.event_ts - INTERVAL 30 DAY)::DOUBLE AS orders_30d,
    avg(p.order_value) FILTER (p.event_ts < g.event_ts AND p.event_ts >= g.event_ts - INTERVAL 60 DAY) AS mean,
    max(p.event_ts) AS last_order_ts
  FROM grid g LEFT JOIN purchases p ON p.user_id = g.user_id AND p.event_ts <= g.event_ts GROUP BY ALL)
SELECT user_id, event_ts, orders_30d, coalesce(mean, quantile_cont(mean, 0.5) OVER (PARTITION BY event_ts)) AS avg_order_value, last_order_ts
FROM rows"""

AUDIT_FEATURE_VIEW = f"""
WITH {_PURCHASES}, {_REPAIRED},
newest AS (SELECT * FROM repaired QUALIFY row_number() OVER (PARTITION BY user_id, event_ts ORDER BY created_ts DESC) = 1),
rows AS (
  SELECT n.user_id, n.event_ts, any_value(n.orders_30d) AS stored_orders, any_value(n.last_order_ts) AS stored_last_order_ts,
    count(*) FILTER (p.event_ts < n.event_ts AND p.event_ts >= n.event_ts - INTERVAL 30 DAY) AS actual_orders, max(p.event_ts) AS actual_last_order_ts
  FROM newest n LEFT JOIN purchases p ON p.user_id = n.user_id AND p.event_ts <= n.event_ts GROUP BY ALL)
SELECT user_id, event_ts, stored_orders, actual_orders, stored_last_order_ts, actual_last_order_ts,
  coalesce(stored_orders = actual_orders, false)::INT AS orders_match,
  (date_trunc('second', stored_last_order_ts) IS NOT DISTINCT FROM date_trunc('second', actual_last_order_ts))::INT AS last_order_match
FROM rows"""

LATE_ARRIVAL_SKEW = f"""
WITH {_PURCHASES},
pairs AS (
  SELECT r.request_id, r.user_id, r.as_of_ts, p.event_ts, p.order_value, p.ingest_ts <= r.as_of_ts AS arrived,
    p.event_ts < r.as_of_ts AND p.event_ts >= r.as_of_ts - INTERVAL 30 DAY AS recent
  FROM entity_rows r LEFT JOIN purchases p ON p.user_id = r.user_id AND p.event_ts <= r.as_of_ts WHERE r.as_of_ts IS NOT NULL)
SELECT request_id, user_id, as_of_ts, count(*) FILTER (recent) AS orders_30d, count(*) FILTER (recent AND arrived) AS orders_30d_known,
  coalesce(sum(order_value) FILTER (recent), 0) AS amount_30d, coalesce(sum(order_value) FILTER (recent AND arrived), 0) AS amount_30d_known,
  max(event_ts) AS last_order_ts, max(event_ts) FILTER (arrived) AS last_order_ts_known
FROM pairs GROUP BY ALL"""
