"""Reference SQL (DuckDB dialect) for the jobs about returning customers."""

from lapse.plans.features_sql import NTH_FROM_LAST_ANCHOR
from lapse.plans.training_sql import TRAINING_SET

_PURCHASES = """purchases AS (
  SELECT DISTINCT event_id, user_id, event_ts FROM user_events WHERE is_purchase = 1 AND event_ts IS NOT NULL)"""

CHURN_COHORT_RETENTION = f"""
WITH {_PURCHASES},
active AS (SELECT DISTINCT user_id, date_trunc('month', event_ts)::DATE AS month FROM purchases),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, any_value(cohort_users) AS cohort_users,
  count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY ALL"""

PURCHASE_INTERVAL_PROFILE = f"""
WITH {_PURCHASES},
anchors AS (SELECT user_id, as_of_ts FROM ({NTH_FROM_LAST_ANCHOR})),
steps AS (
  SELECT a.user_id, (epoch_us(p.event_ts) - epoch_us(lag(p.event_ts) OVER (PARTITION BY a.user_id ORDER BY p.event_ts))) / 86400000000.0 AS days
  FROM anchors a JOIN purchases p ON p.user_id = a.user_id AND p.event_ts <= a.as_of_ts)
SELECT a.user_id, a.as_of_ts, count(days) AS n_intervals, avg(days) AS mean_interval_days,
  coalesce(stddev_samp(days), 0) AS std_interval_days
FROM anchors a LEFT JOIN steps USING (user_id) GROUP BY ALL"""

LABEL_HORIZON_SWEEP = f"""
WITH training AS ({TRAINING_SET})
SELECT h::INT AS horizon_days, count(*) AS n_anchors, count(*) FILTER (days_to_next IS NULL OR days_to_next > h) AS churned,
  count(*) FILTER (days_to_next IS NULL OR days_to_next > h) / count(*) AS churn_rate
FROM training, (SELECT unnest([7, 14, 30, 60, 90]) AS h) GROUP BY h"""

REPURCHASE_CURVE = f"""
WITH {_PURCHASES},
ends AS (SELECT max(ingest_ts) AS end_ts FROM user_events),
times AS (SELECT DISTINCT user_id, event_ts, end_ts FROM purchases, ends WHERE event_ts <= end_ts),
following AS (SELECT *, lead(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS next_ts FROM times),
waits AS (
  SELECT ceil((epoch_us(coalesce(next_ts, end_ts)) - epoch_us(event_ts)) / 86400000000.0)::INT AS length, next_ts IS NOT NULL AS ended
  FROM following),
days AS (SELECT unnest(range(1, (SELECT max(length) FROM waits) + 1))::INT AS day),
counts AS (
  SELECT day, count(*) AS at_risk, count(*) FILTER (length = day AND ended) AS repurchased FROM days JOIN waits ON length >= day GROUP BY day)
SELECT day, at_risk, repurchased, product(1 - repurchased / at_risk) OVER (ORDER BY day) AS still_waiting FROM counts"""
