"""Reference SQL (DuckDB dialect) for the audits of the feature tables.

The audits look at zero and null fractions and distinct counts. The
quantile-bin label column only enters through its null fraction: it is null
exactly when the value it bins is null (the tables always yield at least two
distinct bin edges), so the statements stand it in by that condition.
"""

from lapse.operators.features import INCLUSIVE_COLUMNS, STRICT_COLUMNS
from lapse.plans.features_sql import (
    DAY_US,
    EVENTS_WITH_NULL_TIMES_CTE,
    TRAILING_WINDOWS_INCLUSIVE,
    TRAILING_WINDOWS_STRICT,
    window_aggregates_sql,
)
from lapse.plans.training_sql import _TRAINING

NON_NUMERIC = {"as_of_ts", "last_order_ts", "first_order_ts", "recency_bucket", "avg_amount_30d_q"}

_STRICT_TABLE = f"""{_TRAINING},
strict_table AS (
  SELECT *, CASE WHEN avg_amount_30d_filled IS NOT NULL THEN 'bin' END AS avg_amount_30d_q FROM features)"""

_INCLUSIVE_TABLE = f"""{EVENTS_WITH_NULL_TIMES_CTE},
anchors AS (SELECT user_id, max(event_ts) AS as_of_ts FROM all_events WHERE event_ts IS NOT NULL GROUP BY user_id),
history AS (SELECT a.user_id, a.as_of_ts, e.event_ts, e.is_purchase, e.order_value
            FROM anchors a JOIN all_events e ON a.user_id = e.user_id AND e.event_ts <= a.as_of_ts),
w AS (SELECT user_id, as_of_ts, {window_aggregates_sql(False)} FROM history GROUP BY user_id, as_of_ts),
q AS (SELECT quantile_cont(order_value, 0.9) AS q90 FROM all_events),
i1 AS (
  SELECT w.*,
    coalesce(floor((epoch_us(as_of_ts) - epoch_us(last_order_ts)) / {DAY_US}.0)::BIGINT, 999) AS recency_days,
    num_orders_30d - num_orders_60d AS delta_orders_30_60,
    avg_amount_7d - avg_amount_30d AS value_slope_7_30,
    CASE WHEN avg_amount_7d > 0 AND avg_amount_7d >= q.q90 THEN 1 ELSE 0 END AS recent_big_spender,
    CASE WHEN num_orders_30d = 0 AND num_orders_60d > 0 THEN 1 ELSE 0 END AS sudden_drop_flag,
    num_orders_30d / (NULLIF(num_orders_60d, 0) + 1e-9) AS freq_ratio_30_60,
    avg_amount_7d / (NULLIF(avg_amount_60d, 0) + 1e-9) AS value_ratio_7_60,
    CASE WHEN avg_amount_30d > -1 THEN ln(1 + avg_amount_30d) END AS log_avg_amount_30d,
    CASE WHEN avg_amount_30d IS NOT NULL THEN 'bin' END AS avg_amount_30d_q
  FROM w CROSS JOIN q),
inclusive_table AS (
  SELECT *, CASE WHEN recency_days > -1 AND recency_days <= 7 THEN '0-7' WHEN recency_days <= 30 THEN '8-30'
    WHEN recency_days <= 60 THEN '31-60' WHEN recency_days <= 180 THEN '61-180'
    WHEN recency_days <= 9999 THEN '>180' END AS recency_bucket FROM i1)"""


def _flags(table: str, columns: list[str], zero_limit: float, null_limit: float, low_unique: bool) -> str:
    parts = []
    for c in columns:
        numeric = c not in NON_NUMERIC
        zero = f"count(*) FILTER (WHERE {c} = 0) / count(*)" if numeric else "NULL::DOUBLE"
        parts.append(
            f"SELECT '{c}' AS column_name, {str(numeric).upper()} AS numeric, {zero} AS zero_frac, "
            f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_frac, count(DISTINCT {c}) AS nd FROM {table}"
        )
    rows = [
        f"SELECT column_name, 'high_zero' AS reason, zero_frac AS value FROM s WHERE numeric AND zero_frac > {zero_limit}",
        f"SELECT column_name, 'nan_heavy', null_frac FROM s WHERE null_frac > {null_limit}",
    ]
    if low_unique:
        rows.append("SELECT column_name, 'low_unique', nd::DOUBLE FROM s WHERE numeric AND nd < 2")
    return f"s AS ({' UNION ALL '.join(parts)}),\nflags AS ({' UNION ALL '.join(rows)})"


FEATURE_DIAGNOSTICS = f"""WITH {_STRICT_TABLE},
{_flags("strict_table", STRICT_COLUMNS, 0.95, 0.6, True)}
SELECT * FROM flags"""

SPARSITY_CHECKS = f"""WITH {_INCLUSIVE_TABLE},
{_flags("inclusive_table", INCLUSIVE_COLUMNS, 0.9, 0.5, False)}
SELECT * FROM flags"""

FEATURE_TABLE_SUMMARY = f"""WITH {_STRICT_TABLE},
{_flags("strict_table", STRICT_COLUMNS, 0.95, 0.6, True)}
SELECT (SELECT count(*) FROM strict_table) AS n_rows, (SELECT count(DISTINCT user_id) FROM strict_table) AS n_users,
  {len([c for c in STRICT_COLUMNS if c not in NON_NUMERIC and c != "user_id"])}::BIGINT AS n_numeric,
  (SELECT coalesce(list_sort(list(DISTINCT column_name)), []::VARCHAR[]) FROM flags) AS flagged,
  [7, 14, 30, 60, 90]::INTEGER[] AS windows, 0.95::DOUBLE AS zero_limit, 0.6::DOUBLE AS null_limit, 2 AS anchor_rank"""

FUTURE_FEATURE_CHECK = f"""
SELECT 'inclusive' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE last_order_ts > as_of_ts) AS n_future
FROM ({TRAILING_WINDOWS_INCLUSIVE})
UNION ALL
SELECT 'strict', count(*), count(*) FILTER (WHERE last_order_ts > as_of_ts) FROM ({TRAILING_WINDOWS_STRICT})"""

AMOUNT_WIDTH_BUCKET = f"""WITH {_STRICT_TABLE},
b AS (SELECT min(avg_amount_30d_filled) AS lo, max(avg_amount_30d_filled) AS hi FROM strict_table),
e AS (SELECT lo, hi, (hi - lo) / 5 AS step FROM b),
x AS (
  SELECT t.user_id, t.as_of_ts, t.avg_amount_30d_filled AS v, e.lo, e.hi, e.step,
    CASE WHEN e.hi > e.lo AND t.avg_amount_30d_filled IS NOT NULL THEN
      CASE WHEN t.avg_amount_30d_filled <= e.lo + e.step * 1 THEN 1
           WHEN t.avg_amount_30d_filled <= e.lo + e.step * 2 THEN 2
           WHEN t.avg_amount_30d_filled <= e.lo + e.step * 3 THEN 3
           WHEN t.avg_amount_30d_filled <= e.lo + e.step * 4 THEN 4
           WHEN t.avg_amount_30d_filled <= e.hi THEN 5 END END AS bucket
  FROM strict_table t CROSS JOIN e)
SELECT user_id, as_of_ts, bucket::INTEGER AS bucket,
  CASE WHEN bucket IS NOT NULL THEN lo + step * (bucket - 1) END AS bin_low,
  CASE WHEN bucket = 5 THEN hi WHEN bucket IS NOT NULL THEN lo + step * bucket END AS bin_high
FROM x"""
