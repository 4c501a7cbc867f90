"""Reference SQL (DuckDB dialect) for the training set and the jobs built on it.

The strict feature table is restated in full (all numeric columns; the
quantile-bin label is text formatting and is checked by its own tests), the
next purchase and label are joined, and the audits, splits and screens are
stated over that training set. At these tables every numeric candidate
varies, so the chosen features are all of them, in name order; the
``CHOOSE_FEATURES`` statement checks that premise from the data.
"""

from lapse.operators.features import STRICT_COLUMNS
from lapse.plans.features_sql import DAY_US, EVENTS_CTE, HISTORY_CTE, PENULTIMATE_ANCHORS_CTE, window_aggregates_sql

NON_NUMERIC = ("as_of_ts", "last_order_ts", "first_order_ts", "recency_bucket", "avg_amount_30d_q")
FEATURES = sorted(c for c in STRICT_COLUMNS if c not in NON_NUMERIC and c != "user_id")
_FEATURE_LIST = ", ".join(FEATURES)

_BUCKET = """CASE WHEN r > -1 AND r <= 7 THEN '0-7' WHEN r > 7 AND r <= 30 THEN '8-30'
    WHEN r > 30 AND r <= 60 THEN '31-60' WHEN r > 60 AND r <= 180 THEN '61-180'
    WHEN r > 180 AND r <= 99999 THEN '>180' END"""

_TRAINING = f"""{EVENTS_CTE}, {PENULTIMATE_ANCHORS_CTE}, {HISTORY_CTE},
w AS (SELECT user_id, as_of_ts, {window_aggregates_sql(True)} FROM history GROUP BY user_id, as_of_ts),
stats AS (SELECT
  (SELECT quantile_cont(order_value, 0.9) FROM history WHERE is_purchase = 1 AND order_value IS NOT NULL) AS q90,
  (SELECT quantile_cont(avg_amount_60d, 0.5) FROM w) AS med60,
  (SELECT quantile_cont(coalesce(avg_amount_30d, avg_amount_60d), 0.5) FROM w) AS medf),
f1 AS (
  SELECT w.*,
    (epoch_us(as_of_ts) - epoch_us(last_order_ts)) / {DAY_US}.0 AS recency_days,
    num_orders_30d - num_orders_60d AS delta_orders_30_60,
    avg_amount_7d - avg_amount_30d AS value_slope_7_30,
    CASE WHEN avg_amount_7d IS NOT NULL AND avg_amount_7d >= stats.q90 THEN 1 ELSE 0 END AS recent_big_spender,
    CASE WHEN num_orders_30d = 0 AND num_orders_60d > 0 THEN 1 ELSE 0 END AS sudden_drop_flag,
    num_orders_30d / (NULLIF(num_orders_60d, 0) + 1e-9) AS freq_ratio_30_60,
    avg_amount_7d / (NULLIF(avg_amount_60d, 0) + 1e-9) AS value_ratio_7_60,
    num_orders_30d::DOUBLE AS orders_30d,
    coalesce(avg_amount_60d, stats.med60) AS avg_order_value,
    coalesce(avg_amount_30d, avg_amount_60d, stats.medf) AS avg_amount_30d_filled
  FROM w CROSS JOIN stats),
features AS (
  SELECT *, CASE WHEN avg_amount_30d_filled > -1 THEN ln(1 + avg_amount_30d_filled) END AS log_avg_amount_30d,
    (SELECT {_BUCKET} FROM (SELECT coalesce(recency_days, 9999) AS r)) AS recency_bucket
  FROM f1),
nxt AS (
  SELECT f.user_id, f.as_of_ts, min(e.event_ts) AS next_purchase_ts
  FROM features f LEFT JOIN events e ON e.user_id = f.user_id AND e.is_purchase = 1 AND e.event_ts > f.as_of_ts
  GROUP BY f.user_id, f.as_of_ts),
labelled AS (
  SELECT f.*, n.next_purchase_ts,
    (epoch_us(n.next_purchase_ts) - epoch_us(f.as_of_ts)) / {DAY_US}.0 AS days_to_next,
    CASE WHEN n.next_purchase_ts IS NULL
      OR (epoch_us(n.next_purchase_ts) - epoch_us(f.as_of_ts)) / {DAY_US}.0 > 30 THEN 1 ELSE 0 END AS label
  FROM features f JOIN nxt n USING (user_id, as_of_ts)),
training AS (SELECT user_id, as_of_ts, {_FEATURE_LIST}, next_purchase_ts, days_to_next, label FROM labelled),
cut AS (SELECT quantile_cont(epoch_us(as_of_ts), 0.8) AS c FROM training),
splits AS (
  SELECT t.*, CASE WHEN epoch_us(t.as_of_ts) <= cut.c THEN 'train' ELSE 'validation' END AS split,
    make_timestamp(floor(cut.c)::BIGINT) AS cutoff
  FROM training t CROSS JOIN cut),
train AS (SELECT * FROM splits WHERE split = 'train')"""

TRAINING_SET = f"WITH {_TRAINING} SELECT * FROM training"

TRAINING_SET_SUMMARY = f"""WITH {_TRAINING}
SELECT count(*) AS n_rows, {len(FEATURES)}::BIGINT AS n_features,
  count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
  count(*) FILTER (WHERE next_purchase_ts IS NULL) AS no_next_purchase, 30 AS horizon_days,
  CASE WHEN count(*) FILTER (WHERE label = 1) = 0 OR count(*) FILTER (WHERE label = 0) = 0 THEN 1 ELSE 0 END AS single_class
FROM training"""

CHOOSE_FEATURES = f"""WITH {_TRAINING},
varying AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name FROM training HAVING count(DISTINCT {c}) > 1" for c in FEATURES)})
SELECT (row_number() OVER (ORDER BY column_name))::INTEGER AS position, column_name FROM varying"""

TEMPORAL_SPLIT = f"WITH {_TRAINING} SELECT user_id, as_of_ts, split, cutoff FROM splits"

LABEL_DISTRIBUTION = f"""WITH {_TRAINING},
rows AS (SELECT 'all' AS split, label FROM training UNION ALL SELECT split, label FROM splits),
c AS (SELECT split, label, count(*) AS n_rows FROM rows GROUP BY split, label)
SELECT split, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY split) AS share FROM c"""

CLASS_WEIGHT = f"""WITH {_TRAINING}
SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
  CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN 1.0
       ELSE count(*) FILTER (WHERE label = 0) / (count(*) FILTER (WHERE label = 1) + 1e-9) END AS weight
FROM train"""

IMPUTE_ZERO = f"""WITH {_TRAINING}
SELECT user_id, as_of_ts, {", ".join(f"coalesce({c}::DOUBLE, 0.0) AS {c}" for c in FEATURES)}, label FROM training"""

CHURN_RATE_BY_RECENCY_BUCKET = f"""WITH {_TRAINING}
SELECT recency_bucket, count(*) AS n_users, count(*) FILTER (WHERE label = 1) AS churned,
  count(*) FILTER (WHERE label = 1) / count(*) AS churn_rate, avg(avg_amount_30d) AS avg_spend_30d
FROM labelled GROUP BY recency_bucket"""

_ALL_COLUMNS = ["user_id", "as_of_ts", *FEATURES, "next_purchase_ts", "days_to_next", "label"]
_NUMERIC = ["user_id", *FEATURES, "days_to_next", "label"]

CONSTANT_COLUMN_AUDIT = f"""WITH {_TRAINING},
col_stats AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_frac, "
    f"(count(*) FILTER (WHERE {c} IS NULL) = count(*) OR (count(*) FILTER (WHERE {c} IS NULL) = 0 "
    f"AND min({c}) = max({c}))) AS is_constant FROM training" for c in _ALL_COLUMNS)})
SELECT column_name, 'constant' AS reason, null_frac FROM col_stats WHERE is_constant
UNION ALL SELECT column_name, 'mostly_null', null_frac FROM col_stats WHERE null_frac > 0.9"""

LABEL_IDENTITY_CHECK = f"""WITH {_TRAINING}
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN bool_and(coalesce({c}::DOUBLE, -999) = coalesce(label::DOUBLE, -999)) "
    f"THEN 1 ELSE 0 END AS identical FROM training" for c in _NUMERIC if c != "label")}"""


def _corr(x: str, y: str) -> str:
    return (f"CASE WHEN stddev_samp({x}) = 0 OR stddev_samp({y}) = 0 THEN NULL "
            f"ELSE covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END")


LABEL_CORRELATION_TOPK = f"""WITH {_TRAINING},
c AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_corr(f'coalesce({c}::DOUBLE, 0.0)', 'coalesce(label::DOUBLE, 0.0)')} AS corr "
    f"FROM training" for c in _NUMERIC if c != "label")}),
r AS (SELECT (row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, column_name))::INTEGER AS rank, column_name, corr FROM c)
SELECT * FROM r WHERE rank <= 20"""

FEATURE_PROFILE = f"""WITH {_TRAINING}
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct, "
    f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_frac FROM train" for c in FEATURES)}"""

NEAR_CONSTANT_SCREEN = f"""WITH {_TRAINING},
s AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 0) / count(*) AS zero_frac, "
    f"stddev_samp({c}::DOUBLE) AS std, count({c}) AS n FROM train" for c in FEATURES)})
SELECT column_name, zero_frac, std,
  CASE WHEN zero_frac > 0.9 OR n = 0 OR coalesce(std < 1e-6, false) THEN 1 ELSE 0 END AS dropped FROM s"""

LOW_VARIANCE_SCREEN = f"""WITH {_TRAINING},
z AS (SELECT {", ".join(f"coalesce({c}::DOUBLE, 0.0) AS {c}" for c in FEATURES)} FROM train),
s AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = 0) / count(*) AS zero_frac, "
    f"stddev_samp({c}) AS std, min({c}) = max({c}) AS same FROM z" for c in FEATURES)})
SELECT column_name, zero_frac, std,
  CASE WHEN same OR zero_frac >= 0.995 OR coalesce(std < 1e-8, false) THEN 1 ELSE 0 END AS dropped FROM s"""

COERCE_NUMERIC = f"""WITH {_TRAINING}
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND TRY_CAST({c} AS DOUBLE) IS NULL) = 0 "
    f"THEN 1 ELSE 0 END AS kept, count(*) FILTER (WHERE {c} IS NOT NULL AND TRY_CAST({c} AS DOUBLE) IS NULL) AS n_failed "
    f"FROM training" for c in FEATURES)}"""

EXPANDING_TIME_FOLDS = f"""WITH {_TRAINING},
p AS (SELECT user_id, as_of_ts, row_number() OVER (ORDER BY as_of_ts, user_id) - 1 AS pos, count(*) OVER () AS n FROM training),
f AS (SELECT p.*, k.fold, n // 6 AS t, n - (6 - k.fold) * (n // 6) AS start FROM p CROSS JOIN range(1, 6) k(fold))
SELECT fold::INTEGER AS fold, user_id, as_of_ts,
  CASE WHEN pos < start THEN 'train' ELSE 'validation' END AS role
FROM f WHERE pos < start + t"""

_PCTS = ", ".join(f"{i / 100}" for i in range(1, 100))

_SCREENS = f"""{_TRAINING},
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c}::DOUBLE AS value, label FROM train" for c in FEATURES)}),
near AS (
  SELECT column_name FROM long GROUP BY column_name
  HAVING NOT (count(*) FILTER (WHERE value = 0) / count(*) > 0.9 OR count(value) = 0
              OR coalesce(stddev_samp(value) < 1e-6, false))),
kept_long AS (SELECT * FROM long WHERE column_name IN (SELECT column_name FROM near)),
nd AS (SELECT column_name, count(DISTINCT value) AS nd FROM kept_long GROUP BY column_name),
cuts AS (
  SELECT DISTINCT l.column_name, l.value AS cut FROM kept_long l JOIN nd USING (column_name)
  WHERE nd.nd <= 10 AND l.value IS NOT NULL
  UNION
  SELECT column_name, unnest(q) AS cut FROM (
    SELECT l.column_name, quantile_cont(l.value, [{_PCTS}]) AS q FROM kept_long l JOIN nd USING (column_name)
    WHERE nd.nd > 10 GROUP BY l.column_name)),
scored AS (
  SELECT c.column_name, c.cut,
    avg(CASE WHEN (CASE WHEN coalesce(l.value, -1) > c.cut THEN 1 ELSE 0 END) = l.label THEN 1.0 ELSE 0.0 END) AS acc_gt,
    avg(CASE WHEN (CASE WHEN coalesce(l.value, -1) <= c.cut THEN 1 ELSE 0 END) = l.label THEN 1.0 ELSE 0.0 END) AS acc_le
  FROM cuts c JOIN kept_long l USING (column_name) GROUP BY c.column_name, c.cut),
rules AS (
  SELECT column_name, cut, 'gt' AS direction, 0 AS o, acc_gt AS acc FROM scored
  UNION ALL SELECT column_name, cut, 'le', 1, acc_le FROM scored),
best AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY acc DESC, cut, o) AS rn FROM rules),
threshold AS (
  SELECT column_name, acc AS best_accuracy, cut, direction, CASE WHEN acc >= 0.999 THEN 1 ELSE 0 END AS leak
  FROM best WHERE rn = 1),
corr_in AS (SELECT * FROM kept_long WHERE column_name IN (SELECT column_name FROM threshold WHERE leak = 0)),
correlation AS (
  SELECT column_name,
    CASE WHEN stddev_samp(value) = 0 OR stddev_samp(CASE WHEN value IS NOT NULL THEN label END) = 0 THEN NULL
         ELSE covar_samp(value, label) / (stddev_samp(value) * stddev_samp(CASE WHEN value IS NOT NULL THEN label END))
    END AS corr
  FROM corr_in GROUP BY column_name),
screened AS (
  SELECT column_name, corr, CASE WHEN coalesce(abs(corr) > 0.8, false) THEN 1 ELSE 0 END AS dropped FROM correlation),
fill AS (
  SELECT l.column_name,
    CASE WHEN l.column_name LIKE 'num\\_%' ESCAPE '\\' OR l.column_name LIKE 'pct\\_%' ESCAPE '\\' THEN 'zero' ELSE 'median' END AS rule,
    CASE WHEN l.column_name LIKE 'num\\_%' ESCAPE '\\' OR l.column_name LIKE 'pct\\_%' ESCAPE '\\' THEN 0.0
         ELSE coalesce(quantile_cont(l.value, 0.5), 0.0) END AS fill_value
  FROM long l WHERE l.column_name IN (SELECT column_name FROM screened WHERE dropped = 0)
  GROUP BY l.column_name),
scale AS (
  SELECT l.column_name, quantile_cont(coalesce(l.value, f.fill_value), 0.5) AS median,
    quantile_cont(coalesce(l.value, f.fill_value), 0.25) AS q25, quantile_cont(coalesce(l.value, f.fill_value), 0.75) AS q75
  FROM long l JOIN fill f USING (column_name) GROUP BY l.column_name)"""

THRESHOLD_LEAK_SCREEN = f"WITH {_SCREENS} SELECT * FROM threshold"

CORRELATION_LEAK_SCREEN = f"WITH {_SCREENS} SELECT * FROM screened"

IMPUTE_BY_RULE = f"WITH {_SCREENS} SELECT * FROM fill"

ROBUST_SCALE = f"""WITH {_SCREENS}
SELECT column_name, median, q25, q75, CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS iqr FROM scale"""

LABEL_STORED_FEATURES = """
WITH newest AS (
  SELECT user_id, event_ts AS as_of_ts, avg_order_value::DOUBLE AS avg_order_value, orders_30d::DOUBLE AS orders_30d
  FROM feature_snapshots WHERE event_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, event_ts ORDER BY created_ts DESC) = 1),
following AS (
  SELECT n.*, (SELECT min(e.event_ts) FROM user_events e
               WHERE e.user_id = n.user_id AND e.is_purchase = 1 AND e.event_ts > n.as_of_ts) AS next_purchase_ts
  FROM newest n),
timed AS (SELECT *, (epoch_us(next_purchase_ts) - epoch_us(as_of_ts)) / 86400000000.0 AS days_to_next FROM following)
SELECT user_id, as_of_ts, avg_order_value, orders_30d, next_purchase_ts, days_to_next,
  (days_to_next IS NULL OR days_to_next > 30)::INT AS label
FROM timed"""
