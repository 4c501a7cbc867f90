"""Reference SQL (DuckDB dialect) for the prediction-log evaluation jobs.

AUC is stated as a brute-force comparison of every positive with every
negative of a group, independent of the rank-sum computation in the jobs.
"""

_SCORED = """scored AS (
  SELECT model_version, as_of_ts, score, label FROM prediction_log
  WHERE score IS NOT NULL AND label IS NOT NULL)"""


def _auc(groups: str) -> str:
    on = " AND ".join(f"p.{g.strip()} = n.{g.strip()}" for g in groups.split(","))
    pg = ", ".join(f"p.{g.strip()}" for g in groups.split(","))
    return f"""counts AS (
  SELECT {groups}, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives
  FROM g GROUP BY {groups}),
pairs AS (
  SELECT {pg}, avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM g p JOIN g n ON {on} AND p.label = 1 AND n.label = 0 GROUP BY {pg})
SELECT c.*, pairs.auc FROM counts c LEFT JOIN pairs USING ({groups})"""


ROC_AUC = f"WITH {_SCORED}, g AS (SELECT * FROM scored), {_auc('model_version')}"

ROC_AUC_BY_MONTH = f"""WITH {_SCORED},
g AS (SELECT *, CAST(date_trunc('month', DATE '1970-01-01' + CAST(epoch_us(as_of_ts) // 86400000000 AS INTEGER)) AS DATE)
      AS month FROM scored),
{_auc('model_version, month')}"""

ACCURACY = f"""WITH {_SCORED}
SELECT model_version, count(*) AS n_rows,
  avg(CASE WHEN (CASE WHEN score >= 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY model_version"""

_CONFUSION = """confusion AS (
  SELECT v.model_version, c.label, c.predicted,
    count(s.score) AS n_rows
  FROM (SELECT DISTINCT model_version FROM scored) v
  CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(label, predicted)
  LEFT JOIN scored s ON s.model_version = v.model_version AND s.label = c.label
    AND (CASE WHEN s.score >= 0.5 THEN 1 ELSE 0 END) = c.predicted
  GROUP BY v.model_version, c.label, c.predicted)"""

CONFUSION_MATRIX = f"WITH {_SCORED}, {_CONFUSION} SELECT model_version, label::INTEGER AS label, predicted::INTEGER AS predicted, n_rows FROM confusion"

CLASSIFICATION_REPORT = f"""WITH {_SCORED}, {_CONFUSION},
w AS (SELECT model_version,
  sum(n_rows) FILTER (WHERE label = 0 AND predicted = 0) AS n00, sum(n_rows) FILTER (WHERE label = 0 AND predicted = 1) AS n01,
  sum(n_rows) FILTER (WHERE label = 1 AND predicted = 0) AS n10, sum(n_rows) FILTER (WHERE label = 1 AND predicted = 1) AS n11
  FROM confusion GROUP BY model_version),
c AS (SELECT model_version, n00 + n01 AS s0, n10 + n11 AS s1,
  CASE WHEN n00 + n10 > 0 THEN n00 / (n00 + n10) ELSE 0.0 END AS p0,
  CASE WHEN n00 + n01 > 0 THEN n00 / (n00 + n01) ELSE 0.0 END AS r0,
  CASE WHEN n11 + n01 > 0 THEN n11 / (n11 + n01) ELSE 0.0 END AS p1,
  CASE WHEN n11 + n10 > 0 THEN n11 / (n11 + n10) ELSE 0.0 END AS r1 FROM w),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
  CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1, s0 + s1 AS n FROM c)
SELECT model_version, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
  (f0 * s0 + f1 * s1) / n, n::BIGINT FROM f"""

BRIER_SCORE = f"""WITH {_SCORED}
SELECT model_version, count(*) AS n_rows, avg((score - label) * (score - label)) AS brier FROM scored GROUP BY model_version"""

CALIBRATION_CURVE = f"""WITH {_SCORED},
b AS (SELECT *, ((score > 0.1::DOUBLE)::INT + (score > 0.2::DOUBLE)::INT + (score > 0.3::DOUBLE)::INT
  + (score > 0.4::DOUBLE)::INT + (score > 0.5::DOUBLE)::INT + (score > 0.6::DOUBLE)::INT + (score > 0.7::DOUBLE)::INT
  + (score > 0.8::DOUBLE)::INT + (score > 0.9::DOUBLE)::INT) AS bin FROM scored)
SELECT model_version, bin::INTEGER AS bin, count(*) AS n_rows, avg(label::DOUBLE) AS prob_true, avg(score) AS prob_pred
FROM b GROUP BY model_version, bin"""

SCORE_DISTRIBUTION = """
SELECT model_version, count(*) AS n_rows, min(score) AS min, quantile_cont(score, 0.25) AS q25,
  quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q75, max(score) AS max
FROM prediction_log WHERE score IS NOT NULL GROUP BY model_version"""

CALIBRATION_STRATEGY = f"""WITH {_SCORED},
c AS (SELECT model_version, count(*) FILTER (WHERE label = 1) AS positives,
  CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN 1 ELSE 0 END AS both_classes
  FROM scored GROUP BY model_version)
SELECT *, CASE WHEN both_classes = 1 AND positives >= 200 THEN 'isotonic'
               WHEN both_classes = 1 AND positives >= 50 THEN 'sigmoid' ELSE 'cv_sigmoid' END AS method FROM c"""

CAMPAIGN_LIFT = """
WITH placed AS (
  SELECT model_version, label, count(*) OVER (PARTITION BY model_version) AS n,
    row_number() OVER (PARTITION BY model_version ORDER BY score DESC, score_id) AS place
  FROM prediction_log WHERE score IS NOT NULL AND NOT isnan(score) AND label IS NOT NULL),
tenths AS (
  SELECT model_version, ((10 * place + n - 1) // n)::INT AS decile, count(*) AS n_rows, count(*) FILTER (label = 1) AS churned
  FROM placed GROUP BY ALL)
SELECT model_version, decile, n_rows, churned, churned / n_rows AS churn_rate,
  churned / n_rows / nullif(sum(churned) OVER v / sum(n_rows) OVER v, 0) AS lift,
  sum(churned) OVER (PARTITION BY model_version ORDER BY decile) / nullif(sum(churned) OVER v, 0) AS captured
FROM tenths WINDOW v AS (PARTITION BY model_version)"""
