"""Reference SQL (DuckDB dialect) for the three whole feature tables.

Besides the numeric columns (restated as in ``training_sql`` and
``audit_sql``), this states the equal-frequency bins: quintile edges of the
binned value with repeated edges merged, each bin written as ``(low, high]``
with six decimals.
"""

from lapse.operators.features import INCLUSIVE_COLUMNS, STRICT_COLUMNS
from lapse.plans.audit_sql import _INCLUSIVE_TABLE
from lapse.plans.features_sql import PENULTIMATE_ANCHORS_CTE
from lapse.plans.training_sql import _TRAINING

_LAST_ANCHORS = "anchors AS (SELECT user_id, max(event_ts) AS as_of_ts FROM events GROUP BY user_id)"


def _labelled(table: str, x: str, columns: list[str]) -> str:
    """CTEs binning ``x`` of ``table`` and the final select of ``columns``."""
    label = f"""(SELECT printf('(%.6f, %.6f]', low, high) FROM bins
  WHERE {x} <= high AND ({x} > low OR {x} = low AND first))"""
    return f"""edges AS (
  SELECT DISTINCT unnest(quantile_cont({x}, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0])) AS high FROM {table}),
spans AS (SELECT lag(high) OVER (ORDER BY high) AS low, high, row_number() OVER (ORDER BY high) = 2 AS first FROM edges),
bins AS (SELECT * FROM spans WHERE low IS NOT NULL)
SELECT {", ".join(c if c != "avg_amount_30d_q" else f"{label} AS avg_amount_30d_q" for c in columns)}
FROM {table}"""


USER_FEATURES_PENULTIMATE_STRICT = f"WITH {_TRAINING},\n{_labelled('features', 'avg_amount_30d_filled', STRICT_COLUMNS)}"

USER_FEATURES_LAST_STRICT = USER_FEATURES_PENULTIMATE_STRICT.replace(PENULTIMATE_ANCHORS_CTE, _LAST_ANCHORS)

USER_FEATURES_LAST_INCLUSIVE = f"WITH {_INCLUSIVE_TABLE},\n" + _labelled(
    "inclusive_table", "avg_amount_30d", INCLUSIVE_COLUMNS
)
