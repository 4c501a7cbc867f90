"""Shape of the physical plans: no Python in the feature path, pushed-down
scans, top-n per user before the shuffle."""

from __future__ import annotations

from lapse.operators.anchors import history_join, nth_from_last_anchor
from lapse.operators.windows import STRICT, trailing_windows
from lapse.sources.events import scan_events
from lapse.sources.sinks import read_table
from lapse.plans import evaluation_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_windows_plan_is_jvm_only_and_pruned(spark, sf001):
    events = scan_events(read_table(spark, sf001, "user_events"))
    anchors = nth_from_last_anchor(events, 2).select("user_id", "as_of_ts")
    plan = plan_text(trailing_windows(history_join(events, anchors), STRICT))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "properties" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_nth_anchor_limits_rows_per_user_before_the_shuffle(spark, sf001):
    events = scan_events(read_table(spark, sf001, "user_events"))
    plan = plan_text(nth_from_last_anchor(events, 2))
    assert "WindowGroupLimit" in plan


def test_prediction_log_filters_reach_the_scan(spark, sf001):
    plan = plan_text(evaluation_jobs.brier_score(spark, sf001))
    assert "PushedFilters: [IsNotNull(score), IsNotNull(label)]" in plan
