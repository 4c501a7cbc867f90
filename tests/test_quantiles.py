"""Exact percentiles on large, mostly tied columns, and jobs after a change of input."""

import numpy as np
from pyspark.sql import functions as F

from lapse.operators.quantiles import exact_percentiles
from lapse.plans.features_jobs import feature_table
from lapse.session import run_dir


def test_mostly_tied_values_match_numpy(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 5 > 0, 0.0).otherwise(F.col("id") * 0.37 % 1000).alias("x"), (F.col("id") % 3).cast("string").alias("g")
    )
    probs = [k / 100 for k in range(101)]
    table = df.toPandas()
    np.testing.assert_allclose(exact_percentiles(df, "x", probs)[()], np.quantile(table["x"], probs), atol=1e-9)
    for (key,), values in exact_percentiles(df, "x", probs, ["g"]).items():
        np.testing.assert_allclose(values, np.quantile(table["x"][table["g"] == key], probs), atol=1e-9)
    assert exact_percentiles(df.limit(0), "x", probs) == {}


def test_a_second_run_sees_changed_events(spark, sf001):
    folder = run_dir(spark, "changed-events")
    events = spark.read.parquet(f"{sf001}/user_events.parquet")
    counts = []
    for share in (16, 8):
        events.where(F.col("user_id") % share == 0).write.mode("overwrite").parquet(f"{folder}/user_events.parquet")
        counts.append(feature_table(spark, folder)[0].count())
    assert 0 < counts[0] < counts[1]
