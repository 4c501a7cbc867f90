"""Forward-looking churn labels at an anchor or request time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.time import days_between
from lapse.operators.ordered import last_known

HORIZON_DAYS = 30


def next_purchase(events: DataFrame, requests: DataFrame, keys: list[str]) -> DataFrame:
    """Per request: the first purchase strictly after ``as_of_ts`` and days to it.

    ``requests`` has ``user_id``, ``as_of_ts`` and its own ``keys``; each row
    is answered on its own time (several per user are fine). A purchase at
    the exact request time does not count. Both outputs are null with no
    later purchase.

    Purchases and requests are sorted together from late to early, and each
    request takes the purchase passed last. The cost is that of a sort, also
    for users with many purchases and requests on one day.
    """
    group = list(dict.fromkeys([*keys, "user_id", "as_of_ts"]))
    own = [c for c in group if c != "user_id"]
    # Time runs backwards; at one instant, requests come before purchases.
    back = lambda c: (-F.unix_micros(c)).alias("_back")
    purchases = events.where("is_purchase = 1 and event_ts is not null and user_id is not null").select(
        "user_id", back("event_ts"), F.lit(1).alias("_bought"), F.col("event_ts").alias("next_purchase_ts"), *(F.lit(None).cast(requests.schema[c].dataType).alias(c) for c in own)
    )
    asked = requests.select("user_id", back("as_of_ts"), F.lit(0).alias("_bought"), F.lit(None).cast("timestamp").alias("next_purchase_ts"), *own)
    # A request without a time sorts before every purchase and finds none.
    found = last_known(purchases.unionByName(asked), ["user_id"], ["_back", "_bought"], "next_purchase_ts").where("_bought = 0")
    return found.select(*group, "next_purchase_ts").withColumn("days_to_next", days_between(F.col("next_purchase_ts"), F.col("as_of_ts")))


def churn_label(df: DataFrame, horizon_days: float = HORIZON_DAYS) -> DataFrame:
    """``label`` = 1 when no purchase follows within ``horizon_days``.

    No next purchase, or one more than the horizon away, is churn; exactly the
    horizon is not. Censoring at the end of the data is kept: a request whose
    horizon runs past the data and sees no purchase counts as churned.
    """
    d = F.col("days_to_next")
    return df.withColumn("label", (d.isNull() | (d > F.lit(float(horizon_days)))).cast("int"))


def sample_entities(keys: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``min(n, rows)`` distinct key rows.

    Rows are ranked by a seeded hash of the key, so the choice depends only on
    the rows and the seed, never on partitioning, and changes with the seed.
    The limit is the sample size itself; it is planned as a top-k that keeps
    at most ``n`` rows per task.
    """
    cols = keys.columns
    distinct = keys.dropDuplicates(cols)
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return distinct.orderBy(rank, *cols).limit(n)
