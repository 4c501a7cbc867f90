"""The feature view's history from raw events, and checks of stored view rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.time import MICROS_PER_DAY, utc_date
from lapse.operators.ordered import totals_as_of
from lapse.operators.quantiles import exact_percentiles
from lapse.session import run_dir
from lapse.sources.sinks import write_table

ORDER_DAYS, AMOUNT_DAYS = 30, 60
#: Amounts are added up as decimals, so that taking one back leaves nothing over.
EXACT = "decimal(38,10)"


def midnight(day: Column) -> Column:
    """00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)


def monthly_view_history(events: DataFrame, last: dt.datetime | None) -> DataFrame:
    """Each user's view features at every month start up to ``last``.

    Purchases are summed up by user and month before rows move: one counts
    in the snapshots of the next one to three month starts whose window it lies
    in. Each user's months then give all of the user's snapshots. Users appear
    from the first month start at or after their first event. A user without
    amounts gets the median of the others' averages.
    """
    month = F.trunc(utc_date(F.col("event_ts")), "month")
    at_start = midnight(month) == F.col("event_ts")
    end = F.trunc(utc_date(F.lit(last).cast("timestamp")), "month")
    later = (1, 2, 3)
    sums = [F.max(F.when(at_start, F.col("event_ts"))).alias("at_start"), F.max(F.when(~at_start, F.col("event_ts"))).alias("after_start")]
    for k in later:
        age = F.unix_micros(midnight(F.add_months(month, k))) - F.unix_micros("event_ts")
        amount = F.when(age <= AMOUNT_DAYS * MICROS_PER_DAY, F.col("order_value"))
        sums += [F.count_if(age <= ORDER_DAYS * MICROS_PER_DAY).alias(f"orders{k}"), F.sum(amount).alias(f"amount{k}"), F.count(amount).alias(f"amounts{k}")]
    by_month = events.where("is_purchase = 1").groupBy("user_id", month.alias("month")).agg(*sums)
    months = by_month.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("month", F.struct(*by_month.columns[2:])))).alias("months"))

    # The first month start that isn't before the event.
    first = F.min(F.when(at_start, month).otherwise(F.add_months(month, 1))).alias("first")
    users = events.groupBy("user_id").agg(first).where(F.col("first") <= end).join(months, "user_id", "left")
    rows = users.select("user_id", "months", F.explode(F.sequence("first", end, F.expr("interval 1 month"))).alias("day"))
    latest = lambda m: F.greatest(F.when(m["key"] <= F.col("day"), m["value"]["at_start"]), F.when(m["key"] < F.col("day"), m["value"]["after_start"]))
    rows = rows.select(
        "user_id", "day", *(F.col("months")[F.add_months("day", -k)].alias(f"_{k}") for k in later),
        F.array_max(F.transform(F.map_entries("months"), latest)).alias("last_order_ts"),
    )
    total = lambda name: sum(F.coalesce(F.col(f"_{k}.{name}{k}"), F.lit(0)) for k in later)
    rows = rows.select("user_id", "day", total("orders").cast("double").alias("orders_30d"), F.when(total("amounts") > 0, total("amount") / total("amounts")).alias("mean"), "last_order_ts")
    rows = write_table(rows, f"{run_dir(events.sparkSession, 'view-history')}/rows")
    medians = [(day, values[0]) for (day,), values in exact_percentiles(rows, "mean", [0.5], ["day"]).items()]
    medians = events.sparkSession.createDataFrame(medians, "day date, median double")
    return rows.join(F.broadcast(medians), "day", "left").select(  # one row per month
        "user_id", midnight(F.col("day")).alias("event_ts"), "orders_30d", F.coalesce("mean", "median").alias("avg_order_value"), "last_order_ts"
    )


def _counted(purchases: DataFrame, from_micros: Column, suffix: str) -> DataFrame:
    """What purchases add to the last 30 days of their user from an instant on, and take back.

    A purchase counts for requests after it, up to 30 days later.
    """
    happened = F.unix_micros("event_ts")
    first, gone = F.greatest(from_micros, happened + 1), happened + ORDER_DAYS * MICROS_PER_DAY + 1
    amount = F.coalesce(F.col("order_value"), F.lit(0.0)).cast(EXACT)
    change = lambda at, sign: F.struct(at.alias("at"), F.lit(sign).cast("long").alias(f"orders{suffix}"), (amount * sign).cast(EXACT).alias(f"amount{suffix}"), F.lit(None).cast("timestamp").alias(f"last{suffix}"))
    bought = F.struct(
        F.greatest(from_micros, happened).alias("at"), F.lit(0).cast("long").alias(f"orders{suffix}"), F.lit(0).cast(EXACT).alias(f"amount{suffix}"), F.col("event_ts").alias(f"last{suffix}")
    )
    in_window = F.when(first < gone, F.array(change(first, 1), change(gone, -1))).otherwise(F.array())
    return purchases.select("user_id", F.inline(F.concat(F.array(bought), in_window)))


def orders_at(requests: DataFrame, purchases: DataFrame) -> DataFrame:
    """``requests`` with the user's ``orders`` and ``amount`` of the 30 days before
    ``as_of_ts`` and the ``last`` purchase time at or before it.

    The cost is that of sorting purchases and requests together by user and time.
    """
    return totals_as_of(requests, _counted(purchases, F.unix_micros("event_ts"), ""), ["orders", "amount"], ["last"])


def orders_known_at(requests: DataFrame, purchases: DataFrame) -> DataFrame:
    """As ``orders_at``, with ``_known`` columns that count only purchases that
    had arrived (``ingest_ts``) by the time of the request."""
    whole = _counted(purchases, F.unix_micros("event_ts"), "")
    known = _counted(purchases.where("ingest_ts is not null"), F.unix_micros("ingest_ts"), "_known")
    return totals_as_of(requests, whole.unionByName(known, allowMissingColumns=True), ["orders", "amount", "orders_known", "amount_known"], ["last", "last_known"])
