"""Exact, linearly interpolated percentiles without gathering a column in one task.

Equal values are counted first, so ties cost one row. The counts are then
spread over the tasks by value range; the sums per range tell which range
holds a wanted position, and a running sum within that range finds its value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.session import shared_dir


def exact_percentiles(df: DataFrame, value: str, probs, groups: list[str] | None = None) -> dict:
    """{group tuple: [percentile per prob]} over non-null values.

    A percentile is the value at position p * (n - 1), interpolated between
    the values before and after it. Groups without a value have no entry.
    """
    groups, probs = list(groups or []), [float(p) for p in probs]
    spark = df.sparkSession
    shared_dir(spark)
    counts = df.select(*groups, F.col(value).cast("double").alias("_v")).where("_v is not null").groupBy(*groups, "_v").agg(F.count("*").alias("_c"))
    # Stored, as a second evaluation could draw the ranges differently.
    ranged = counts.repartitionByRange(*groups, "_v").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)

    parts: dict[tuple, list[tuple[int, int]]] = {}
    for row in ranged.groupBy(*groups, "_part").agg(F.sum("_c").alias("_n")).orderBy("_part").collect():
        parts.setdefault(tuple(row[g] for g in groups), []).append((row["_part"], row["_n"]))
    if not parts:
        return {}
    wanted = []
    for key, held in parts.items():
        last = sum(n for _, n in held) - 1
        for position in {f(p * last) for p in probs for f in (math.floor, math.ceil)}:
            before = 0
            for part, n in held:
                if position < before + n:
                    wanted.append((*key, part, position, position - before))
                    break
                before += n
    types = [f"`{g}` {df.schema[g].dataType.simpleString()}" for g in groups]
    wanted = F.broadcast(spark.createDataFrame(wanted, ", ".join([*types, "_part int", "_position long", "_inside long"])).alias("w"))

    upto = F.sum("_c").over(Window.partitionBy(*groups, "_part").orderBy("_v"))
    running = ranged.withColumn("_upto", upto).alias("r")
    here = (F.col("r._part") == F.col("w._part")) & (F.col("_inside") < F.col("_upto")) & (F.col("_inside") >= F.col("_upto") - F.col("_c"))
    for g in groups:
        here &= F.col(f"r.`{g}`").eqNullSafe(F.col(f"w.`{g}`"))
    found = running.join(wanted, here).select(*(F.col(f"r.`{g}`") for g in groups), "_position", "_v").collect()
    values = {(*(r[g] for g in groups), r["_position"]): r["_v"] for r in found}

    out = {}
    for key, held in parts.items():
        last = sum(n for _, n in held) - 1
        ends = [(p * last, values[(*key, math.floor(p * last))], values[(*key, math.ceil(p * last))]) for p in probs]
        out[key] = [low if low == high else low + (at - math.floor(at)) * (high - low) for at, low, high in ends]
    return out
