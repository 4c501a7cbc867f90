"""Sum one fixed-length array over all rows of a table.

Corpus statistics such as hashed counts have a fixed length whatever the
corpus size. Every task adds up its own array and sends it in chunks, the
chunks are summed by Spark, and only the final array reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 16


def summed_array(df: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], length: int) -> np.ndarray:
    """The sum over ``df`` of what ``add(batch, total)`` adds to ``total``.

    ``length`` bounds the memory of a task and of the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, dtype=np.int64)
        for batch in batches:
            add(batch, total)
        if total.any():
            for chunk, start in enumerate(range(0, length, CHUNK)):
                part = total[start : start + CHUNK]
                yield pa.record_batch([pa.array([chunk], pa.int32()), pa.array([part.tobytes()], pa.binary())], names=["chunk", "part"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(batch["chunk"].to_pylist(), batch["part"]):
                part = np.frombuffer(part.as_buffer(), dtype=np.int64)
                sums[chunk] = sums[chunk] + part if chunk in sums else part
        for chunk, part in sums.items():
            yield pa.record_batch([pa.array([chunk], pa.int32()), pa.array([part.tobytes()], pa.binary())], names=["chunk", "part"])

    schema = "chunk int, part binary"
    merged = df.mapInArrow(partial, schema).repartition("chunk").mapInArrow(merge, schema)
    total = np.zeros(length, dtype=np.int64)
    for row in merged.select(F.col("chunk"), F.col("part")).collect():
        start = row["chunk"] * CHUNK
        total[start : start + CHUNK] = np.frombuffer(row["part"], dtype=np.int64)
    return total
