"""Reading vector columns as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(df: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """(id, label, vector) of the rows whose vector isn't null and holds finite numbers only."""
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where("vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))")


def widest(rows: DataFrame) -> int:
    """The greatest number of components, at least 1."""
    return max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)


def whole_vectors(vectors: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component; shorter vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy() * scale)
    return out
