"""Schema-driven column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType

NUMERIC_TYPES = (LongType, IntegerType, DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of type bigint, int or double, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def require_columns(df: DataFrame, names, what: str = "table") -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")


def unique_column_names(names: list[str]) -> list[str]:
    """Suffix repeated names left to right: a, a, a -> a, a_dup1, a_dup2.

    A repeat takes the smallest ``_dupN`` (N >= 1) not used by an earlier
    column, original or renamed.
    """
    used: set[str] = set()
    out = []
    for name in names:
        if name not in used:
            out.append(name)
            used.add(name)
            continue
        n = 1
        while f"{name}_dup{n}" in used:
            n += 1
        new = f"{name}_dup{n}"
        out.append(new)
        used.add(new)
    return out


def with_unique_names(df: DataFrame) -> DataFrame:
    """The same table with repeated column names made unique."""
    return df.toDF(*unique_column_names(df.columns))
