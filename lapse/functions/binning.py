"""Binning expressions: recency buckets, equal-frequency and equal-width bins.

Bin edges are global statistics (a handful of numbers). They are computed once
by an aggregate, brought to the driver as one small row and inlined into the
plan as literals, so assigning a row to its bin is a plain ``CASE`` inside
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Right-closed recency bins in days: (-1, 7], (7, 30], (30, 60], (60, 180],
# (180, top]; labels in the same order.
RECENCY_EDGES = (-1, 7, 30, 60, 180)
RECENCY_LABELS = ("0-7", "8-30", "31-60", "61-180", ">180")


def recency_bucket(days: Column, top_edge: float) -> Column:
    """Label of a right-closed recency bin; null outside (-1, top_edge]."""
    edges = list(RECENCY_EDGES) + [top_edge]
    expr = None
    for i, label in enumerate(RECENCY_LABELS):
        cond = (days > F.lit(edges[i])) & (days <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def bin_texts(edges: list[float]) -> list[str]:
    """``(low, high]`` for each pair of neighbouring edges.

    Edges are written with six decimals, far finer than money amounts; should
    two of them then look alike, all are written in full instead.
    """
    texts = [f"{edge:.6f}" for edge in edges]
    if len(set(texts)) < len(edges):
        texts = [repr(edge) for edge in edges]
    return [f"({low}, {high}]" for low, high in zip(texts, texts[1:])]


def unique_edges(values) -> list[float]:
    """Sorted distinct finite edges (repeated quantile edges merge)."""
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            continue
        if not out or float(v) != out[-1]:
            out.append(float(v))
    return out


def quantile_bin_label(x: Column, edges: list[float]) -> Column:
    """Label of the right-closed bin of ``x`` among ``edges`` (first bin closed).

    Fewer than two distinct edges (constant or empty input) give null, as do
    null values.
    """
    if len(edges) < 2:
        return F.lit(None).cast("string")
    labels = bin_texts(edges)
    expr = F.when(x.isNull() | (x < F.lit(edges[0])) | (x > F.lit(edges[-1])), F.lit(None))
    for hi, label in zip(edges[1:], labels):
        expr = expr.when(x <= F.lit(hi), F.lit(label))
    return expr.cast("string")


def width_edges(lo: float | None, hi: float | None, bins: int = 5) -> list[float] | None:
    """Equal-width edges from lo to hi (last edge exactly hi); None if degenerate."""
    if lo is None or hi is None or not hi > lo:
        return None
    step = (hi - lo) / bins
    return [lo + step * i for i in range(bins)] + [hi]


def width_bucket_index(x: Column, edges: list[float] | None) -> Column:
    """1-based right-closed equal-width bin; the first bin also holds lo."""
    if edges is None:
        return F.lit(None).cast("int")
    expr = F.when(x.isNull() | (x < F.lit(edges[0])) | (x > F.lit(edges[-1])), F.lit(None))
    for i, hi in enumerate(edges[1:], start=1):
        expr = expr.when(x <= F.lit(hi), F.lit(i))
    return expr.cast("int")
