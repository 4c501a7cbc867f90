"""Values and sums carried along an order, against a plain walk through the rows."""

from __future__ import annotations

import random

import pytest

from lapse.operators.ordered import last_known, running_totals


def rows_of_uneven_groups():
    draw = random.Random(3)
    groups = ["big"] * 300 + [None] * 60 + ["small", "b"] * 20
    times = draw.sample(range(10_000), len(groups))
    return [(g, t, draw.choice([None, None, None, t * 10])) for g, t in zip(groups, times)]


@pytest.mark.parametrize("before", [False, True])
def test_last_known_value_crosses_ranges(spark, many_ranges, before):
    rows = rows_of_uneven_groups()
    got = last_known(spark.createDataFrame(rows, "g string, t long, v long"), ["g"], ["t"], "v", before=before).collect()
    known, want = {}, set()
    for g, t, v in sorted(rows, key=lambda r: r[1]):
        own = known.get(g) if before or v is None else v
        want.add((g, t, own))
        known[g] = known.get(g) if v is None else v
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_running_totals_cross_ranges(spark, many_ranges):
    rows = [(g, t, t % 7) for g, t, _ in rows_of_uneven_groups()]
    got = running_totals(spark.createDataFrame(rows, "g string, t long, n long"), ["g"], ["t"], ["n"]).collect()
    total, want = {}, set()
    for g, t, n in sorted(rows, key=lambda r: r[1]):
        want.add((g, t, n, total.get(g, 0)))
        total[g] = total.get(g, 0) + n
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    whole = running_totals(spark.createDataFrame(rows, "g string, t long, n long"), [], ["t"], ["n"])
    assert whole.agg({"n_before": "max"}).first()[0] == sum(n for _, _, n in rows) - max(rows, key=lambda r: r[1])[2]


def test_maxima_cross_ranges(spark, many_ranges):
    rows = rows_of_uneven_groups()
    got = running_totals(spark.createDataFrame(rows, "g string, t long, v long"), ["g"], ["t"], maxima=["v"]).collect()
    top, want = {}, set()
    for g, t, v in sorted(rows, key=lambda r: r[1]):
        want.add((g, t, v, top.get(g)))
        top[g] = max((x for x in (top.get(g), v) if x is not None), default=None)
    assert {tuple(r) for r in got} == want
