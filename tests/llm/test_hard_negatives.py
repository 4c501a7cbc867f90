"""Mined negatives against a scan of all rows for each anchor."""

import numpy as np
import pytest

from lapse.llm import hard_negatives
from lapse.llm.hard_negatives import blocks_to_read, mine_hard_negatives


def all_rows(ids, labels, vectors, anchors, positives=5, negatives=10):
    whole, out = np.floor(256 * vectors).astype(int), []
    for a in anchors:
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out += [(ids[a], ids[p], r + 1, ids[n], scores[p], scores[n]) for r, n in enumerate(fits[:negatives])]
    return sorted(tuple(int(x) for x in row) for row in out)


@pytest.mark.parametrize("sizes", [{}, {"BLOCK": 16, "RUN": 4, "SET": 7, "TILE": 3, "BOUNDS": 5}])
def test_matches_scan_of_all_rows(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    group = rng.integers(0, 12, 800)
    vectors = np.round(centres[group] + 0.3 * rng.normal(size=(800, 6)), 1)  # with many ties
    ids, labels = rng.permutation(800) * 3, np.where(rng.random(800) < 0.8, group % 5, 7)
    df = spark.createDataFrame([(int(i), v.tolist(), int(n)) for i, v, n in zip(ids, vectors, labels)], "vec_id long, embedding array<double>, label int")
    got = mine_hard_negatives(df, df.where("vec_id % 20 = 0")).collect()
    assert sorted(tuple(r) for r in got) == all_rows(ids, labels, vectors, np.flatnonzero(ids % 20 == 0))


def test_far_blocks_are_not_read():
    asked = {"vectors": np.array([[1.0, 0.0]]), "labels": np.array([1]), "lows": np.array([[5.0]]), "highs": np.array([[9.0]])}
    low, high = np.array([[6.0, 0], [1, 0], [10, 0], [4, 0], [7, 0]]), np.array([[8.0, 3], [4, 9], [12, 0], [20, 0], [8, 0]])
    bounds = {"rows": np.full(5, 9), "first_label": np.array([2, 2, 2, 2, 1]), "last_label": np.array([2, 2, 2, 2, 1]), "smallest": low, "greatest": high}
    # Below the window, above it, and with the anchor's own label only: not needed.
    assert blocks_to_read(asked, bounds, False, 3).tolist() == [[True, False, False, True, False]]
    assert blocks_to_read(asked, bounds, True, 3).tolist() == [[False, False, False, False, True]]


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1, 5), (0, [1.0, 0.0], 1, 5), (1, [1.0], 1, 5), (2, [0.5, 9.0], 2, 5), (2, [0.5, 9.0], 2, 5),
            (3, None, 2, 5), (4, [float("nan"), 0.5], 2, 5), (None, [0.5, 0.5], 2, 5), (6, [0.5, 0.5], None, 5), (7, [-3.0, 0.0], 3, 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score int")
    got = sorted(tuple(r) for r in mine_hard_negatives(df, df).collect())
    # Ids that repeat count twice, as positives of others and as negatives; a label's only id has no positive.
    pairs = [(0, 1, 1), (0, 1, 2), (1, 0, 1), (1, 0, 1), (1, 0, 2), (1, 0, 2)]
    assert got == [(*pair, 2, 65536, 32768) for pair in pairs]
    assert mine_hard_negatives(df.limit(0), df.limit(0)).count() == 0
