"""The curve visits every cell once and only steps to neighbours."""

from itertools import product

import numpy as np
import pytest

from lapse.llm.hilbert import grid, hilbert_positions


@pytest.mark.parametrize("dims,bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 1)])
def test_neighbours_follow_each_other(dims, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dims)))
    positions = hilbert_positions(cells, bits)
    assert sorted(positions) == list(range(len(cells)))
    steps = np.abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(axis=1)
    assert set(steps) == {1}


def test_cells_stay_inside_the_grid():
    low, high = np.array([0.0, 5.0]), np.array([1.0, 5.0])
    assert grid(np.array([[-1.0, 5.0], [0.5, 5.0], [2.0, 5.0]]), low, high, 2).tolist() == [[0, 0], [2, 0], [3, 0]]
