"""Position of grid points along a Hilbert curve, for any number of dimensions.

Points that are close on the curve are close in space, so runs of rows sorted
by it have small bounding boxes.
"""

from __future__ import annotations

import numpy as np


def grid(values: np.ndarray, low: np.ndarray, high: np.ndarray, bits: int) -> np.ndarray:
    """Cells 0 to 2**bits - 1 of ``values`` between the bounds of each dimension."""
    span = np.maximum(high - low, 1e-300)
    cells = np.floor((values - low) / span * (1 << bits))
    return np.clip(cells, 0, (1 << bits) - 1).astype(np.uint64)


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve position of each row of ``cells``; dimensions times bits is at most 63.

    A cell is entered from a corner and left at a neighbouring one. From the
    coarsest bit down, each bit set in a dimension flips the finer bits of the
    first dimension, and each bit not set swaps those that differ from it. The
    Gray code of what remains is the position.
    """
    x = cells.astype(np.uint64).T.copy()
    dims, one = len(x), np.uint64(1)
    if dims * bits > 63:
        raise ValueError("at most 63 bits in all")
    for bit in range(bits - 1, 0, -1):
        finer = np.uint64((1 << bit) - 1)
        for d in range(dims):
            is_set = (x[d] >> np.uint64(bit)) & one == one
            swap = np.where(is_set, np.uint64(0), (x[0] ^ x[d]) & finer)
            x[0] ^= np.where(is_set, finer, swap)
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint64(bit)) & one == one, np.uint64((1 << bit) - 1), np.uint64(0))
    x ^= turned
    position = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            position = (position << one) | ((x[d] >> np.uint64(bit)) & one)
    return position.astype(np.int64)
