"""Order points of a grid along a Hilbert curve."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Keys whose byte order is the order along the curve.

    ``cells`` has one row for each point and one column for each dimension,
    with integers below ``2**bits``.  Points that follow each other on the
    curve differ by one step in one dimension.

    From the coarsest bit down, each dimension turns the finer bits of the
    first one around or swaps them with its own (Skilling, "Programming the
    Hilbert curve").  A Gray code of what results numbers the cells.
    """
    axes = cells.T.astype(np.uint32).copy()
    for bit in range(bits - 1, 0, -1):
        finer = np.uint32((1 << bit) - 1)
        for axis in range(len(axes)):
            upper = (axes[axis] >> np.uint32(bit) & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axes[axis]) & finer)
            axes[0] ^= np.where(upper, finer, swapped)
            if axis:
                axes[axis] ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(axes.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] >> np.uint32(bit) & 1, np.uint32((1 << bit) - 1), np.uint32(0))
    axes ^= turned
    planes = [(axes >> np.uint32(bit) & 1).astype(np.uint8) for bit in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T, axis=1)]
