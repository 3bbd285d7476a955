"""Distances between series that may run ahead or fall behind one another (dynamic time warping).

Two series are paired position by position along a path that may pause on either side
but never lets them drift further apart than ``reach``. The distance is the smallest sum
of squared differences of any path.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from seriesmatch.operators.tile_kernel import ROLE_BOTH, ROLE_TARGET

# Pairs warped together.
TOGETHER = 1024


def warped_distances(x: np.ndarray, y: np.ndarray, reach: int) -> np.ndarray:
    """The distance of each row of ``x`` to the same row of ``y``.

    One step handles a position of ``x`` with all the positions of ``y`` in reach. Moves
    along ``y`` within the step are a running minimum over sums of costs.
    """
    pairs, n = x.shape
    width = 2 * reach + 1
    near = np.zeros((n + 2 * reach, pairs))
    near[reach:reach + n] = y.T
    offsets = np.arange(width)[:, None] - reach
    best = np.full((width + 1, pairs), np.inf)
    for at in range(n):
        cost = (near[at:at + width] - x[:, at]) ** 2
        cost *= (at + offsets >= 0) & (at + offsets < n)
        # From the position before, in step or one ahead; before the first position, only the start is open.
        arrived = np.minimum(best[:-1], best[1:]) if at else np.where(offsets == 0, 0.0, np.inf)
        total = np.cumsum(cost, axis=0)
        best[:-1] = total + np.minimum.accumulate(arrived - (total - cost), axis=0)
        best[-1] = np.inf
    return best[reach]


def envelope(series: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest value within ``reach`` of every position."""
    padded = np.pad(series, ((0, 0), (reach, reach)), mode="edge")
    near = np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + 1, axis=1)
    return near.min(axis=2), near.max(axis=2)


def least_distances(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """What the distance of each row of ``x`` to a series within each envelope comes to at least."""
    return np.stack([((np.maximum(row - high, 0) + np.maximum(low - row, 0)) ** 2).sum(axis=1) for row in x])


def nearest_warped(x: np.ndarray, y: np.ndarray, reach: int, decimals: int = 9) -> tuple[np.ndarray, np.ndarray, int]:
    """For each row of ``x`` the nearest row of ``y`` (ties to the first) and its distance, and the number of pairs warped.

    The straight path bounds a row's smallest distance from above, the envelopes bound
    each distance from below. The most promising pair of each row is warped first, then
    only those that could still be as near.
    """
    room = 10.0 ** -decimals
    at_least = np.maximum(least_distances(x, *envelope(y, reach)), least_distances(y, *envelope(x, reach)).T)
    straight = (x ** 2).sum(axis=1)[:, None] + (y ** 2).sum(axis=1) - 2 * x @ y.T
    distance = np.full(at_least.shape, np.inf)

    def warp(rows: np.ndarray, columns: np.ndarray) -> None:
        for k in range(0, len(rows), TOGETHER):
            r, c = rows[k:k + TOGETHER], columns[k:k + TOGETHER]
            distance[r, c] = warped_distances(x[r], y[c], reach)

    warp(np.arange(len(x)), at_least.argmin(axis=1))
    bound = np.minimum(straight.min(axis=1), distance.min(axis=1)) + room
    warp(*np.nonzero((at_least <= bound[:, None]) & np.isinf(distance)))
    found = np.round(distance, decimals).argmin(axis=1)
    return found, distance[np.arange(len(x)), found], int(np.isfinite(distance).sum())


def _unit(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length 1, and which series have a length."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    lengths = np.linalg.norm(rows, axis=1)
    return rows[lengths > 0] / lengths[lengths > 0, None], lengths > 0


def nearest_warped_in_tile(tile: pd.DataFrame, reach: int) -> pd.DataFrame:
    """``x, y, distance``: the nearest candidate of every target in the tile."""
    targets, others = tile[tile["role"] == ROLE_TARGET], tile[tile["role"] == ROLE_BOTH].sort_values("key")
    if len(targets) and len(others):
        (x, some), (y, known) = _unit(targets["vec"]), _unit(others["vec"])
        if len(x) and len(y):
            found, distance, _ = nearest_warped(x, y, reach)
            return pd.DataFrame({"x": targets["key"].to_numpy()[some], "y": others["key"].to_numpy()[known][found], "distance": distance})
    return pd.DataFrame({"x": pd.Series(dtype=object), "y": pd.Series(dtype=object), "distance": pd.Series(dtype=float)})
