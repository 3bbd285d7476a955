"""Splitting a series into runs of one level each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# Series split together in one pass over the positions.
TOGETHER = 64


def best_splits(series: np.ndarray, cost: float = 1.0) -> list[np.ndarray]:
    """Where the runs of each row begin, for the split with the lowest total cost.

    A run costs ``cost`` plus the squared differences from its mean. Running sums give
    any run's cost at once, so the best split up to a position is found from the best
    ones before it, for all rows together.
    """
    rows, n = series.shape
    centred = series - series.mean(axis=1, keepdims=True)
    sums, squares = np.zeros((rows, n + 1)), np.zeros((rows, n + 1))
    np.cumsum(centred, axis=1, out=sums[:, 1:])
    np.cumsum(centred ** 2, axis=1, out=squares[:, 1:])
    best, begin = np.zeros((rows, n + 1)), np.zeros((rows, n + 1), np.int32)
    for end in range(1, n + 1):
        spread = squares[:, end, None] - squares[:, :end] - (sums[:, end, None] - sums[:, :end]) ** 2 / np.arange(end, 0, -1)
        total = best[:, :end] + np.maximum(spread, 0) + cost
        begin[:, end] = total.argmin(axis=1)
        best[:, end] = total[np.arange(rows), begin[:, end]]
    found = []
    for row in begin:
        starts, end = [], n
        while end:
            end = int(row[end])
            starts.append(end)
        found.append(np.array(starts[::-1]))
    return found


def level_runs(series: DataFrame, key: str, vector: str = "vector") -> DataFrame:
    """``key, from_rn, to_rn, level``: runs of one price level, for series of positive values of one length.

    Values are compared by their logarithms, so only ratios count; ``level`` is the
    run's geometric mean. Each series is split on its own.
    """
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for first in range(0, len(whole), TOGETHER):
                batch = whole.iloc[first:first + TOGETHER]
                logs = np.log(np.stack(batch[vector].to_numpy()))
                for name, values, starts in zip(batch[key], logs, best_splits(logs)):
                    stops = np.append(starts[1:], len(values))
                    levels = np.exp(np.add.reduceat(values, starts) / (stops - starts))
                    yield pd.DataFrame({key: name, "from_rn": starts + 1, "to_rn": stops, "level": levels})

    return series.select(key, vector).mapInPandas(split, f"{key} string, from_rn int, to_rn int, level double")
