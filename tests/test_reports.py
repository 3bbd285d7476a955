"""Operators behind the reports, against plain versions on small series."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from seriesmatch.operators.levels import best_splits, level_runs
from seriesmatch.operators.warping import nearest_warped, warped_distances
from seriesmatch.plans import price_reports, searches
from seriesmatch.sources.tables import SCHEMAS


# ------------------------------------------------------------------- levels

def split_cost(values, starts):
    return sum(1 + ((run - run.mean()) ** 2).sum() for run in np.split(values, list(starts)[1:]))


def test_no_split_is_cheaper():
    rng = np.random.default_rng(3)
    series = rng.normal(0, 1.2, (20, 9)) + (np.arange(9) > 4) * 3
    for values, starts in zip(series, best_splits(series)):
        every = (split_cost(values, (0, *cuts)) for k in range(9) for cuts in itertools.combinations(range(1, 9), k))
        assert split_cost(values, starts) == pytest.approx(min(every), abs=1e-9)


def test_planted_levels_are_found(spark):
    steps = [10.0] * 300 + [40.0] * 200 + [20.0] * 500
    rows = [("steps", steps), ("scaled", [7 * p for p in steps]), ("flat", [3.5] * 1000)]
    runs = level_runs(spark.createDataFrame(rows, "stock string, vector array<double>"), "stock").collect()
    found = {name: [(r.from_rn, r.to_rn, round(r.level, 6)) for r in runs if r.stock == name] for name, _ in rows}
    assert found["steps"] == [(1, 300, 10.0), (301, 500, 40.0), (501, 1000, 20.0)]
    assert found["scaled"] == [(a, b, 7 * level) for a, b, level in found["steps"]]
    assert found["flat"] == [(1, 1000, 3.5)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_runs_cover_the_calendar(spark, data_dir, scale):
    runs = price_reports.price_level_shifts(spark, os.path.join(data_dir, scale)).toPandas().sort_values(["stock", "from_rn"])
    assert len(runs)
    for _, of in runs.groupby("stock"):
        assert of.from_rn.iloc[0] == 1 and of.to_rn.iloc[-1] == 1000
        assert (of.from_rn.iloc[1:].to_numpy() == of.to_rn.iloc[:-1].to_numpy() + 1).all()


# ------------------------------------------------------------------ warping

def plain_distance(x, y, reach):
    best = {(-1, -1): 0.0}
    for i, j in itertools.product(range(len(x)), range(len(y))):
        if abs(i - j) <= reach:
            before = min(best.get(k, np.inf) for k in ((i - 1, j), (i, j - 1), (i - 1, j - 1)))
            best[i, j] = before + (x[i] - y[j]) ** 2
    return best[len(x) - 1, len(y) - 1]


@pytest.mark.parametrize("reach", [0, 1, 3, 15])
def test_warped_distance_equals_plain_version(reach):
    x, y = np.random.default_rng(reach).random((2, 12, 14))
    assert warped_distances(x, y, reach) == pytest.approx([plain_distance(a, b, reach) for a, b in zip(x, y)], abs=1e-12)


def test_pairs_left_out_are_never_nearest():
    rng = np.random.default_rng(8)
    y = np.cumsum(rng.normal(size=(40, 60)), axis=1)
    x = np.roll(y[:15], 2, axis=1) + rng.normal(0, 0.1, (15, 60))
    x, y = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (x, y))
    found, distance, warped = nearest_warped(x, y, 3)
    every = np.array([[plain_distance(a, b, 3) for b in y] for a in x])
    assert (found == np.round(every, 9).argmin(axis=1)).all()
    assert distance == pytest.approx(every.min(axis=1), abs=1e-12)
    assert warped < every.size / 2


def test_warping_never_moves_series_apart(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    found = searches.time_warped_search(spark, tables).toPandas()
    straight = searches.triple_scores(spark, tables).select("x").distinct().count()
    assert len(found) == straight and found.distance.between(0, 2).all()


# -------------------------------------------------------------------- pages

def viewed(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["pageviews"])
