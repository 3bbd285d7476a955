"""Mixes of series equal those built by trying every candidate at every step."""

import numpy as np
import pytest

from seriesmatch.operators.mixing import best_mixes
from seriesmatch.plans import searches


def similarity(x, y):
    lengths = np.linalg.norm(x) * np.linalg.norm(y)
    return x @ y / lengths if lengths else None


def plain_mix(x, candidates):
    left, chosen, steps, last = dict(candidates), [], [], -np.inf
    while left:
        scores = {key: similarity(x, np.mean([*chosen, y], axis=0)) for key, y in left.items()}
        scores = {key: score for key, score in scores.items() if score is not None}
        best = min(scores, key=lambda key: (-round(scores[key], 9), key), default=None)
        if best is None or round(scores[best], 9) <= last:
            break
        last = round(scores[best], 9)
        chosen.append(left.pop(best))
        steps.append((best, scores[best]))
    return steps


@pytest.mark.parametrize("block", [2048, 8])
def test_mixes_equal_plain_version(spark, block):
    draw = np.random.default_rng(5)
    targets = {f"t{n}": draw.random(12) for n in range(9)} | {"zero": np.zeros(12), "down": -draw.random(12)}
    candidates = {f"c{n}": draw.integers(0, 9, 12) * (draw.random(12) < 0.3) * 1.0 for n in range(25)}
    # Ties between equal series, and a series without length.
    candidates |= {"again": candidates["c3"], "Ärger": candidates["c3"], "none": np.zeros(12)}
    table = lambda series: spark.createDataFrame([(key, list(map(float, y))) for key, y in series.items()], "key string, vector array<double>")
    found = {(row.x, row.step): (row.y, row.cos_sim) for row in best_mixes(table(targets), table(candidates), block).collect()}
    want = {(x, step): row for x, vector in targets.items() for step, row in enumerate(plain_mix(vector, candidates), 1)}
    assert {key: row[0] for key, row in found.items()} == {key: row[0] for key, row in want.items()}
    assert max(step for _, step in want) > 3
    assert all(abs(found[key][1] - want[key][1]) < 1e-12 for key in want)


def test_no_candidates(spark):
    table = spark.createDataFrame([("a", [1.0, 2.0])], "key string, vector array<double>")
    assert best_mixes(table, table.limit(0)).count() == 0
    assert best_mixes(table.limit(0), table).count() == 0


def test_delivered_series(spark, data_dir):
    rows = searches.page_mix_per_stock(spark, f"{data_dir}/sf0.01").toPandas().sort_values(["x", "step"])
    assert len(rows) and not rows.duplicated(["x", "y"]).any()
    assert (rows.groupby("x").cos_sim.diff().dropna() > 0).all()
