"""Mixes of candidates: series added one by one while their average comes closer to a target.

Targets and candidates are hashed into blocks, and each task meets one block of
either. With a single block of candidates a task builds its targets' mixes to
the end. With more, every round of tasks proposes one addition from each block, and the
best of them is kept until no target gains, so no task ever holds all candidates.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmatch.sources.storage import save_table

# A block of 2,048 candidates with 1,000 positions takes 16 MB.
CANDIDATE_BLOCK = 2048
TARGET_BLOCK = 256
STATE = "key string, vector array<double>, total array<double>, pages array<string>, scores array<double>"


def extend_mixes(tile: pd.DataFrame, steps: int | None = None, decimals: int = 9) -> pd.DataFrame:
    """The tile's targets with up to ``steps`` more candidates in their mixes (None: as many as help).

    Scores are compared rounded to ``decimals``; ties go to the smaller key. ``gain`` is the
    rounded score after the last addition, or null where no candidate of the tile raised it.
    """
    targets, candidates = tile[tile.total.notna()].reset_index(drop=True), tile[tile.total.isna()].sort_values("key")
    if targets.empty or candidates.empty:
        return targets.drop(columns="tile").assign(gain=np.nan)
    pages = candidates.key.to_numpy()
    place = {page: number for number, page in enumerate(pages)}
    x, total, y = (np.stack(column.to_numpy()) for column in (targets.vector, targets.total, candidates.vector))
    length = np.linalg.norm(x, axis=1)
    x = x / np.where(length > 0, length, 1)[:, None]
    mixes, scores = [list(mix) for mix in targets.pages], [list(values) for values in targets.scores]
    gain = np.full(len(targets), np.nan)
    last = np.array([round(values[-1], decimals) if values else -np.inf for values in scores])
    free = np.ones((len(x), len(y)), bool)
    for row, mix in enumerate(mixes):
        free[row, [place[page] for page in mix if page in place]] = False
    # Products with a sum are sums of products, so each pair of series is multiplied once.
    with_target, with_total, squares = x @ y.T, total @ y.T, np.einsum("ij,ij->i", y, y)
    active = np.flatnonzero(length > 0)
    while len(active) and steps != 0:
        own, square = np.einsum("ij,ij->i", x[active], total[active]), np.einsum("ij,ij->i", total[active], total[active])
        squared = square[:, None] + 2 * with_total[active] + squares
        usable = free[active] & (squared > 0)
        found = np.where(usable, (own[:, None] + with_target[active]) / np.sqrt(np.where(usable, squared, 1)), -np.inf)
        best = found.round(decimals).argmax(axis=1)
        value = found[np.arange(len(active)), best]
        better = value.round(decimals) > last[active]
        active, best, value = active[better], best[better], value[better]
        total[active] += y[best]
        with_total[active] += y[best] @ y.T
        free[active, best] = False
        gain[active] = last[active] = value.round(decimals)
        for row, number, score in zip(active, best, value):
            mixes[row].append(pages[number])
            scores[row].append(float(score))
        steps = None if steps is None else steps - 1
    return pd.DataFrame({"key": targets.key, "vector": targets.vector, "total": list(total), "pages": mixes, "scores": scores, "gain": gain})


def best_mixes(targets: DataFrame, candidates: DataFrame, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """``x, step, y, cos_sim``: the candidates added to each target's mix, and its similarity after each.

    Both inputs have one ``vector`` for each ``key``. The first candidate is always kept,
    and a mix may grow to any length. A target or mix of length 0 resembles nothing.
    """
    candidates = save_table(candidates.select("key", "vector"), "mix-candidates")
    empty = F.transform("vector", lambda value: F.lit(0.0))
    states = save_table(targets.select("key", "vector", empty.alias("total"), F.array().cast("array<string>").alias("pages"),
                                       F.array().cast("array<double>").alias("scores")), "mixes")
    cores, number = targets.sparkSession.sparkContext.defaultParallelism, states.count()
    blocks = max(1, math.ceil(candidates.count() / candidate_block))
    groups = max(1, math.ceil(number / TARGET_BLOCK), min(2 * cores, number // 8))

    def spread(rows: DataFrame, own: int, others: int, tile) -> DataFrame:
        """Each row once for every block of the other side."""
        return rows.withColumn("own", F.pmod(F.xxhash64("key"), F.lit(own))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(others - 1)))) \
            .withColumn("tile", tile(F.col("own"), F.col("other")).cast("int")).drop("own", "other")

    pool = spread(candidates, blocks, groups, lambda block, group: block * groups + group)
    finished, steps = [], None if blocks == 1 else 1
    while True:
        tiles = spread(states, groups, blocks, lambda group, block: block * groups + group).unionByName(pool, allowMissingColumns=True)
        grown = tiles.repartitionById(blocks * groups, "tile").groupBy("tile").applyInPandas(
            lambda tile: extend_mixes(tile, steps), f"{STATE}, gain double")
        if blocks == 1:
            finished.append(save_table(grown.select("key", "pages", "scores"), "mixes"))
            break
        # The largest gain of all blocks, then the smaller key; rows without a gain come last.
        order = F.struct(F.col("gain").isNull(), -F.col("gain"), F.get("pages", F.size("pages") - 1))
        best = grown.groupBy("key").agg(F.min_by(F.struct("vector", "total", "pages", "scores", "gain"), order).alias("best"))
        states = save_table(best.select("key", "best.*"), "mixes")
        finished.append(states.where("gain IS NULL").select("key", "pages", "scores"))
        states = states.where("gain IS NOT NULL").drop("gain")
        if states.isEmpty():
            break
    return functools.reduce(DataFrame.unionByName, finished).select(
        F.col("key").alias("x"), F.posexplode(F.arrays_zip("pages", "scores"))).select(
        "x", (F.col("pos") + 1).alias("step"), F.col("col.pages").alias("y"), F.col("col.scores").alias("cos_sim"))
