"""Unordered pairs of distinct series, their ids and their combined vectors.

Pairs are generated from dense key ids: key ``i`` emits ``j = i+1..n-1``
with ``explode(sequence(...))`` and the partner is attached by an equi-join
on ``j``. No nested-loop or cartesian join is planned, and every pair is
produced exactly once with ``y1 < y2`` in binary key order.

Pair ``(i, j)`` with ``i < j`` gets the id ``i (2n - i - 1) / 2 + (j - i - 1)``,
so the ids run densely over ``0 .. n(n-1)/2 - 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmatch.functions import vectors as V
from seriesmatch.operators.selection import dense_ids


def numbered(keys: DataFrame, key: str) -> DataFrame:
    """``key, id, n``: dense ids in key order and the number of keys."""
    ids = dense_ids(keys, key, "id")
    total = ids.agg(F.count(F.lit(1)).alias("n"))
    # One-row table: joining it is a broadcast of a single row.
    return ids.crossJoin(F.broadcast(total))


def pair_ids(keys: DataFrame, key: str) -> DataFrame:
    """``y1, y2, pair_id`` for every unordered pair of distinct keys."""
    ids = numbered(keys, key)
    left = ids.select(F.col(key).alias("y1"), F.col("id").alias("i"), "n").select(
        "y1", "i", "n",
        F.explode(F.when(F.col("i") < F.col("n") - 1, F.sequence(F.col("i") + 1, F.col("n") - 1))).alias("j"),
    )
    right = ids.select(F.col(key).alias("y2"), F.col("id").alias("j"))
    pid = F.col("i") * (2 * F.col("n") - F.col("i") - 1) / 2 + (F.col("j") - F.col("i") - 1)
    return left.join(right, "j").select("y1", "y2", pid.cast("long").alias("pair_id"))


def candidate_pairs(vectors: DataFrame, key: str = "key", vec: str = "vector",
                    combine: str | V.Combiner | None = None) -> DataFrame:
    """``y1, y2`` (and ``vector`` = combined pair, if ``combine`` is given)."""
    pairs = pair_ids(vectors.select(key), key)
    if combine is None:
        return pairs.select("y1", "y2")
    a = vectors.select(F.col(key).alias("y1"), F.col(vec).alias("_a"))
    b = vectors.select(F.col(key).alias("y2"), F.col(vec).alias("_b"))
    joined = pairs.join(a, "y1").join(b, "y2")
    return joined.select("y1", "y2", V.combine("_a", "_b", combine).alias("vector"))
