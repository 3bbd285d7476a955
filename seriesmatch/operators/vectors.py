"""Packing long-form series (``key, rn, value``) into vectors, and validating them.

A series is *usable* when, after removing exact repeated rows and ignoring
positions outside 1..n, it has exactly one row per position and no NULL or
NaN value. Validation and packing share one grouped aggregation: each key's
distinct in-window points are collected as a set (partial aggregation on the
map side), checked, sorted by position and stripped to their values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_POSITIONS = 1000


def _points(df: DataFrame, key: str, value: str, n: int) -> DataFrame:
    """Per key: delivered row count and the set of distinct in-window ``(rn, v)`` points."""
    in_window = F.col("rn").between(1, n)
    point = F.struct(F.col("rn").alias("rn"), F.col(value).cast("double").alias("v"))
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.collect_set(F.when(in_window, point)).alias("pts"),
    )


def _reason(n: int):
    pts = F.col("pts")
    positions = F.size(F.array_distinct(F.transform(pts, lambda p: p["rn"])))
    return (
        F.when(F.size(pts) > positions, F.lit("conflict"))
        .when(positions < n, F.lit("missing"))
        .when(F.exists(pts, lambda p: p["v"].isNull()), F.lit("null"))
        .when(F.exists(pts, lambda p: F.isnan(p["v"])), F.lit("nan"))
    )


def series_intake(df: DataFrame, key: str, value: str, n: int = N_POSITIONS) -> DataFrame:
    """``series, rows, usable, reason`` for every distinct key (NULL keys are skipped).

    ``reason`` is the first of 'conflict', 'missing', 'null', 'nan' that applies.
    """
    g = _points(df.where(F.col(key).isNotNull()), key, value, n)
    return g.select(
        F.col(key).alias("series"), "rows", _reason(n).alias("reason")
    ).select("series", "rows", F.col("reason").isNull().alias("usable"), "reason")


def to_vectors(df: DataFrame, key: str, value: str, out: str = "vector", n: int = N_POSITIONS) -> DataFrame:
    """``key, out``: one ``array<double>`` in position order per usable series."""
    g = _points(df.where(F.col(key).isNotNull()), key, value, n)
    return g.where(_reason(n).isNull()).select(
        key, F.transform(F.array_sort(F.col("pts")), lambda p: p["v"]).alias(out)
    )


def prefix_vectors(vectors: DataFrame, key: str, vec: str, out: str = "prefix") -> DataFrame:
    """``key, rn, out`` with the vector's first ``rn`` values, for every position."""
    return vectors.select(
        key, vec, F.explode(F.sequence(F.lit(1), F.size(vec))).alias("rn")
    ).select(key, "rn", F.slice(vec, 1, F.col("rn")).alias(out))
