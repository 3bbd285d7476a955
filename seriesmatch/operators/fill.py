"""Placing observations on the calendar and filling the gaps.

* ``align``: a key x calendar grid left-joined with the observations.
* ``forward_fill`` / ``backward_fill``: last / next observation with its
  position, both as *running* frames (the backward one over a reversed
  order), because a frame ending at UNBOUNDED FOLLOWING is re-evaluated per
  row and grows quadratically with series length.
* ``interpolate``: linear interpolation with edge fill, computed from the
  observations alone -- each observation looks at the next one (``lead``)
  and emits the positions up to it -- so no grid has to be windowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmatch.operators.calendar import DEFAULT_CALENDAR, Calendar, grid


def align(keys: DataFrame, obs: DataFrame, key: str, value: str, cal: Calendar = DEFAULT_CALENDAR,
          padded: bool = True) -> DataFrame:
    """``key, rn, value`` for every key and position; NULL where nothing was observed.

    ``obs`` holds ``key, rn, value`` with at most one row per key and rn;
    observations off the calendar are dropped by the join.
    """
    g = grid(keys, key, cal, padded=padded, with_day=False)
    return g.join(obs.select(key, "rn", value), [key, "rn"], "left")


def _fill(aligned: DataFrame, key: str, value: str, backward: bool) -> DataFrame:
    order = F.col("rn").desc() if backward else F.col("rn").asc()
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = F.last(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("rn").alias("r"))),
                  ignorenulls=True).over(w)
    return aligned.select(key, "rn", seen.alias("_s")).select(
        key, "rn", F.col("_s.v").alias(value), F.col("_s.r").alias("from_rn")
    )


def forward_fill(aligned: DataFrame, key: str, value: str) -> DataFrame:
    """Last observed value at or before each position, and the position it came from."""
    return _fill(aligned, key, value, backward=False)


def backward_fill(aligned: DataFrame, key: str, value: str) -> DataFrame:
    """Next observed value at or after each position, and the position it came from."""
    return _fill(aligned, key, value, backward=True)


def interpolate(obs: DataFrame, keys: DataFrame, key: str, value: str, cal: Calendar = DEFAULT_CALENDAR,
                scale: int | None = 5) -> DataFrame:
    """Gap-free ``key, rn, value`` on positions 1..n for every key in ``keys``.

    For each position: the observed value as is; else, between observations
    p < rn < q, ``vp + (vq - vp) * (rn - p) / (q - p)`` rounded half-up to
    ``scale`` places; else the nearest observation on the one side that has
    one; else NULL. Only observations on the padded calendar count.

    ``obs`` holds ``key, rn, value`` with one non-null value per key and rn.
    """
    o = obs.where(cal.in_padded("rn") & F.col(value).isNotNull()).select(key, "rn", value)
    w = Window.partitionBy(key).orderBy("rn")
    o = o.select(
        key,
        F.col("rn").alias("p"),
        F.col(value).alias("vp"),
        F.lead("rn").over(w).alias("q"),
        F.lead(value).over(w).alias("vq"),
        F.lag("rn").over(w).isNull().alias("is_first"),
    )
    # Positions this observation is responsible for: from itself (or from 1
    # when it is the first) up to the next observation (or n when last).
    start = F.greatest(F.when(F.col("is_first"), F.lit(1)).otherwise(F.col("p")), F.lit(1))
    stop = F.least(F.coalesce(F.col("q") - 1, F.lit(cal.n)), F.lit(cal.n))
    spans = o.where(start <= stop).select(
        key, "p", "vp", "q", "vq", F.explode(F.sequence(start, stop)).alias("rn")
    )
    line = F.col("vp") + (F.col("vq") - F.col("vp")) * (F.col("rn") - F.col("p")) / (F.col("q") - F.col("p"))
    if scale is not None:
        line = F.round(line, scale)
    filled = spans.select(
        key,
        "rn",
        F.when((F.col("rn") <= F.col("p")) | F.col("q").isNull(), F.col("vp")).otherwise(line).alias(value),
    )
    # Keys without a single usable observation keep n NULL positions.
    empty = keys.select(key).join(o.select(key).distinct(), key, "left_anti")
    nulls = empty.select(
        key, F.explode(F.sequence(F.lit(1), F.lit(cal.n))).alias("rn"), F.lit(None).cast(filled.schema[value].dataType).alias(value)
    )
    return filled.unionByName(nulls)
