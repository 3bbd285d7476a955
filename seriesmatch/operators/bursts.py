"""Days on which a series stands far above its recent past, and the spells they form.

All comparisons use whole numbers: multiplied out, "more than ``factor`` standard
deviations above the mean" needs no division and no root, so a day at the limit is
never taken for one above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _squared(value: Column) -> Column:
    exact = value.cast("decimal(19,0)")
    return exact * exact


def bursts(daily: DataFrame, key: str = "article", value: str = "views", past: int = 28, factor: int = 3, apart: int = 7) -> DataFrame:
    """Spells of unusually high days: ``key, first_day, last_day, hot_days``, the total ``value`` and ``peak_day``.

    ``daily`` has one row for each ``key`` and ``day`` with a whole, non-negative
    ``value``; a missing day counts as 0. A day is hot if its value exceeds the mean of the
    ``past`` calendar days before it by more than ``factor`` times their standard
    deviation (at least 1), and the key's first day is that long ago. Hot days at most
    ``apart`` days from one another belong together. The total and the peak, the
    earliest of equal ones, take in the days between. All windows read one key's days in
    date order, so rows move once.
    """
    by_day = Window.partitionBy(key).orderBy("number")
    before, running = by_day.rangeBetween(-past, -1), by_day.rowsBetween(Window.unboundedPreceding, 0)
    days = daily.select(key, F.unix_date("day").alias("number"), F.col(value).alias("value")).select(
        "*", F.coalesce(F.sum("value").over(before), F.lit(0)).alias("total"),
        F.coalesce(F.sum(_squared(F.col("value"))).over(before), F.lit(0)).alias("squares"), F.first("number").over(running).alias("oldest"))
    above = F.col("value") * past - F.col("total")
    spread = F.col("squares") * past - _squared(F.col("total"))
    hot = (F.col("number") - F.col("oldest") >= past) & (above > factor * past) & (_squared(above) > spread * factor ** 2)
    marked = days.select(key, "number", "value", F.when(hot, F.col("number")).alias("hot"))
    marked = marked.withColumn("last_hot", F.last("hot", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
    starts = F.col("hot").isNotNull() & (F.col("last_hot").isNull() | (F.col("hot") - F.col("last_hot") > apart))
    onward = Window.partitionBy(key).orderBy(F.col("number").desc()).rowsBetween(Window.unboundedPreceding, 0)
    spells = marked.withColumn("spell", F.sum(starts.cast("int")).over(running)).withColumn("next_hot", F.last("hot", ignorenulls=True).over(onward))
    inside = F.col("hot").isNotNull() | (F.col("next_hot") - F.col("last_hot") <= apart)
    return spells.where(inside).groupBy(key, "spell").agg(
        F.date_from_unix_date(F.min("number")).alias("first_day"), F.date_from_unix_date(F.max("number")).alias("last_day"),
        F.count("hot").cast("int").alias("hot_days"), F.sum("value").alias(value),
        F.date_from_unix_date(F.max_by("number", F.struct("value", -F.col("number")))).alias("peak_day")).drop("spell")
