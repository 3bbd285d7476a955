"""Reports over the raw quotes: price levels, and how far filled prices lie from true ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmatch.operators import clean
from seriesmatch.operators.calendar import DEFAULT_CALENDAR
from seriesmatch.operators.fill import interpolate
from seriesmatch.operators.levels import level_runs
from seriesmatch.operators.selection import distinct_keys
from seriesmatch.operators.vectors import to_vectors
from seriesmatch.plans import preparation as prep
from seriesmatch.sources.tables import read_quotes

REAL_PRICE = "price > 0 AND price < double('infinity')"


def price_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days on which each stock's price kept one level, found from the gap-free series.

    Stocks without a usable price on the padded calendar are left out.
    """
    cal = DEFAULT_CALENDAR
    observed = prep.observed_prices(clean.parse_quotes(read_quotes(spark, tables_dir)).where(REAL_PRICE), cal).where(cal.in_padded("rn"))
    series = interpolate(observed, distinct_keys(observed, "stock"), "stock", "price", cal, scale=None)
    return level_runs(to_vectors(series, "stock", "price"), "stock")


def fill_method_check(spark: SparkSession, tables_dir: str, longest: int = 5) -> DataFrame:
    """Errors of interpolated and of carried prices, for every run of 1 to ``longest`` known prices hidden in turn.

    A price in a hidden run lies some observations after the last one before the run
    and some before the first one after it, so each price meets its neighbours in one window.
    """
    prices = clean.daily_prices(read_quotes(spark, tables_dir).where(REAL_PRICE)).select("stock", "day", "price")
    in_order = Window.partitionBy("stock").orderBy("day")
    near = [(shift(F.struct("day", "price"), k).over(in_order)).alias(f"{name}{k}")
            for name, shift in (("before", F.lag), ("after", F.lead)) for k in range(1, longest + 1)]
    runs = [F.struct(F.lit(n).alias("hidden"), F.col(f"before{k}").alias("p"), F.col(f"after{n + 1 - k}").alias("q"))
            for n in range(1, longest + 1) for k in range(1, n + 1)]
    found = prices.select("day", "price", *near).select("day", "price", F.explode(F.array(*runs)).alias("run")) \
        .select("day", "price", "run.*").where("p IS NOT NULL AND q IS NOT NULL")
    line = F.col("p.price") + (F.col("q.price") - F.col("p.price")) * F.datediff("day", "p.day") / F.datediff("q.day", "p.day")
    methods = F.array(*(F.struct(F.lit(name).alias("method"), value.alias("estimate")) for name, value in (("linear", F.round(line, 5)), ("forward", F.col("p.price")))))
    error = F.abs(F.col("by.estimate") - F.col("price")) / F.col("price")
    return found.withColumn("by", F.explode(methods)).groupBy("hidden", "by.method").agg(
        F.count("*").alias("estimates"), F.avg(error).alias("mean_error"), F.max(error).alias("max_error"))
