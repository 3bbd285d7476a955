"""Reports over the dated price feed, where every line tells on which day it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmatch.functions.dates import quote_day
from seriesmatch.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a stock and a valid day: ``delivered, stock, day, price, volume``."""
    return read_table(spark, tables_dir, "quote_feed").select(
        "delivered", "stock", quote_day("quote_date").alias("day"), "price", "volume").where("stock IS NOT NULL AND day IS NOT NULL")


def price_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of a stock's price for a day, and the deliveries between which it was in force.

    A delivery's price is the largest among its lines. All steps work on one
    stock and day, so the rows move once.
    """
    prices = _feed(spark, tables_dir).where("price IS NOT NULL AND NOT isnan(price)").repartition("stock", "day") \
        .groupBy("stock", "day", "delivered").agg(F.max("price").alias("price"))
    in_order = Window.partitionBy("stock", "day").orderBy("delivered")
    changes = prices.withColumn("before", F.lag("price").over(in_order)).where("before IS NULL OR before != price")
    return changes.select("stock", "day", "price", F.col("delivered").alias("known_from"),
                          F.lead("delivered").over(in_order).alias("known_until"))


def prices_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock's latest price as it was known on every date between the first and last delivery.

    A version counts from the day it was known, its own trading day at the earliest, until it
    is corrected or a later day's price comes in. That end is a running minimum over the
    later days, so no version is compared with dates: each is just repeated for the dates it
    holds. A stock's versions are bounded by its days and corrections, whatever its number of lines.
    """
    dates = read_table(spark, tables_dir, "quote_feed").agg(F.max("delivered").alias("last_date"))
    later_days = Window.partitionBy("stock").orderBy(F.unix_date("day").desc()).rangeBetween(Window.unboundedPreceding, -1)
    versions = price_revision_history(spark, tables_dir).withColumn("start", F.greatest("known_from", "day")) \
        .withColumn("newer", F.min("start").over(later_days)).crossJoin(F.broadcast(dates))
    last = F.least("last_date", F.date_sub("known_until", 1), F.date_sub("newer", 1))
    return versions.where(F.col("start") <= last).select("stock", F.explode(F.sequence("start", last)).alias("known_on"), "day", "price")


def late_feed_lines(spark: SparkSession, tables_dir: str, max_behind: int = 3) -> DataFrame:
    """Lines delivered when days more than ``max_behind`` trading days later had already arrived.

    ``newest`` is the latest day in earlier deliveries, ``behind`` the number of
    trading days after the line's own up to it. The two tables joined have at
    most one row per calendar date.
    """
    lines = _feed(spark, tables_dir)
    numbered = lines.select("day").distinct().select("day", F.row_number().over(Window.orderBy("day")).alias("number"))
    earlier = Window.orderBy("delivered").rowsBetween(Window.unboundedPreceding, -1)
    newest = lines.groupBy("delivered").agg(F.max("day").alias("last")).select("delivered", F.max("last").over(earlier).alias("newest")) \
        .join(numbered.select(F.col("day").alias("newest"), F.col("number").alias("newest_number")), "newest")
    return lines.join(F.broadcast(newest), "delivered").join(F.broadcast(numbered), "day") \
        .withColumn("behind", F.col("newest_number") - F.col("number")).where(F.col("behind") > max_behind) \
        .select("delivered", "stock", "day", "price", "volume", "newest", "behind")
