"""Preparation: raw quotes and page views to aligned daily series of 1,000 positions.

* Prices: strict date parsing, exact-repeat removal, one market, its 1,000
  smallest stock keys, one observed price per day (the largest), linear
  interpolation with edge fill on the padded calendar, trimmed to 1..1000.
* Views: exact-repeat removal, the 1,000 smallest (or most viewed) pages,
  daily sums of non-negative counts, zero on days without views.

Both are written as headerless CSV folders sorted by key and position, the
hand-off format the search jobs read back with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmatch.operators.calendar import DEFAULT_CALENDAR, Calendar, grid
from seriesmatch.operators.clean import by_page_number, dedupe_quotes, distinct_pageviews, parse_quotes, window_rows, with_position
from seriesmatch.operators.fill import interpolate
from seriesmatch.operators.selection import first_keys, keep_keys, market_filter, top_keys
from seriesmatch.sources import storage
from seriesmatch.sources.raw_csv import read_price_csv, read_view_csv
from seriesmatch.sources.tables import read_pageviews, read_quotes

MARKET = "Nordam_USA-Big500"
N_SERIES = 1000

PRICE_SERIES_SCHEMA = T.StructType(
    [T.StructField("stock", T.StringType()), T.StructField("rn", T.IntegerType()),
     T.StructField("price", T.DoubleType())]
)
VIEW_SERIES_SCHEMA = T.StructType(
    [T.StructField("article", T.StringType()), T.StructField("rn", T.IntegerType()),
     T.StructField("views", T.LongType())]
)


def set_aside(judged: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Rows that passed every check, ready for preparation, and the others with their ``reason``.

    Both are written in one pass over ``judged``, whose ``reason`` is NULL for rows that pass.
    """
    spark = judged.sparkSession
    path = storage.output_dir(spark, "quarantine", table)
    with storage.open_writers(spark, 2):
        judged.withColumn("passed", F.col("reason").isNull()).write.partitionBy("passed").parquet(path)
    rows = spark.read.schema(T.StructType([*judged.schema.fields, T.StructField("passed", T.BooleanType())])).parquet(path)
    return rows.where("passed").drop("passed", "reason"), rows.where("NOT passed").drop("passed")


# ------------------------------------------------------------------ prices

def first_market_stocks(raw_quotes: DataFrame, market: str = MARKET, n: int = N_SERIES,
                        rank_col: str | None = None) -> DataFrame:
    """The ``n`` smallest stock keys containing ``market`` (any row counts)."""
    return first_keys(market_filter(raw_quotes, market, "stock"), "stock", n, rank_col)


def observed_prices(parsed: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``stock, rn, price``: the largest non-null price per stock and calendar day."""
    q = parsed.where(F.col("stock").isNotNull() & F.col("day").isNotNull() & F.col("price").isNotNull())
    return q.groupBy("stock", cal.position("day").alias("rn")).agg(F.max("price").alias("price"))


def market_observations(raw_quotes: DataFrame, market: str = MARKET, n: int = N_SERIES,
                        cal: Calendar = DEFAULT_CALENDAR) -> tuple[DataFrame, DataFrame]:
    """(first stocks, their observed prices on the padded calendar)."""
    keys = storage.save_table(first_market_stocks(raw_quotes, market, n), "first-stocks")
    kept = keep_keys(market_filter(raw_quotes, market, "stock"), keys, "stock")
    obs = observed_prices(dedupe_quotes(kept), cal).where(cal.in_padded("rn"))
    return keys, obs


def price_series(raw_quotes: DataFrame, market: str = MARKET, n: int = N_SERIES,
                 cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``stock, rn, price`` for the first ``n`` market stocks on positions 1..n."""
    keys, obs = market_observations(raw_quotes, market, n, cal)
    return interpolate(obs, keys, "stock", "price", cal)


def interpolated_prices(raw_quotes: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``stock, rn, price`` on positions 1..n for every stock of the table."""
    parsed = parse_quotes(raw_quotes)
    keys = parsed.select("stock").where(F.col("stock").isNotNull()).distinct()
    obs = observed_prices(parsed, cal).where(cal.in_padded("rn"))
    return interpolate(obs, keys, "stock", "price", cal)


# ------------------------------------------------------------------- views

def daily_view_points(raw_views: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``article, rn, views`` on positions 1..n from distinct rows (no zero rows)."""
    return by_page_number(window_rows(raw_views, cal), lambda rows: selected_view_points(rows, cal))


def selected_view_points(rows: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``daily_view_points`` of few pages, whose rows are not worth numbering first."""
    distinct = distinct_pageviews(window_rows(rows, cal)).where(F.col("article").isNotNull())
    return with_position(distinct, cal).groupBy("article", "rn").agg(
        F.coalesce(F.sum(F.when(F.col("views") >= 0, F.col("views"))), F.lit(0)).cast("bigint").alias("views")
    )


def view_totals(raw_views: DataFrame, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``article, total``: non-negative views over distinct rows on positions 1..n."""
    return daily_view_points(raw_views, cal).groupBy("article").agg(F.sum("views").cast("bigint").alias("total"))


def most_viewed(raw_views: DataFrame, n: int = N_SERIES, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``article, total, rank`` of the ``n`` most viewed pages, ties to the smaller key."""
    return top_keys(view_totals(raw_views, cal), "article", "total", n, rank_col="rank")


def zero_filled(keys: DataFrame, points: DataFrame, cal: Calendar) -> DataFrame:
    g = grid(keys.select("article"), "article", cal, padded=False, with_day=False)
    return g.join(points, ["article", "rn"], "left").select(
        "article", "rn", F.coalesce("views", F.lit(0)).cast("bigint").alias("views")
    )


def view_series(raw_views: DataFrame, n: int = N_SERIES, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``article, rn, views`` for the ``n`` smallest article keys, zero-filled."""
    keys = storage.save_table(first_keys(raw_views, "article", n), "first-pages")
    points = selected_view_points(keep_keys(raw_views, keys, "article"), cal)
    return zero_filled(keys, points, cal)


def top_view_series(raw_views: DataFrame, n: int = N_SERIES, cal: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``article, rn, views`` for the ``n`` most viewed pages, zero-filled."""
    points = daily_view_points(raw_views, cal)
    totals = points.groupBy("article").agg(F.sum("views").alias("total"))
    keys = top_keys(totals, "article", "total", n).select("article")
    return zero_filled(keys, keep_keys(points, keys, "article"), cal)


# ------------------------------------------------------------- written jobs

def write_price_series(spark: SparkSession, raw_quotes: DataFrame, path: str, **kw) -> DataFrame:
    """Write the prepared price series to ``path`` (sorted CSV) and read them back."""
    storage.write_sorted_csv(price_series(raw_quotes, **kw), path, ["stock", "rn"])
    return storage.read_csv(spark, path, PRICE_SERIES_SCHEMA)


def write_view_series(spark: SparkSession, raw_views: DataFrame, path: str, top: bool = False,
                      **kw) -> DataFrame:
    """Write the prepared view series to ``path`` (sorted CSV) and read them back."""
    series = top_view_series(raw_views, **kw) if top else view_series(raw_views, **kw)
    storage.write_sorted_csv(series, path, ["article", "rn"])
    return storage.read_csv(spark, path, VIEW_SERIES_SCHEMA)


def prepare_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared price series of the first 1,000 large-cap stocks, written and read back."""
    path = storage.output_dir(spark, "prepared", tables_dir, "stock")
    return write_price_series(spark, read_quotes(spark, tables_dir), path)


def prepare_view_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared view series of the first 1,000 pages, written and read back."""
    path = storage.output_dir(spark, "prepared", tables_dir, "article")
    return write_view_series(spark, read_pageviews(spark, tables_dir), path)


def prepare_top_view_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared view series of the 1,000 most viewed pages, written and read back."""
    path = storage.output_dir(spark, "prepared", tables_dir, "top_article")
    return write_view_series(spark, read_pageviews(spark, tables_dir), path, top=True)


def prepared_series_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both prepared folders read back as ``side, series, rn, value``."""
    return _both_sides(prepare_price_series(spark, tables_dir), prepare_view_series(spark, tables_dir))


def series_from_exports(spark: SparkSession, quotes_csv: str, views_csv: str) -> DataFrame:
    """Both series sets from raw CSV exports (folders or files): written, read back, as ``side, series, rn, value``."""
    stock = write_price_series(spark, read_price_csv(spark, quotes_csv), storage.output_dir(spark, "prepared", quotes_csv, "stock"))
    article = write_view_series(spark, read_view_csv(spark, views_csv), storage.output_dir(spark, "prepared", views_csv, "article"))
    return _both_sides(stock, article)


def _both_sides(stock: DataFrame, article: DataFrame) -> DataFrame:
    return stock.select(F.lit("stock").alias("side"), F.col("stock").alias("series"), "rn",
                        F.col("price").alias("value")).unionByName(
        article.select(F.lit("article").alias("side"), F.col("article").alias("series"), "rn",
                       F.col("views").cast("double").alias("value"))
    )
