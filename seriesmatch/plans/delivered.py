"""Jobs over the delivered aligned series (``stock_points``, ``article_points``).

Series are validated and packed into vectors once (one grouped aggregation
per table); ids, pairs, norms and combined pair vectors are derived from
those vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmatch.functions import vectors as V
from seriesmatch.operators.pairs import candidate_pairs, pair_ids as _pair_ids
from seriesmatch.operators.selection import dense_ids
from seriesmatch.operators.vectors import prefix_vectors, series_intake, to_vectors
from seriesmatch.sources import storage
from seriesmatch.sources.tables import read_article_points, read_stock_points


def stock_vectors(spark: SparkSession, tables_dir: str, out: str = "vector") -> DataFrame:
    """``key, <out>``: usable delivered price series."""
    return to_vectors(read_stock_points(spark, tables_dir), "stock", "price", out).withColumnRenamed("stock", "key")


def article_vectors(spark: SparkSession, tables_dir: str, out: str = "vector") -> DataFrame:
    """``key, <out>``: usable delivered view series, as doubles."""
    return to_vectors(read_article_points(spark, tables_dir), "article", "views", out).withColumnRenamed(
        "article", "key"
    )


def price_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_vectors(spark, tables_dir, "prices").withColumnRenamed("key", "stock")


def view_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_vectors(spark, tables_dir, "views").withColumnRenamed("key", "article")


def prefix_price_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable price series' value prefix at every position."""
    return prefix_vectors(stock_vectors(spark, tables_dir), "key", "vector").withColumnRenamed("key", "stock")


def number_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids 0..n-1 of the usable page series in key order."""
    keys = article_vectors(spark, tables_dir).select(F.col("key").alias("article"))
    return dense_ids(keys, "article", "id")


def pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids of every unordered pair of usable page series."""
    keys = article_vectors(spark, tables_dir).select(F.col("key").alias("article"))
    return _pair_ids(keys, "article")


def article_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unordered pair of distinct usable page series."""
    return candidate_pairs(article_vectors(spark, tables_dir), "key")


def series_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean length of every usable series of both tables."""
    s = stock_vectors(spark, tables_dir).select(F.lit("stock").alias("side"), F.col("key").alias("series"),
                                                V.norm("vector").alias("norm"))
    a = article_vectors(spark, tables_dir).select(F.lit("article").alias("side"), F.col("key").alias("series"),
                                                  V.norm("vector").alias("norm"))
    return s.unionByName(a)


def _pair_vectors(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    return candidate_pairs(article_vectors(spark, tables_dir), "key", "vector", combine=how)


def pair_vectors_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pair_vectors(spark, tables_dir, "avg")


def pair_vectors_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pair_vectors(spark, tables_dir, "min")


def pair_vectors_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pair_vectors(spark, tables_dir, "max")


def delivered_series_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usability of every delivered series, with unusable ones written to quarantine."""
    s = series_intake(read_stock_points(spark, tables_dir), "stock", "price").select(
        F.lit("stock").alias("side"), "*")
    a = series_intake(read_article_points(spark, tables_dir), "article", "views").select(
        F.lit("article").alias("side"), "*")
    report = s.unionByName(a)
    path = storage.output_dir(spark, "intake", tables_dir)
    storage.write_parquet(report, path)
    out = spark.read.parquet(path)
    storage.write_parquet(out.where(~F.col("usable")), path + "_quarantine")
    return out
