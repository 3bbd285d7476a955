"""Fixed-schema readers for the raw and delivered tables.

Every reader declares its schema instead of inferring it, so a malformed
file shows up as NULLs in known columns rather than as a changed type, and
Spark can push filters and column pruning into the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw daily quote lines as delivered: the day is still text.
QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("stock", T.StringType()),
        T.StructField("quote_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

# Raw hourly page-view rows, one per page, hour and log shard.
PAGEVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("article", T.StringType()),
        T.StructField("stamp", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("shard", T.LongType()),
    ]
)

# Series already aligned upstream to positions rn = 1..1000.
STOCK_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("stock", T.StringType()),
        T.StructField("rn", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)

ARTICLE_POINTS_SCHEMA = T.StructType(
    [
        T.StructField("article", T.StringType()),
        T.StructField("rn", T.IntegerType()),
        T.StructField("views", T.IntegerType()),
    ]
)

# The same raw rows with the day of their delivery.
DELIVERED = T.StructField("delivered", T.DateType())

SCHEMAS = {
    "quotes": QUOTES_SCHEMA,
    "pageviews": PAGEVIEWS_SCHEMA,
    "quote_feed": T.StructType([DELIVERED, *QUOTES_SCHEMA.fields]),
    "view_feed": T.StructType([DELIVERED, *PAGEVIEWS_SCHEMA.fields]),
    "quiet_points": ARTICLE_POINTS_SCHEMA,
    "stock_points": STOCK_POINTS_SCHEMA,
    "article_points": ARTICLE_POINTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quotes")


def read_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pageviews")


def read_stock_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_points")


def read_article_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "article_points")
