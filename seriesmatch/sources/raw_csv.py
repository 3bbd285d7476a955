"""Readers for raw exports delivered as CSV files.

Price exports are headerless lines ``stock,MM/dd/yyyy,price,volume``; page
view exports have a header and ``article,yyyyMMddHH,views`` columns (an
optional ``shard`` column may follow). Both are read with a fixed schema and
the date kept as text, so the strict parsers in ``functions.dates`` decide
what is a date; unparsable numbers become NULL instead of failing the job.
The result has the same columns as the parquet tables. An empty field is NULL
and a quoted empty field an empty text. A file is read by one task, since
quoted keys may hold line breaks: deliver large exports as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesmatch.sources.storage import CSV_READ_OPTIONS
from seriesmatch.sources.tables import PAGEVIEWS_SCHEMA, QUOTES_SCHEMA

_VIEW_EXPORT_SCHEMA = T.StructType(
    [T.StructField("article", T.StringType()), T.StructField("stamp", T.StringType()),
     T.StructField("views", T.LongType()), T.StructField("shard", T.LongType())]
)


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless price lines as ``stock, quote_date, price, volume``."""
    return (spark.read.schema(QUOTES_SCHEMA)
            .options(**CSV_READ_OPTIONS)
            .csv(path))


def read_view_csv(spark: SparkSession, path: str) -> DataFrame:
    """Page-view export with a header as ``article, stamp, views, shard`` (shard NULL if absent)."""
    df = (spark.read.schema(_VIEW_EXPORT_SCHEMA)
          .options(**{**CSV_READ_OPTIONS, "header": "true"})
          .csv(path))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in PAGEVIEWS_SCHEMA.fields])
