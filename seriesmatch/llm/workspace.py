"""Saved intermediate tables, and readers of the corpus tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmatch.sources.storage import work_root
from seriesmatch.sources.tables import table_path


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder name that no other run uses, under the cluster's shared work folder."""
    return f"{work_root(spark).rstrip('/')}/corpus/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as parquet and return a frame over the files.

    This cuts the lineage: a lost executor repeats tasks of the jobs after the
    write only, and several readers share one computation.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A number for each distinct pair of ``doc_id`` and ``text``; either may be null."""
    return F.xxhash64("doc_id", "text")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is in ``dropped``, so other texts under the same ``doc_id`` stay."""
    return docs.join(dropped.select("row_key").distinct(), row_key() == F.col("row_key"), "left_anti")


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the corpus table ``name`` (documents, pages, labels or benchmark)."""
    return spark.read.parquet(table_path(tables_dir, name))
