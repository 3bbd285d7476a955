"""Where jobs write, and the headerless CSV hand-off format between jobs.

Jobs write their outputs under the shared folder the cluster names in
``spark.checkpoint.dir``. Writing a result and reading it back cuts the
lineage, so a lost executor re-runs only the stages after the write, and
the folder is the hand-off to the next job. Every run writes to a folder of
its own, so no job changes or removes what an earlier result still reads.
"""

from __future__ import annotations

import contextlib
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options used for both writing and reading: RFC 4180 quoting (a quote
# inside a field is doubled), and no trimming of leading or trailing spaces,
# so keys with commas, quotes or spaces survive a round trip unchanged.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # A token of its own for NULL, so an empty string stays an empty string.
    "nullValue": "\\N",
}
# Keys may hold line breaks, so a file is read as a whole; jobs write many files.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE"}


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` of the session.

    Only a local session without that setting gets a fresh private folder
    (and has the setting filled in); on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="seriesmatch-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write to the shared work folder; returns it."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def output_dir(spark: SparkSession, job: str, inputs: str, *parts: str) -> str:
    """A new output folder for one run of ``job`` over the input folder ``inputs``."""
    tag = hashlib.sha1(inputs.encode("utf-8")).hexdigest()[:12]
    return os.path.join(work_root(spark), "seriesmatch", job, tag, *parts, uuid.uuid4().hex)


@contextlib.contextmanager
def open_writers(spark: SparkSession, folders: int):
    """Inside, a task that writes into up to ``folders`` partition folders keeps a file open in each, instead of sorting its rows by folder."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(folders + 1))  # a task that reaches this number sorts after all
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def save_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as parquet and read it back: one computation for several uses, with a known size."""
    spark = df.sparkSession
    path = output_dir(spark, "intermediate", job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def save_bucketed(df: DataFrame, job: str, keys: list[str]) -> DataFrame:
    """Like ``save_table``, with the rows of equal ``keys`` in one bucket, sorted by them.

    Joins and groupings by ``keys`` then read the table without a shuffle, also
    against another table saved this way.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{job.replace('-', '_')}_{uuid.uuid4().hex}"
    df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys) \
        .option("path", output_dir(spark, "intermediate", job)).saveAsTable(name)
    return spark.table(name)


def write_sorted_csv(df: DataFrame, path: str, order: list[str]) -> None:
    """Overwrite ``path`` with headerless CSV files globally sorted by ``order``.

    ``orderBy`` range-partitions the rows, so the files are written in
    parallel and part files concatenated in name order are sorted.
    """
    df.orderBy(*order).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless CSV folder with a fixed schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
