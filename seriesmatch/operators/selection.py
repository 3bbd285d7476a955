"""Choosing which series to build: market filters, first-N keys, top-N keys, ids.

Selections return small key tables whose size is bounded by the requested
``n`` (a ``limit`` is the feature here), so joining them back is a broadcast
semi-join with a proven size bound. Dense numbering is distributed: keys are
range-partitioned, numbered inside each partition, and shifted by the sizes
of the partitions before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmatch.sources.storage import save_table


def market_filter(df: DataFrame, text: str, key: str = "stock") -> DataFrame:
    """Rows whose key contains ``text`` literally (case-sensitive, no pattern characters)."""
    return df.where(F.col(key).contains(F.lit(text)))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def first_keys(df: DataFrame, key: str, n: int, rank_col: str | None = None) -> DataFrame:
    """The ``n`` smallest distinct non-null keys in binary string order.

    ``orderBy().limit()`` plans as a per-partition top-n followed by a merge
    of at most ``n`` rows per partition, so no task sees more than that.
    """
    keys = distinct_keys(df, key).orderBy(key).limit(n)
    if rank_col:
        keys = keys.withColumn(rank_col, F.row_number().over(Window.orderBy(key)))
    return keys


def top_keys(totals: DataFrame, key: str, total: str, n: int, rank_col: str | None = None) -> DataFrame:
    """The ``n`` keys with the largest ``total``, ties to the smaller key."""
    order = [F.col(total).desc(), F.col(key).asc()]
    top = totals.orderBy(*order).limit(n)
    if rank_col:
        top = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return top


def keep_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (a table bounded by its ``limit``)."""
    return df.join(F.broadcast(keys.select(key)), key, "left_semi")


def dense_ids(keys: DataFrame, key: str, id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Number distinct keys ``0..n-1`` in binary string order, without a global window.

    The keys are range-partitioned and sorted; each row's id is its offset
    inside its partition plus the number of keys in all earlier partitions.
    Only the per-partition counts (one row per partition) meet in one place.
    """
    uniq = keys.select(key).where(F.col(key).isNotNull()).distinct()
    ranged = (uniq.repartitionByRange(partitions, key) if partitions else uniq.repartitionByRange(key))
    # Saved once: range bounds are sampled, so a second run could place keys differently.
    local = save_table(ranged.sortWithinPartitions(key).select(
        key, F.spark_partition_id().alias("_part"),
        # monotonically_increasing_id = partition index << 33 | row index in partition.
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos"),
    ), "numbered-keys")
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    return local.join(F.broadcast(offsets), "_part").select(
        key, (F.col("_offset") + F.col("_pos")).cast("long").alias(id_col)
    )
