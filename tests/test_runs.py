"""Results stay readable after later jobs, and plans keep their shape."""

import pytest
from pyspark.sql import functions as F

from seriesmatch.operators import search as S
from seriesmatch.operators.calendar import DEFAULT_CALENDAR
from seriesmatch.operators.selection import dense_ids
from seriesmatch.operators.tile_kernel import Emit
from seriesmatch.plans import preparation, searches
from seriesmatch.sources import storage


def test_results_outlast_later_jobs(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    first = preparation.prepare_price_series(spark, tables)
    again = preparation.prepare_price_series(spark, tables)
    views = preparation.prepare_view_series(spark, tables)
    searches.raw_min_search(spark, tables)
    rows = sorted(map(tuple, first.collect()))
    assert rows and rows == sorted(map(tuple, again.collect()))
    assert views.count() > 0


def test_ids_are_dense_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ids = dense_ids(spark.range(300_000).select(F.sha1(F.col("id").cast("string")).alias("key")), "key", partitions=7)
        found = ids.agg(F.count("*"), F.count_distinct("id"), F.min("id"), F.max("id")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (300_000, 300_000, 0, 299_999)


def test_page_view_window_reaches_the_scan(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/pageviews.parquet")
    plan = preparation.daily_view_points(raw)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(stamp,2018040700)" in plan and "LessThanOrEqual(stamp,2020123123)" in plan


def test_window_positions_of_odd_stamps(spark):
    # Stamps at the window's edges, and malformed ones made up for the test.
    stamps = ["2018040700", "2018040623", "2020123123", "2021010100", "2019022824", "2019022900", "2019-01-01", "201901010", "2019010100x", None]
    raw = spark.createDataFrame([("a", stamp, 1, 0) for stamp in stamps], "article string, stamp string, views long, shard long")
    found = preparation.daily_view_points(raw, DEFAULT_CALENDAR).collect()
    assert sorted((row.rn, row.views) for row in found) == [(1, 1), (1000, 1)]


def test_every_tile_is_a_task(spark):
    vectors = spark.range(40).select(F.concat(F.lit("k"), "id").alias("key"), F.array(*[(F.col("id") * k % 7 + 1).cast("double") for k in range(1, 6)]).alias("vector"))
    found = S.tiled_scores(spark, vectors, vectors, ("avg",), Emit("all"), blocks=(5, 2))
    assert found.rdd.getNumPartitions() == 30
    assert found.count() == 40 * 40 * 39 // 2


@pytest.mark.parametrize("key", ["", "\\N ", "a,b"])
def test_odd_keys_survive_the_csv_hand_off(spark, tmp_path, key):
    df = spark.createDataFrame([(key, 1, 2.5), (None, 2, None)], "stock string, rn int, price double")
    storage.write_sorted_csv(df, f"{tmp_path}/series", ["rn"])
    assert sorted(map(tuple, storage.read_csv(spark, f"{tmp_path}/series", df.schema).collect()), key=lambda row: row[1]) == [(key, 1, 2.5), (None, 2, None)]
