"""Searches that return matches, at thresholds low enough for small tables, agree with SQL."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from seriesmatch.plans import oracles, searches
from tests.compare import TABLES, compare, duckdb_result

PAIR_SEARCHES = {"avg": searches.avg_pair_search, "min": searches.min_pair_search, "max": searches.max_pair_search}
RAW_SEARCHES = {"avg": searches.raw_to_matches, "min": searches.raw_min_search, "max": searches.raw_max_search}


def agree(got, tables, sql):
    got, want = got.toPandas(), duckdb_result(tables, sql)
    assert len(want), "nothing to compare"
    assert not compare(got, want)


@pytest.fixture(scope="module")
def mixed_tables(spark, data_dir, tmp_path_factory):
    """The odd tables, with usable series among the unusable ones."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for table in TABLES:
        shutil.copy(os.path.join(data_dir, "odd", f"{table}.parquet"), folder)
    for table, key in (("stock_points", "stock"), ("article_points", "article")):
        odd, good = (spark.read.parquet(os.path.join(data_dir, name, f"{table}.parquet")) for name in ("odd", "sf0.01"))
        both = odd.unionByName(good.withColumn(key, F.concat(F.lit("usable "), key)))
        path = os.path.join(folder, f"{table}.parquet")
        os.remove(path)
        both.toPandas().astype({"rn": "Int32"} | ({"views": "Int32"} if key == "article" else {})).to_parquet(path)
    return folder


@pytest.mark.parametrize("agg", PAIR_SEARCHES)
def test_pair_search(spark, mixed_tables, agg):
    agree(PAIR_SEARCHES[agg](spark, mixed_tables, 0.9), mixed_tables, oracles.pair_search_sql(agg, 0.9))


@pytest.mark.parametrize("agg", RAW_SEARCHES)
def test_raw_search(spark, data_dir, agg):
    tables = os.path.join(data_dir, "sf0.01")
    agree(RAW_SEARCHES[agg](spark, tables, 0.3), tables, oracles.raw_search_sql(agg, 0.3))


@pytest.mark.parametrize("job, sql", [
    (searches.top_k_pairs_per_target, oracles.TOP_K_PAIRS_PER_TARGET), (searches.best_pair_per_target, oracles.BEST_PAIR_PER_TARGET),
    (searches.triple_scores, oracles.TRIPLE_SCORES), (searches.score_histogram_per_target, oracles.SCORE_HISTOGRAM_PER_TARGET),
])
def test_reports_with_usable_and_odd_series(spark, mixed_tables, job, sql):
    agree(job(spark, mixed_tables), mixed_tables, sql)
