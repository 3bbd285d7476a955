"""Streaming jobs end where the batch jobs over all rows end, also when a batch runs twice."""

import os

import pytest

from seriesmatch.operators import search
from seriesmatch.operators.clean import daily_views, quote_quarantine, valid_quotes
from seriesmatch.operators.vectors import to_vectors
from seriesmatch.plans import preparation
from seriesmatch.sources.tables import PAGEVIEWS_SCHEMA, QUOTES_SCHEMA
from seriesmatch.streaming import series
from tests.compare import compare

MARKET = preparation.MARKET

# Made-up deliveries: repeats within and across them, late rows, malformed rows, and keys that push others out.
QUOTES = [
    [(f"d_{MARKET}", "12/01/2020", 4.0, 1.0), (f"b_{MARKET}", "12/01/2020", 2.0, None), (f"b_{MARKET}", "12/09/2020", 6.0, 1.0),
     (f"b_{MARKET}", "12/01/2020", 2.0, None), ("other", "12/01/2020", 3.0, 1.0), (None, "12/01/2020", 3.0, 1.0)],
    [(f"a_{MARKET}", "12/02/2020", 5.0, 1.0), (f"b_{MARKET}", "12/01/2020", 2.0, None), (f"b_{MARKET}", "12/05/2020", 9.0, 1.0),
     (f"d_{MARKET}", "12/03/2020", 8.0, 1.0), (f"a_{MARKET}", "2020-12-03", 5.0, 1.0), (f"a_{MARKET}", "12/04/2020", -1.0, 1.0)],
    [(f"a_{MARKET}", "12/20/2020", 7.0, 1.0), (f"b_{MARKET}", "12/05/2020", 9.5, 1.0), (f"c_{MARKET}", "12/05/2020", 1.0, 1.0)],
]
VIEWS = [
    [("p", "2020120100", 5, 1), ("r", "2020120100", 7, 1), ("s", "2020112307", 7, 1), ("p", "2020120100", 5, 1), ("p", "202012010", 5, 1)],
    [("p", "2020120100", 5, 1), ("p", "2020120101", 3, 1), ("q", "2020120500", 4, 1), ("r", "2020120100", 7, 2), (None, "2020120100", 5, 1)],
    [("o", "2020100100", 9, 1), ("q", "2020120523", None, 1), ("q", "2020120524", 4, 1), ("p", "2018010100", 4, 1), ("q", "2020110500", -4, 1)],
]


@pytest.fixture
def few_series(monkeypatch):
    """Only the first keys are selected, so that later deliveries change the selection."""
    monkeypatch.setattr(preparation, "N_SERIES", 3)


def deliver(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def follow(spark, job, folders, state):
    """Run ``job`` after two deliveries, forget that its last batch was finished, and run it again after the third."""
    for number in range(3):
        for folder, deliveries, schema in folders:
            deliver(spark, deliveries[number], schema, folder)
        if number:
            result = job()
        if number == 1:
            commits = os.path.join(state, "checkpoint", "commits")
            last = max(int(name) for name in os.listdir(commits) if name.isdigit())
            for name in (str(last), f".{last}.crc"):
                os.remove(os.path.join(commits, name))
    return result


def same(got, want):
    want = want.toPandas()
    assert len(want) and not compare(got.toPandas(), want)


@pytest.fixture
def quotes(spark):
    return spark.createDataFrame([row for rows in QUOTES for row in rows], QUOTES_SCHEMA)


@pytest.fixture
def pageviews(spark):
    return spark.createDataFrame([row for rows in VIEWS for row in rows], PAGEVIEWS_SCHEMA)


def test_quote_intake(spark, tmp_path, quotes):
    landing, state = str(tmp_path / "in"), str(tmp_path / "state")
    same(follow(spark, lambda: series.stream_quote_intake(spark, landing, state), [(landing, QUOTES, QUOTES_SCHEMA)], state),
         valid_quotes(quotes).distinct())
    same(spark.read.parquet(f"{state}/quarantine").drop("epoch"), quote_quarantine(quotes))


def test_price_series(spark, tmp_path, quotes, few_series):
    landing, state = str(tmp_path / "in"), str(tmp_path / "state")
    same(follow(spark, lambda: series.incremental_price_series_upsert(spark, landing, state), [(landing, QUOTES, QUOTES_SCHEMA)], state),
         preparation.price_series(quotes, n=3))


def test_view_series(spark, tmp_path, pageviews, few_series):
    landing, state = str(tmp_path / "in"), str(tmp_path / "state")
    same(follow(spark, lambda: series.incremental_view_series_upsert(spark, landing, state), [(landing, VIEWS, PAGEVIEWS_SCHEMA)], state),
         preparation.view_series(pageviews, n=3))


def test_matches(spark, tmp_path, quotes, pageviews, few_series):
    prices, pages, state = str(tmp_path / "prices"), str(tmp_path / "pages"), str(tmp_path / "state")
    got = follow(spark, lambda: series.stream_match_refresh(spark, prices, pages, state, tau=0.01),
                 [(prices, QUOTES, QUOTES_SCHEMA), (pages, VIEWS, PAGEVIEWS_SCHEMA)], state)
    stocks = to_vectors(preparation.price_series(quotes, n=3), "stock", "price").withColumnRenamed("stock", "key")
    articles = to_vectors(preparation.view_series(pageviews, n=3), "article", "views").withColumnRenamed("article", "key")
    same(got, search.pair_search(spark, stocks, articles, "avg", 0.01))


def test_a_stream_without_new_rows_costs_no_update(spark, tmp_path, pageviews, few_series):
    """Two streams read as one bring batches with rows of one of them only."""
    state = str(tmp_path / "state")
    series.update_view_series(pageviews, state, 0)
    before = {path: path.stat().st_mtime_ns for path in (tmp_path / "state" / "series").rglob("*.parquet")}
    series.update_view_series(pageviews.where("false"), state, 1)
    assert before == {path: path.stat().st_mtime_ns for path in (tmp_path / "state" / "series").rglob("*.parquet")}
    assert not list((tmp_path / "state" / "rows").rglob("epoch=1"))
    same(series.view_series(spark, state), preparation.view_series(pageviews, n=3))
