"""Rows set aside, and rows that go on to preparation, make up the whole table."""

import pytest

from seriesmatch.operators import clean
from seriesmatch.plans import preparation
from seriesmatch.sources.tables import read_pageviews, read_quotes
from tests.compare import compare


@pytest.mark.parametrize("read, judge", [(read_quotes, clean.judged_quotes), (read_pageviews, clean.judged_pageviews)])
def test_no_row_is_lost(spark, data_dir, read, judge):
    raw = read(spark, f"{data_dir}/odd")
    passing, failing = preparation.set_aside(judge(raw), "rows")
    assert passing.count() and failing.where("reason IS NULL").isEmpty() and not failing.isEmpty()
    assert judge(passing).where("reason IS NOT NULL").isEmpty()
    assert not compare(passing.unionByName(failing.drop("reason")).select(raw.columns).toPandas(), raw.toPandas())


def test_passing_quotes_are_prepared(spark):
    # Made-up quotes: a negative price would otherwise count as the day's price.
    stock = f"a_{preparation.MARKET}"
    raw = spark.createDataFrame([(stock, "12/01/2020", 2.0, 1.0), (stock, "12/02/2020", -5.0, 1.0)], "stock string, quote_date string, price double, volume double")
    passing, _ = preparation.set_aside(clean.judged_quotes(raw), "quotes")
    assert {row.price for row in preparation.price_series(passing).collect()} == {2.0}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "stock string, quote_date string, price double, volume double")
    assert [rows.count() for rows in preparation.set_aside(clean.judged_quotes(empty), "quotes")] == [0, 0]
