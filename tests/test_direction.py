"""Price directions are learned from earlier months only, and better than by their share of rises."""

import datetime as dt
import math

from seriesmatch.operators.direction import monthly_rises, rise_chances
from seriesmatch.plans import companies


def day(month, number=1):
    return dt.date(2019 + month // 12, month % 12 + 1, number)


def test_rises_need_the_month_before(spark):
    prices = [("a", day(0), 1.0), ("a", day(0, 9), 3.0), ("a", day(1), 2.0), ("a", day(2), 2.1), ("a", day(4), 9.0), ("a", day(5), 1.0)]
    found = monthly_rises(spark.createDataFrame(prices, "stock string, day date, price double")).collect()
    assert {(row.month, row.rose) for row in found} == {(day(1), False), (day(2), True), (day(5), False)}


def made_up(spark, late=1.0):
    """Prices and views made up so that both rise in the same months; ``late`` changes prices from 2020 on."""
    rising = {(stock, month): (stock * 7919 + month * 104729) % 1013 % 2 for stock in range(12) for month in range(24)}
    prices = [(f"s{stock}", day(month), (2.0 if up else 1.0) * (late ** month if month > 11 else 1)) for (stock, month), up in rising.items()]
    views = [(f"p{stock}", day(month), 900 if up else 300) for (stock, month), up in rising.items()]
    links = spark.createDataFrame([(f"s{stock}", f"p{stock}") for stock in range(12)], "stock string, article string")
    return links, spark.createDataFrame(prices, "stock string, day date, price double"), spark.createDataFrame(views, "article string, day date, views long")


def test_chances_ignore_late_prices(spark):
    found, other = ({(row.stock, row.month): row for row in rise_chances(*made_up(spark, late), "2020-01-01").collect()} for late in (1.0, 1.5))
    assert len(found) == 12 * 12 and min(found)[1] == day(12)
    assert any(found[key].rose != other[key].rose for key in found)
    assert all(abs(found[key].p_rose - other[key].p_rose) < 1e-9 for key in found)
    assert sum((row.p_rose > 0.5) == row.rose for row in found.values()) > 0.9 * len(found)


def test_chances_without_earlier_months(spark):
    links, prices, views = made_up(spark)
    assert {row.p_rose for row in rise_chances(links, prices, views, "2019-01-01").collect()} == {0.5}
    assert rise_chances(links.limit(0), prices, views, "2020-01-01").count() == 0


def test_views_tell_more_than_the_share_of_rises(spark, data_dir):
    rows = companies.price_direction_from_views(spark, f"{data_dir}/sf0.1").toPandas()
    share = rows.rose.mean()
    constant = -share * math.log(share) - (1 - share) * math.log(1 - share)
    loss = -(rows.p_rose.where(rows.rose, 1 - rows.p_rose)).map(math.log).mean()
    assert len(rows) >= 500 and loss < 0.95 * constant
