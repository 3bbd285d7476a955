"""Price moves after bursts, against a plain version on small invented prices."""

import datetime as dt
import os
import random
from statistics import mean

import pytest

from seriesmatch.plans import companies
from seriesmatch.plans.companies import HORIZONS, moves_after, price_moves_after_bursts

START = dt.date(2020, 1, 1)


def plain_move(days, first_day, horizon):
    def price(day):
        before = [known for known in days if known <= day]
        return days[max(before)] if before and day <= max(days) else None
    old, new = price(first_day - dt.timedelta(1)), price(first_day + dt.timedelta(horizon))
    return None if old is None or new is None else new / old - 1


def test_moves_equal_a_plain_version(spark):
    made = random.Random(5)
    names = [*(f"A_x_Company {k}" for k in range(6)), "B_x_Other", "A_x_", "A_x", "C_y_Never quoted"]
    prices = {name: {START + dt.timedelta(made.randrange(60)): made.uniform(1, 9) for _ in range(25)} for name in names[:-1]}
    events = [(name, f"page {k}", START + dt.timedelta(made.randrange(-3, 64))) for name in (*names[:3], "B_x_Other", names[-1]) for k in range(8)]
    expected = {}
    for name, page, day in events:
        peers = [own for own in prices if own.count("_") > 1 and own.split("_")[:2] == name.split("_")[:2]]
        for horizon in HORIZONS:
            moves = [move for own in peers if (move := plain_move(prices[own], day, horizon)) is not None]
            expected[name, page, day, horizon] = plain_move(prices[name], day, horizon) if name in prices else None, mean(moves) if moves else None
    rows = moves_after(spark.createDataFrame(events, "stock string, article string, first_day date"), spark.createDataFrame(
        [(name, day, price) for name, days in prices.items() for day, price in days.items()], "stock string, day date, price double")).collect()
    assert len(rows) == len(events) * len(HORIZONS)
    for row in rows:
        assert (row.move, row.market_move) == pytest.approx(expected[tuple(row[:4])])


def test_asked_days_are_not_moved_with_the_prices(spark):
    """Prices are looked up where they are: no union of prices and asked days is sorted."""
    prices = spark.createDataFrame([("A_x_One", START, 1.0), ("A_x_One", START + dt.timedelta(3), 2.0)], "stock string, day date, price double")
    events = spark.createDataFrame([("A_x_One", "page", START + dt.timedelta(1))], "stock string, article string, first_day date")
    saved = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(companies, "save_table", lambda df, job: saved.append(df) or df)
        assert [row.move for row in moves_after(events, prices).orderBy("horizon").collect()] == [0.0, None, None]
    assert "Union" not in saved[0]._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_burst_has_each_horizon_once(spark, data_dir, scale):
    found = price_moves_after_bursts(spark, os.path.join(data_dir, scale)).toPandas()
    assert not found.duplicated(["stock", "article", "first_day", "horizon"]).any()
    assert (found.groupby(["stock", "article", "first_day"]).size() == len(HORIZONS)).all()
    if scale == "sf0.01":
        assert found.move.notna().any() and found.market_move.notna().any()
