"""Page-view rows move once and without their titles, and give the same results as rows with titles."""

import re

import pytest

from seriesmatch.operators import clean
from seriesmatch.plans import preparation
from seriesmatch.sources.tables import PAGEVIEWS_SCHEMA
from tests.compare import compare

# Made-up rows: repeats, different counts for one hour, and rows without a title, stamp or count.
ROWS = [("p", "2020120100", 5, 1), ("p", "2020120100", 5, 1), ("p", "2020120100", 6, 1), ("q", "2020120100", None, 1), ("q", "2020120101", -1, 2),
        (None, "2020120100", 5, 1), (None, "2020120100", 5, 1), ("", "2020120223", 7, None), ("", "2020120223", 8, None), ("q", None, 4, 1), ("q", "x", 4, 1)]
JOBS = [clean.dedupe_pageviews, clean.daily_views, clean.pageview_conflicts, preparation.daily_view_points]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, PAGEVIEWS_SCHEMA)


@pytest.mark.parametrize("job", JOBS)
def test_numbers_stand_for_titles(rows, job, monkeypatch):
    numbered = job(rows)
    moved = re.findall(r"Exchange hashpartitioning\((?:article|_page)#\d+(L?)", numbered._jdf.queryExecution().executedPlan().toString())
    assert moved and all(moved), "a text is moved, not a number"
    monkeypatch.setattr(clean, "PAGES_HELD", 0)
    titled = job(rows).toPandas()
    assert len(titled) and not compare(numbered.toPandas(), titled)


def test_conflicts_move_rows_once(rows):
    plan = clean.pageview_conflicts(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
