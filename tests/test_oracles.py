"""Every job with a DuckDB statement of its result must agree with it."""

import os

import pytest

from seriesmatch.plans.catalog import JOBS
from seriesmatch.plans.oracles import LATE_FEED_LINES, oracle_queries
from tests.compare import compare, duckdb_result

ORACLES = {**oracle_queries(), "late_feed_lines": LATE_FEED_LINES}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_dir, name, scale):
    tables = os.path.join(data_dir, scale)
    got = JOBS[name](spark, tables).toPandas()
    want = duckdb_result(tables, ORACLES[name])
    problems = compare(got, want)
    assert not problems, "\n".join(problems)
