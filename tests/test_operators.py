"""Operator behaviour on small hand-built inputs, including odd rows."""

import datetime as dt
import itertools
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmatch.functions import vectors as V
from seriesmatch.functions.dates import quote_day, stamp_day, stamp_hour
from seriesmatch.functions.text import canonical
from seriesmatch.operators import search as S
from seriesmatch.operators.calendar import Calendar, grid
from seriesmatch.operators.fill import backward_fill, forward_fill, interpolate
from seriesmatch.operators.pairs import pair_ids
from seriesmatch.operators.selection import dense_ids
from seriesmatch.operators.vectors import series_intake, to_vectors
from seriesmatch.sources import storage


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ------------------------------------------------------------------ dates

def test_strict_quote_dates(spark):
    texts = ["12/31/2020", "02/30/2020", "1/2/2020", "2020-01-02", " 01/02/2020", "N/A", "", None, "02/29/2020"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", quote_day("t").alias("d")).collect()}
    assert got["12/31/2020"] == dt.date(2020, 12, 31)
    assert got["02/29/2020"] == dt.date(2020, 2, 29)
    for bad in ["02/30/2020", "1/2/2020", "2020-01-02", " 01/02/2020", "N/A", "", None]:
        assert got[bad] is None


def test_strict_stamps(spark):
    texts = ["2020123100", "2020123113", "2020123124", "20201231", "2020123100x", "2020 123100", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["d"], r["h"]) for r in df.select("t", stamp_day("t").alias("d"), stamp_hour("t").alias("h")).collect()}
    assert got["2020123100"] == (dt.date(2020, 12, 31), 0)
    assert got["2020123113"] == (dt.date(2020, 12, 31), 13)
    for bad in ["2020123124", "20201231", "2020123100x", "2020 123100", ""]:
        assert got[bad] == (None, None)


# --------------------------------------------------------------- calendar

def test_padded_calendar_positions(spark):
    cal = Calendar(end=dt.date(2020, 12, 31), n=1000, pad=6)
    g = grid(spark.createDataFrame([("k",)], "key string"), "key", cal)
    days = {r["rn"]: r["day"] for r in g.collect()}
    assert len(days) == 1012
    assert days[-5] == dt.date(2018, 4, 1)
    assert days[1] == dt.date(2018, 4, 7)
    assert days[1000] == dt.date(2020, 12, 31)
    assert days[1006] == dt.date(2021, 1, 6)


# ----------------------------------------------------------- interpolation

CASES = [
    ({1: 10.0, 4: 11.0}, [10.0, 10.33333, 10.66667, 11.0]),
    ({2: 5.0, 3: 7.0}, [5.0, 5.0, 7.0, 7.0]),
    ({-1: 10.0, 3: 18.0}, [14.0, 16.0, 18.0, 18.0]),
    ({-6: 10.0, 3: 18.0}, [18.0, 18.0, 18.0, 18.0]),
    ({2: 1.1234567}, [1.1234567] * 4),
    ({-6: 10.0}, [None] * 4),
]


@pytest.mark.parametrize("obs,expected", CASES)
def test_interpolation_rules(spark, obs, expected):
    cal = Calendar(end=dt.date(2020, 1, 4), n=4, pad=6)
    o = spark.createDataFrame([("k", rn, v) for rn, v in obs.items()], "key string, rn int, v double")
    keys = spark.createDataFrame([("k",)], "key string")
    got = [r["v"] for r in interpolate(o, keys, "key", "v", cal).orderBy("rn").collect()]
    assert got == expected


def test_interpolation_is_idempotent(spark):
    cal = Calendar(end=dt.date(2020, 1, 10), n=10, pad=2)
    o = spark.createDataFrame([("k", 1, 3.0), ("k", 4, 9.5), ("k", 9, 1.0)], "key string, rn int, v double")
    keys = spark.createDataFrame([("k",)], "key string")
    once = interpolate(o, keys, "key", "v", cal)
    twice = interpolate(once, keys, "key", "v", cal)
    assert rows(once, "rn", "v") == rows(twice, "rn", "v")


def test_fills_carry_value_and_position(spark):
    aligned = spark.createDataFrame(
        [("k", 1, None), ("k", 2, 5.0), ("k", 3, None), ("k", 4, 7.0), ("k", 5, None)],
        "key string, rn int, v double",
    )
    fwd = rows(forward_fill(aligned, "key", "v"), "rn", "v", "from_rn")
    bwd = rows(backward_fill(aligned, "key", "v"), "rn", "v", "from_rn")
    assert fwd == [(1, None, None), (2, 5.0, 2), (3, 5.0, 2), (4, 7.0, 4), (5, 7.0, 4)]
    assert bwd == [(1, 5.0, 2), (2, 5.0, 2), (3, 7.0, 4), (4, 7.0, 4), (5, None, None)]


# ----------------------------------------------------------------- vectors

def test_usability_rules(spark):
    n = 3
    good = [("good", r, float(r)) for r in (1, 2, 3)]
    repeated = good_rows("rep") + [("rep", 2, 2.0)]  # an exact repeat is harmless
    conflict = good_rows("conf") + [("conf", 2, 9.0)]
    missing = [("miss", 1, 1.0), ("miss", 3, 3.0)]
    with_null = [("nul", 1, 1.0), ("nul", 2, None), ("nul", 3, 3.0)]
    with_nan = [("nan", 1, 1.0), ("nan", 2, float("nan")), ("nan", 3, 3.0)]
    outside = good_rows("out") + [("out", 0, 5.0), ("out", 4, 5.0)]
    df = spark.createDataFrame(good + repeated + conflict + missing + with_null + with_nan + outside,
                               "key string, rn int, v double")
    reasons = {r["series"]: r["reason"] for r in series_intake(df, "key", "v", n).collect()}
    assert reasons == {"good": None, "rep": None, "conf": "conflict", "miss": "missing", "nul": "null",
                       "nan": "nan", "out": None}
    vecs = {r["key"]: r["vector"] for r in to_vectors(df, "key", "v", n=n).collect()}
    assert vecs == {"good": [1.0, 2.0, 3.0], "rep": [1.0, 2.0, 3.0], "out": [1.0, 2.0, 3.0]}


def good_rows(key):
    return [(key, r, float(r)) for r in (1, 2, 3)]


def test_vector_functions_reject_length_mismatch(spark):
    df = spark.createDataFrame([([1.0, 2.0], [1.0])], "a array<double>, b array<double>")
    with pytest.raises(Exception):
        df.select(V.combine("a", "b", "min")).collect()
    V.register_sql_functions(spark)
    with pytest.raises(Exception):
        spark.sql("SELECT series_max(array(1D, 2D), array(1D))").collect()
    assert spark.sql("SELECT series_min(array(1D, 5D), array(2D, 3D)) AS v").first()["v"] == [1.0, 3.0]
    assert spark.sql("SELECT series_norm(array(3D, 4D)) AS v").first()["v"] == 5.0


# ------------------------------------------------------------------- search

# Hand-made fixture: two targets, three candidates.
TARGETS = {"x1": [1.0, 2.0, 3.0], "x2": [3.0, 0.0, 0.0]}
CANDS = {"a": [2.0, 0.0, 6.0], "b": [0.0, 4.0, 0.0], "c": [1.0, 2.0, 3.0]}
EXPECTED = {
    ("x1", "a", "b"): (1.0, None, 1.0),
    ("x1", "a", "c"): (0.937240, 0.845154, 0.966988),
    ("x1", "b", "c"): (0.866921, 0.534522, 0.943456),
    ("x2", "a", "b"): (0.267261, None, 0.267261),
    ("x2", "a", "c"): (0.309426, 0.316228, 0.301511),
    ("x2", "b", "c"): (0.147442, 0.0, 0.196116),
}


def _vectors(spark, d):
    return spark.createDataFrame(list(d.items()), "key string, vector array<double>")


@pytest.mark.parametrize("agg_index,agg", [(0, "avg"), (1, "min"), (2, "max")])
def test_all_scores_on_fixture(spark, agg_index, agg):
    got = {(r["x"], r["y1"], r["y2"]): r["cos_sim"]
           for r in S.all_scores(spark, _vectors(spark, TARGETS), _vectors(spark, CANDS), agg).collect()}
    assert set(got) == set(EXPECTED)
    for k, want in EXPECTED.items():
        w = want[agg_index]
        assert (got[k] is None) if w is None else abs(got[k] - w) < 5e-7


@pytest.mark.parametrize("agg,tau,count", [("avg", 0.9, 2), ("min", 0.9, 0), ("max", 0.9, 3), ("min", 0.0, 3)])
def test_threshold_counts_on_fixture(spark, agg, tau, count):
    got = S.pair_search(spark, _vectors(spark, TARGETS), _vectors(spark, CANDS), agg, tau)
    assert got.count() == count


def test_fewer_than_two_candidates(spark):
    one = _vectors(spark, {"a": [1.0, 2.0, 3.0]})
    assert S.pair_search(spark, _vectors(spark, TARGETS), one, "avg", -1.0).count() == 0


def _random_vectors(spark, prefix, n, length, rng, signed=False):
    data = rng.normal(size=(n, length)) if signed else rng.integers(0, 50, size=(n, length)).astype(float)
    keys = [f"{prefix}{i:03d}" for i in rng.permutation(n)]
    return {k: list(map(float, v)) for k, v in zip(keys, data)}


def _brute(targets, cands, agg, tau):
    f = {"avg": lambda a, b: (a + b) / 2, "min": np.minimum, "max": np.maximum}[agg]
    out = {}
    for (y1, a), (y2, b) in itertools.combinations(sorted(cands.items()), 2):
        v = f(np.array(a), np.array(b))
        for x, xv in targets.items():
            xv = np.array(xv)
            den = np.linalg.norm(xv) * np.linalg.norm(v)
            if den > 0:
                s = float(xv @ v / den)
                if s > tau:
                    out[(x, y1, y2)] = s
    return out


@pytest.mark.parametrize("agg", ["avg", "min", "max"])
@pytest.mark.parametrize("signed", [False, True])
def test_tiled_search_equals_brute_force(spark, agg, signed):
    rng = np.random.default_rng(7)
    targets = _random_vectors(spark, "t", 13, 20, rng, signed)
    cands = _random_vectors(spark, "c", 17, 20, rng, signed)
    want = _brute(targets, cands, agg, 0.2)
    for blocks in [(1, 1), (3, 2), (5, 3)]:
        got = S.pair_search(spark, _vectors(spark, targets), _vectors(spark, cands), agg, 0.2, blocks=blocks)
        got = {(r["x"], r["y1"], r["y2"]): r["cos_sim"] for r in got.collect()}
        assert set(got) == set(want)
        assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_tiled_equals_expression_strategy(spark):
    rng = np.random.default_rng(3)
    t = _vectors(spark, _random_vectors(spark, "t", 6, 12, rng))
    c = _vectors(spark, _random_vectors(spark, "c", 9, 12, rng))
    tiled = {(r["x"], r["y1"], r["y2"]): r["cos_sim"] for r in S.all_scores(spark, t, c, "max").collect()}
    expr = {(r["x"], r["y1"], r["y2"]): r["cos_sim"] for r in S.expression_scores(t, c, "max").collect()}
    assert set(tiled) == set(expr) and len(tiled) == 6 * 36
    assert all(abs(tiled[k] - expr[k]) < 1e-12 for k in tiled)


def test_scaling_a_target_changes_nothing(spark):
    scaled = {k: [3.5 * v for v in vs] for k, vs in TARGETS.items()}
    a = {(r["x"], r["y1"], r["y2"]): r["cos_sim"] for r in
         S.all_scores(spark, _vectors(spark, TARGETS), _vectors(spark, CANDS), "avg").collect()}
    b = {(r["x"], r["y1"], r["y2"]): r["cos_sim"] for r in
         S.all_scores(spark, _vectors(spark, scaled), _vectors(spark, CANDS), "avg").collect()}
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_top_pairs_break_ties_by_keys(spark):
    # Identical candidates make every pair with the target's twin score the same.
    cands = {"b": [1.0, 0.0], "a": [1.0, 0.0], "c": [1.0, 0.0]}
    best = S.best_pairs(spark, _vectors(spark, {"x": [1.0, 0.0]}), _vectors(spark, cands), "avg").collect()
    assert [(r["y1"], r["y2"]) for r in best] == [("a", "b")]


# ------------------------------------------------------------ ids and pairs

def test_dense_ids_and_pair_ids(spark):
    keys = [f"k{i:02d}" for i in range(23)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)] + [(keys[0],), (None,)], "key string")
    ids = {r["key"]: r["id"] for r in dense_ids(df, "key", partitions=4).collect()}
    assert ids == {k: i for i, k in enumerate(keys)}
    pairs = pair_ids(df.where(F.col("key").isNotNull()).distinct(), "key").collect()
    n = len(keys)
    assert sorted(r["pair_id"] for r in pairs) == list(range(n * (n - 1) // 2))
    assert all(r["y1"] < r["y2"] for r in pairs)


# ------------------------------------------------------------------ storage

def test_csv_round_trip_keeps_odd_keys(spark):
    # Made-up keys with commas, quotes, spaces and Greek letters.
    keys = ['a,b', 'q"x', ' lead', 'trail ', 'Αθήνα_(company)', 'x"","y']
    df = spark.createDataFrame([(k, i, float(i) if i % 2 else None) for i, k in enumerate(keys)],
                               "stock string, rn int, price double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "series")
    storage.write_sorted_csv(df, path, ["stock", "rn"])
    back = storage.read_csv(spark, path, df.schema)
    want = [(k, i, float(i) if i % 2 else None) for i, k in enumerate(keys)]
    got = [(r["stock"], r["rn"], r["price"]) for r in back.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_canonical_titles():
    # Made-up spellings of one title.
    assert canonical("éclair_(food) ") == "Éclair_(food)"
    assert canonical(" Front Page") == "Front_Page"
    assert canonical("front_Page") == "Front_Page"


# -------------------------------------------------------------------- plans

def test_plans_have_no_python_row_udfs_or_following_frames(spark, data_dir):
    from seriesmatch.plans import raw_reports, searches
    tables = os.path.join(data_dir, "sf0.01")
    for df in [raw_reports.forward_fill_prices(spark, tables), raw_reports.backward_fill_prices(spark, tables),
               raw_reports.interpolate_prices(spark, tables), searches.sql_pair_search(spark, tables)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan
        assert "UnboundedFollowing" not in plan


def test_parquet_scans_are_pruned(spark, data_dir):
    from seriesmatch.plans import raw_reports
    df = raw_reports.market_quotes(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(stock,Nordam_USA-Big500)" in plan.replace(" ", "")


def test_search_plan_has_no_cartesian_or_broadcast_of_vectors(spark, data_dir):
    from seriesmatch.plans import searches
    df = searches.avg_pair_search(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BroadcastExchange" not in plan
    assert "FlatMapGroupsInPandas" in plan or "FlatMapGroupsInArrow" in plan


def test_weekly_calendar_counts_offsets_in_steps(spark):
    cal = Calendar(end=dt.date(2020, 12, 31), n=10, pad=1, step=7)
    g = {r["rn"]: r["day"] for r in grid(spark.createDataFrame([("k",)], "key string"), "key", cal).collect()}
    assert g[10] == dt.date(2020, 12, 31) and g[9] == dt.date(2020, 12, 24) and g[0] == dt.date(2020, 10, 22)
    df = spark.createDataFrame([(dt.date(2020, 12, 24),), (dt.date(2020, 12, 25),)], "d date")
    assert [r["p"] for r in df.select(cal.position("d").alias("p")).collect()] == [9, None]


def test_duplicate_observations_policy(spark):
    from seriesmatch.operators.clean import reduce_observations
    obs = spark.createDataFrame([("k", 1, 5.0), ("k", 1, 5.0), ("k", 2, 3.0), ("k", 2, 4.0), ("k", 3, None)],
                                "key string, rn int, v double")
    assert rows(reduce_observations(obs, ["key", "rn"], "v"), "rn", "v") == [(1, 5.0), (2, 4.0)]
    assert rows(reduce_observations(obs, ["key", "rn"], "v", "min"), "rn", "v") == [(1, 5.0), (2, 3.0)]
    same = obs.where("rn = 1")
    assert rows(reduce_observations(same, ["key", "rn"], "v", "error"), "rn", "v") == [(1, 5.0)]
    with pytest.raises(Exception):
        reduce_observations(obs, ["key", "rn"], "v", "error").collect()


def test_raw_csv_exports_read_with_fixed_schema(spark):
    from seriesmatch.sources.raw_csv import read_price_csv, read_view_csv
    folder = tempfile.mkdtemp(prefix="raw-csv-")
    # Made-up export lines, including a malformed number and a quoted key with a comma.
    with open(os.path.join(folder, "prices.csv"), "w", encoding="utf-8") as f:
        f.write('Nordam_USA-Big500_Acme,12/30/2020,10.5,1200\n"Nordam_USA-Big500_A, B & C",1/2/2020,abc,7\n')
    with open(os.path.join(folder, "views.csv"), "w", encoding="utf-8") as f:
        f.write("article,timestamp,views\nAcme,2020123000,42\nAcme,2020123113,1.5\n")
    prices = read_price_csv(spark, os.path.join(folder, "prices.csv")).collect()
    assert [(r["stock"], r["quote_date"], r["price"]) for r in prices] == [
        ("Nordam_USA-Big500_Acme", "12/30/2020", 10.5), ("Nordam_USA-Big500_A, B & C", "1/2/2020", None)]
    views = read_view_csv(spark, os.path.join(folder, "views.csv")).collect()
    assert [(r["article"], r["stamp"], r["views"], r["shard"]) for r in views] == [
        ("Acme", "2020123000", 42, None), ("Acme", "2020123113", None, None)]


def test_sql_forms_agree(spark, data_dir):
    from seriesmatch.plans import searches
    tables = os.path.join(data_dir, "sf0.01")
    tiled = {(r["x"], r["y1"], r["y2"]): r["cos_sim"] for r in searches.sql_pair_search(spark, tables, tau=0.9).collect()}
    plain = {(r["x"], r["y1"], r["y2"]): r["cos_sim"]
             for r in searches.sql_pair_search(spark, tables, tau=0.9, tiled=False).collect()}
    assert len(tiled) > 0 and set(tiled) == set(plain)
    assert all(abs(tiled[k] - plain[k]) < 1e-12 for k in tiled)


def test_any_two_series_function_can_combine(spark):
    rng = np.random.default_rng(11)
    targets = _random_vectors(spark, "t", 5, 8, rng)
    cands = _random_vectors(spark, "c", 7, 8, rng)
    geo = {"geo": lambda a, b: np.sqrt(a * b)}
    got = S.pair_search(spark, _vectors(spark, targets), _vectors(spark, cands), "geo", 0.5, funcs=geo)
    got = {(r["x"], r["y1"], r["y2"]): r["cos_sim"] for r in got.collect()}
    want = {}
    for (y1, a), (y2, b) in itertools.combinations(sorted(cands.items()), 2):
        v = np.sqrt(np.array(a) * np.array(b))
        for x, xv in targets.items():
            den = np.linalg.norm(xv) * np.linalg.norm(v)
            if den > 0 and float(np.array(xv) @ v / den) > 0.5:
                want[(x, y1, y2)] = float(np.array(xv) @ v / den)
    assert set(got) == set(want) and len(want) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pruned_top_pages_equal_exact(spark, data_dir, scale):
    from seriesmatch.plans import raw_reports
    tables = os.path.join(data_dir, scale)
    exact = {r["article"]: r["total"] for r in raw_reports.most_viewed_articles(spark, tables).collect()}
    pruned = {r["article"]: r["total_est"] for r in raw_reports.approx_most_viewed_articles(spark, tables).collect()}
    assert pruned == exact


def test_pruned_top_pages_with_a_small_n(spark, data_dir):
    from seriesmatch.plans import preparation, raw_reports
    from seriesmatch.sources.tables import read_pageviews
    tables = os.path.join(data_dir, "sf0.01")
    exact = {r["article"]: r["total"] for r in preparation.most_viewed(read_pageviews(spark, tables), 7).collect()}
    pruned = {r["article"]: r["total_est"]
              for r in raw_reports.approx_most_viewed_articles(spark, tables, n=7).collect()}
    assert pruned == exact and len(exact) == 7


def test_empty_sides_give_empty_results(spark):
    none = spark.createDataFrame([], "key string, vector array<double>")
    cands = _vectors(spark, CANDS)
    assert S.pair_search(spark, none, cands, "avg", -1.0).count() == 0
    assert S.pair_search(spark, _vectors(spark, TARGETS), none, "max", -1.0).count() == 0
    counts = S.threshold_counts(spark, none, cands, ["avg"], [0.5]).collect()
    assert [(r["agg"], r["tau"], r["matches"]) for r in counts] == [("avg", 0.5, 0)]
    kth = S.kth_largest_scores(spark, _vectors(spark, TARGETS), cands, ["min"], 100).collect()
    assert [(r["agg"], r["k"], r["tau"]) for r in kth] == [("min", 100, None)]
