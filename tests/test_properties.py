"""Property tests: interpolation against a direct statement of its rules, and search laws."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seriesmatch.operators import search as S
from seriesmatch.operators.calendar import Calendar
from seriesmatch.operators.fill import interpolate

N, PAD = 12, 3
CAL = Calendar(end=dt.date(2020, 1, 12), n=N, pad=PAD)


def _round5(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP))


def _expected(obs: dict[int, float]) -> list:
    """The interpolation rules, position by position."""
    on_cal = {p: v for p, v in obs.items() if 1 - PAD <= p <= N + PAD}
    out = []
    for rn in range(1, N + 1):
        if rn in on_cal:
            out.append(on_cal[rn])
            continue
        before = [p for p in on_cal if p < rn]
        after = [p for p in on_cal if p > rn]
        if before and after:
            p, q = max(before), min(after)
            vp, vq = on_cal[p], on_cal[q]
            out.append(_round5(vp + (vq - vp) * (rn - p) / (q - p)))
        elif after:
            out.append(on_cal[min(after)])
        elif before:
            out.append(on_cal[max(before)])
        else:
            out.append(None)
    return out


observations = st.dictionaries(
    st.integers(min_value=-6, max_value=N + 6),
    st.floats(min_value=-1000, max_value=1000, allow_nan=False).map(lambda x: round(x, 3)),
    max_size=6,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(obs=observations)
def test_interpolation_follows_its_rules(spark, obs):
    o = spark.createDataFrame([("k", p, v) for p, v in obs.items()], "key string, rn int, v double")
    keys = spark.createDataFrame([("k",)], "key string")
    got = [r["v"] for r in interpolate(o, keys, "key", "v", CAL).orderBy("rn").collect()]
    want = _expected(obs)
    assert len(got) == N
    for g, w in zip(got, want):
        assert (g is None and w is None) or abs(g - w) < 1e-9


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=10_000), tau=st.floats(min_value=-0.5, max_value=0.9))
def test_raising_tau_only_removes_rows(spark, seed, tau):
    rng = np.random.default_rng(seed)
    t = spark.createDataFrame([(f"t{i}", list(map(float, rng.integers(0, 9, 6)))) for i in range(4)],
                              "key string, vector array<double>")
    c = spark.createDataFrame([(f"c{i}", list(map(float, rng.integers(0, 9, 6)))) for i in range(6)],
                              "key string, vector array<double>")
    low = {(r["x"], r["y1"], r["y2"]) for r in S.pair_search(spark, t, c, "min", tau).collect()}
    high = {(r["x"], r["y1"], r["y2"]) for r in S.pair_search(spark, t, c, "min", tau + 0.05).collect()}
    assert high <= low
    assert len({(r["y1"], r["y2"]) for r in S.all_scores(spark, t, c, "min").collect()}) == 15
