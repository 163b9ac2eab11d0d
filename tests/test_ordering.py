"""Exact distributed quantiles and tiles against direct computation on small built tables."""

import math

import numpy as np
import pytest

from riskloom.operators.ordering import exact_quantiles, global_ntile


def _linear_quantile(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


@pytest.mark.parametrize("qs", [[0.0, 0.5, 1.0], [0.01, 0.25, 0.99], [0.9]])
def test_exact_quantiles_with_ties_and_nulls(spark, qs):
    rng = np.random.default_rng(7)
    vals = [float(x) for x in rng.integers(0, 40, 500)] + [5.0] * 300 + [None] * 20 + [-3.5, 1e9]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = exact_quantiles(df, "x", qs).first()
    present = [v for v in vals if v is not None]
    for i, q in enumerate(qs):
        assert math.isclose(got[f"q{i}"], _linear_quantile(present, q), rel_tol=1e-12, abs_tol=1e-9)


def test_exact_quantiles_single_value(spark):
    df = spark.createDataFrame([(2.0,), (None,)], "x double")
    assert exact_quantiles(df, "x", [0.99]).first()["q0"] == 2.0


def _ntile(n, tiles):
    q, rem = divmod(n, tiles)
    out = []
    for t in range(1, tiles + 1):
        out += [t] * (q + (1 if t <= rem else 0))
    return out


@pytest.mark.parametrize("n,tiles", [(103, 10), (7, 10), (1000, 4)])
def test_global_ntile_matches_sql_ntile(spark, n, tiles):
    rng = np.random.default_rng(n)
    # Few distinct order values, so most rows tie and the id breaks them.
    rows = [(int(i * 3 + 1), float(rng.integers(0, 5))) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, v double")
    got = {r.id: r.tile for r in global_ntile(df, "v", "id", tiles).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    want = dict(zip([r[0] for r in ordered], _ntile(n, tiles)))
    assert got == want


def test_running_totals_with_far_outlier(spark):
    from pyspark.sql import functions as F

    from riskloom.operators.ordering import running_totals, value_buckets

    rng = np.random.default_rng(3)
    vals = sorted(set(float(x) for x in rng.normal(100, 10, 3000).round(3))) + [1e12]
    df = spark.createDataFrame([(v, 1.0) for v in vals], "v double, w double")
    got = {r.v: (r.cum_w, r.before_w) for r in running_totals(df, "v", ["w"], descending=False, buckets=64).collect()}
    for i, v in enumerate(vals):
        assert got[v] == (i + 1.0, float(i))
    tagged, used = value_buckets(df, "v", 64)
    sizes = [r["count"] for r in tagged.groupBy("_bkt").count().collect()]
    # Equal-width ranges would put all but one value in the first bucket.
    assert max(sizes) <= 3 * len(vals) / used
