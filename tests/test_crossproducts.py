"""Correlations of all pairs against pandas, which also leaves nulls out pair by pair."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.operators.crossproducts import pairwise_correlation
from riskloom.plans import loan_stats


def test_pairs_equal_pandas(spark):
    """Made-up columns: linked ones, one far from zero, a constant, one that is constant where another is present, and nulls only."""
    draw = np.random.default_rng(2)
    rows = []
    for i in range(500):
        x = float(draw.normal())
        rows.append((x, None if i % 3 == 0 else 2 * x + float(draw.normal()), 1e9 + x if i % 5 else float("nan"), 4.25, 7.5 if i % 7 else float(i) if i % 3 == 0 else 7.5, None))
    df = spark.createDataFrame(rows, "a double, b double, far double, same double, partly double, none double").repartition(4)
    pdf = df.toPandas().astype(float)
    want = pdf.corr(min_periods=2)
    got = pairwise_correlation(df, df.columns).collect()
    assert len(got) == 36
    for r in got:
        assert r["n"] == (pdf[r["col_a"]].notna() & pdf[r["col_b"]].notna()).sum()
        # pandas reports rounding noise for pairs that are constant where both are present.
        both = pdf[[r["col_a"], r["col_b"]]].dropna()
        if len(both) < 2 or (both.nunique() < 2).any():
            assert r["r"] is None
        else:
            assert r["r"] == pytest.approx(want.loc[r["col_a"], r["col_b"]], abs=1e-6)
    assert {r["r"] for r in pairwise_correlation(df.filter("false"), ["a", "b"]).collect()} <= {None}


def test_loan_correlations_and_pruning(spark, sf_small):
    matrix = loan_stats.correlation_matrix(spark, sf_small).toPandas()
    assert len(matrix) == 100 and (matrix[matrix.col_a == matrix.col_b].r == 1).all()
    kept = loan_stats.prune_features(spark, sf_small).toPandas().set_index("feature")
    assert kept.kept["loan_amnt"] and kept.reason["funded_amnt"] == "correlated_with_loan_amnt"
