"""Exact quantiles of several columns and groups, against sorting all values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import selection
from riskloom.operators.selection import exact_quantiles_by

SHARES = {"low": 0.0, "q1": 0.25, "median": 0.5, "q99": 0.99, "high": 1.0}


@pytest.fixture(scope="module")
def table(spark):
    """Made-up values: one large group with a value that fills a third of it, small groups, a null group, nulls only."""
    draw = np.random.default_rng(9)
    rows = [("big", float(v), float(v) if v > 0 else None) for v in draw.normal(size=20_000)] + [("big", 0.25, 1.0)] * 10_000
    rows += [("two", 1.0, None), ("two", 4.0, None), (None, 7.0, 3.0), ("none", None, None), ("ties", 5.0, 5.0), ("ties", 5.0, 5.0)]
    return spark.createDataFrame(rows, "g string, x double, y double").repartition(5).cache()


@pytest.mark.parametrize("small_groups", [0, 10_000])
def test_groups(table, monkeypatch, small_groups):
    monkeypatch.setattr(selection, "SMALL_GROUPS", small_groups)
    wanted = {f"{c}_{n}": (F.col(c), q) for c in "xy" for n, q in SHARES.items()}
    got = {r["g"]: r.asDict() for r in exact_quantiles_by(table, wanted, ["g"]).collect()}
    pdf = table.toPandas()
    assert set(got) == {"big", "two", None, "ties"}
    for g, row in got.items():
        part = pdf[pdf.g.isna()] if g is None else pdf[pdf.g == g]
        for c in "xy":
            for n, q in SHARES.items():
                values = part[c].dropna()
                if len(values):
                    assert row[f"{c}_{n}"] == pytest.approx(np.quantile(values, q), abs=1e-12)
                else:
                    assert row[f"{c}_{n}"] is None


def test_whole_table_and_no_rows(table):
    wanted = {n: (F.col("x") * 2, q) for n, q in SHARES.items()}
    row = exact_quantiles_by(table, wanted).first()
    values = 2 * table.toPandas().x.dropna()
    assert [row[n] for n in SHARES] == pytest.approx([np.quantile(values, q) for q in SHARES.values()])
    assert list(exact_quantiles_by(table.filter("false"), wanted).collect()[0]) == [None] * len(SHARES)
