"""Target policies, defensive portfolios and model versions on small made-up loan books."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from riskloom.plans import loan_features, scoring

STATUSES = ["Fully Paid", "Charged Off", "Current", " Late (31-120 days)", "Issued", "Does not meet the credit policy. Status:Fully Paid",
            "Does not meet the credit policy. Status:Charged Off", None]


def draw(tag: str, loan: int) -> float:
    return int(hashlib.md5(f"42:{tag}:{loan}".encode()).hexdigest()[:8], 16) / 2**32


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    """Each status three times, a copy, a footer row, and rates from losing to good ones."""
    rows = [(str(100 + k), STATUSES[k % 8], "ABCDEFG"[k % 7], f" {5 + k % 9}.5%", "x") for k in range(24)]
    rows += [(" 100 ", *rows[0][1:]), ("Total amount funded", None, None, None, None), ("200", "Current", "Z", "9%", "x"), ("201", None, None, None, None)]
    base = tmp_path_factory.mktemp("book")
    spark.createDataFrame(rows, "id string, loan_status string, grade string, int_rate string, title string").write.parquet(f"{base}/loan_book.parquet")
    return str(base)


def test_target_policies(spark, book, tmp_path):
    got = {(r["policy"], r["label"]): (r["loans"], round(r["share"], 6), None if r["default_rate"] is None else round(r["default_rate"], 6))
           for r in loan_features.loan_target_policies(spark, book, str(tmp_path / "labels")).collect()}
    # 25 loans: three of each status and one more that is current.
    want = {"standard": {1: 6, 0: 7, None: 12}, "ternary": {1: 6, 0: 7, -1: 9, None: 3}, "extended": {1: 9, 0: 10, None: 6},
            "all": {1: 12, 0: 10, None: 3}, "terminal": {1: 3, 0: 3, None: 19}}
    assert got == {(p, k): (n, round(n / 25, 6), round(c[1] / (c[1] + c[0]), 6)) for p, c in want.items() for k, n in c.items()}
    assert spark.read.parquet(str(tmp_path / "labels")).count() == 25


@pytest.mark.parametrize("n", [3, 100])
def test_defensive_portfolios(spark, book, n):
    loans = []
    for k in range(24):
        p = 0.025 * (k % 7 + 1) + 0.08 * draw("pd", 100 + k)
        loans.append((100 + k, p, (1 - p) * (5.5 + k % 9) / 100 - 0.3 * p))
    p, r = (np.array([x[c] for x in loans]) for c in (1, 2))
    m = min(n, len(loans))
    lowest = sorted(loans, key=lambda x: (x[1], x[0]))[:m]
    pays = [x for x in loans if x[2] > 0]
    careful = [x for x in loans if x[1] <= np.quantile(p, 0.3) and x[2] >= np.quantile(r, 0.6)]
    blend = lambda x: 0.5 * (x[2] - r.min()) / (r.max() - r.min()) + 0.5 * (1 - (x[1] - p.min()) / (p.max() - p.min()))
    want = {"min_variance": sorted(pays, key=lambda x: (x[1], x[0]))[:m] if len(pays) >= m else lowest, "balanced": sorted(loans, key=lambda x: (-blend(x), x[0]))[:m],
            "conservative": sorted(careful, key=lambda x: draw("draw", x[0]))[:m] if len(careful) >= m else lowest}
    got = scoring.defensive_portfolios(spark, book, n).orderBy("method", "rank").collect()
    assert [(r["method"], r["rank"], r["loan_id"]) for r in got] == [(name, k + 1, x[0]) for name in sorted(want) for k, x in enumerate(want[name])]
