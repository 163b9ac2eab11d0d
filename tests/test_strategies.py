"""Bootstrap, repeated holdout and strategy comparison checked against direct computation."""

import math

import numpy as np
import pytest

from riskloom.plans import lending, strategies


@pytest.fixture(scope="module")
def labelled(spark, sf_mid):
    return lending.priced_loans(spark, sf_mid, target=True).select("p", "ret", "rf", "target", "int_rate",
                                                                  "funded_amnt").toPandas()


def test_bootstrap_means_near_full_sample(spark, sf_mid, labelled):
    out = {r.metric: r for r in strategies.bootstrap_metrics(spark, sf_mid).collect()}
    assert set(out) == {"sharpe", "approval_rate", "precision", "recall"}
    d = labelled
    appr = d[d.p < 0.2]
    full = {
        "sharpe": (appr.ret.mean() - 0.03) / appr.ret.std(ddof=0),
        "approval_rate": len(appr) / len(d),
        "precision": ((d.p >= 0.2) & (d.target == 1)).sum() / (d.p >= 0.2).sum(),
        "recall": ((d.p >= 0.2) & (d.target == 1)).sum() / (d.target == 1).sum(),
    }
    for m, r in out.items():
        assert r.q025 <= r.mean <= r.q975
        assert r.sd > 0
        # The replicate SD estimates the full-sample standard error.
        assert abs(r.mean - full[m]) <= 3 * r.sd, (m, r.mean, full[m], r.sd)


def test_bootstrap_is_repeatable(spark, sf_small):
    a = sorted(tuple(r) for r in strategies.bootstrap_metrics(spark, sf_small, replicates=20).collect())
    b = sorted(tuple(r) for r in strategies.bootstrap_metrics(spark, sf_small, replicates=20).collect())
    assert a == b


def test_repeated_validation_summary_row(spark, sf_mid):
    pdf = strategies.repeated_validation(spark, sf_mid, repeats=10).toPandas()
    per = pdf[pdf.repeat > 0]
    assert sorted(per.repeat) == list(range(1, 11))
    row0 = pdf[pdf.repeat == 0].iloc[0]
    assert math.isclose(row0.sharpe, per.sharpe.mean(), rel_tol=1e-9)
    assert row0.ci_low <= row0.sharpe <= row0.ci_high
    assert ((per.cutoff >= 0.05) & (per.cutoff <= 0.94)).all()


def test_compare_strategies_all_loans_and_cutoffs(spark, sf_mid, labelled):
    res = {r.strategy: r for r in strategies.compare_strategies(spark, sf_mid).collect()}
    d = labelled
    allr = res["all_loans"]
    assert allr.n_loans == len(d)
    assert math.isclose(allr.mean_return, d.ret.mean(), rel_tol=1e-9)
    assert math.isclose(allr.sd_return, d.ret.std(ddof=0), rel_tol=1e-9)
    sub = d[d.p < 0.2]
    c = res["cutoff_0.20"]
    assert c.n_loans == len(sub)
    realised = np.where(sub.target == 0, sub.int_rate / 100, -1.0)
    assert math.isclose(c.realized_return, (sub.funded_amnt * realised).sum() / sub.funded_amnt.sum(), rel_tol=1e-9)
    assert res["top_100_ratio"].n_loans == 100
    assert math.isclose(res["mix_50"].sd_return, 0.5 * c.sd_return, rel_tol=1e-9)


def test_portfolio_decision_marks_one_chosen_rule(spark, sf_mid):
    pdf = strategies.loan_portfolio_decision(spark, sf_mid).toPandas()
    assert pdf.strategy.is_unique
    assert pdf.chosen.sum() == 1
    chosen = pdf[pdf.chosen].iloc[0]
    assert chosen.strategy == "chosen_cutoff"
    assert 0.05 <= chosen.chosen_cutoff <= 0.94 or chosen.chosen_cutoff == 1.0
    assert (pdf.rescale_factor > 0).all()
    judged = pdf.set_index("strategy")
    # Every rule selects from the judged half, so none holds more loans than all of them.
    assert (judged.n_loans <= judged.loc["all_loans", "n_loans"]).all()
    assert ((pdf.default_rate >= 0) & (pdf.default_rate <= 1)).all()
