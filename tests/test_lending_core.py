"""Loan-book jobs checked against their reference SQL."""

from riskloom.plans import lending, lending_sql

from .conftest import assert_matches_sql


def test_sharpe_cutoff_search_matches_sql(spark, sf_mid):
    df = lending.sharpe_cutoff_search(spark, sf_mid)
    assert_matches_sql(df, lending_sql.SHARPE_CUTOFF_SEARCH_SQL, sf_mid, ["cutoff"])
    best = [r for r in df.collect() if r.best]
    assert len(best) == 1
