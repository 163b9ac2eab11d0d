"""Loan cleaning and feature jobs checked against their reference SQL."""

import pytest

from riskloom.plans import loan_features, loan_features_sql

from .conftest import assert_matches_sql

CASES = [
    ("loan_row_screen", ["id"]),
    ("loan_book_clean", ["loan_id"]),
    ("loan_target_labels", ["loan_id"]),
    ("loan_calendar_history", ["loan_id"]),
    ("loan_contract_returns", ["loan_id"]),
    ("loan_fico_features", ["loan_id"]),
    ("loan_fill_constants", ["loan_id"]),
    ("loan_impute", ["loan_id"]),
    ("loan_domain_repair", ["loan_id"]),
    ("loan_outlier_treatment", ["loan_id"]),
    ("loan_ratio_features", ["loan_id"]),
    ("loan_risk_flags", ["loan_id"]),
    ("loan_log_interactions", ["loan_id"]),
    ("loan_ordinal_encode", ["loan_id"]),
    ("collapse_rare_purpose", ["loan_id"]),
]


@pytest.mark.parametrize("name,key", CASES)
def test_matches_sql(spark, sf_mid, name, key):
    df = getattr(loan_features, name)(spark, sf_mid)
    sql = getattr(loan_features_sql, name.upper() + "_SQL")
    assert_matches_sql(df, sql, sf_mid, key)


@pytest.mark.parametrize("name,key", CASES)
def test_odd_rows_match_sql(spark, name, key):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(loan_features, name)(spark, odd)
    sql = getattr(loan_features_sql, name.upper() + "_SQL")
    assert_matches_sql(df, sql, odd, key)
