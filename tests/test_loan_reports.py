"""Reports on the loan book checked against their reference SQL."""

import os

import pytest

from riskloom.plans import loan_reports, loan_reports_sql

from .conftest import assert_matches_sql, data_root


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_segment_risk_matches_sql(spark, tables):
    base = os.path.join(data_root(), tables)
    assert_matches_sql(loan_reports.loan_segment_risk(spark, base), loan_reports_sql.LOAN_SEGMENT_RISK_SQL, base,
                       ["income_band", "purpose_risk"])
