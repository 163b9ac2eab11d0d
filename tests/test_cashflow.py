"""Cash-flow operators against the annuity known answers (10,000 at 15% for 36 months)."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import cashflow


@pytest.fixture()
def one_loan(spark):
    return spark.createDataFrame([(1, 10000.0, 0.15 / 12, 36)], "loan_id int, principal double, r double, n int")


def test_payment_and_total(one_loan):
    row = one_loan.select(cashflow.payment(F.col("principal"), F.col("r"), F.col("n")).alias("a")).first()
    assert math.isclose(row.a, 346.653285, abs_tol=1e-6)
    assert math.isclose(36 * row.a, 12479.518262, abs_tol=1e-5)


def test_full_repayment_irr_and_return(one_loan):
    d = one_loan.withColumn("default_month", F.lit(None).cast("int")).withColumn("recovery", F.lit(0.3))
    r = cashflow.returns(cashflow.with_irr(d)).first()
    assert math.isclose(r.irr_annual, 0.160755, abs_tol=1e-6)
    assert math.isclose(r.annual_return, 0.076629, abs_tol=1e-6)
    assert math.isclose(r.irr_monthly, 0.0125, abs_tol=1e-12)


@pytest.mark.parametrize("month,rec,total_rate,irr", [
    (6, 0.1, -0.738037, -0.972549),
    (12, 0.2, -0.470610, -0.605041),
    (18, 0.3, -0.235775, -0.245759),
    (24, 0.5, 0.004084, 0.003388),
])
def test_default_grid_known_answers(one_loan, month, rec, total_rate, irr):
    d = one_loan.withColumn("default_month", F.lit(month)).withColumn("recovery", F.lit(rec))
    r = cashflow.returns(cashflow.with_irr(d)).first()
    assert math.isclose(r.total_return_rate, total_rate, abs_tol=1e-6)
    assert math.isclose(r.irr_annual, irr, abs_tol=1e-6)


def test_schedule_principal_sums_to_principal(one_loan):
    d = one_loan.withColumn("default_month", F.lit(None).cast("int"))
    s = cashflow.schedule(d, recovery=0.3)
    agg = s.agg(F.sum("principal_payment").alias("p"), F.count("*").alias("n"),
                F.min("remaining_principal").alias("m")).first()
    assert agg.n == 36
    assert math.isclose(agg.p, 10000.0, abs_tol=1e-6)
    last = s.filter("month = 36").first()
    assert last.remaining_principal == 0.0


def test_schedule_default_month_pays_recovery_then_zero(one_loan):
    d = one_loan.withColumn("default_month", F.lit(12))
    s = cashflow.schedule(d, recovery=0.2).orderBy("month").collect()
    assert s[11].is_default and math.isclose(s[11].payment, 0.2 * 7403.567338, abs_tol=1e-5)
    assert all(x.payment == 0.0 and not x.is_default for x in s[12:])


def test_npv_is_zero_at_irr(spark):
    d = spark.createDataFrame([(1, 5000.0, 0.01, 60, 17, 0.4)],
                              "loan_id int, principal double, r double, n int, default_month int, recovery double")
    r = cashflow.with_irr(d).first()
    m = r.irr_monthly
    s = cashflow.schedule(d, recovery="recovery").collect()
    npv = -5000.0 + sum(x.payment / (1 + m) ** x.month for x in s)
    assert abs(npv) < 1e-6


def test_zero_inflow_has_no_root(spark):
    d = spark.createDataFrame([(1, 5000.0, 0.01, 36, 1, 0.0)],
                              "loan_id int, principal double, r double, n int, default_month int, recovery double")
    assert cashflow.with_irr(d).first().irr_monthly is None


def test_zero_rate_loan(spark):
    d = spark.createDataFrame([(1, 3600.0, 0.0, 36, None, 0.3)],
                              "loan_id int, principal double, r double, n int, default_month int, recovery double")
    r = cashflow.returns(cashflow.with_irr(d)).first()
    assert math.isclose(r.total_received, 3600.0, abs_tol=1e-9)
    assert abs(r.irr_monthly) < 1e-9
