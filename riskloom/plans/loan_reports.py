"""Standing reports on the loan book."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.exprs import bin_right_closed, percent_number
from riskloom.plans.loan_prep import loan_rows, standard_target
from riskloom.sources.tables import nan_as_null, read_table

INCOME_EDGES = [0.0, 30000.0, 60000.0, 100000.0]
INCOME_BANDS = ["Low", "Medium", "High", "Very High"]
# Loan purposes by risk level; every other purpose has level 2.
LOW_RISK_PURPOSES = ["home_improvement", "major_purchase", "car", "house", "renewable_energy", "educational"]
HIGH_RISK_PURPOSES = ["small_business"]


def loan_segment_risk(spark: SparkSession, base: str) -> DataFrame:
    """Loans, default rate, mean interest rate and funded amount per income band and purpose risk level.

    Loans without a known outcome are left out.  Loans without a positive
    income form a band of their own, null.
    """
    income, purpose = nan_as_null(F.col("annual_inc")), F.trim("purpose")
    band = bin_right_closed(income, [*INCOME_EDGES, math.inf], INCOME_BANDS)
    risk = F.when(purpose.isin(LOW_RISK_PURPOSES), 1).when(purpose.isin(HIGH_RISK_PURPOSES), 3).otherwise(2)
    loans = loan_rows(read_table(spark, base, "loan_book"), [
        band.alias("income_band"), risk.cast("int").alias("purpose_risk"), standard_target().alias("target"),
        percent_number("int_rate").alias("rate"), nan_as_null(F.col("funded_amnt").cast("double")).alias("amount")])
    return loans.filter(F.col("target").isNotNull()).groupBy("income_band", "purpose_risk").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("target").alias("defaults"), F.avg("target").alias("default_rate"),
        F.avg("rate").alias("mean_int_rate"), F.sum("amount").alias("funded"))
