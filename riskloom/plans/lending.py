"""Loan-book jobs: from the raw export to priced, scored and selected loans.

Every job takes the session and the folder holding the tables and returns a
DataFrame; nothing is collected to the driver except small fitted statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.exprs import first_digit_run, parse_month_year, percent_number
from riskloom.operators import portfolio, rates
from riskloom.plans.loan_prep import expected_return, scored_loans
from riskloom.sources.tables import read_table


def monthly_risk_free(spark: SparkSession, base: str) -> DataFrame:
    """Filled monthly 3- and 5-year yields (fractions) keyed by ``month_start``."""
    daily = rates.latest_revision(read_table(spark, base, "treasury_daily"))
    monthly = rates.monthly_yields(daily, complete_only=False)
    return rates.fill_calendar(monthly)


def priced_loans(spark: SparkSession, base: str, loss: float = 0.3, target: bool = False) -> DataFrame:
    """Scored loans with a dated issue month, their expected return ``ret`` and term-matched ``rf``.

    ``target`` keeps only loans with a standard default label, in ``target``.
    """
    loans = scored_loans(read_table(spark, base, "loan_book"), extra=["int_rate", "term", "issue_d", "funded_amnt"],
                         target=target)
    loans = loans.select(
        "loan_id", "id_key", "grade", "g", "p", "funded_amnt", *(["target"] if target else []),
        percent_number("int_rate").alias("int_rate"),
        first_digit_run("term", 36).alias("term_months"),
        parse_month_year("issue_d").alias("issue_month"),
    ).filter(F.col("issue_month").isNotNull() & F.col("int_rate").isNotNull())
    loans = loans.withColumn("ret", expected_return(F.col("p"), F.col("int_rate"), loss))
    return rates.attach_risk_free(loans, monthly_risk_free(spark, base))


def sharpe_cutoff_search(spark: SparkSession, base: str) -> DataFrame:
    """Default-probability cutoff whose approved loans (p < t) give the best Sharpe over risk-free.

    Cutoffs 0.05 .. 0.94; Sharpe is (mean return - mean rf) / population SD,
    null for ten loans or fewer; ``best`` marks the first maximum.
    """
    loans = priced_loans(spark, base)
    return portfolio.optimize_sharpe_threshold(loans, score="p", ret="ret", rf="rf", lo=5, hi=94, scale=100)
