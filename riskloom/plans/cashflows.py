"""Loan-book cash-flow jobs: payments, schedules, IRRs, stress grids and back-tests.

Default outcomes come from the data when known; for the whole book a
repeatable stand-in is used: a loan defaults when u('y') < 0.025 * grade +
0.08 * u('pd'), in month 1 + floor(u('m') * n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.exprs import first_digit_run, hash_uniform, percent_number
from riskloom.operators import cashflow, portfolio
from riskloom.operators.portfolio import pop_sd
from riskloom.operators.selection import exact_quantiles_by
from riskloom.plans.loan_prep import ID_KEY, grade_number, loan_rows, stand_in_probability
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import read_table


def payment_loans(spark: SparkSession, base: str, extra=()) -> DataFrame:
    """Loans with funded amount > 0 and a parsable rate: principal, r (monthly), n, grade number g and score p."""
    d = loan_rows(read_table(spark, base, "loan_book"), ["funded_amnt", "int_rate", "term", "grade", *extra])
    d = d.select(
        "loan_id", ID_KEY, "grade", *extra,
        F.col("funded_amnt").alias("principal"),
        (percent_number("int_rate") / 1200).alias("r"),
        first_digit_run("term", 36).alias("n"),
        grade_number("grade").alias("g"),
    ).filter((F.col("principal") > 0) & F.col("r").isNotNull())
    return d.withColumn("p", stand_in_probability(F.col("g")))


def with_stand_in_default(df: DataFrame, recovery: float = 0.3) -> DataFrame:
    """Adds ``default_month`` (null when the loan repays) and ``recovery``."""
    defaults = F.col("g").isNotNull() & (hash_uniform(ID_KEY, "y") < F.col("p"))
    month = (1 + F.floor(hash_uniform(ID_KEY, "m") * F.col("n"))).cast("int")
    return df.withColumn("default_month", F.when(defaults, month)).withColumn("recovery", F.lit(float(recovery)))


def loan_payment(spark: SparkSession, base: str) -> DataFrame:
    """Level monthly payment, total paid and total interest per loan."""
    d = payment_loans(spark, base)
    A = cashflow.payment(F.col("principal"), F.col("r"), F.col("n"))
    return d.select("loan_id", A.alias("payment"), (F.col("n") * A).alias("total_paid"),
                    (F.col("n") * A - F.col("principal")).alias("total_interest"))


def amortization_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Month-by-month schedule of every loan under its stand-in default, recovery 0.3."""
    d = with_stand_in_default(payment_loans(spark, base)).select("loan_id", "principal", "r", "n", "default_month", "recovery")
    s = cashflow.schedule(d, recovery="recovery")
    return s.select("loan_id", "month", "payment", "interest_payment", "principal_payment", "remaining_principal",
                    "is_default")


def irr_loans(spark: SparkSession, base: str, recovery: float = 0.3, extra=()) -> DataFrame:
    """Loans with stand-in defaults, IRRs and closed-form returns."""
    d = with_stand_in_default(payment_loans(spark, base, extra), recovery)
    return cashflow.returns(cashflow.with_irr(d))


def loan_irr_returns(spark: SparkSession, base: str) -> DataFrame:
    """IRR, total return and annualised return of each loan's cash flows under its stand-in default."""
    d = irr_loans(spark, base)
    return d.select("loan_id", "irr_monthly", "irr_annual", "total_received", "total_return_rate", "actual_term",
                    "annual_return")


def default_stress_grid(spark: SparkSession, base: str, months=(6, 12, 18, 24), recoveries=(0.1, 0.2, 0.3, 0.5)
                        ) -> DataFrame:
    """Returns and IRR of every loan for each default month and recovery of the grid (months past n skipped)."""
    d = payment_loans(spark, base).select("loan_id", "principal", "r", "n")
    grid = F.array(*[F.struct(F.lit(m).cast("int").alias("default_month"), F.lit(float(v)).alias("recovery"))
                     for m in months for v in recoveries])
    g = d.select("*", F.explode(grid).alias("_g")).select(*d.columns, "_g.*").filter(
        F.col("default_month") <= F.col("n"))
    g = cashflow.returns(cashflow.with_irr(g))
    return g.select("loan_id", "default_month", "recovery", "total_return_rate", "irr_annual")


def hazard_expected_irr(spark: SparkSession, base: str, recovery: float = 0.15, no_root: float = -0.9) -> DataFrame:
    """Expected annual IRR over default timing with a constant monthly hazard h = 1 - (1 - p)^(1/n).

    Month k has weight h (1-h)^(k-1) and recovers 15% of the opening balance;
    survival has weight (1-h)^n.  Path IRRs depend only on (r, n, k), so they
    are solved per distinct (r, n) and carried as an array joined to each loan.
    """
    d = payment_loans(spark, base).filter(F.col("g").isNotNull()).select("loan_id", "principal", "r", "n", "p")
    terms = d.select("r", "n").distinct()
    paths = terms.select("r", "n", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("k")).unionByName(
        terms.select("r", "n", F.lit(None).cast("int").alias("k")))
    paths = paths.withColumn("recovery", F.lit(float(recovery)))
    solved = cashflow.irr_table(paths, "r", "n", "k", "recovery")
    solved = solved.withColumn("irr", F.coalesce(F.col("irr_annual"), F.lit(no_root)))
    arrays = solved.groupBy("r", "n").agg(
        F.array_sort(F.collect_list(F.when(F.col("k").isNotNull(), F.struct("k", "irr")))).alias("by_month"),
        F.max(F.when(F.col("k").isNull(), F.col("irr"))).alias("survival_irr"))
    j = d.join(arrays, ["r", "n"], "left")
    h = 1 - F.pow(1 - F.col("p"), 1 / F.col("n"))
    j = j.withColumn("hazard", h).withColumn("survival", F.pow(1 - F.col("hazard"), F.col("n")))
    weighted = F.aggregate(
        F.col("by_month"), F.lit(0.0),
        lambda acc, x: acc + F.col("hazard") * F.pow(1 - F.col("hazard"), x["k"] - 1) * x["irr"])
    expected = weighted + F.col("survival") * F.col("survival_irr")
    return j.select("loan_id", "hazard", "survival", expected.alias("expected_irr"))


def approval_backtest(spark: SparkSession, base: str, cutoffs=(0.10, 0.15, 0.20, 0.25, 0.30),
                      budget: float = 1_000_000.0) -> DataFrame:
    """Approve p <= t, split the budget by funded amount, report clipped returns, IRR and defaults per cutoff."""
    d = irr_loans(spark, base).filter(F.col("g").isNotNull())
    d = d.select(
        "principal", "p",
        F.least(F.greatest(F.col("total_return_rate"), F.lit(-1.0)), F.lit(2.0)).alias("ret"),
        F.least(F.greatest(F.coalesce(F.col("irr_annual"), F.lit(-1.0)), F.lit(-1.0)), F.lit(1.0)).alias("irr"),
        F.col("default_month").isNotNull().cast("int").alias("defaulted"),
    )
    grid = d.select("*", F.explode(F.array(*[F.lit(float(c)) for c in cutoffs])).alias("cutoff"))
    ok = F.col("p") <= F.col("cutoff")
    g = grid.groupBy("cutoff").agg(
        F.count_if(ok).alias("approved"), F.count(F.lit(1)).alias("_all"),
        F.sum(F.when(ok, F.col("principal") * F.col("ret"))).alias("_wr"), F.sum(F.when(ok, F.col("principal"))).alias("_w"),
        F.avg(F.when(ok, F.col("irr"))).alias("mean_irr"), F.avg(F.when(ok, F.col("defaulted"))).alias("default_rate"))
    pr = F.col("_wr") / F.col("_w")
    return g.select("cutoff", "approved", (F.col("approved") / F.col("_all")).alias("approval_rate"),
                    pr.alias("portfolio_return"), "mean_irr", "default_rate", (F.lit(budget) * pr).alias("profit"))


def portfolio_metrics(spark: SparkSession, base: str, rf: float = 0.03) -> DataFrame:
    """Per grade: amount-weighted mean and SD of annual return, unweighted Sharpe and default rate."""
    d = irr_loans(spark, base).filter(F.col("g").isNotNull())
    x, w = F.col("annual_return"), F.col("principal")
    g = d.groupBy("grade").agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("_sw"), F.sum(w * x).alias("_swx"), F.sum(w * x * x).alias("_swxx"),
        F.avg(x).alias("_m"), F.stddev_pop(x).alias("_sd"),
        F.avg(F.col("default_month").isNotNull().cast("double")).alias("default_rate"))
    wm = F.col("_swx") / F.col("_sw")
    return g.select("grade", "n", wm.alias("weighted_mean"), pop_sd(F.col("_sw"), F.col("_swx"), F.col("_swxx"))
                    .alias("weighted_sd"), portfolio.sharpe(F.col("_m"), F.lit(rf), F.col("_sd")).alias("sharpe"),
                    "default_rate")


def distribution_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per grade: moments, percentile and t intervals and a normality test of annualised loan returns."""
    from riskloom.functions.distributions import normality_p, t_quantile_col

    checkpoint_dir(spark)
    d = irr_loans(spark, base).filter(F.col("g").isNotNull()).select("grade", "annual_return").checkpoint()
    x = F.col("annual_return")
    g = d.groupBy("grade").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_pop(x).alias("sd"), F.stddev_samp(x).alias("_ss"),
        F.skewness(x).alias("_skew"), F.kurtosis(x).alias("_kurt"))
    shares = {"median": 0.5, "p05": 0.05, "p95": 0.95, "p025": 0.025, "p975": 0.975}
    g = g.join(exact_quantiles_by(d, {name: (x, q) for name, q in shares.items()}, ["grade"]), "grade", "left")
    half = t_quantile_col(F.lit(0.975), F.col("n") - 1) * F.col("_ss") / F.sqrt(F.col("n"))
    return g.select(
        "grade", "n", "mean", "median", "sd",
        F.when(F.col("mean") != 0, F.col("sd") / F.col("mean")).alias("cv"),
        "p05", "p95", "p025", "p975",
        (F.col("mean") - half).alias("t_low"), (F.col("mean") + half).alias("t_high"),
        F.when(F.col("n") >= 8, normality_p(F.col("n"), F.col("_skew"), F.col("_kurt") + 3)).alias("normal_p"),
    )
