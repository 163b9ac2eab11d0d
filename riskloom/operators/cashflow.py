"""Level-payment loan cash flows for a whole loan book.

A loan is principal P, monthly rate r and term n.  Payments, balances and
returns have closed forms, so a schedule is an ``explode(sequence(1, n))``
projection and totals need no schedule at all.

Cash flows are proportional to P, so a loan's internal rate of return depends
only on (r, n, default month, recovery).  IRRs are solved once per distinct
combination and joined back to the loans.  The solver over a table of paths
is a bisection vectorised with numpy in a pandas UDF (one Arrow batch of paths
at a time, all iterations as array operations); ``irr_monthly`` states the same
bisection as a Spark ``aggregate`` expression for use on a single column.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

IRR_ITERATIONS = 64
IRR_LO = -1.0 + 1e-12
IRR_HI = 10.0


def payment(P: Column, r: Column, n: Column) -> Column:
    """Level payment A = P r (1+r)^n / ((1+r)^n - 1), or P / n when r <= 0."""
    g = F.pow(1 + r, n)
    return F.when(r <= 0, P / n).otherwise(P * r * g / (g - 1))


def balance(P: Column, r: Column, A: Column, k: Column) -> Column:
    """Balance after k level payments: P(1+r)^k - A((1+r)^k - 1)/r, or P - A k when r <= 0."""
    g = F.pow(1 + r, k)
    return F.when(r <= 0, P - A * k).otherwise(P * g - A * (g - 1) / r)


def schedule(loans: DataFrame, P: str = "principal", r: str = "r", n: str = "n", default_month: str | None = "default_month",
             recovery: float | str = 0.3) -> DataFrame:
    """One row per loan and month 1..n: payment, interest, principal, remaining balance, default flag.

    Before default, interest is the opening balance x r and the last month
    clears the balance.  The default month pays opening balance x recovery
    (no interest or principal) and leaves 0; later months are zero rows.
    """
    rec = F.col(recovery) if isinstance(recovery, str) else F.lit(float(recovery))
    d = F.col(default_month) if default_month else F.lit(None).cast("int")
    A = payment(F.col(P), F.col(r), F.col(n))
    rows = loans.withColumn("_A", A).withColumn("month", F.explode(F.sequence(F.lit(1), F.col(n).cast("int"))))
    k = F.col("month")
    opening = balance(F.col(P), F.col(r), F.col("_A"), k - 1)
    interest = opening * F.col(r)
    last = k == F.col(n)
    regular_pay = F.when(last, opening + interest).otherwise(F.col("_A"))
    regular_prin = F.when(last, opening).otherwise(F.col("_A") - interest)
    regular_rem = F.when(last, F.lit(0.0)).otherwise(balance(F.col(P), F.col(r), F.col("_A"), k))
    before = d.isNull() | (k < d)
    at = d.isNotNull() & (k == d)
    return rows.select(
        *[c for c in loans.columns],
        k.alias("month"),
        F.when(before, regular_pay).when(at, opening * rec).otherwise(F.lit(0.0)).alias("payment"),
        F.when(before, interest).otherwise(F.lit(0.0)).alias("interest_payment"),
        F.when(before, regular_prin).otherwise(F.lit(0.0)).alias("principal_payment"),
        F.when(before, regular_rem).otherwise(F.lit(0.0)).alias("remaining_principal"),
        at.alias("is_default"),
    )


def received_per_unit(r: Column, n: Column, d: Column, rec: Column) -> Column:
    """Total received per unit of principal: (d-1) A + rec B(d-1) on default, else (n-1) A + B(n-1)(1+r)."""
    one = F.lit(1.0)
    A = payment(one, r, n)
    paid_default = (d - 1) * A + rec * balance(one, r, A, d - 1)
    paid_full = (n - 1) * A + balance(one, r, A, n - 1) * (1 + r)
    return F.when(d.isNull(), paid_full).otherwise(paid_default)


def _path_terms(r: Column, n: Column, d: Column, rec: Column) -> tuple[Column, Column, Column, Column]:
    """Per unit of principal: level payment A, count of level payments c, final flow and its month."""
    one = F.lit(1.0)
    A = payment(one, r, n)
    c = F.when(d.isNull(), n - 1).otherwise(d - 1)
    final = F.when(d.isNull(), balance(one, r, A, n - 1) * (1 + r)).otherwise(rec * balance(one, r, A, d - 1))
    t = F.when(d.isNull(), n).otherwise(d)
    return A, c, final, t


def _npv(m: Column, A: Column, c: Column, final: Column, t: Column) -> Column:
    """NPV at monthly rate m of -1, then c level payments A, then ``final`` in month t."""
    annuity = F.when(F.abs(m) < 1e-15, c).otherwise((1 - F.pow(1 + m, -c)) / m)
    return A * annuity + final * F.pow(1 + m, -t) - 1


def irr_monthly(r: Column, n: Column, d: Column, rec: Column) -> Column:
    """Monthly IRR (root m > -1 of NPV) by bisection; null when there is no root.

    Written for columns already holding the path terms would be faster; see
    ``irr_table``, which precomputes them once per path.
    """
    A, c, final, t = _path_terms(r, n, d, rec)
    return _bisect(A, c, final, t)


def _bisect(A: Column, c: Column, final: Column, t: Column) -> Column:
    init = F.struct(F.lit(IRR_LO).alias("lo"), F.lit(IRR_HI).alias("hi"))

    def step(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2
        # NPV falls as m rises: a positive value means the root lies above mid.
        up = _npv(mid, A, c, final, t) > 0
        return F.struct(F.when(up, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(up, acc["hi"]).otherwise(mid).alias("hi"))

    res = F.aggregate(F.sequence(F.lit(1), F.lit(IRR_ITERATIONS)), init, step)
    root = (res["lo"] + res["hi"]) / 2
    inflow = A * c + final
    has_root = (inflow > 0) & (_npv(F.lit(IRR_HI), A, c, final, t) < 0)
    return F.when(has_root, root)


def annual_from_monthly(m: Column) -> Column:
    return F.pow(1 + m, 12) - 1


def _npv_np(m, A, c, final, t):
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        annuity = np.where(np.abs(m) < 1e-15, c, (1 - np.power(1 + m, -c)) / m)
        return A * annuity + final * np.power(1 + m, -t) - 1


@pandas_udf(DoubleType())
def bisect_irr(A: pd.Series, c: pd.Series, final: pd.Series, t: pd.Series) -> pd.Series:
    """Monthly IRR of each path (null without a root), by the bisection of ``irr_monthly`` on whole batches."""
    a, cc, f, tt = (x.to_numpy(dtype=float) for x in (A, c, final, t))
    lo = np.full(a.shape, IRR_LO)
    hi = np.full(a.shape, IRR_HI)
    for _ in range(IRR_ITERATIONS):
        mid = (lo + hi) / 2
        up = _npv_np(mid, a, cc, f, tt) > 0
        lo = np.where(up, mid, lo)
        hi = np.where(up, hi, mid)
    root = (lo + hi) / 2
    has_root = (a * cc + f > 0) & (_npv_np(np.full(a.shape, IRR_HI), a, cc, f, tt) < 0)
    return pd.Series(np.where(has_root, root, np.nan))


def irr_table(keys: DataFrame, r: str = "r", n: str = "n", d: str = "default_month", rec: str = "recovery") -> DataFrame:
    """Monthly and annual IRR for each distinct (r, n, default month, recovery) row of ``keys``."""
    distinct = keys.select(r, n, d, rec).distinct()
    A, c, final, t = _path_terms(F.col(r), F.col(n).cast("double"), F.col(d).cast("double"), F.col(rec))
    terms = distinct.withColumns({"_A": A, "_c": c, "_f": final, "_t": t})
    m = bisect_irr(F.col("_A"), F.col("_c"), F.col("_f"), F.col("_t"))
    m = F.when(~F.isnan(m), m)
    return terms.withColumn("irr_monthly", m).drop("_A", "_c", "_f", "_t").withColumn("irr_annual", annual_from_monthly(F.col("irr_monthly")))


def with_irr(loans: DataFrame, r: str = "r", n: str = "n", d: str = "default_month", rec: str = "recovery") -> DataFrame:
    """Loans joined to their solved IRR; null keys compare equal so non-defaulted loans match."""
    table = irr_table(loans, r, n, d, rec)
    cond = [loans[c].eqNullSafe(table[c]) for c in (r, n, d, rec)]
    return loans.join(table, cond, "left").select(loans["*"], table["irr_monthly"], table["irr_annual"])


def returns(loans: DataFrame, P: str = "principal", r: str = "r", n: str = "n", d: str = "default_month",
            rec: str = "recovery") -> DataFrame:
    """Total received, total return rate, actual term and annualised return from closed forms."""
    unit = received_per_unit(F.col(r), F.col(n).cast("double"), F.col(d).cast("double"), F.col(rec))
    out = loans.withColumn("total_received", F.col(P) * unit)
    out = out.withColumn("total_return_rate", F.col("total_received") / F.col(P) - 1)
    out = out.withColumn("actual_term", F.coalesce(F.col(d), F.col(n)).cast("int"))
    return out.withColumn("annual_return", F.pow(F.col("total_received") / F.col(P), 12.0 / F.col("actual_term")) - 1)
