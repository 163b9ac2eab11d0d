"""Selecting and typing loans from the raw loan export.

The raw export mixes loans with footer sentences, id-only rows and exact
copies.  A loan is a row whose trimmed id is all digits; copies share their id,
so one row per id is kept.  Projection happens before the de-duplication so a
job shuffles only the columns it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.exprs import (
    any_not_null,
    blank_as_null,
    first_digit_run,
    hash_uniform,
    parse_month_year,
    percent_number,
)
from riskloom.sources.tables import nan_as_null

GRADES = ["A", "B", "C", "D", "E", "F", "G"]

# Loan statuses of the standard default label: defaulted, then performing.
DEFAULTED_STATUSES = ["Charged Off", "Default", "Late (31-120 days)", "Late (16-30 days)"]
PERFORMING_STATUSES = ["Fully Paid", "Current", "In Grace Period"]

# Columns known only after the loan's outcome; never model features.
POST_OUTCOME_COLUMNS = [
    "loan_status", "out_prncp", "total_pymnt", "total_rec_prncp", "recoveries",
    "last_pymnt_d", "last_pymnt_amnt", "last_fico_range_high", "last_fico_range_low",
]

ID_KEY = "id_key"


def valid_id() -> Column:
    return F.trim(F.col("id")).rlike(r"^[0-9]+$")


def loan_rows(loan_book: DataFrame, columns: Sequence[str | Column] = (), content: bool = False) -> DataFrame:
    """One row per loan with ``loan_id``, ``id_key`` (trimmed id text) and the given columns.

    ``content`` also requires some column besides ``id`` to be non-null, which
    sets aside id-only rows.
    """
    cond = valid_id()
    if content:
        cond = cond & any_not_null([c for c in loan_book.columns if c != "id"])
    picked = loan_book.filter(cond).select(F.trim(F.col("id")).alias(ID_KEY), *columns)
    return picked.dropDuplicates([ID_KEY]).withColumn("loan_id", F.col(ID_KEY).cast("bigint"))


def grade_number(c: Column | str = "grade") -> Column:
    """1..7 for grades A..G, null otherwise."""
    col = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[x for i, g in enumerate(GRADES, start=1) for x in (F.lit(g), F.lit(i))])
    return F.element_at(lookup, col)


def standard_target(status: Column | str = "loan_status") -> Column:
    """1 for defaulted statuses, 0 for performing ones, null for anything else."""
    s = F.trim(F.col(status) if isinstance(status, str) else status)
    return (
        F.when(s.isin(DEFAULTED_STATUSES), F.lit(1))
        .when(s.isin(PERFORMING_STATUSES), F.lit(0))
        .cast("int")
    )


def terminal_target(status: Column | str = "loan_status") -> Column:
    """1 for Charged Off, 0 for Fully Paid, null otherwise."""
    s = F.trim(F.col(status) if isinstance(status, str) else status)
    return F.when(s == "Charged Off", F.lit(1)).when(s == "Fully Paid", F.lit(0)).cast("int")


def target_policies() -> dict[str, Column]:
    """Default labels under the five definitions in use; each gives 1 for default and 0 for good, null or -1 for neither."""
    s, standard = F.trim("loan_status"), standard_target()
    outside = s.startswith("Does not meet the credit policy")
    extended = F.when(outside & s.endswith("Charged Off"), 1).when(outside & s.endswith("Fully Paid"), 0).otherwise(standard)
    return {"standard": standard, "ternary": F.when((s == "Issued") | outside, -1).otherwise(standard), "extended": extended,
            "all": F.when(s == "Issued", 1).otherwise(extended), "terminal": terminal_target()}


def stand_in_probability(g: Column, key: Column | str = ID_KEY, tag: str = "pd",
                         slope: float = 0.025, spread: float = 0.08) -> Column:
    """A repeatable default score for loans without a trained model: slope * grade + spread * u."""
    return F.lit(slope) * g + F.lit(spread) * hash_uniform(key, tag)


def scored_loans(loan_book: DataFrame, extra: Sequence[str | Column] = (), target: bool = False) -> DataFrame:
    """Loans with grade A-G and the stand-in score ``p`` (and ``g``); ``target`` keeps labelled loans only."""
    cols = ["grade", *extra]
    if target and "loan_status" not in extra:
        cols.append("loan_status")
    df = loan_rows(loan_book, cols).withColumn("g", grade_number("grade")).filter(F.col("g").isNotNull())
    df = df.withColumn("p", stand_in_probability(F.col("g")))
    if target:
        df = df.withColumn("target", standard_target("loan_status")).filter(F.col("target").isNotNull())
    return df


def expected_return(p: Column, rate_pct: Column, loss: float = 0.3) -> Column:
    """One-period expected return: (1 - p) * rate - p * loss, with the rate in percent."""
    return (F.lit(1.0) - p) * rate_pct / F.lit(100.0) - p * F.lit(loss)


def typed_columns() -> dict[str, Column]:
    """Typed expressions of the clean loan table, by output name."""
    return {
    "loan_amnt": nan_as_null(F.col("loan_amnt")),
    "funded_amnt": nan_as_null(F.col("funded_amnt")),
    "installment": nan_as_null(F.col("installment")),
    "int_rate": percent_number("int_rate"),
    "revol_util": percent_number("revol_util"),
    "term_months": first_digit_run("term", 36),
    "issue_month": parse_month_year("issue_d"),
    "earliest_cr_line_month": parse_month_year("earliest_cr_line"),
    "dti": F.when(F.col("dti") >= 999, F.lit(None).cast("double")).otherwise(nan_as_null(F.col("dti"))),
    "annual_inc": nan_as_null(F.col("annual_inc")),
    "grade": blank_as_null("grade"),
    "sub_grade": blank_as_null("sub_grade"),
    "loan_status": blank_as_null("loan_status"),
    "purpose": blank_as_null("purpose"),
    "addr_state": blank_as_null("addr_state"),
    }


def typed_loans(loan_book: DataFrame) -> DataFrame:
    """The typed loan table: one row per loan, numbers in text parsed, sentinels nulled."""
    raw = ["loan_amnt", "funded_amnt", "installment", "int_rate", "revol_util", "term", "issue_d",
           "earliest_cr_line", "dti", "annual_inc", "grade", "sub_grade", "loan_status", "purpose", "addr_state"]
    rows = loan_rows(loan_book, raw, content=True)
    return rows.select("loan_id", *[expr.alias(name) for name, expr in typed_columns().items()])
