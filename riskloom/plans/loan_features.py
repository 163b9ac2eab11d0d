"""Loan cleaning and feature jobs: one typed, derived column set per job.

Each job selects only the raw columns it reads, so the Parquet scan is pruned
to them, and fitted statistics (medians, fences, modes) are one-row
aggregates joined back by broadcast: a single extra pass over the loans, no
per-column jobs.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.aggs import mode_of
from riskloom.functions.exprs import (
    bin_right_closed,
    clip,
    first_digit_run,
    parse_month_year,
    percent_number,
)
from riskloom.operators.selection import exact_quantiles_by
from riskloom.plans.loan_prep import (
    GRADES,
    grade_number,
    loan_rows,
    standard_target,
    target_policies,
    terminal_target,
    typed_loans,
    valid_id,
)
from riskloom.sources.tables import nan_as_null, read_table, write_parquet
from riskloom.functions.exprs import any_not_null
from pyspark.sql.types import StringType
from riskloom.functions.aggs import attach_row
from riskloom.session import output_dir

LOG = logging.getLogger(__name__)


def _book(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loan_book")


def _null_safe_log1p(x: Column) -> Column:
    """ln(1 + max(x, 0)); null stays null."""
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x)))


# ---------------------------------------------------------------- screening


def loan_row_screen(spark: SparkSession, base: str) -> DataFrame:
    """One row per stored id value: row count, footer / empty / blank-text flags and keep decisions."""
    book = _book(spark, base)
    others = [c for c in book.columns if c != "id"]
    strings = [f.name for f in book.schema.fields if isinstance(f.dataType, StringType) and f.name != "id"]
    blank = F.lit(False)
    for c in strings:
        blank = blank | F.coalesce(F.trim(F.col(c)) == "", F.lit(False))
    flagged = book.select(
        "id",
        (~F.coalesce(valid_id(), F.lit(False))).alias("_footer"),
        (~any_not_null(others)).alias("_empty"),
        blank.alias("_blank"),
    )
    out = flagged.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_or("_footer").alias("footer"),
        F.bool_and("_empty").alias("empty"),
        F.bool_or("_blank").alias("blank_text"),
    )
    keep = ~F.col("footer") & ~F.col("empty")
    return out.select("id", "n_rows", "footer", "empty", "blank_text", keep.alias("keep"),
                      (keep & ~F.col("blank_text")).alias("keep_strict"))


def loan_book_clean(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The typed loan table, one row per loan, written with its quarantine and read back.

    Outputs go to ``out_dir`` (default: under the shared checkpoint folder);
    the row-count report (read, kept, repeated, quarantined) is logged.
    """
    out = out_dir or output_dir(spark, "loan_book_clean", base)
    report = write_clean_loans(spark, base, out)
    LOG.info("loan_book_clean %s: %s", out, report)
    return spark.read.parquet(os.path.join(out, "loans"))


def quarantined_loan_rows(loan_book: DataFrame) -> DataFrame:
    """Raw rows that are not loans, with the reason: footer text or no content besides the id."""
    others = [c for c in loan_book.columns if c != "id"]
    reason = (
        F.when(~F.coalesce(valid_id(), F.lit(False)), F.lit("footer"))
        .when(~any_not_null(others), F.lit("empty"))
    )
    return loan_book.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def write_clean_loans(spark: SparkSession, base: str, out_dir: str) -> dict[str, int]:
    """Write the clean loan table and the quarantine under ``out_dir``; return the row counts.

    Both outputs are overwritten as a whole, so a rerun over the same input
    leaves them unchanged.
    """
    book = _book(spark, base)
    clean = typed_loans(book)
    write_parquet(clean, os.path.join(out_dir, "loans"))
    write_parquet(quarantined_loan_rows(book), os.path.join(out_dir, "quarantine"))
    others = [c for c in book.columns if c != "id"]
    loan_like = F.coalesce(valid_id(), F.lit(False)) & any_not_null(others)
    counts = book.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(loan_like).alias("loan_rows"),
        F.count_if(~loan_like).alias("quarantined"),
    ).first()
    kept = spark.read.parquet(os.path.join(out_dir, "loans")).count()
    return {
        "read": counts["read"],
        "kept": kept,
        "repeated": counts["loan_rows"] - kept,
        "quarantined": counts["quarantined"],
    }


def loan_target_labels(spark: SparkSession, base: str) -> DataFrame:
    """Standard and terminal-only default labels per loan."""
    rows = loan_rows(_book(spark, base), ["loan_status"], content=True)
    return rows.select("loan_id", "loan_status", standard_target().alias("target"),
                       terminal_target().alias("target_terminal"))


# ---------------------------------------------------------------- features

SEASONS = {12: "Winter", 1: "Winter", 2: "Winter", 3: "Spring", 4: "Spring", 5: "Spring",
           6: "Summer", 7: "Summer", 8: "Summer", 9: "Autumn", 10: "Autumn", 11: "Autumn"}


def loan_target_policies(spark: SparkSession, base: str, labels_to: str | None = None) -> DataFrame:
    """Loans per label under each definition of default, with the default rate that the definition implies.

    The label of every loan under every definition is written to
    ``labels_to``, by default a new folder under the shared checkpoint folder.
    """
    policies = target_policies()
    out = labels_to or output_dir(spark, "loan_target_policies", base)
    loans = loan_rows(_book(spark, base), ["loan_status"], content=True)
    write_parquet(loans.select("loan_id", *[x.cast("int").alias(c) for c, x in policies.items()]), out)
    labels = spark.read.parquet(out).unpivot(["loan_id"], list(policies), "policy", "label")
    counts = labels.groupBy("policy", "label").agg(F.count(F.lit(1)).alias("loans"))
    whole = Window.partitionBy("policy")
    bad, known = (F.sum(F.when(F.col("label").isin(x), F.col("loans")).otherwise(0)).over(whole) for x in ([1], [0, 1]))
    return counts.select("policy", "label", "loans", (F.col("loans") / F.sum("loans").over(whole)).alias("share"),
                         F.when(known > 0, bad / known).alias("default_rate"))


def loan_calendar_history(spark: SparkSession, base: str) -> DataFrame:
    """Issue year, month, quarter, season and recession flag; credit-history length and its bin."""
    rows = loan_rows(_book(spark, base), ["issue_d", "earliest_cr_line"], content=True)
    issue = parse_month_year("issue_d")
    first_line = parse_month_year("earliest_cr_line")
    d = rows.select("loan_id", issue.alias("_issue"), first_line.alias("_first"))
    season = F.element_at(F.create_map(*[x for k, v in SEASONS.items() for x in (F.lit(k), F.lit(v))]),
                          F.month("_issue"))
    months = F.when(F.col("_issue").isNull() | F.col("_first").isNull(), F.lit(0.0)).otherwise(
        F.datediff("_issue", "_first") / F.lit(30.44)
    )
    d = d.withColumn("history_months", months).withColumn("history_years", F.col("history_months") / 12.0)
    return d.select(
        "loan_id",
        F.year("_issue").alias("issue_year"),
        F.month("_issue").alias("issue_month"),
        F.quarter("_issue").alias("issue_quarter"),
        season.alias("season"),
        F.when(F.col("_issue").isNotNull(), F.year("_issue").isin(2008, 2009, 2020)).alias("recession"),
        "history_months",
        "history_years",
        bin_right_closed("history_years", [0, 2, 5, 10, 50]).cast("int").alias("history_bin"),
    )


def loan_contract_returns(spark: SparkSession, base: str) -> DataFrame:
    """Contractual total payment, total interest and simple annual return per loan."""
    rows = loan_rows(_book(spark, base), ["installment", "funded_amnt", "term"], content=True)
    n = first_digit_run("term", 36)
    total = n * F.col("installment")
    interest = total - F.col("funded_amnt")
    simple = F.when((F.col("funded_amnt") == 0) | F.col("funded_amnt").isNull(), F.lit(None)).otherwise(
        interest / F.col("funded_amnt") / (n / F.lit(12.0))
    )
    return rows.select("loan_id", total.cast("double").alias("total_payment"),
                       interest.cast("double").alias("total_interest"), simple.cast("double").alias("simple_annual_return"))


def loan_fico_features(spark: SparkSession, base: str) -> DataFrame:
    """FICO midpoints, change since origination, 50-point band and six-level category."""
    cols = ["fico_range_low", "fico_range_high", "last_fico_range_low", "last_fico_range_high"]
    rows = loan_rows(_book(spark, base), cols, content=True)
    avg = (F.col("fico_range_low") + F.col("fico_range_high")) / 2
    last = (F.col("last_fico_range_low") + F.col("last_fico_range_high")) / 2
    d = rows.select("loan_id", avg.alias("fico_avg"), last.alias("last_fico_avg"))
    d = d.withColumn("fico_change", F.col("last_fico_avg") - F.col("fico_avg"))
    d = d.withColumn("fico_change_rate", F.col("fico_change") / (F.col("fico_avg") + F.lit(1e-8)))
    x = F.col("fico_avg")
    band = (
        F.when(x == 300, F.lit(300))
        .when((x > 300) & (x <= 850), (F.lit(300) + F.lit(50) * (F.ceil((x - 300) / 50) - 1)).cast("int"))
    )
    category = bin_right_closed(x, [0, 580, 670, 740, 800, 850, float("inf")], include_lowest=True)
    return d.select("loan_id", "fico_avg", "last_fico_avg", "fico_change", "fico_change_rate",
                    band.cast("int").alias("fico_band"), category.cast("int").alias("fico_category"))


FILL_CONSTANTS = {
    "mths_since_last_delinq": 999.0,
    "mths_since_last_record": 999.0,
    "il_util": 0.0,
    "all_util": 0.0,
    "bc_util": 0.0,
    "num_tl_30dpd": 0.0,
    "num_tl_120dpd_2m": 0.0,
    "annual_inc_joint": 0.0,
    "dti_joint": 0.0,
    "hardship_flag": "None",
}


def fill_constants(df: DataFrame, rules: dict[str, object]) -> DataFrame:
    """Replace nulls by a fixed constant per column; present values are unchanged."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in rules.items() if c in df.columns})


def loan_fill_constants(spark: SparkSession, base: str) -> DataFrame:
    """Structurally missing loan fields filled: months-since 999, counts and joint fields 0, hardship 'None'."""
    rows = loan_rows(_book(spark, base), list(FILL_CONSTANTS), content=True)
    return fill_constants(rows, FILL_CONSTANTS).select("loan_id", *FILL_CONSTANTS)


def impute(df: DataFrame, numeric: dict[str, Column], text: dict[str, Column]) -> DataFrame:
    """Fill numeric columns with the median of their present values, text columns with their mode.

    ``numeric`` and ``text`` map each output column to its "present value"
    expression (null where missing).  Text modes break ties to the smallest
    value and fall back to 'Unknown'.  All medians are selected together; each
    mode comes from a grouped count.
    """
    out = df
    if numeric:
        out = attach_row(out, exact_quantiles_by(df, {f"_med_{c}": (e, 0.5) for c, e in numeric.items()}))
    for c, e in text.items():
        counts = df.select(e.alias("_v")).filter(F.col("_v").isNotNull()).groupBy("_v").count()
        mode = counts.agg(mode_of(F.col("_v"), F.col("count")).alias(f"_mode_{c}"))
        out = attach_row(out, mode)
    fills = {c: F.coalesce(e, F.col(f"_med_{c}")) for c, e in numeric.items()}
    fills.update({c: F.coalesce(e, F.col(f"_mode_{c}"), F.lit("Unknown")) for c, e in text.items()})
    return out.withColumns(fills).drop(*[f"_med_{c}" for c in numeric], *[f"_mode_{c}" for c in text])


def loan_impute(spark: SparkSession, base: str) -> DataFrame:
    """Numeric loan columns filled with their median, text columns with their mode."""
    cols = ["annual_inc", "dti", "bc_util", "mths_since_last_delinq", "emp_length", "home_ownership"]
    rows = loan_rows(_book(spark, base), cols, content=True)
    numeric = {c: nan_as_null(F.col(c)) for c in ["annual_inc", "bc_util", "mths_since_last_delinq"]}
    numeric["dti"] = F.when(F.col("dti") >= 999, F.lit(None).cast("double")).otherwise(nan_as_null(F.col("dti")))
    text = {c: F.when(F.trim(F.col(c)) != "", F.col(c)) for c in ["emp_length", "home_ownership"]}
    return impute(rows, numeric, text).select("loan_id", *cols)


def iqr_fences(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    """Lower and upper fence from the quartiles."""
    return q1 - F.lit(k) * (q3 - q1), q3 + F.lit(k) * (q3 - q1)


def loan_domain_repair(spark: SparkSession, base: str) -> DataFrame:
    """Sentinel debt ratios to the median, utilisation clipped to [0, 100], incomes clipped to IQR fences."""
    rows = loan_rows(_book(spark, base), ["dti", "revol_util", "annual_inc"], content=True)
    d = rows.select("loan_id", nan_as_null(F.col("dti")).alias("dti"), percent_number("revol_util").alias("revol_util"),
                    nan_as_null(F.col("annual_inc")).alias("annual_inc"))
    inc = F.col("annual_inc")
    d = attach_row(d, exact_quantiles_by(d, {"_dti_med": (F.when(F.col("dti") < 999, F.col("dti")), 0.5),
                                             "_q1": (inc, 0.25), "_q3": (inc, 0.75)}))
    lo, hi = iqr_fences(F.col("_q1"), F.col("_q3"))
    return d.select(
        "loan_id",
        F.when(F.col("dti") >= 999, F.col("_dti_med")).otherwise(F.col("dti")).alias("dti"),
        clip("revol_util", 0.0, 100.0).alias("revol_util"),
        clip("annual_inc", lo, hi).alias("annual_inc"),
    )


def treat_outliers(df: DataFrame, cols: list[str], method: str = "iqr", suffix: str = "") -> DataFrame:
    """Clip, replace-with-median and keep-flag columns from IQR or mean +- 3 sample SD fences.

    Adds ``<c>_clip<suffix>``, ``<c>_replace<suffix>`` and ``keep_remove<suffix>``
    (every column present and inside its fences).
    """
    if method not in ("iqr", "sd"):
        raise ValueError(method)
    shares = {"med": 0.5} if method == "sd" else {"med": 0.5, "q1": 0.25, "q3": 0.75}
    stats = exact_quantiles_by(df, {f"_{n}_{c}": (F.col(c), q) for c in cols for n, q in shares.items()})
    if method == "sd":
        stats = attach_row(stats, df.agg(*[x for c in cols for x in (
            (F.avg(c) - 3 * F.stddev_samp(c)).alias(f"_lo_{c}"), (F.avg(c) + 3 * F.stddev_samp(c)).alias(f"_hi_{c}"))]))
    else:
        fences = {c: iqr_fences(F.col(f"_q1_{c}"), F.col(f"_q3_{c}")) for c in cols}
        stats = stats.select(*[F.col(f"_med_{c}") for c in cols], *[
            x.alias(f"_{n}_{c}") for c, pair in fences.items() for n, x in zip(("lo", "hi"), pair)])
    out = attach_row(df, stats)
    keep = F.lit(True)
    new = {}
    for c in cols:
        x, lo, hi = F.col(c), F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        inside = (x >= lo) & (x <= hi)
        new[f"{c}_clip{suffix}"] = clip(x, lo, hi)
        new[f"{c}_replace{suffix}"] = F.when(x.isNotNull() & ~inside, F.col(f"_med_{c}")).otherwise(x)
        keep = keep & F.coalesce(inside, F.lit(False))
    new[f"keep_remove{suffix}"] = keep
    drops = [f"_{p}_{c}" for c in cols for p in ("lo", "hi", "med")]
    return out.withColumns(new).drop(*drops)


def loan_outlier_treatment(spark: SparkSession, base: str) -> DataFrame:
    """Outlier treatment of revolving balance and instalment by IQR and by SD fences."""
    rows = loan_rows(_book(spark, base), ["revol_bal", "installment"], content=True)
    d = rows.select("loan_id", nan_as_null(F.col("revol_bal")).alias("revol_bal"),
                    nan_as_null(F.col("installment")).alias("installment"))
    d = treat_outliers(d, ["revol_bal", "installment"], "iqr")
    d = treat_outliers(d, ["revol_bal", "installment"], "sd", suffix="_sd")
    return d.select("loan_id", "revol_bal_clip", "installment_clip", "revol_bal_replace", "installment_replace",
                    "keep_remove", "revol_bal_clip_sd", "installment_clip_sd", "keep_remove_sd")


def loan_ratio_features(spark: SparkSession, base: str) -> DataFrame:
    """Loan and payment to income, debt ratio, grade score, expected return rate and term bin."""
    rows = loan_rows(_book(spark, base), ["loan_amnt", "installment", "annual_inc", "dti", "grade", "int_rate", "term"],
                     content=True)
    inc = nan_as_null(F.col("annual_inc"))
    score = F.coalesce(grade_number("grade"), F.lit(4))
    rate = percent_number("int_rate")
    term = first_digit_run("term", 36)
    ratio = lambda num: F.when(inc <= 0, F.lit(0.0)).otherwise(num / (inc + F.lit(1e-8)))
    d = rows.select(
        "loan_id",
        ratio(F.col("loan_amnt")).alias("loan_to_income"),
        ratio(12 * F.col("installment")).alias("payment_to_income"),
        (F.col("dti") / 100).alias("dti_ratio"),
        score.cast("int").alias("grade_score"),
        (rate - F.lit(0.5) * score).alias("expected_return_rate"),
        F.when(term <= 36, 1).when(term <= 60, 2).otherwise(3).alias("term_bin"),
    )
    return d.select("loan_id", "loan_to_income", "payment_to_income", "dti_ratio", "grade_score",
                    "expected_return_rate", (F.col("expected_return_rate") / F.col("grade_score")).alias("return_per_risk"),
                    "term_bin")


def loan_risk_flags(spark: SparkSession, base: str) -> DataFrame:
    """Delinquency score and label, utilisation risk, account ratio, FICO direction and applicant flags."""
    cols = ["delinq_2yrs", "num_tl_30dpd", "num_tl_120dpd_2m", "revol_util", "open_acc", "total_acc",
            "last_fico_range_low", "fico_range_low", "application_type", "hardship_flag", "emp_length"]
    rows = loan_rows(_book(spark, base), cols, content=True)
    z = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    d2 = F.col("delinq_2yrs")
    label = F.when(d2 == 0, "none").when(d2 <= 2, "low").when(d2 <= 4, "medium").when(d2 >= 5, "high")
    util = percent_number("revol_util")
    util_risk = F.when(util.isNull(), F.lit(None)).when(util > 80, 3).when(util > 60, 2).when(util > 40, 1).otherwise(0)
    return rows.select(
        "loan_id",
        (z("delinq_2yrs") + 2 * z("num_tl_30dpd") + 3 * z("num_tl_120dpd_2m")).alias("delinquency_score"),
        label.alias("delinq_label"),
        util_risk.cast("int").alias("util_risk"),
        (F.col("open_acc") / (F.col("total_acc") + F.lit(1e-8))).alias("account_ratio"),
        (F.col("last_fico_range_low") > F.col("fico_range_low")).alias("fico_up"),
        (F.col("last_fico_range_low") < F.col("fico_range_low")).alias("fico_down"),
        F.coalesce(F.col("application_type") == "Joint App", F.lit(False)).alias("joint"),
        F.coalesce(F.col("hardship_flag") == "Y", F.lit(False)).alias("hardship"),
        F.col("emp_length").isNull().alias("tenure_missing"),
    )


def loan_log_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Log-scaled money columns and rate x term, FICO x log income and delinquencies x FICO."""
    cols = ["annual_inc", "revol_bal", "loan_amnt", "int_rate", "term", "fico_range_low", "fico_range_high",
            "delinq_2yrs"]
    rows = loan_rows(_book(spark, base), cols, content=True)
    n = lambda c: nan_as_null(F.col(c))
    mid = (n("fico_range_low") + n("fico_range_high")) / 2
    return rows.select(
        "loan_id",
        _null_safe_log1p(n("annual_inc")).alias("annual_inc_log"),
        _null_safe_log1p(n("revol_bal")).alias("revol_bal_log"),
        _null_safe_log1p(n("loan_amnt")).alias("loan_amnt_log"),
        (percent_number("int_rate") * first_digit_run("term", 36)).alias("rate_x_term"),
        (mid * _null_safe_log1p(n("annual_inc"))).alias("fico_x_income"),
        (n("delinq_2yrs") * mid).alias("delinq_x_fico"),
    )


# Sub-grades A1..G5 in order; their position is the ordinal code 0..34.
SUB_GRADES = [f"{g}{i}" for g in GRADES for i in range(1, 6)]


def ordinal_encode(c: Column, mapping: dict, default) -> Column:
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(lookup, c), F.lit(default))


def employment_years(c: Column) -> Column:
    """'< 1 year' = 0.5, 'n year(s)' = n for 1..9, '10+ years' = 10, anything else 0."""
    m = F.regexp_extract(c, r"^([1-9]) years?$", 1)
    return (
        F.when(c == "< 1 year", F.lit(0.5))
        .when(c == "10+ years", F.lit(10.0))
        .when(m != "", m.cast("double"))
        .otherwise(F.lit(0.0))
    )


def loan_ordinal_encode(spark: SparkSession, base: str) -> DataFrame:
    """Ordinal codes for sub-grade, grade and tenure; home ownership with NONE and ANY merged into OTHER."""
    rows = loan_rows(_book(spark, base), ["sub_grade", "grade", "emp_length", "home_ownership"], content=True)
    home = F.trim(F.col("home_ownership"))
    return rows.select(
        "loan_id",
        ordinal_encode(F.trim(F.col("sub_grade")), {s: i for i, s in enumerate(SUB_GRADES)}, -1).cast("int")
        .alias("sub_grade_code"),
        ordinal_encode(F.trim(F.col("grade")), {g: i for i, g in enumerate(GRADES, start=1)}, 0).cast("int")
        .alias("grade_code"),
        employment_years(F.trim(F.col("emp_length"))).alias("emp_years"),
        F.when(home.isin("NONE", "ANY"), F.lit("OTHER")).otherwise(home).alias("home_ownership_merged"),
    )


def collapse_rare(df: DataFrame, value: Column, coverage: float = 0.99, top_n: int = 20,
                  other: str = "OTHER") -> DataFrame:
    """Vocabulary of kept values: cumulative share (by falling count, ties by value) <= coverage, or top n.

    The share's denominator counts every row, null included.  Returns
    (``value``, ``kept``) for each non-null value; the distinct-value table is
    small and ordered in one task.
    """
    from pyspark.sql import Window

    counts = df.select(value.alias("value")).groupBy("value").count()
    total = counts.agg(F.sum("count").alias("_total"))
    w = Window.orderBy(F.col("count").desc(), F.col("value").asc())
    ranked = attach_row(counts.filter(F.col("value").isNotNull()), total).select(
        "value", "count",
        F.row_number().over(w).alias("rank"),
        (F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, 0)) / F.col("_total")).alias("share"),
    )
    return ranked.withColumn("kept", (F.col("share") <= coverage) | (F.col("rank") <= top_n))


def collapse_rare_purpose(spark: SparkSession, base: str) -> DataFrame:
    """Loan purposes covering 99% of loans or in the top 20 kept; the rest, and null, become OTHER."""
    rows = loan_rows(_book(spark, base), ["purpose"], content=True).select("loan_id", F.trim("purpose").alias("v"))
    vocab = collapse_rare(rows, F.col("v")).filter("kept").select(F.col("value").alias("v"), F.lit(True).alias("_k"))
    joined = rows.join(vocab, "v", "left")
    return joined.select("loan_id", F.when(F.col("_k"), F.col("v")).otherwise(F.lit("OTHER")).alias("purpose_group"))
