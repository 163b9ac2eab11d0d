"""Jobs over scored loans: decisions, evaluation, splits and portfolio views.

Loans carry a default score ``p``.  Until a trained model's scores are
joined in, the score is the repeatable stand-in 0.025 * grade + 0.08 * u, so
every job here runs on the whole loan book and its results can be checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import first_digit_run, hash_uniform, parse_month_year, percent_number
from riskloom.operators import evaluation, portfolio, rates
from riskloom.operators.ordering import rank_within
from riskloom.operators.selection import exact_quantiles_by
from riskloom.plans.lending import monthly_risk_free, priced_loans
from riskloom.plans.loan_prep import (
    ID_KEY,
    expected_return,
    grade_number,
    loan_rows,
    scored_loans,
    standard_target,
)
from riskloom.sources.tables import read_table, write_parquet
from riskloom.functions.aggs import attach_row
from riskloom.session import output_dir


def _book(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loan_book")


def _labelled(spark: SparkSession, base: str, extra=()) -> DataFrame:
    """Scored loans with grade A-G and a standard target."""
    return scored_loans(_book(spark, base), extra=list(extra), target=True)


def _with_ret(df: DataFrame) -> DataFrame:
    """Parsed rate and expected return; loans without a parsable rate are left out."""
    d = df.withColumn("int_rate", percent_number("int_rate")).filter(F.col("int_rate").isNotNull())
    return d.withColumn("ret", expected_return(F.col("p"), F.col("int_rate")))


# ---------------------------------------------------------------- decisions


def batch_score(spark: SparkSession, base: str, threshold: float = 0.2) -> DataFrame:
    """Probability, decision at the threshold (p >= t) and confidence max(p, 1 - p) per loan."""
    d = scored_loans(_book(spark, base))
    return d.select("loan_id", "p", (F.col("p") >= threshold).cast("int").alias("label"),
                    F.greatest(F.col("p"), 1 - F.col("p")).alias("confidence"))


def expected_return_job(spark: SparkSession, base: str) -> DataFrame:
    """Plain and size/grade/term-adjusted expected one-period return per loan."""
    d = scored_loans(_book(spark, base), extra=["int_rate", "loan_amnt", "term"])
    d = d.withColumn("rate", percent_number("int_rate")).filter(F.col("rate").isNotNull())
    p, rate, g = F.col("p"), F.col("rate") / 100, F.col("g")
    q = F.least(p, F.lit(0.3))
    n = first_digit_run("term", 36)
    adjusted = F.when(F.col("loan_amnt") > 0, (1 - q) * rate - 0.3 * q + 0.01 * F.log(F.col("loan_amnt") / 10000)
                      + 0.005 * (g - 3) + 0.01 * (n - 36) / 36)
    return d.select("loan_id", "p", ((1 - p) * rate - 0.3 * p).alias("plain"), adjusted.alias("adjusted"))


def rescale_probabilities(spark: SparkSession, base: str, target_rate: float = 0.13, cap: float = 0.5) -> DataFrame:
    """Scores scaled so their mean is ``target_rate`` (factor 1 if the mean is 0), then clipped to [0, cap]."""
    d = scored_loans(_book(spark, base))
    m = d.agg(F.avg("p").alias("_m"))
    factor = F.when(F.col("_m") == 0, F.lit(1.0)).otherwise(F.lit(target_rate) / F.col("_m"))
    scaled = F.col("p") * factor
    return attach_row(d, m).select(
        "loan_id", "p", F.least(F.greatest(scaled, F.lit(0.0)), F.lit(cap)).alias("p_rescaled"))


def compare_sets(spark: SparkSession, base: str, a: float = 0.15, b: float = 0.2) -> DataFrame:
    """Loans admitted at cutoff a only ('removed'), at b only ('added') or at both."""
    d = scored_loans(_book(spark, base))
    in_a, in_b = F.col("p") < a, F.col("p") < b
    return d.filter(in_a | in_b).select(
        "loan_id", F.when(in_a & in_b, "both").when(in_b, "added").otherwise("removed").alias("membership"))


def score_ensembles(spark: SparkSession, base: str) -> DataFrame:
    """Soft vote, hard vote share and label, and fixed-weight blend of four models' default scores."""
    d = scored_loans(_book(spark, base))
    g = F.col("g")
    models = {
        "logistic": 0.025 * g + 0.08 * hash_uniform(ID_KEY, "lr"),
        "forest": 0.03 * g + 0.05 * hash_uniform(ID_KEY, "rf"),
        "boosted": 0.02 * g + 0.1 * hash_uniform(ID_KEY, "gb"),
        "neural": 0.035 * g + 0.03 * hash_uniform(ID_KEY, "nn"),
    }
    weights = {"logistic": 0.25, "forest": 0.30, "boosted": 0.25, "neural": 0.20}
    s = d.select("loan_id", *[e.alias(k) for k, e in models.items()])
    soft = sum(F.col(k) for k in models) / len(models)
    votes = sum((F.col(k) >= 0.5).cast("int") for k in models)
    weighted = sum(F.lit(w) * F.col(k) for k, w in weights.items()) / sum(weights.values())
    return s.select(
        "loan_id", soft.alias("soft"), (votes / len(models)).alias("hard"),
        (votes * 2 > len(models)).cast("int").alias("hard_label"),
        weighted.alias("weighted"), (weighted > 0.5).cast("int").alias("weighted_label"),
    )


# ---------------------------------------------------------------- evaluation


def classification_metrics(spark: SparkSession, base: str, threshold: float = 0.2) -> DataFrame:
    """Confusion counts and metrics of p >= t overall and per grade."""
    d = _labelled(spark, base)
    out = evaluation.classification_metrics(d, "target", (F.col("p") >= threshold).cast("int"), by="grade")
    return out.select("grp", *[F.col(c).cast("bigint") for c in ("tp", "fp", "tn", "fn")],
                      "accuracy", "precision", "recall", "specificity", "f1")


def classification_report(spark: SparkSession, base: str, threshold: float = 0.2) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means."""
    d = _labelled(spark, base)
    return evaluation.classification_report(d, "target", (F.col("p") >= threshold).cast("int"))


def roc_curve_auc(spark: SparkSession, base: str) -> DataFrame:
    """ROC points at each distinct stand-in score and the trapezoid AUC."""
    return evaluation.roc_curve_auc(_labelled(spark, base), "target", "p")


def pr_curve_ap(spark: SparkSession, base: str) -> DataFrame:
    """Precision-recall points at each distinct score and step-sum average precision."""
    return evaluation.pr_curve_ap(_labelled(spark, base), "target", "p")


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall, F1 and positive rate for thresholds 0.01 .. 0.49."""
    return evaluation.threshold_sweep(_labelled(spark, base), "target", "p", 1, 49, 100)


def calibration_table(spark: SparkSession, base: str) -> DataFrame:
    """Count, actual default rate and mean score per score bin [0, .1), ..., [.5, 1]."""
    return evaluation.calibration_table(_labelled(spark, base), "target", "p", [0, 0.1, 0.2, 0.3, 0.4, 0.5, 1.0])


def prediction_diagnostics(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Sanity flags for the scored loans at the threshold."""
    return evaluation.prediction_diagnostics(_labelled(spark, base), "target", "p", threshold)


# ---------------------------------------------------------------- sampling and splits


def class_weights(spark: SparkSession, base: str) -> DataFrame:
    """Balanced class weights and positive boosts of 1, 1.5 and 2."""
    d = loan_rows(_book(spark, base), ["loan_status"]).withColumn("target", standard_target())
    d = d.filter(F.col("target").isNotNull())
    c = d.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("target") == 0).alias("n0"),
              F.count_if(F.col("target") == 1).alias("n1"))
    n, n0, n1 = F.col("n"), F.col("n0"), F.col("n1")
    rows = [
        ("balanced", 0, n0, n / (2 * n0)), ("balanced", 1, n1, n / (2 * n1)),
    ]
    for label, boost in (("boost_1", 1.0), ("boost_1.5", 1.5), ("boost_2", 2.0)):
        rows += [(label, 0, n0, F.lit(1.0)), (label, 1, n1, F.lit(boost) * n0 / n1)]
    structs = [F.struct(F.lit(s).alias("scheme"), F.lit(k).alias("class"), cnt.cast("bigint").alias("count"),
                        F.try_divide(w, F.lit(1.0)).alias("weight")) for s, k, cnt, w in rows]
    return c.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def stratified_split(spark: SparkSession, base: str, fractions=(0.6, 0.2, 0.2)) -> DataFrame:
    """Train, validation and test parts within each default class, by rank of u('split')."""
    d = loan_rows(_book(spark, base), ["loan_status"]).withColumn("target", standard_target())
    d = d.filter(F.col("target").isNotNull()).withColumn("u", hash_uniform(ID_KEY, "split"))
    total = sum(fractions)
    c1, c2 = fractions[0] / total, (fractions[0] + fractions[1]) / total
    r = rank_within(d.select("loan_id", "target", "u"), ["target"], "u", ["loan_id"])
    n = F.col("group_size")
    part = F.when(F.col("pos") < F.floor(n * c1), "train").when(F.col("pos") < F.floor(n * c2), "validation") \
        .otherwise("test")
    return r.select("loan_id", "target", part.alias("part"))


def undersample(spark: SparkSession, base: str, share: float = 0.5) -> DataFrame:
    """All defaulted loans plus the floor(n1 (1 - s) / s) performing loans with the smallest u('under')."""
    d = loan_rows(_book(spark, base), ["loan_status"]).withColumn("target", standard_target())
    d = d.filter(F.col("target").isNotNull()).withColumn("u", hash_uniform(ID_KEY, "under"))
    n1 = d.agg(F.count_if(F.col("target") == 1).alias("_n1"))
    quota = F.floor(F.col("_n1") * (1 - share) / share)
    neg = rank_within(d.filter(F.col("target") == 0).select("loan_id", "target", "u"), ["target"], "u", ["loan_id"])
    kept_neg = attach_row(neg, n1).filter(F.col("pos") < quota).select("loan_id", "target")
    return d.filter(F.col("target") == 1).select("loan_id", "target").unionByName(kept_neg)


def sample_rows(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """Exactly n loans without replacement: the smallest u('sample'), ties by loan id."""
    d = loan_rows(_book(spark, base), content=True).select("loan_id", hash_uniform(ID_KEY, "sample").alias("u"))
    return d.orderBy("u", "loan_id").limit(n)


def time_split(spark: SparkSession, base: str, cutoff: str = "2017-01-01") -> DataFrame:
    """Train before the cutoff month, validation on or after it; undated loans excluded."""
    d = loan_rows(_book(spark, base), ["issue_d"], content=True).select(
        "loan_id", parse_month_year("issue_d").alias("issue_month"))
    d = d.filter(F.col("issue_month").isNotNull())
    return d.withColumn("part", F.when(F.col("issue_month") < F.lit(cutoff).cast("date"), "train")
                        .otherwise("validation"))


# ---------------------------------------------------------------- group views


def best_per_group(spark: SparkSession, base: str, top_n: int = 10) -> DataFrame:
    """The 10 purposes with the lowest default rate, and the lowest-rate grade in each state."""
    d = loan_rows(_book(spark, base), ["loan_status", "purpose", "addr_state", "grade"]).withColumn(
        "target", standard_target()).filter(F.col("target").isNotNull())
    by_purpose = d.filter(F.col("purpose").isNotNull()).groupBy("purpose").agg(
        F.count(F.lit(1)).alias("n"), F.avg("target").alias("default_rate"))
    wp = Window.orderBy("default_rate", "purpose")
    top = by_purpose.withColumn("rank", F.row_number().over(wp)).filter(F.col("rank") <= top_n).select(
        F.lit("top_purpose").alias("scope"), F.lit("all").alias("grp"), F.col("purpose").alias("item"), "n",
        "default_rate", F.col("rank").cast("int"))
    by_state = d.filter(F.col("addr_state").isNotNull() & F.col("grade").isNotNull()).groupBy("addr_state", "grade") \
        .agg(F.count(F.lit(1)).alias("n"), F.avg("target").alias("default_rate"))
    ws = Window.partitionBy("addr_state").orderBy("default_rate", "grade")
    best = by_state.withColumn("rank", F.row_number().over(ws)).filter(F.col("rank") == 1).select(
        F.lit("state_best").alias("scope"), F.col("addr_state").alias("grp"), F.col("grade").alias("item"), "n",
        "default_rate", F.col("rank").cast("int"))
    return top.unionByName(best)


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count, percent and rank of each loan purpose, most frequent first."""
    d = loan_rows(_book(spark, base), ["purpose"], content=True).filter(F.col("purpose").isNotNull())
    c = d.groupBy("purpose").count()
    w = Window.orderBy(F.col("count").desc(), F.col("purpose"))
    total = Window.partitionBy()
    return c.select("purpose", "count", (100 * F.col("count") / F.sum("count").over(total)).alias("pct"),
                    F.row_number().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------- portfolio views


def allocation_mix(spark: SparkSession, base: str, shares=(0.3, 0.5, 0.7), treasury_return: float = 0.03,
                   treasury_risk: float = 0.015, rf: float = 0.03) -> DataFrame:
    """Loan and treasury return and risk blended linearly at each loan share."""
    d = _with_ret(scored_loans(_book(spark, base), extra=["int_rate"]))
    book = d.agg(F.avg("ret").alias("L"), F.stddev_pop("ret").alias("S"))
    mix = book.select(F.explode(F.array(*[F.lit(float(w)) for w in shares])).alias("loan_share"), "L", "S")
    w = F.col("loan_share")
    ret = w * F.col("L") + (1 - w) * treasury_return
    risk = w * F.col("S") + (1 - w) * treasury_risk
    return mix.select("loan_share", ret.alias("return"), risk.alias("risk"), ((ret - rf) / risk).alias("sharpe"))


def portfolio_roi(spark: SparkSession, base: str) -> DataFrame:
    """Invested amount, expected profit, ROI, mean score and risk-scaled return per term."""
    d = _with_ret(scored_loans(_book(spark, base), extra=["int_rate", "loan_amnt", "term"]))
    d = d.filter(F.col("loan_amnt").isNotNull()).withColumn("term_months", first_digit_run("term", 36))
    return d.groupBy("term_months").agg(
        F.count(F.lit(1)).alias("n"), F.sum("loan_amnt").alias("invested"),
        F.sum(F.col("loan_amnt") * F.col("ret")).alias("profit"), F.avg("p").alias("mean_p"),
        (F.avg("ret") / (F.stddev_pop("ret") + F.lit(1e-8))).alias("risk_scaled"),
    ).select("term_months", "n", "invested", "profit", (F.col("profit") / F.col("invested")).alias("roi"),
             "mean_p", "risk_scaled")


def sharpe_by_grade(spark: SparkSession, base: str, rf: float = 0.03) -> DataFrame:
    """Sharpe of expected returns per grade under the plain, capped and excess conventions."""
    d = _with_ret(scored_loans(_book(spark, base), extra=["int_rate"]))
    g = d.groupBy("grade").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ret").alias("mean_return"), F.stddev_pop("ret").alias("_sd"),
        F.avg(F.col("ret") - rf).alias("_ex"), F.stddev_samp(F.col("ret") - rf).alias("_sds"))
    mean, sd = F.col("mean_return"), F.col("_sd")
    excess = F.when((F.col("n") < 2) | (F.col("_sds") == 0) | F.col("_sds").isNull(), F.lit(None)) \
        .otherwise(F.col("_ex") / F.col("_sds"))
    return g.select("grade", "n", "mean_return", portfolio.sharpe(mean, F.lit(rf), sd, "plain").alias("plain"),
                    portfolio.sharpe(mean, F.lit(rf), sd, "capped10").alias("capped10"), excess.alias("excess"))


def select_portfolio(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Top n loans by return per unit of risk, and by a 0.3 / 0.7 blend of scaled return and safety."""
    d = _with_ret(scored_loans(_book(spark, base), extra=["int_rate"]))
    ratio = d.select(F.lit("ratio").alias("method"), "loan_id", (F.col("ret") / (F.col("p") + 0.01)).alias("score"))
    st = d.agg(F.min("ret").alias("r0"), F.max("ret").alias("r1"), F.min(1 - F.col("p")).alias("s0"),
               F.max(1 - F.col("p")).alias("s1"))

    def mm(x, lo, hi):
        return F.when(F.col(hi) == F.col(lo), F.lit(0.0)).otherwise((x - F.col(lo)) / (F.col(hi) - F.col(lo)))

    blend = attach_row(d, st).select(
        F.lit("blend").alias("method"), "loan_id",
        (0.3 * mm(F.col("ret"), "r0", "r1") + 0.7 * mm(1 - F.col("p"), "s0", "s1")).alias("score"))
    parts = []
    for frame in (ratio, blend):
        top = frame.orderBy(F.col("score").desc(), F.col("loan_id")).limit(n)
        w = Window.orderBy(F.col("score").desc(), F.col("loan_id"))
        parts.append(top.withColumn("rank", F.row_number().over(w).cast("int")))
    return parts[0].unionByName(parts[1]).select("method", "rank", "loan_id", "score")


def defensive_portfolios(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The ``n`` loans picked by each of three risk-averse methods, by rank.

    ``min_variance`` takes the lowest default scores among loans that pay,
    ``balanced`` an even blend of scaled return and safety, and
    ``conservative`` draws among loans with a score up to the 30th percentile
    and a return from the 60th on.  Where the first or last method finds fewer
    than ``n`` loans, it takes the lowest scores of all.  Ties go to the
    smaller loan id.
    """
    d = _with_ret(scored_loans(_book(spark, base), extra=["int_rate"])).filter(F.col("ret").isNotNull())
    d = d.select("loan_id", "p", "ret", hash_uniform(ID_KEY, "draw").alias("u"))
    ends = d.agg(F.min("p").alias("p0"), F.max("p").alias("p1"), F.min("ret").alias("r0"), F.max("ret").alias("r1"))
    d = attach_row(attach_row(d, ends), exact_quantiles_by(d, {"p30": (F.col("p"), 0.3), "r60": (F.col("ret"), 0.6)}))
    scaled = lambda x, lo, hi: F.when(F.col(hi) == F.col(lo), F.lit(0.0)).otherwise((F.col(x) - F.col(lo)) / (F.col(hi) - F.col(lo)))
    pays, careful = F.col("ret") > 0, (F.col("p") <= F.col("p30")) & (F.col("ret") >= F.col("r60"))
    found = d.agg(F.count(F.lit(1)).alias("all"), F.count_if(pays).alias("min_variance"), F.count_if(careful).alias("conservative")).first()
    methods = {"min_variance": (pays, F.col("p")), "balanced": (F.lit(True), -(0.5 * scaled("ret", "r0", "r1") + 0.5 * (1 - scaled("p", "p0", "p1")))),
               "conservative": (careful, F.col("u"))}
    parts = []
    for method, (among, order) in methods.items():
        if method in found and found[method] < min(n, found["all"]):
            among, order = F.lit(True), F.col("p")
        top = d.filter(among).withColumn("_o", order).orderBy("_o", "loan_id").limit(n)
        rank = F.row_number().over(Window.orderBy("_o", "loan_id")).cast("int")
        parts.append(top.select(F.lit(method).alias("method"), rank.alias("rank"), "loan_id", "p", "ret"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def realized_policy_loans(spark: SparkSession, base: str, threshold: float = 0.2) -> DataFrame:
    """Priced, labelled loans with the return earned under the cutoff (approved = p <= t)."""
    d = priced_loans(spark, base)
    status = loan_rows(_book(spark, base), ["loan_status"]).select("loan_id", standard_target().alias("target"))
    d = d.join(status, "loan_id").filter(F.col("target").isNotNull())
    approved = F.col("p") <= threshold
    ret = F.when(approved & (F.col("target") == 0), F.col("int_rate") / 100).when(approved, F.lit(-1.0)) \
        .otherwise(F.col("rf"))
    return d.withColumn("approved", approved).withColumn("realized", ret)


def realized_policy_return(spark: SparkSession, base: str, threshold: float = 0.2) -> DataFrame:
    """Return each loan earned under the cutoff, rejected money at the risk-free rate, and the excess."""
    d = realized_policy_loans(spark, base, threshold)
    return d.select("loan_id", "approved", F.col("realized").alias("ret"), "rf",
                    (F.col("realized") - F.col("rf")).alias("excess"))


def blend_with_treasury(spark: SparkSession, base: str, cutoffs=(0.1, 0.2, 0.3)) -> DataFrame:
    """Return and risk of approved loans plus rejected principal in treasuries, per cutoff."""
    d = realized_policy_loans(spark, base, threshold=1.0)
    grid = d.select("funded_amnt", "p", "target", "int_rate", "rf",
                    F.explode(F.array(*[F.lit(float(c)) for c in cutoffs])).alias("cutoff"))
    ok = F.col("p") <= F.col("cutoff")
    ret = F.when(F.col("target") == 0, F.col("int_rate") / 100).otherwise(F.lit(-1.0))
    amt = F.col("funded_amnt")
    g = grid.groupBy("cutoff").agg(
        F.sum(F.when(ok, amt)).alias("A"), F.sum(F.when(~ok, amt)).alias("R"),
        (F.sum(F.when(ok, amt * ret)) / F.sum(F.when(ok & ret.isNotNull(), amt))).alias("ra"),
        F.stddev_pop(F.when(ok, ret)).alias("sa"),
        F.avg(F.when(~ok, F.col("rf"))).alias("rr"), F.stddev_pop(F.when(~ok, F.col("rf"))).alias("sr"))
    A, R = F.coalesce(F.col("A"), F.lit(0.0)), F.coalesce(F.col("R"), F.lit(0.0))
    wa = A / (A + R)
    wr = 1 - wa
    pr = wa * F.coalesce(F.col("ra"), F.lit(0.0)) + wr * F.coalesce(F.col("rr"), F.lit(0.0))
    var = wa * wa * F.coalesce(F.col("sa"), F.lit(0.0)) ** 2 + wr * wr * F.coalesce(F.col("sr"), F.lit(0.0)) ** 2
    return g.select("cutoff", wa.alias("loan_share"), wr.alias("treasury_share"), pr.alias("portfolio_return"),
                    F.sqrt(var).alias("portfolio_sd"))


# ---------------------------------------------------------------- yields


def nearest_rate_join(spark: SparkSession, base: str) -> DataFrame:
    """Yield on the nearest observed date (either direction, ties to the earlier) for each loan's tenor."""
    d = loan_rows(_book(spark, base), ["issue_d", "term"]).select(
        "loan_id", parse_month_year("issue_d").alias("issue_date"), first_digit_run("term", 36).alias("term_months"))
    d = d.filter(F.col("issue_date").isNotNull())
    daily = rates.latest_revision(read_table(spark, base, "treasury_daily"))
    return rates.nearest_rate_join(d, daily, "issue_date", "term_months").select(
        "loan_id", "issue_date", "rate_date", "rate")


def risk_free_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly 3- and 5-year yields as fractions, latest revision of each day, complete months only."""
    daily = rates.latest_revision(read_table(spark, base, "treasury_daily"))
    return rates.monthly_yields(daily, complete_only=True)


def write_risk_free_monthly(spark: SparkSession, base: str, path: str) -> None:
    """Persist the monthly table for later joins."""
    write_parquet(risk_free_monthly(spark, base), path)


def risk_free_monthly_written(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The monthly risk-free table written for later joins (default: under the shared checkpoint folder) and read back."""
    out = out_dir or output_dir(spark, "risk_free_monthly", base)
    write_risk_free_monthly(spark, base, out)
    return spark.read.parquet(out)


def rate_history_stats(spark: SparkSession, base: str, start: str = "2010-01-01", end: str = "2020-12-31") -> DataFrame:
    """Count, mean, sample SD, range and span of each tenor over an inclusive date range."""
    daily = rates.latest_revision(read_table(spark, base, "treasury_daily"))
    return rates.rate_history_stats(daily, start, end, {"3y": "yield_3y", "5y": "yield_5y"})


def compound_growth(spark: SparkSession, base: str, amount: float = 10000.0) -> DataFrame:
    """Value of an amount compounded monthly at each month's 3-year yield, with gains and returns."""
    m = risk_free_monthly(spark, base)
    w = Window.orderBy("month_end")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    v = m.select("month_end", F.row_number().over(w).cast("int").alias("k"),
                 (F.lit(amount) * F.exp(F.sum(F.log1p(F.col("yield_3y") / 12)).over(run))).alias("value"))
    v = v.withColumn("gain", F.col("value") - F.lag("value", 1, amount).over(w))
    tr = F.col("value") / amount - 1
    return v.select("month_end", "k", "value", "gain", tr.alias("total_return"),
                    (F.pow(1 + tr, 12.0 / F.col("k")) - 1).alias("annualised"))
