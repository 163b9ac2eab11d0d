"""Uncertainty and strategy comparison for approval decisions.

The bootstrap and the repeated holdout both need many resamples of the loan
book.  Neither rescans the loans per resample: each loan row is expanded into
its resample weights inside one pipelined stage, and a partial aggregation
reduces them to a few sums per (resample, cutoff bucket) before the shuffle,
so the shuffled data is independent of the number of loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import draw_uniform, poisson_one
from riskloom.operators import portfolio
from riskloom.plans.lending import priced_loans


def _stack(df: DataFrame, metrics: list[str], key: str = "metric", value: str = "value") -> DataFrame:
    pairs = ", ".join(f"'{m}', `{m}`" for m in metrics)
    return df.selectExpr(*[c for c in df.columns if c not in metrics], f"stack({len(metrics)}, {pairs}) as ({key}, {value})")


def bootstrap_metrics(spark: SparkSession, base: str, replicates: int = 200, cutoff: float = 0.2,
                      rf: float = 0.03) -> DataFrame:
    """Poisson bootstrap of the approval rule p < cutoff: spread of Sharpe, approval rate, precision and recall.

    Each labelled, priced loan appears in replicate b with a Poisson(1)
    count drawn from a hash of (loan, b), so replicates are repeatable and
    independent of partitioning.  Per replicate: plain Sharpe of approved
    returns over a fixed risk-free rate, the weighted approval rate, and
    precision and recall of flagging default when p >= cutoff.  Output: per
    metric the mean over replicates, sample SD and the 2.5% and 97.5%
    quantiles.
    """
    loans = priced_loans(spark, base, target=True).select("id_key", "p", "ret", "target")
    b = F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("b")
    x = loans.select("*", b).withColumn("w", poisson_one(draw_uniform("id_key", F.col("b"), "boot")).cast("double"))
    x = x.filter(F.col("w") > 0)
    appr = (F.col("p") < cutoff).cast("double") * F.col("w")
    flag = F.col("p") >= cutoff
    sums = x.groupBy("b").agg(
        F.sum("w").alias("n"), F.sum(appr).alias("n_appr"),
        F.sum(appr * F.col("ret")).alias("s_ret"), F.sum(appr * F.col("ret") * F.col("ret")).alias("q_ret"),
        F.sum(F.when(flag & (F.col("target") == 1), F.col("w")).otherwise(0.0)).alias("tp"),
        F.sum(F.when(flag & (F.col("target") == 0), F.col("w")).otherwise(0.0)).alias("fp"),
        F.sum(F.when(~flag & (F.col("target") == 1), F.col("w")).otherwise(0.0)).alias("fn"))
    mean = F.try_divide(F.col("s_ret"), F.col("n_appr"))
    sd = portfolio.pop_sd(F.col("n_appr"), F.col("s_ret"), F.col("q_ret"))
    per = sums.select(
        "b",
        portfolio.sharpe(mean, F.lit(rf), sd).alias("sharpe"),
        F.try_divide(F.col("n_appr"), F.col("n")).alias("approval_rate"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))
    long = _stack(per, ["sharpe", "approval_rate", "precision", "recall"])
    return long.groupBy("metric").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.percentile(F.col("value"), F.lit(0.025)).alias("q025"),
        F.percentile(F.col("value"), F.lit(0.975)).alias("q975"))


def repeated_validation(spark: SparkSession, base: str, repeats: int = 50, lo: int = 5, hi: int = 94,
                        scale: int = 100, min_size: int = 10) -> DataFrame:
    """Repeated random holdout of the Sharpe cutoff choice.

    In each repeat the priced loans are split in half by a hash of (loan,
    repeat); the cutoff with the best Sharpe over risk-free is chosen on the
    selection half and the portfolio it admits is reported on the other half.
    One row per repeat, plus row 0 with the mean held-out Sharpe, its SD and a
    normal 95% interval of the mean (``sd_sharpe``, ``ci_low``, ``ci_high``).
    """
    loans = priced_loans(spark, base).select("id_key", "p", "ret", "rf")
    r = F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat")
    x = loans.select("*", r).withColumn(
        "part", F.when(draw_uniform("id_key", F.col("repeat"), "holdout") < 0.5, F.lit("select")).otherwise(F.lit("test")))
    sums = portfolio.cutoff_sweep(x, "p", ["ret", "rf"], lo, hi, scale, by=["repeat", "part"])
    n = F.col("n")
    mean = F.try_divide(F.col("s_ret"), n)
    sd = portfolio.pop_sd(n, F.col("s_ret"), F.col("q_ret"))
    sharpe = F.when(n > min_size, portfolio.sharpe(mean, F.try_divide(F.col("s_rf"), n), sd))
    grid = sums.select("repeat", "part", "cutoff", n.alias("n_loans"), mean.alias("mean_return"), sharpe.alias("sharpe"))
    w = Window.partitionBy("repeat").orderBy(F.col("sharpe").desc_nulls_last(), F.col("cutoff"))
    chosen = grid.filter(F.col("part") == "select").withColumn("_r", F.row_number().over(w)).filter(
        (F.col("_r") == 1) & F.col("sharpe").isNotNull()).select("repeat", "cutoff", F.col("sharpe").alias("select_sharpe"))
    held = grid.filter(F.col("part") == "test").drop("part")
    per = chosen.join(held, ["repeat", "cutoff"]).select(
        F.col("repeat").cast("int"), "cutoff", "select_sharpe", F.col("n_loans").cast("bigint"), "mean_return", "sharpe")
    nulls = {c: F.lit(None).cast("double") for c in ("sd_sharpe", "ci_low", "ci_high")}
    summary = per.agg(F.avg("sharpe").alias("m"), F.stddev_samp("sharpe").alias("s"), F.count("sharpe").alias("k"))
    half = F.lit(1.959963984540054) * F.col("s") / F.sqrt(F.col("k"))
    row0 = summary.select(
        F.lit(0).alias("repeat"), F.lit(None).cast("double").alias("cutoff"),
        F.lit(None).cast("double").alias("select_sharpe"), F.lit(None).cast("bigint").alias("n_loans"),
        F.lit(None).cast("double").alias("mean_return"), F.col("m").alias("sharpe"), F.col("s").alias("sd_sharpe"),
        (F.col("m") - half).alias("ci_low"), (F.col("m") + half).alias("ci_high"))
    return per.select("*", *[v.alias(k) for k, v in nulls.items()]).unionByName(row0)


# ---------------------------------------------------------------- strategy comparison


def strategy_results(loans: DataFrame, member: str = "strategies", loss: float = 1.0) -> DataFrame:
    """Portfolio results per strategy, from an array column naming the strategies that admit each loan.

    Each loan is exploded into its (few) strategies and one partial
    aggregation gives, per strategy: loans, invested amount, mean and
    population SD of expected return, mean risk-free rate, Sharpe (plain),
    observed default rate and the amount-weighted realised return (interest
    earned when repaid, ``-loss`` when defaulted).
    """
    x = loans.select("*", F.explode(member).alias("strategy"))
    realised = F.when(F.col("target") == 0, F.col("int_rate") / 100).otherwise(F.lit(-loss))
    amt = F.col("funded_amnt")
    g = x.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum(amt).alias("invested"),
        F.avg("ret").alias("mean_return"), F.stddev_pop("ret").alias("sd_return"), F.avg("rf").alias("mean_rf"),
        F.avg(F.col("target").cast("double")).alias("default_rate"),
        F.try_divide(F.sum(amt * realised), F.sum(F.when(realised.isNotNull(), amt))).alias("realized_return"))
    return g.withColumn("sharpe", portfolio.sharpe(F.col("mean_return"), F.col("mean_rf"), F.col("sd_return")))


def _mix_rows(results: DataFrame, source: str, shares: tuple[float, ...]) -> DataFrame:
    """Loan/treasury mixes of one strategy's portfolio: return s r + (1 - s) rf, risk s sd."""
    src = results.filter(F.col("strategy") == source)
    rows = []
    for s in shares:
        pct = int(round(s * 100))
        ret = F.lit(s) * F.col("mean_return") + F.lit(1 - s) * F.col("mean_rf")
        sd = F.lit(s) * F.col("sd_return")
        rows.append(src.select(
            F.lit(f"mix_{pct}").alias("strategy"), "n_loans", (F.col("invested") * F.lit(s)).alias("invested"),
            ret.alias("mean_return"), sd.alias("sd_return"), "mean_rf", "default_rate",
            (F.lit(s) * F.col("realized_return") + F.lit(1 - s) * F.col("mean_rf")).alias("realized_return"),
            portfolio.sharpe(ret, F.col("mean_rf"), sd).alias("sharpe")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _top_by(df: DataFrame, score: Column, n: int) -> DataFrame:
    """Loan ids of the n best scores (ties to the smaller id); at most n rows, so safe to broadcast."""
    return df.select("loan_id", score.alias("_s")).orderBy(F.col("_s").desc(), "loan_id").limit(n).select("loan_id")


def compare_strategies(spark: SparkSession, base: str, cutoffs=(0.10, 0.15, 0.20, 0.30), top_n: int = 100,
                       irr_quantiles=(0.5, 0.75), shares=(0.3, 0.5, 0.7)) -> DataFrame:
    """One row per selection rule over the labelled, priced loans, with portfolio results.

    Rules: p below each cutoff; the top n by return per unit of risk and by
    a return/safety blend; IRR at or above each IRR quantile; three selection
    methods (conservative: grade A-B and p < 0.10; balanced: p < 0.20 and
    expected return above risk-free; aggressive: expected return above
    risk-free); loan/treasury mixes of the 0.20 cutoff; and all loans.
    """
    from riskloom.operators.ordering import exact_quantiles
    from riskloom.plans.cashflows import irr_loans

    loans = priced_loans(spark, base, target=True)
    irr = irr_loans(spark, base).select("loan_id", "irr_annual")
    d = loans.join(irr, "loan_id", "left").cache()
    q = exact_quantiles(d, "irr_annual", list(irr_quantiles)).first()
    ratio = F.col("ret") / (F.col("p") + 0.01)
    blend = F.lit(0.3) * F.col("ret") + F.lit(0.7) * (1 - F.col("p"))
    top_ratio = _top_by(d, ratio, top_n).withColumn("_top_ratio", F.lit(True))
    top_blend = _top_by(d, blend, top_n).withColumn("_top_blend", F.lit(True))
    d = d.join(F.broadcast(top_ratio), "loan_id", "left").join(F.broadcast(top_blend), "loan_id", "left")
    rules: list[tuple[str, Column]] = [(f"cutoff_{c:.2f}", F.col("p") < c) for c in cutoffs]
    rules += [(f"top_{top_n}_ratio", F.col("_top_ratio").isNotNull()),
              (f"top_{top_n}_blend", F.col("_top_blend").isNotNull())]
    for i, qq in enumerate(irr_quantiles):
        cut = q[f"q{i}"]
        rules.append((f"irr_p{int(round(qq * 100))}", F.col("irr_annual") >= F.lit(cut) if cut is not None
                      else F.lit(False)))
    beats_rf = F.col("ret") > F.col("rf")
    rules += [("method_conservative", F.col("grade").isin("A", "B") & (F.col("p") < 0.10)),
              ("method_balanced", (F.col("p") < 0.20) & beats_rf),
              ("method_aggressive", beats_rf),
              ("all_loans", F.lit(True))]
    names = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    res = strategy_results(d.withColumn("strategies", names))
    res = res.unionByName(_mix_rows(res, "cutoff_0.20", shares))
    kind = F.regexp_extract(F.col("strategy"), r"^([a-z]+)", 1)
    return res.select("strategy", kind.alias("kind"), "n_loans", "invested", "mean_return", "sd_return", "sharpe",
                      "default_rate", "realized_return")


def loan_portfolio_decision(spark: SparkSession, base: str, lo: int = 5, hi: int = 94, scale: int = 100,
                            cap: float = 0.5, top_n: int = 100) -> DataFrame:
    """From model scores to an approval rule, judged on loans the choice never saw.

    A balanced logistic default model is fitted on training loans and scores
    the held-out loans.  Scores are rescaled so their mean equals the
    training default rate (clipped to [0, cap]), priced into expected returns
    against the term-matched risk-free yield, and the held-out loans are
    split in two by a hash draw: the cutoff with the best Sharpe is chosen on
    one half, and strategies (the chosen cutoff, fixed cutoffs, top n by
    return per risk, all loans) are compared on the other.  ``chosen`` marks
    the decision.
    """
    from riskloom.functions.exprs import first_digit_run, parse_month_year, percent_number
    from riskloom.plans import models
    from riskloom.plans.lending import monthly_risk_free
    from riskloom.plans.loan_prep import expected_return, loan_rows
    from riskloom.operators import rates
    from riskloom.sources.tables import read_table

    train, test = models._split(spark, base)
    train_rate = train.agg(F.avg("target")).first()[0]
    _, scored = models.fit_score(train, test, models.logistic())
    mean_p = scored.agg(F.avg("p")).first()[0] or 0.0
    factor = train_rate / mean_p if mean_p > 0 else 1.0
    extra = loan_rows(read_table(spark, base, "loan_book"), ["int_rate", "term", "issue_d", "funded_amnt", "grade"])
    extra = extra.select("loan_id", "grade", "funded_amnt", percent_number("int_rate").alias("int_rate"),
                         first_digit_run("term", 36).alias("term_months"), parse_month_year("issue_d").alias("issue_month"))
    d = scored.select("loan_id", "id_key", "target", F.col("p").alias("p_model")).join(extra, "loan_id")
    d = d.filter(F.col("issue_month").isNotNull() & F.col("int_rate").isNotNull())
    d = d.withColumn("p", F.least(F.greatest(F.col("p_model") * F.lit(factor), F.lit(0.0)), F.lit(cap)))
    d = d.withColumn("ret", expected_return(F.col("p"), F.col("int_rate")))
    d = rates.attach_risk_free(d, monthly_risk_free(spark, base))
    d = d.withColumn("_half", F.when(draw_uniform("id_key", 0, "decide") < 0.5, "choose").otherwise("judge")).cache()
    sweep = portfolio.optimize_sharpe_threshold(d.filter(F.col("_half") == "choose"), "p", "ret", "rf", lo, hi, scale)
    best = sweep.filter("best").select("cutoff").first()
    chosen_cut = best["cutoff"] if best is not None else 1.0
    judge = d.filter(F.col("_half") == "judge")
    top = _top_by(judge, F.col("ret") / (F.col("p") + 0.01), top_n).withColumn("_top", F.lit(True))
    judge = judge.join(F.broadcast(top), "loan_id", "left")
    rules = [("chosen_cutoff", F.col("p") < chosen_cut)]
    rules += [(f"cutoff_{c:.2f}", F.col("p") < c) for c in (0.10, 0.15, 0.20)]
    rules += [(f"top_{top_n}_ratio", F.col("_top").isNotNull()), ("all_loans", F.lit(True))]
    names = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    res = strategy_results(judge.withColumn("strategies", names))
    return res.select(
        "strategy", F.lit(float(chosen_cut)).alias("chosen_cutoff"), F.lit(float(factor)).alias("rescale_factor"),
        "n_loans", "invested", "mean_return", "sd_return", "sharpe", "default_rate", "realized_return",
        (F.col("strategy") == "chosen_cutoff").alias("chosen"))
