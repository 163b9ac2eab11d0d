"""Profiling and statistics jobs over the loan book (and the other raw tables).

Every statistic is one aggregate pass with all columns batched together, so
the number of jobs does not grow with the number of columns.  Small results
(a k x k correlation matrix, a pair list) are finished inside a Pandas UDF
over the aggregated rows, never over loan rows.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskloom.functions.aggs import mode_of
from riskloom.functions.distributions import t_two_sided_p
from riskloom.operators.crossproducts import pairwise_correlation
from riskloom.operators.ordering import running_totals
from riskloom.operators.selection import exact_quantiles_by
from riskloom.plans.hotel import bookings
from riskloom.functions.exprs import hash_uniform
from riskloom.plans.loan_prep import ID_KEY, loan_rows, standard_target
from riskloom.sources.tables import nan_as_null, read_table
from riskloom.functions.aggs import attach_row


def _book(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loan_book")


def _labelled(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    d = loan_rows(_book(spark, base), ["loan_status", *cols]).withColumn("target", standard_target())
    d = d.filter(F.col("target").isNotNull())
    return d.withColumns({c: nan_as_null(F.col(c)) for c in cols})


def _missing(field) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_profile(spark: SparkSession, base: str) -> DataFrame:
    """Present and missing counts, missing percent and a level per column of the raw export."""
    book = _book(spark, base)
    row = book.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(_missing(f)).alias(f"m_{i}") for i, f in enumerate(book.schema.fields)])
    structs = [F.struct(F.lit(f.name).alias("column"), F.col(f"m_{i}").alias("missing"))
               for i, f in enumerate(book.schema.fields)]
    long = row.select("_rows", F.explode(F.array(*structs)).alias("s")).select("_rows", "s.*")
    pct = 100 * F.col("missing") / F.col("_rows")
    return long.select("column", (F.col("_rows") - F.col("missing")).alias("present"), "missing", pct.alias("missing_pct"),
                       F.when(pct > 50, "high").when(pct > 10, "moderate").otherwise("low").alias("level"))


def box_stats(df: DataFrame, group: Column, value: Column, source: str) -> DataFrame:
    x = F.col("x")
    rows = df.select(group.cast("string").alias("grp"), value.alias("x"))
    stats = rows.groupBy("grp").agg(F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"),
                                    F.min(x).alias("min"), F.max(x).alias("max"))
    quarters = exact_quantiles_by(rows, {"q1": (x, 0.25), "median": (x, 0.5), "q3": (x, 0.75)}, ["grp"])
    quarters = quarters.withColumnRenamed("grp", "_grp")
    return stats.join(quarters, F.col("grp").eqNullSafe(F.col("_grp")), "left").select(
        F.lit(source).alias("source"), "grp", "count", "mean", "sd", "min", "q1", "median", "q3", "max")


def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot statistics of room rate per hotel and of loan amount per grade."""
    h = box_stats(bookings(spark, base), F.col("hotel"), nan_as_null(F.col("adr")), "adr")
    lo = loan_rows(_book(spark, base), ["grade", "loan_amnt"])
    loans = box_stats(lo, F.col("grade"), nan_as_null(F.col("loan_amnt")), "loan_amnt")
    return h.unionByName(loans).withColumn("sd", F.when(F.col("count") >= 2, F.col("sd")))


def categorical_summary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct count, mode and the mode's share of all loans for each text column."""
    book = _book(spark, base)
    cols = [f.name for f in book.schema.fields if isinstance(f.dataType, StringType)
            and f.name not in ("id", "desc", "emp_title")]
    d = loan_rows(book, cols, content=True)
    total = d.agg(F.count(F.lit(1)).alias("_n"))
    stacked = d.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                                           for c in cols])).alias("s")).select("s.*")
    counts = stacked.groupBy("column", "value").count()
    present = counts.filter(F.col("value").isNotNull()).groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"), mode_of(F.col("value"), F.col("count")).alias("mode"),
        F.max("count").alias("_mc"))
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    out = attach_row(names.join(present, "column", "left"), total)
    return out.select("column", F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"), "mode",
                      (F.col("_mc") / F.col("_n")).alias("mode_share"))


def table_quality(df: DataFrame, name: str) -> DataFrame:
    """Rows, columns by type, complete rows, missing-cell percent and repeated rows of one table."""
    fields = df.schema.fields
    numeric = sum(isinstance(f.dataType, NumericType) for f in fields)
    text = sum(isinstance(f.dataType, StringType) for f in fields)
    missing_cells = sum(F.when(_missing(f), 1).otherwise(0) for f in fields)
    stats = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing_cells == 0).alias("complete_rows"),
                   F.sum(missing_cells).alias("_cells"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    return attach_row(stats, distinct).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(fields)).alias("columns"),
        F.lit(numeric).alias("numeric_columns"), F.lit(text).alias("text_columns"), "complete_rows",
        (100.0 * F.col("_cells") / (F.col("rows") * len(fields))).alias("missing_pct"),
        (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"))


def dataset_quality(spark: SparkSession, base: str) -> DataFrame:
    """One quality row for each raw table: loans, bookings and the survey."""
    parts = [table_quality(read_table(spark, base, t), t) for t in ("loan_book", "hotel_bookings", "marriage_survey")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- correlation


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every pair of numeric loan columns with pairwise deletion."""
    cols = ["loan_amnt", "funded_amnt", "installment", "annual_inc", "dti", "revol_bal", "open_acc", "total_acc",
            "fico_range_low", "mths_since_last_delinq"]
    d = loan_rows(_book(spark, base), cols, content=True)
    d = d.select(*[nan_as_null(F.col(c)).alias(c) for c in cols])
    return pairwise_correlation(d, cols)


def spearman_with_binary(df: DataFrame, feature: str, label: str) -> DataFrame:
    """Spearman correlation of a feature with a 0/1 label from per-value counts (no row-level sort).

    Average ranks of the feature come from running totals over its distinct
    values; the label's ranks are the two tie-group midpoints.
    """
    per = df.groupBy(F.col(feature).alias("v")).agg(F.count(F.lit(1)).cast("double").alias("cnt"),
                                                    F.sum(F.col(label)).cast("double").alias("pos"))
    run = running_totals(per, "v", ["cnt"], descending=False)
    rx = F.col("before_cnt") + (F.col("cnt") + 1) / 2
    tot = per.agg(F.sum("cnt").alias("tot_n"), F.sum("pos").alias("tot_pos"))
    j = attach_row(run, tot)
    n0 = F.col("tot_n") - F.col("tot_pos")
    ry0, ry1 = (n0 + 1) / 2, n0 + (F.col("tot_pos") + 1) / 2
    s = j.agg(F.first("tot_n").alias("nn"), F.first("tot_pos").alias("np"),
              F.sum(F.col("cnt") * rx).alias("sx"), F.sum(F.col("cnt") * rx * rx).alias("sxx"),
              F.sum(rx * (F.col("pos") * ry1 + (F.col("cnt") - F.col("pos")) * ry0)).alias("sxy"),
              F.first(ry0).alias("ry0"), F.first(ry1).alias("ry1"))
    nn, npos = F.col("nn"), F.col("np")
    sy = (nn - npos) * F.col("ry0") + npos * F.col("ry1")
    syy = (nn - npos) * F.col("ry0") ** 2 + npos * F.col("ry1") ** 2
    num = nn * F.col("sxy") - F.col("sx") * sy
    den = F.sqrt((nn * F.col("sxx") - F.col("sx") ** 2) * (nn * syy - sy * sy))
    return s.select(F.lit(feature).alias("feature"), F.when(den > 0, num / den).alias("spearman"))


def _t_p(r: Column, n: Column) -> Column:
    t = r * F.sqrt((n - 2) / (1 - r * r))
    return F.when(F.abs(r) >= 1, F.lit(0.0)).when(n > 2, t_two_sided_p(t, n - 2))


VOTE_FEATURES = ["loan_amnt", "installment", "annual_inc", "dti", "revol_bal", "fico_range_low", "open_acc",
                 "inq_last_6mths"]


def target_correlation(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    """Pearson and Spearman correlation of loan features with default, with p-values, ranked by |r|."""
    cols = list(cols or VOTE_FEATURES)
    d = _labelled(spark, base, cols)
    pear = d.agg(*[x for c in cols for x in (F.count(F.col(c)).alias(f"n_{c}"), F.corr(c, "target").alias(f"r_{c}"))])
    pear = pear.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").alias("n"),
                                                    F.col(f"r_{c}").alias("pearson")) for c in cols])).alias("s"))
    pear = pear.select("s.*").withColumn("pearson", F.when(~F.isnan("pearson"), F.col("pearson")))
    sp = None
    for c in cols:
        one = spearman_with_binary(d.filter(F.col(c).isNotNull()), c, "target")
        sp = one if sp is None else sp.unionByName(one)
    out = pear.join(sp, "feature", "left")
    out = out.withColumn("pearson_p", _t_p(F.col("pearson"), F.col("n"))).withColumn(
        "spearman_p", _t_p(F.col("spearman"), F.col("n")))
    sig = F.coalesce(F.col("pearson_p") < 0.05, F.lit(False)) | F.coalesce(F.col("spearman_p") < 0.05, F.lit(False))
    w = Window.orderBy(F.abs(F.col("pearson")).desc_nulls_last(), F.col("feature"))
    return out.select("feature", "n", "pearson", "pearson_p", "spearman", "spearman_p", sig.alias("significant"),
                      F.row_number().over(w).cast("int").alias("rank"))


def mutual_information(spark: SparkSession, base: str, bins: int = 10, threshold: float = 0.01,
                       cols: list[str] | None = None) -> DataFrame:
    """Binned mutual information (nats) between each numeric loan feature and default."""
    cols = list(cols or ["loan_amnt", "installment", "annual_inc", "dti", "revol_bal", "fico_range_low"])
    d = _labelled(spark, base, cols)
    rng = d.agg(*[x for c in cols for x in (F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}"))])
    j = attach_row(d, rng)
    structs = []
    for c in cols:
        lo, hi = F.col(f"lo_{c}"), F.col(f"hi_{c}")
        b = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.floor((F.col(c) - lo) / (hi - lo) * bins), F.lit(bins - 1)))
        structs.append(F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNotNull(), b.cast("int")).alias("b")))
    cells = j.select("target", F.explode(F.array(*structs)).alias("s")).select("s.*", "target").filter(
        F.col("b").isNotNull()).groupBy("feature", "b", "target").count()
    n = F.sum("count").over(Window.partitionBy("feature"))
    pb = F.sum("count").over(Window.partitionBy("feature", "b"))
    py = F.sum("count").over(Window.partitionBy("feature", "target"))
    terms = cells.select("feature", (F.col("count") / n).alias("pxy"), (pb / n).alias("px"), (py / n).alias("py"))
    mi = terms.groupBy("feature").agg(F.sum(F.col("pxy") * F.log(F.col("pxy") / (F.col("px") * F.col("py")))).alias("mi"))
    return mi.select("feature", "mi", (F.col("mi") >= threshold).alias("keep"))


def _cov_row(d: DataFrame, cols: list[str]) -> DataFrame:
    pairs = list(itertools.combinations_with_replacement(range(len(cols)), 2))
    return d.agg(*[F.covar_samp(cols[i], cols[j]).alias(f"c_{i}_{j}") for i, j in pairs])


def variance_inflation(spark: SparkSession, base: str) -> DataFrame:
    """VIF of each numeric loan feature: the diagonal of the inverse correlation matrix."""
    cols = ["loan_amnt", "installment", "annual_inc", "dti", "revol_bal", "open_acc", "total_acc"]
    d = loan_rows(_book(spark, base), cols, content=True).select(*[nan_as_null(F.col(c)).alias(c) for c in cols])
    d = d.dropna(subset=cols)
    k = len(cols)

    def finish(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                cov = np.zeros((k, k))
                for i in range(k):
                    for j in range(i, k):
                        cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
                sd = np.sqrt(np.diag(cov))
                corr = cov / np.outer(sd, sd)
                try:
                    inv = np.linalg.inv(corr)
                    vif = np.diag(inv)
                    r2 = 1 - 1 / vif
                except np.linalg.LinAlgError:
                    vif = np.full(k, np.nan)
                    r2 = np.ones(k)
                yield pd.DataFrame({"feature": cols, "r2": r2,
                                    "vif": [None if (not np.isfinite(v) or r >= 1 - 1e-12) else v
                                            for v, r in zip(vif, r2)]})

    return _cov_row(d, cols).mapInPandas(finish, "feature string, r2 double, vif double")


def prune_features(spark: SparkSession, base: str, protected=("loan_amnt",), corr_limit: float = 0.95,
                   var_limit: float = 0.01) -> DataFrame:
    """Drop near-constant candidates, then one of each highly correlated pair (the lower-variance one)."""
    cols = ["loan_amnt", "funded_amnt", "installment", "annual_inc", "dti", "revol_bal", "fico_range_low",
            "fico_range_high", "open_acc", "total_acc", "pub_rec"]
    d = loan_rows(_book(spark, base), cols, content=True).select(*[nan_as_null(F.col(c)).alias(c) for c in cols])
    pairs = pairwise_correlation(d, cols)
    variances = d.agg(*[F.var_samp(c).alias(c) for c in cols])
    stats = pairs.filter(F.col("col_a") < F.col("col_b")).groupBy().agg(
        F.collect_list(F.struct("col_a", "col_b", "r")).alias("pairs"))
    stats = attach_row(stats, variances)
    protected = set(protected)

    def finish(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                var = {c: row[c] for c in cols}
                reason: dict[str, str | None] = {c: None for c in cols}
                for c in cols:
                    if var[c] is None or not np.isfinite(var[c]) or var[c] < var_limit:
                        reason[c] = "low_variance"
                corr = {(p["col_a"], p["col_b"]): p["r"] for p in row["pairs"]}
                for i, a in enumerate(cols):
                    for b in cols[i + 1:]:
                        r = corr.get((a, b), corr.get((b, a)))
                        if r is None or not np.isfinite(r) or abs(r) <= corr_limit:
                            continue
                        if reason[a] is not None or reason[b] is not None:
                            continue
                        if a in protected:
                            drop, keep = b, a
                        elif b in protected:
                            drop, keep = a, b
                        else:
                            drop, keep = (a, b) if var[a] < var[b] else (b, a)
                        reason[drop] = f"correlated_with_{keep}"
                yield pd.DataFrame({"feature": cols, "kept": [reason[c] is None for c in cols],
                                    "reason": [reason[c] for c in cols]})

    return stats.mapInPandas(finish, "feature string, kept boolean, reason string")


def leakage_audit(spark: SparkSession, base: str, ratio_limit: float = 1.5) -> DataFrame:
    """Warn when post-outcome columns correlate with default far more than approval-time columns."""
    post = ["recoveries", "total_pymnt", "total_rec_prncp", "out_prncp", "last_pymnt_amnt"]
    approval = ["loan_amnt", "installment", "annual_inc", "dti", "fico_range_low"]
    d = _labelled(spark, base, post + approval)
    row = d.agg(*[F.corr(c, "target").alias(c) for c in post + approval])

    def mean_abs(cs):
        vals = [F.when(~F.isnan(F.col(c)), F.abs(F.col(c))) for c in cs]
        total = sum(F.coalesce(v, F.lit(0.0)) for v in vals)
        count = sum(F.when(v.isNotNull(), 1).otherwise(0) for v in vals)
        return total / count

    out = row.select(mean_abs(post).alias("post_mean_abs"), mean_abs(approval).alias("approval_mean_abs"))
    return out.select("post_mean_abs", "approval_mean_abs",
                      (F.col("post_mean_abs") / F.col("approval_mean_abs")).alias("ratio"),
                      (F.col("post_mean_abs") > ratio_limit * F.col("approval_mean_abs")).alias("warning"))


# ---------------------------------------------------------------- outliers


def outlier_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with the quartiles, mean, population SD and median of each column."""
    quarters = {f"{name}_{c}": (F.col(c), q) for c in cols for name, q in (("q1", 0.25), ("med", 0.5), ("q3", 0.75))}
    moments = [x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]
    return attach_row(df.agg(*moments), exact_quantiles_by(df, quarters))


def outlier_flag_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Adds <c>_iqr, <c>_z and <c>_mad flags (null values never flagged)."""
    st = outlier_stats(df, cols)
    j = attach_row(df, st)
    dev = j.select("*", *[F.abs(F.col(c) - F.col(f"med_{c}")).alias(f"_dev_{c}") for c in cols])
    mad = exact_quantiles_by(dev, {f"mad_{c}": (F.col(f"_dev_{c}"), 0.5) for c in cols})
    out = attach_row(dev, mad)
    flags = {}
    for c in cols:
        x = F.col(c)
        q1, q3 = F.col(f"q1_{c}"), F.col(f"q3_{c}")
        iqr = q3 - q1
        flags[f"{c}_iqr"] = F.coalesce((x < q1 - 1.5 * iqr) | (x > q3 + 1.5 * iqr), F.lit(False))
        flags[f"{c}_z"] = F.coalesce(F.abs(x - F.col(f"m_{c}")) > 3 * F.col(f"s_{c}"), F.lit(False))
        m = F.col(f"mad_{c}")
        flags[f"{c}_mad"] = F.coalesce(F.when(m != 0, F.abs(0.6745 * (x - F.col(f"med_{c}")) / m) > 3.5), F.lit(False))
    return out.withColumns(flags)


def outlier_flags(spark: SparkSession, base: str) -> DataFrame:
    """IQR, z-score and modified z-score flags for loan amount and income."""
    cols = ["loan_amnt", "annual_inc"]
    d = loan_rows(_book(spark, base), cols, content=True).select(
        "loan_id", *[nan_as_null(F.col(c)).alias(c) for c in cols])
    f = outlier_flag_columns(d, cols)
    return f.select("loan_id", *[f"{c}_{m}" for c in cols for m in ("iqr", "z", "mad")])


def outlier_method_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Count and percent flagged per column and method, with columns above 5% marked."""
    cols = ["loan_amnt", "annual_inc", "revol_bal", "installment"]
    d = loan_rows(_book(spark, base), cols, content=True).select(*[nan_as_null(F.col(c)).alias(c) for c in cols])
    f = outlier_flag_columns(d, cols)
    aggs = []
    for c in cols:
        aggs.append(F.count(F.col(c)).alias(f"p_{c}"))
        aggs += [F.count_if(F.col(f"{c}_{m}")).alias(f"f_{c}_{m}") for m in ("iqr", "z", "mad")]
    row = f.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.lit(m).alias("method"), F.col(f"p_{c}").alias("present"),
                        F.col(f"f_{c}_{m}").alias("flagged")) for c in cols for m in ("iqr", "z", "mad")]
    long = row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    pct = F.when(F.col("present") > 0, 100 * F.col("flagged") / F.col("present"))
    return long.select("column", "method", "present", "flagged", pct.alias("pct"),
                       F.coalesce(pct > 5, F.lit(False)).alias("high"))


def feature_vote(spark: SparkSession, base: str, top_n: int = 5, cols: list[str] | None = None) -> DataFrame:
    """Features ranked by how many top-``top_n`` lists name them, with a tier per vote count.

    Lists: |Pearson| and |Spearman| correlation with default, binned mutual
    information, and the impurity importance of a random forest fitted on
    training loans.  Tiers: 3 or more votes core, 2 supporting, 1 candidate,
    0 weak.  Each list is a small per-feature table, ranked in one task.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier

    from riskloom.plans.models import prep_stages

    cols = list(cols or VOTE_FEATURES)
    corr = target_correlation(spark, base, cols).select("feature", "pearson", "spearman")
    mi = mutual_information(spark, base, cols=cols).select("feature", "mi")
    d = _labelled(spark, base, cols).filter(hash_uniform(ID_KEY, "split") < 0.8)
    rf = RandomForestClassifier(featuresCol="features", labelCol="target", numTrees=50, maxDepth=8, seed=42)
    model = Pipeline(stages=[*prep_stages(d, cols, scaler="none"), rf]).fit(d).stages[-1]
    imp = spark.createDataFrame(list(zip(cols, model.featureImportances.toArray().tolist())),
                                "feature string, importance double")
    scores = corr.join(mi, "feature", "full").join(imp, "feature", "full")
    lists = {"pearson": F.abs("pearson"), "spearman": F.abs("spearman"), "mutual_information": F.col("mi"),
             "forest_importance": F.col("importance")}
    for name, value in lists.items():
        w = Window.orderBy(value.desc_nulls_last(), F.col("feature"))
        scores = scores.withColumn(f"rank_{name}", F.when(value.isNotNull(), F.row_number().over(w)))
    named = F.array_compact(F.array(*[F.when(F.col(f"rank_{n}") <= top_n, F.lit(n)) for n in lists]))
    mean_rank = sum(F.coalesce(F.col(f"rank_{n}"), F.lit(len(cols))) for n in lists) / F.lit(float(len(lists)))
    out = scores.select("feature", F.size(named).cast("int").alias("votes"), named.alias("lists"),
                        mean_rank.alias("mean_rank"))
    tier = (F.when(F.col("votes") >= 3, "core").when(F.col("votes") == 2, "supporting")
            .when(F.col("votes") == 1, "candidate").otherwise("weak"))
    w = Window.orderBy(F.col("votes").desc(), F.col("mean_rank"), F.col("feature"))
    return out.withColumn("tier", tier).withColumn("rank", F.row_number().over(w).cast("int"))
