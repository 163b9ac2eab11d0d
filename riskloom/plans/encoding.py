"""Fitted encodings and scalings for loans: fitted on training loans, applied to all.

Training loans are those with u('split') < 0.8, a repeatable hash draw, so a
rerun or a retried task puts every loan in the same part.  Fitted state is a
one-row (or one-row-per-category) DataFrame joined back to the loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.exprs import hash_uniform
from riskloom.operators.selection import exact_quantiles_by
from riskloom.plans.loan_prep import ID_KEY, loan_rows, standard_target
from riskloom.sources.tables import nan_as_null, read_table
from riskloom.functions.aggs import attach_row


def _book(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loan_book")


def is_train(key: str = ID_KEY) -> Column:
    return hash_uniform(key, "split") < 0.8


def scaling_params(train: DataFrame, cols: list[str]) -> DataFrame:
    """Mean, population SD, min, max, median and quartiles of each column over training rows."""
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.avg(x).alias(f"{c}_mean"), F.stddev_pop(x).alias(f"{c}_sd"), F.min(x).alias(f"{c}_min"),
                 F.max(x).alias(f"{c}_max")]
    shares = {"q1": 0.25, "med": 0.5, "q3": 0.75}
    return attach_row(train.agg(*aggs), exact_quantiles_by(
        train, {f"{c}_{name}": (F.col(c), q) for c in cols for name, q in shares.items()}))


def _scaled(x: Column, centre: Column, spread: Column) -> Column:
    """(x - centre) / spread; 0 when the spread is zero; null stays null."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(spread == 0, F.lit(0.0)).otherwise((x - centre) / spread)


def standard_scale(x: Column, p: str) -> Column:
    return _scaled(x, F.col(f"{p}_mean"), F.col(f"{p}_sd"))


def minmax_scale(x: Column, p: str) -> Column:
    return _scaled(x, F.col(f"{p}_min"), F.col(f"{p}_max") - F.col(f"{p}_min"))


def robust_scale(x: Column, p: str) -> Column:
    return _scaled(x, F.col(f"{p}_med"), F.col(f"{p}_q3") - F.col(f"{p}_q1"))


def inverse_minmax(scaled: Column, p: str) -> Column:
    """Restores the original value from a min-max scaled one using the fitted bounds."""
    return scaled * (F.col(f"{p}_max") - F.col(f"{p}_min")) + F.col(f"{p}_min")


def numeric_scaling(spark: SparkSession, base: str) -> DataFrame:
    """Standard, min-max and robust scaling of loan amount and instalment fitted on training loans."""
    cols = ["loan_amnt", "installment"]
    d = loan_rows(_book(spark, base), cols, content=True)
    d = d.select("loan_id", ID_KEY, *[nan_as_null(F.col(c)).alias(c) for c in cols])
    params = scaling_params(d.filter(is_train()), cols)
    j = attach_row(d, params)
    return j.select("loan_id", *[standard_scale(F.col(c), c).alias(f"{c}_z") for c in cols],
                    *[minmax_scale(F.col(c), c).alias(f"{c}_mm") for c in cols],
                    *[robust_scale(F.col(c), c).alias(f"{c}_rb") for c in cols])


def scaling_audit(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of loan amount before and after standard scaling, for the train and test parts."""
    d = loan_rows(_book(spark, base), ["loan_amnt"]).select(
        ID_KEY, nan_as_null(F.col("loan_amnt")).alias("x"), F.when(is_train(), "train").otherwise("test").alias("split"))
    params = d.filter(F.col("split") == "train").agg(F.avg("x").alias("_m"), F.stddev_pop("x").alias("_s"))
    j = attach_row(d, params).withColumn("z", _scaled(F.col("x"), F.col("_m"), F.col("_s")))
    stacked = j.select("split", F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("x").alias("v")),
        F.struct(F.lit("scaled").alias("stage"), F.col("z").alias("v")))).alias("s")).select("split", "s.*")
    g = stacked.groupBy("split", "stage").agg(F.count("v").alias("n"), F.avg("v").alias("mean"),
                                              F.stddev_pop("v").alias("sd"), F.min("v").alias("min"),
                                              F.max("v").alias("max"))
    scaled = F.col("stage") == "scaled"
    return g.select("split", "stage", "n", "mean", "sd", "min", "max",
                    F.when(scaled, F.abs(F.col("mean"))).alias("mean_gap"),
                    F.when(scaled, F.abs(F.col("sd") - 1)).alias("sd_gap"))


def target_encoding(train: DataFrame, col: str, label: str, smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Per-value smoothed mean (n mean + m global) / (n + m) and the global mean, from training rows."""
    glob = train.agg(F.avg(label).alias("_global"))
    per = train.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"),
                                                                 F.avg(label).alias("_mean"))
    per = attach_row(per, glob).select(
        col, ((F.col("_n") * F.col("_mean") + smoothing * F.col("_global")) / (F.col("_n") + smoothing)).alias(f"{col}_te"))
    return per, glob


def target_encode_categories(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed default rate per state and per purpose, fitted on training loans; unseen values get the mean."""
    cols = ["addr_state", "purpose"]
    d = loan_rows(_book(spark, base), ["loan_status", *cols]).withColumn("target", standard_target())
    d = d.filter(F.col("target").isNotNull())
    train = d.filter(is_train())
    out = d
    glob = None
    for c in cols:
        per, glob = target_encoding(train, c, "target")
        out = out.join(per, c, "left")
    out = attach_row(out, glob)
    return out.select("loan_id", *[F.coalesce(F.col(f"{c}_te"), F.col("_global")).alias(f"{c}_te") for c in cols])
