"""Portfolio analytics over scored loans: Sharpe conventions and cutoff sweeps.

A cutoff sweep never rescans the loans per cutoff.  Each loan is assigned the
first grid cutoff that admits it, moments are aggregated per grid bucket (a
partial aggregation, so the shuffle carries one row per bucket and map task),
and running sums over the small grid give every cutoff's totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.exprs import grid_index_at_or_below, grid_index_below


def pop_sd(n: Column, s1: Column, s2: Column) -> Column:
    """Population SD from count, sum and sum of squares (null when n is 0)."""
    mean = F.try_divide(s1, n)
    var = F.try_divide(s2, n) - mean * mean
    return F.sqrt(F.greatest(var, F.lit(0.0)))


def samp_sd(n: Column, s1: Column, s2: Column) -> Column:
    """Sample SD from count, sum and sum of squares (null when n < 2)."""
    var = F.try_divide(s2 - F.try_divide(s1 * s1, n), n - 1)
    return F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def sharpe(mean: Column, rf: Column, sd: Column, convention: str = "plain") -> Column:
    """Sharpe ratio under a named convention.

    plain: (mean - rf) / SD, 0 when SD < 1e-6.
    capped10 / capped100: 0 when SD < 1e-10, clipped to +-10 or +-100.
    """
    excess = mean - rf
    if convention == "plain":
        return F.when(sd.isNull(), F.lit(None)).when(sd < 1e-6, F.lit(0.0)).otherwise(excess / sd)
    if convention in ("capped10", "capped100"):
        cap = 10.0 if convention == "capped10" else 100.0
        raw = F.when(sd < 1e-10, F.lit(0.0)).otherwise(excess / sd)
        return F.when(sd.isNull(), F.lit(None)).otherwise(F.least(F.greatest(raw, F.lit(-cap)), F.lit(cap)))
    raise ValueError(f"unknown Sharpe convention {convention!r}")


def cutoff_sweep(
    df: DataFrame,
    score: str,
    values: Sequence[str],
    lo: int,
    hi: int,
    scale: int,
    rule: str = "lt",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count, sums and sums of squares of ``values`` for every grid cutoff t = i / scale, i in [lo, hi].

    ``by`` repeats the sweep within each group (for example a resample
    number); the grid is then completed per group, so the running sums stay
    over small per-group tables.

    ``rule`` selects rows per cutoff: 'lt' score < t, 'le' score <= t, 'gt' score > t.
    Output columns: ``i``, ``cutoff``, ``n`` and ``s_<v>``, ``q_<v>`` per value.
    """
    spark: SparkSession = df.sparkSession
    x = F.col(score)
    if rule in ("lt", "le"):
        idx = grid_index_below(x, scale) if rule == "lt" else grid_index_at_or_below(x, scale)
        idx = F.greatest(idx, F.lit(lo))
        keep = idx <= F.lit(hi)
    elif rule == "gt":
        # Rows with score > t for all t up to the largest grid point below the score.
        idx = grid_index_at_or_below(x, scale) - 1
        idx = F.least(idx, F.lit(hi))
        keep = idx >= F.lit(lo)
    else:
        raise ValueError(rule)
    aggs = [F.count(F.lit(1)).alias("n_b")]
    for v in values:
        aggs += [F.sum(F.col(v)).alias(f"s_{v}_b"), F.sum(F.col(v) * F.col(v)).alias(f"q_{v}_b")]
    buckets = df.filter(x.isNotNull()).withColumn("i", idx).filter(keep).groupBy(*by, "i").agg(*aggs)
    grid = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("i"))
    if by:
        grid = buckets.select(*by).distinct().select(*by, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("i"))
    joined = grid.join(buckets, [*by, "i"], "left").fillna(0, subset=[c for c in buckets.columns if c.endswith("_b")])
    base = Window.partitionBy(*by) if by else Window
    if rule == "gt":
        w = base.orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    else:
        w = base.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    cols = [*[F.col(b) for b in by], F.col("i"), (F.col("i") / F.lit(float(scale))).alias("cutoff"),
            F.sum("n_b").over(w).alias("n")]
    for v in values:
        cols += [F.sum(f"s_{v}_b").over(w).alias(f"s_{v}"), F.sum(f"q_{v}_b").over(w).alias(f"q_{v}")]
    return joined.select(*cols)


def mark_first_max(df: DataFrame, metric: str, order: str = "cutoff", out: str = "best") -> DataFrame:
    """Flag the first row, by ``order``, holding the maximum of ``metric`` (nulls never win).

    Meant for small result tables such as a cutoff grid: the window has no
    partition key, so it runs in one task over the grid rows only.
    """
    w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col(order).asc())
    return df.withColumn(out, (F.row_number().over(w) == 1) & F.col(metric).isNotNull())


def optimize_sharpe_threshold(
    loans: DataFrame,
    score: str = "p",
    ret: str = "ret",
    rf: str = "rf",
    lo: int = 5,
    hi: int = 94,
    scale: int = 100,
    min_size: int = 10,
    rule: str = "lt",
    convention: str = "plain",
) -> DataFrame:
    """Size, mean, SD and Sharpe of the loans admitted at each cutoff, with the first maximum marked.

    Sharpe is null when no more than ``min_size`` loans are admitted.
    """
    sums = cutoff_sweep(loans, score, [ret, rf], lo, hi, scale, rule)
    n = F.col("n")
    mean = F.try_divide(F.col(f"s_{ret}"), n)
    sd = pop_sd(n, F.col(f"s_{ret}"), F.col(f"q_{ret}"))
    mean_rf = F.try_divide(F.col(f"s_{rf}"), n)
    out = sums.select(
        F.col("cutoff"),
        n.alias("n_loans"),
        mean.alias("mean_return"),
        sd.alias("sd_return"),
        F.when(n > F.lit(min_size), sharpe(mean, mean_rf, sd, convention)).alias("sharpe"),
    )
    return mark_first_max(out, "sharpe")
