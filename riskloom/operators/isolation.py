"""Isolation forest for one numeric column.

Fitting follows the usual recipe: every tree is grown on a small subsample
(``sample_size`` rows, 256 by default) by splitting at a uniform point between
the node's minimum and maximum until a value is isolated or the depth limit
log2(sample_size) is reached.  The subsamples are drawn in Spark by a hash of
(row key, tree), so only trees x sample_size values ever reach the driver, a
bound that does not grow with the table.

With a single column, a tree cuts the number line into intervals, and the
path length of a value depends only on the interval it falls in.  The forest
is therefore a step function of the value: sorted breakpoints and the mean
path length between them.  Scoring a row is a binary search in a vectorised
UDF, and equal values always get equal scores.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riskloom.functions.exprs import draw_uniform

EULER_GAMMA = 0.5772156649015329


def average_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def _grow(values: np.ndarray, depth: int, limit: int, rng: np.random.Generator,
          cuts: list[float], lengths: list[float]) -> None:
    """Append the tree's breakpoints and leaf path lengths, left to right."""
    lo, hi = (values.min(), values.max()) if values.size else (0.0, 0.0)
    if depth >= limit or values.size <= 1 or lo == hi:
        lengths.append(depth + average_path(values.size))
        return
    split = rng.uniform(lo, hi)
    if split <= lo:
        split = np.nextafter(lo, hi)
    _grow(values[values < split], depth + 1, limit, rng, cuts, lengths)
    cuts.append(float(split))
    _grow(values[values >= split], depth + 1, limit, rng, cuts, lengths)


def forest_profile(samples: list[np.ndarray], sample_size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Union breakpoints and the mean path length on each of the resulting intervals.

    Interval j is [cuts[j-1], cuts[j]) (open at the ends), matching values >= split going right.
    """
    limit = int(math.ceil(math.log2(max(sample_size, 2))))
    trees = []
    for t, vals in enumerate(samples):
        rng = np.random.default_rng(seed + t)
        cuts: list[float] = []
        lengths: list[float] = []
        _grow(np.asarray(vals, dtype=float), 0, limit, rng, cuts, lengths)
        trees.append((np.asarray(cuts), np.asarray(lengths)))
    all_cuts = np.unique(np.concatenate([c for c, _ in trees])) if trees else np.array([])
    # A point inside every elementary interval, used to read each tree's step value there.
    probes = np.concatenate([[all_cuts[0] - 1.0] if all_cuts.size else [0.0], all_cuts])
    total = np.zeros(probes.size)
    for cuts, lengths in trees:
        total += lengths[np.searchsorted(cuts, probes, side="right")]
    return all_cuts, total / max(len(trees), 1)


def isolation_scores(df: DataFrame, key: str, value: str, trees: int = 100, sample_size: int = 256,
                     seed: int = 42, out: str = "score") -> DataFrame:
    """Adds the anomaly score 2^(-E[h(x)] / c(sample_size)) of ``value`` (null for null values).

    Tree t is grown on the ``sample_size`` rows with the smallest hash draw
    for (key, t).  Candidates are first thinned by a draw threshold sized so
    that each tree keeps a few times ``sample_size`` rows, then cut to the
    exact smallest draws per tree; only that bounded sample is collected.
    """
    rows = df.filter(F.col(value).isNotNull()).select(key, value)
    n = rows.count()
    if n == 0:
        return df.withColumn(out, F.lit(None).cast("double"))
    psi = min(sample_size, n)
    keep = min(1.0, 4.0 * psi / n + 1e-9)
    draws = F.transform(F.sequence(F.lit(1), F.lit(trees)),
                        lambda t: F.struct(t.alias("t"), draw_uniform(key, t, "iforest", seed).alias("u")))
    cand = rows.select(value, F.explode(F.filter(draws, lambda d: d["u"] < F.lit(keep))).alias("d"))
    cand = cand.select(value, "d.t", "d.u")
    w = Window.partitionBy("t").orderBy("u")
    picked = cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= psi)
    got = picked.groupBy("t").agg(F.collect_list(value).alias("v")).collect()
    by_tree = {r["t"]: np.asarray(r["v"], dtype=float) for r in got}
    samples = [by_tree.get(t, np.array([])) for t in range(1, trees + 1)]
    cuts, mean_len = forest_profile(samples, psi, seed)
    norm = average_path(psi) or 1.0

    @pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        idx = np.searchsorted(cuts, x.to_numpy(dtype=float), side="right")
        s = np.power(2.0, -mean_len[idx] / norm)
        return pd.Series(np.where(x.isna().to_numpy(), np.nan, s))

    return df.withColumn(out, F.when(F.col(value).isNotNull(), score(F.col(value).cast("double"))))


def flag_top_share(df: DataFrame, score: str, share: float, out: str = "flagged") -> DataFrame:
    """Flags rows whose score reaches the exact (1 - share) quantile; ties at the cut are all flagged."""
    from riskloom.operators.ordering import exact_quantiles

    cut = exact_quantiles(df.select(score), score, [1.0 - share]).first()["q0"]
    flag: Column = F.col(score) >= F.lit(cut) if cut is not None else F.lit(False)
    return df.withColumn(out, F.coalesce(flag, F.lit(False)))
