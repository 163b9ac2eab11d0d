"""Correlation of all pairs of columns in one pass, with nulls left out pair by pair."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMS = "a int, b int, n double, x double, y double, xx double, yy double, xy double"


def pairwise_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_a, col_b, n, r) for every ordered pair of columns: Pearson's r over the ``n`` rows that have both values.

    Each task multiplies its rows, centred on the column means, into one small
    matrix per kind of sum; Spark adds these up.  A pair without spread in
    either column, or with fewer than two rows, has no r.  NaN counts as null.
    """
    cols = list(cols)
    rows = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in cols])
    means = np.array([m or 0.0 for m in rows.agg(*[F.avg(c) for c in cols]).first()])

    def multiply(batches):
        total = np.zeros((4, len(cols), len(cols)))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - means
            there = ~np.isnan(x)
            x, one = np.where(there, x, 0.0), there.astype(float)
            total += np.stack([one.T @ one, x.T @ one, (x * x).T @ one, x.T @ x])
        n, x, xx, xy = total
        a, b = np.indices(n.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(v.ravel()) for v in (a, b, n, x, x.T, xx, xx.T, xy)], names=[c.split()[0] for c in _SUMS.split(", ")])

    sums = rows.mapInArrow(multiply, _SUMS).groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")])
    n = F.col("n")
    spread = {c: F.col(c * 2) - F.col(c) ** 2 / n for c in "xy"}
    # Rounding leaves a trace of spread in constant columns.
    varies = (n >= 2) & (spread["x"] > 1e-12 * F.col("xx")) & (spread["y"] > 1e-12 * F.col("yy"))
    r = (F.col("xy") - F.col("x") * F.col("y") / n) / F.sqrt(spread["x"] * spread["y"])
    r = F.when(F.col("a") == F.col("b"), 1.0).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(names[F.col("a")].alias("col_a"), names[F.col("b")].alias("col_b"), n.cast("bigint").alias("n"), F.when(varies, r).alias("r"))
