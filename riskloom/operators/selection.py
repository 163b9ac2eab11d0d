"""Exact quantiles of many columns and groups at once, without holding all values in one task.

A mergeable sketch first gives a narrow range of values around each quantile.
A second pass then counts the distinct values inside that range and only the
number of rows on either side of it.  What a task has to sort is about one
value in 2,500 of a group's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.aggs import attach_row

#: The sketch's ranks are off by at most one row in this many.
ACCURACY = 10_000
#: Groups up to this number are sent to all tasks with their ranges; more are joined by key.
SMALL_GROUPS = 10_000


def exact_quantiles_by(df: DataFrame, wanted: dict[str, tuple[Column, float]], by: Sequence[str] = ()) -> DataFrame:
    """For each group one row with the quantiles ``wanted``: by name, a numeric expression and a share from 0 to 1.

    Quantiles between two values are interpolated; nulls do not count.  A null
    group is a group.  Without ``by`` there is exactly one row, null where a
    column has no values; groups without any value have no row.
    """
    places = range(len(wanted))
    rows = df.select(*by, *[x.cast("double").alias(f"_x{i}") for i, (x, _) in enumerate(wanted.values())])
    margin = 2 / ACCURACY
    near = [F.percentile_approx(f"_x{i}", [max(0.0, q - margin), min(1.0, q + margin)], ACCURACY).alias(f"_r{i}") for i, (_, q) in enumerate(wanted.values())]
    if by:
        keys = {c: f"_k{i}" for i, c in enumerate(by)}
        ranges = rows.groupBy(*by).agg(*near).withColumnsRenamed(keys).cache()
        small = ranges.limit(SMALL_GROUPS + 1).count() <= SMALL_GROUPS
        on = [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]
        rows = rows.join(F.broadcast(ranges) if small else ranges, on).drop(*keys.values())
    else:
        rows = attach_row(rows, rows.agg(*near))

    def placed(i: int) -> Column:
        """Which side of its range a value lies on, and the value itself within it."""
        x, low, high = F.col(f"_x{i}"), F.col(f"_r{i}")[0], F.col(f"_r{i}")[1]
        side = F.when(x < low, -1).when(x > high, 1).otherwise(0)
        return F.struct(F.lit(i).alias("i"), side.alias("side"), F.when(side == 0, x).alias("v"), x.alias("x"))

    counts = rows.select(*by, F.explode(F.array(*[placed(i) for i in places])).alias("p")).select(*by, "p.*").filter("x IS NOT NULL")
    counts = counts.groupBy(*by, "i", "side", "v").agg(F.count(F.lit(1)).alias("c"), F.min("x").alias("least"), F.max("x").alias("most"))
    whole = Window.partitionBy(*by, "i")
    upto = F.sum("c").over(whole.orderBy("side", "v").rowsBetween(Window.unboundedPreceding, 0))
    share = F.element_at(F.array(*[F.lit(float(q)) for _, q in wanted.values()]), F.col("i") + 1)
    ranked = counts.withColumn("upto", upto).withColumn("at", share * (F.sum("c").over(whole) - 1))
    missed = F.raise_error(F.lit("a quantile lies outside the range of its sketch")).cast("double")

    def value_at(rank: Column) -> Column:
        first = F.col("upto") - F.col("c")
        outside = F.when((F.col("side") < 0) & (rank == F.col("upto") - 1), F.col("most")).when((F.col("side") > 0) & (rank == first), F.col("least")).otherwise(missed)
        return F.max(F.when((first <= rank) & (rank < F.col("upto")), F.when(F.col("side") == 0, F.col("v")).otherwise(outside)))

    found = ranked.groupBy(*by, "i").agg(value_at(F.floor("at")).alias("low"), value_at(F.ceil("at")).alias("high"), F.max(F.col("at") - F.floor("at")).alias("part"))
    value = F.col("low") + (F.col("high") - F.col("low")) * F.col("part")
    return found.groupBy(*by).agg(*[F.max(F.when(F.col("i") == i, value)).alias(name) for i, name in enumerate(wanted)])
