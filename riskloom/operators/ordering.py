"""Exact global order statistics without a single-task window.

A window with no partition key (or a key with two values, such as a class
label) puts every row in one task.  These operators get the same exact answer
by splitting the order range into many buckets: a small table of per-bucket
totals gives each bucket's offset, and the row-level window runs inside each
bucket only.  Buckets hold about rows / buckets rows each, so the work spreads
over the cluster whatever the group sizes are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from riskloom.functions.aggs import attach_row

DEFAULT_BUCKETS = 1 << 14
# Value-ordered buckets come from a quantile sketch; 1,024 near-equal buckets keep its cost small.
VALUE_BUCKETS = 1 << 10


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    u: str,
    tiebreak: Sequence[str],
    buckets: int = DEFAULT_BUCKETS,
    position: str = "pos",
    size: str = "group_size",
) -> DataFrame:
    """0-based position of each row within ``group`` ordered by (``u``, *tiebreak), plus the group size.

    ``u`` must lie in [0, 1) (a hash-uniform draw), so equal-width buckets of
    it are balanced.
    """
    b = F.least(F.floor(F.col(u) * F.lit(buckets)).cast("int"), F.lit(buckets - 1))
    tagged = df.withColumn("_bkt", b)
    counts = tagged.groupBy(*group, "_bkt").agg(F.count(F.lit(1)).alias("_cnt"))
    wg = Window.partitionBy(*group).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *group, "_bkt",
        F.coalesce(F.sum("_cnt").over(wg), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*group)).alias(size),
    )
    wb = Window.partitionBy(*group, "_bkt").orderBy(F.col(u), *[F.col(c) for c in tiebreak])
    ranked = tagged.join(offsets, [*group, "_bkt"], "inner")
    return ranked.withColumn(position, F.col("_off") + F.row_number().over(wb) - 1).drop("_bkt", "_off")


def value_buckets(df: DataFrame, order: str, buckets: int, out: str = "_bkt") -> tuple[DataFrame, int]:
    """Adds ``out``: a bucket number that increases with ``order``, with buckets of similar row counts.

    Cut points are approximate quantiles of ``order`` (at most ``buckets`` - 1
    of them, collected to the driver), applied by ``Bucketizer``'s binary
    search.  Equal-width ranges would put most rows in a few buckets whenever
    one far outlier stretches the range.  Returns the frame and the number
    of buckets used.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(F.col(order).cast("double"), probs, 10 * buckets).alias("c")).first()["c"]
    inner = sorted({float(c) for c in (cuts or []) if c is not None and c == c})
    splits = [float("-inf"), *inner, float("inf")]
    tagged = Bucketizer(splits=splits, inputCol="_ord", outputCol="_b", handleInvalid="keep").transform(
        df.withColumn("_ord", F.col(order).cast("double")))
    return tagged.withColumn(out, F.col("_b").cast("int")).drop("_ord", "_b"), len(splits) - 1


def running_totals(
    df: DataFrame,
    order: str,
    sums: Sequence[str],
    descending: bool = True,
    buckets: int = VALUE_BUCKETS,
) -> DataFrame:
    """Inclusive running sums of ``sums`` along ``order`` (distinct values expected, one row each).

    Rows are split into value-ordered buckets of similar size
    (``value_buckets``); a small table of per-bucket totals gives each
    bucket's offset, and the row-level window runs inside each bucket only.
    Adds ``cum_<s>`` and ``before_<s>`` (exclusive) columns.
    """
    x = F.col(order)
    tagged, used = value_buckets(df, order, buckets)
    if descending:
        tagged = tagged.withColumn("_bkt", F.lit(used - 1) - F.col("_bkt"))
    per = tagged.groupBy("_bkt").agg(*[F.sum(s).alias(f"_b_{s}") for s in sums])
    wo = Window.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per.select("_bkt", *[F.coalesce(F.sum(f"_b_{s}").over(wo), F.lit(0)).alias(f"_o_{s}") for s in sums])
    ordered: Column = x.desc() if descending else x.asc()
    wi = Window.partitionBy("_bkt").orderBy(ordered).rowsBetween(Window.unboundedPreceding, 0)
    joined = tagged.join(F.broadcast(offsets), "_bkt", "inner")
    out = joined.withColumns({f"cum_{s}": F.col(f"_o_{s}") + F.sum(s).over(wi) for s in sums})
    out = out.withColumns({f"before_{s}": F.col(f"cum_{s}") - F.col(s) for s in sums})
    return out.drop("_bkt", *[f"_o_{s}" for s in sums])


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Linear-interpolated quantiles of ``value`` (nulls ignored), exact, as one row ``q<i>`` per entry of ``qs``.

    Values are first counted per distinct value (a map-side combined
    aggregate, so a value held by a third of the rows costs one row), then
    running counts over the distinct values locate the two order statistics
    around each quantile position.  No task ever holds all values.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    run = running_totals(counts, "_v", ["_c"], descending=False)
    n = F.sum("_c")
    # 0-based positions of the order statistics below and above q * (n - 1), per quantile.
    aggs = []
    totals = counts.agg(n.alias("_n"))
    picked = attach_row(run, totals)
    for i, q in enumerate(qs):
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        has = lambda p: (F.col("before__c") <= p) & (p < F.col("cum__c"))
        aggs += [
            F.max(F.when(has(lo), F.col("_v"))).alias(f"_lo{i}"),
            F.max(F.when(has(hi), F.col("_v"))).alias(f"_hi{i}"),
            F.first(pos - lo).alias(f"_fr{i}"),
        ]
    got = picked.agg(*aggs)
    return got.select(*[
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(f"q{i}")
        for i in range(len(qs))
    ])


def global_ntile(df: DataFrame, order: str, tiebreak: str, tiles: int, out: str = "tile",
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``ntile(tiles)`` over the whole table ordered by (``order``, ``tiebreak``), without a single-task window.

    Rows with equal ``order`` are ranked among themselves by equal-width
    ranges of the numeric ``tiebreak``, so a value shared by many rows still
    spreads over many tasks.  Tiles differ in size by at most one, the larger
    ones first, as with the SQL ``ntile`` function.
    """
    stats = df.agg(F.min(tiebreak).alias("_tmin"), F.max(tiebreak).alias("_tmax"), F.count(F.lit(1)).alias("_n"))
    tb = F.col(tiebreak).cast("double")
    span = (F.col("_tmax").cast("double") - F.col("_tmin").cast("double")) + F.lit(1.0)
    u = F.least((tb - F.col("_tmin").cast("double")) / span, F.lit(0.999999999))
    tagged = attach_row(df, stats).withColumn("_u", u)
    ranked = rank_within(tagged, [order], "_u", [tiebreak], buckets=buckets, position="_pos", size="_gsz")
    per = tagged.groupBy(order).agg(F.count(F.lit(1)).alias("_gc"))
    offs = running_totals(per, order, ["_gc"], descending=False).select(
        order, F.col("before__gc").alias("_goff"))
    r = ranked.join(offs, order).withColumn("_r", F.col("_goff") + F.col("_pos"))
    q = F.floor(F.col("_n") / tiles)
    rem = F.col("_n") - q * tiles
    big = rem * (q + 1)
    tile = F.when(F.col("_r") < big, F.floor(F.col("_r") / (q + 1)) + 1).otherwise(
        rem + F.floor((F.col("_r") - big) / q) + 1)
    return r.withColumn(out, tile.cast("int")).drop("_tmin", "_tmax", "_n", "_u", "_pos", "_gsz", "_goff", "_r")
