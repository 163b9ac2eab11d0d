"""Positions of rows within their group, also where one group holds most of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import stored


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0, along ``order`` within ``group``), ``members``, the size of the group, and ``leader``.

    The leader is the group's smallest value of the first column of ``order``,
    null only where the group has no other.  ``group`` must not be null.  The
    table is sorted as a whole over ranges of (group, order), so large groups
    span many tasks.  A count per range and group then gives each range its
    offset.  Nulls come first; rows that are equal in ``order`` get
    neighbouring places.
    """
    line = [group, *order, "_tie"]
    parted = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*line).sortWithinPartitions(*line).drop("_tie")
    parted = stored(parted.select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_at")), "sorted")
    counts = parted.groupBy("_range", group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"), F.min(order[0]).alias("_least"))
    whole = Window.partitionBy(group)
    offsets = counts.select(
        "_range", group, (F.coalesce(F.sum("_n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_n").over(whole).alias("members"), F.min("_least").over(whole).alias("leader"))
    return parted.join(offsets, ["_range", group]).withColumn("place", F.col("_at") + F.col("_offset")).drop("_range", "_at", "_offset")
