"""Aggregate expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mode_of(value: Column, count: Column) -> Column:
    """Most frequent value from (value, count) rows; ties go to the smallest value."""
    return F.min_by(value, F.struct(-count, value))


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds every column of a one-row result (an aggregate) to each row of ``df`` as a typed literal.

    The one-row result is computed first and read back; its size is fixed by
    its column count, so attaching it moves no data with the rows of ``df``
    and needs no join.  An empty result attaches nulls.
    """
    rows = one_row.take(2)
    if len(rows) > 1:
        raise ValueError("attach_row expects a result with at most one row")
    row = rows[0] if rows else None
    return df.withColumns({
        f.name: F.lit(None if row is None else row[f.name]).cast(f.dataType) for f in one_row.schema.fields
    })
