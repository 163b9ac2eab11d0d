"""Small helpers shared by the corpus operators: adding columns from a text column, and scratch tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.session import checkpoint_dir


def add_text_columns(df: DataFrame, text: str, new: str, fn: Callable[[pa.Array], Sequence[pa.Array]]) -> DataFrame:
    """``df`` with the columns described by the DDL string ``new``, which ``fn`` computes from column ``text``.

    ``fn`` gets one Arrow batch of texts (nulls as empty strings) and returns
    one array per new column.  All other columns pass through in the same
    scan, so no join is needed afterwards.  A column of ``df`` whose name is
    taken by a new one is replaced.
    """
    added = StructType.fromDDL(new)
    names = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in names]
    through = df.select(*[F.col(f"`{c}`") for c in kept])
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))
    n = len(kept)

    def run(batches):
        for batch in batches:
            cols = fn(batch.column(n))
            yield pa.RecordBatch.from_arrays([*batch.columns[:n], *cols], names=[*kept, *added.names])

    return source.toDF(*kept, "_source_text").mapInArrow(run, StructType([*through.schema.fields, *added.fields]))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder and read back.

    Later steps that use it several times then neither repeat the work before
    it nor depend on one executor's disk.  Each call has a folder of its own,
    which lives as long as the cluster keeps its checkpoints.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
