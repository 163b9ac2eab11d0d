"""Cells and buckets: corpus-wide questions about hashes, asked with few and compact rows.

Documents are dealt into cells of a few megabytes of text.  A cell asks about
its hashes in packed arrays, one row for each bucket of the hash range; a
bucket sees what all cells sent for its range and answers each of them.  A
hash that fills a third of the corpus is one entry per cell, so no bucket
grows with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
_NULL_ID = -(1 << 63)


def dealt(docs: DataFrame, doc_id: str, text: str, times: int = 1) -> tuple[DataFrame, int]:
    """Documents as (cell, doc, text), and the number of buckets that suits their size; rows with one id share a cell.

    Cells are ``times`` as large as usual.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string"))).alias("n")).first()["n"] or 0
    cells = F.pmod(F.xxhash64(doc_id), F.lit(size // (times * CELL_BYTES) + 1)).cast("int")
    rows = docs.select(cells.alias("cell"), F.coalesce(F.col(doc_id).cast("long"), F.lit(_NULL_ID)).alias("doc"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return rows, size // BUCKET_BYTES + 1


def restored(doc: str = "doc"):
    """The document id that ``dealt`` was given (null ids have a stand-in)."""
    return F.when(F.col(doc) > _NULL_ID, F.col(doc))


def bucket_edges(sorted_hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where the hashes of each bucket start and end in a sorted array."""
    limits = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(sorted_hashes, limits), [len(sorted_hashes)]])


def one_text_column(table: pa.Table) -> pa.Array:
    """Column ``text`` of a cell as one array."""
    column = table["text"].combine_chunks()
    return column if isinstance(column, pa.Array) else column.chunk(0) if column.num_chunks else pa.array([], pa.string())


def packed(table: pa.Table, column: str, kind=np.uint64) -> np.ndarray:
    """All packed arrays of a column, one after the other."""
    return np.frombuffer(b"".join(table[column].to_pylist()), kind)
