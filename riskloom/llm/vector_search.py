"""Exact top-k inner-product search: tiled matrix products with partial selection, merged as a tree.

Queries are taken in blocks of bounded size, each sent to all tasks.  A task
multiplies one tile of vectors with one tile of queries at a time, keeps the
best candidates of every query and hands on one list per query tile.  Lists of
neighbouring tasks are then merged group by group until one is left, so no
task ever sees more than a fixed number of lists.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table

#: Queries sent to all tasks at once, queries and vectors in one product, lists merged by one task.
BLOCK_QUERIES = 65_536
TILE_QUERIES = 512
TILE_VECTORS = 4_096
FAN_IN = 16
_NONE = np.iinfo(np.int64).min
_LISTS = "tile int, node int, queries binary, ids binary, scores binary"


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row: higher score first, then smaller id."""
    order = np.lexsort((ids, np.where(scores == _NONE, np.inf, -scores.astype(float))), axis=-1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def _tile_scores(query_ids, queries, ids, vectors, k):
    """Best k of one tile of vectors (sorted by id) for one tile of queries."""
    n = len(ids)
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    if n > k:
        # Earlier positions win ties: they hold smaller ids.
        order = np.argpartition(-(scores * n - np.arange(n)), k - 1, axis=1)[:, :k]
    else:
        order = np.broadcast_to(np.arange(n), scores.shape)
    found = np.take_along_axis(scores, order, 1)
    return ids[order], np.where(np.isneginf(found), _NONE, np.nan_to_num(found, neginf=0).astype(np.int64))


def _matrices(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch by vector length, sorted by id."""
    ids, sizes = ids.to_numpy(zero_copy_only=False), np.diff(vectors.offsets.to_numpy())
    flat, first = vectors.values.to_numpy(zero_copy_only=False).astype(float), vectors.offsets.to_numpy()[:-1]
    out = {}
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        out[int(size)] = ids[rows], flat[first[rows][:, None] + np.arange(size)]
    return out


def top_k(queries: DataFrame, vectors: DataFrame, k: int, key: str = "id", vector: str = "vector") -> DataFrame:
    """The k highest inner products of each query with all vectors but its own: (query_id, rank, id, score).

    ``key`` is a whole number and ``vector`` an array of whole numbers (their
    products must stay below 2**53 / 4096 to be exact).  Ties go to the
    smaller id; a query with fewer candidates gets all of them.  Vectors of
    another length than the query's are no candidates.  A query id that occurs
    more than once is searched once, with its smallest vector.
    """
    spark = vectors.sparkSession
    base = vectors.select(F.col(key).cast("long").alias("i"), F.col(vector).alias("v"))
    asked = queries.select(F.col(key).cast("long").alias("i"), F.col(vector).alias("v")).groupBy("i").agg(F.min("v").alias("v"))
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    tasks = base.rdd.getNumPartitions()
    out = None
    for b in range(blocks):
        got = asked.filter(F.pmod(F.xxhash64("i"), F.lit(blocks)) == b).toArrow().combine_chunks()
        tiles = []
        if len(got):
            for qi, qv in _matrices(got["i"].chunk(0), got["v"].chunk(0)).values():
                tiles += [(qi[a : a + TILE_QUERIES], qv[a : a + TILE_QUERIES]) for a in range(0, len(qi), TILE_QUERIES)]
        found = _search(base, tiles, k, tasks)
        out = found if out is None else out.unionByName(found)
    return out if out is not None else spark.createDataFrame([], "query_id long, rank int, id long, score long")


def _search(base: DataFrame, tiles: list, k: int, tasks: int) -> DataFrame:
    def scan(batches):
        best = [None] * len(tiles)
        for batch in batches:
            for size, (ids, vectors) in _matrices(batch.column(0), batch.column(1)).items():
                for a in range(0, len(ids), TILE_VECTORS):
                    for t, (qi, qv) in enumerate(tiles):
                        if qv.shape[1] == size:
                            new = _tile_scores(qi, qv, ids[a : a + TILE_VECTORS], vectors[a : a + TILE_VECTORS], k)
                            best[t] = new if best[t] is None else _best(*(np.hstack(x) for x in zip(best[t], new)), k)
        node = TaskContext.get().partitionId()
        yield from (_row(t, node, tiles[t][0], *x) for t, x in enumerate(best) if x is not None)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        qi = np.frombuffer(rows[0]["queries"], np.int64)
        ids, scores = (np.hstack([np.frombuffer(r[c], np.int64).reshape(len(qi), -1) for r in rows]) for c in ("ids", "scores"))
        return pa.Table.from_batches([_row(rows[0]["tile"], rows[0]["node"], qi, *_best(ids, scores, k))])

    lists = base.mapInArrow(scan, _LISTS)
    while True:
        lists = lists.withColumn("node", F.floor(F.col("node") / FAN_IN).cast("int")).groupBy("tile", "node").applyInArrow(merge, _LISTS)
        tasks = -(-tasks // FAN_IN)
        if tasks <= 1:
            break

    def unpack(batches):
        for batch in batches:
            for r in batch.to_pylist():
                qi = np.frombuffer(r["queries"], np.int64)
                ids, scores = (np.frombuffer(r[c], np.int64).reshape(len(qi), -1) for c in ("ids", "scores"))
                real = scores != _NONE
                rank = np.broadcast_to(np.arange(1, ids.shape[1] + 1, dtype=np.int32), ids.shape)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[real]) for x in (np.broadcast_to(qi[:, None], ids.shape), rank, ids, scores)], ["query_id", "rank", "id", "score"])

    return lists.mapInArrow(unpack, "query_id long, rank int, id long, score long")


def _row(tile: int, node: int, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    packed = [[np.ascontiguousarray(x, np.int64).tobytes()] for x in (queries, ids, scores)]
    return pa.RecordBatch.from_arrays([pa.array([tile], pa.int32()), pa.array([node], pa.int32()), *[pa.array(x, pa.binary()) for x in packed]],
                                      ["tile", "node", "queries", "ids", "scores"])


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 most similar rows for every twentieth embedding, by inner product of the vectors in steps of 1/64."""
    whole = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = read_table(spark, sf_dir, "embeddings").filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", whole))
    steps = rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("v"))
    found = top_k(steps.filter(F.col("vec_id") % 20 == 0), steps, 20, "vec_id", "v")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
