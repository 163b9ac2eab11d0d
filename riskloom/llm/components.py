"""Connected components of a graph whose edges are a table, by alternating star contraction."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import stored


#: Edges that one task joins into trees by itself.
PART_EDGES = 1_000_000


def _stars(batches):
    """Replaces the edges of one task by an edge from each node to the smallest one that they connect it to."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    names = pc.unique(pa.chunked_array([*table["a"].chunks, *table["b"].chunks]))
    names = names.take(pc.sort_indices(names))
    parent = list(range(len(names)))

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(*(pc.index_in(table[c], names).to_pylist() for c in "ab")):
        x, y = top(x), top(y)
        parent[max(x, y)] = min(x, y)
    roots = [top(x) for x in range(len(names))]
    below = [x for x, r in enumerate(roots) if x != r]
    yield pa.RecordBatch.from_arrays([names.take(pa.array(below, pa.int64())), names.take(pa.array([roots[x] for x in below], pa.int64()))], ["a", "b"])


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a and b) with a smaller node in its component: root is the smallest.

    Every million edges are first joined into stars by one task, which is all
    that a smaller graph needs.  In a larger one, rounds follow: each hangs the
    neighbours of every node onto the smallest one it knows, first those above
    it and then those below, until nothing moves.  The number of rounds grows
    with the logarithm of the largest component.
    """
    ordered = lambda df: df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    parts = edges.count() // PART_EDGES + 1
    known = stored(edges.select("a", "b").repartition(parts).mapInArrow(_stars, edges.select("a", "b").schema), "edges")
    if parts == 1:
        return known.select(F.col("a").alias("node"), F.col("b").alias("root"))
    known = stored(ordered(known), "edges")
    before = None
    while True:
        state = known.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return known.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        above = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        above = stored(ordered(above), "edges")
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        known = stored(ordered(below.unionByName(least.select("a", F.col("m").alias("b")))), "edges")
