"""A hash tree over a dataset, so that any row can be checked against one published root.

Rows are leaves.  The leaves of a group (say, a source) form a tree whose
nodes have up to ``width`` children; the roots of all groups form one more tree
on top.  Trees grow level by level: the first node of each run of siblings
computes the places of the others, an equijoin brings their digests, and the
first node emits the parent.  No step needs a whole tree, level or group in
one task.  Proofs come down the same levels: what leads from a node to the root
is found once and shared by all nodes below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import stored
from riskloom.llm.positions import numbered

WIDTH = 16


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(digest: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, digest, lambda at, s: F.sha2(F.concat(s["before"], at, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _step(children: Column, slot: Column) -> Column:
    """The siblings to the left and to the right of a child."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice(children, slot + 2, F.size(children)), "").alias("after"))


def _levels(nodes: DataFrame, width: int) -> list[DataFrame]:
    """Runs of siblings of every level: (tree, place, members, digest) of each parent with its ``children``.

    ``nodes`` has the columns (tree, place, members, digest).  Trees of one
    node are complete and emit nothing.
    """
    levels, most = [], nodes.agg(F.max("members")).first()[0] or 0
    while most > 1:
        growing = nodes.filter("members > 1")
        slots = F.sequence(F.lit(0), F.least(F.lit(width), F.col("members") - F.col("place")).cast("int") - 1)
        first = growing.filter(F.col("place") % width == 0).select("tree", "members", F.col("place").alias("start"), F.explode(slots).alias("slot"))
        first = first.withColumn("place", F.col("start") + F.col("slot"))
        runs = first.join(growing.select("tree", "place", "digest"), ["tree", "place"]).groupBy("tree", "start", "members").agg(
            F.array_sort(F.collect_list(F.struct("slot", "digest")))["digest"].alias("children"))
        nodes = stored(runs.select(
            "tree", F.expr(f"start div {width}").alias("place"), F.expr(f"(members + {width - 1}) div {width}").alias("members"),
            F.sha2(F.array_join("children", ""), 256).alias("digest"), "children"), "siblings")
        levels.append(nodes)
        most = -(-most // width)
    return levels


def _paths(nodes: DataFrame, levels: list[DataFrame], ends: DataFrame, width: int) -> DataFrame:
    """``nodes`` with the columns of ``ends`` (tree, steps, ...), where ``steps`` now start at the node itself."""
    tops = [c for c in ends.columns if c not in ("tree", "steps")]
    above = None
    for level in reversed(levels):
        done = level.filter("members = 1").join(ends, "tree").select("tree", F.col("place").alias("run"), "children", "steps", *tops)
        if above is not None:
            inner = level.filter("members > 1").select("tree", "place", F.expr(f"place div {width}").alias("run"), F.col("children").alias("own"))
            inner = inner.join(above, ["tree", "run"]).withColumn("steps", _joined(F.col("place"), width))
            done = done.unionByName(inner.select("tree", F.col("place").alias("run"), F.col("own").alias("children"), "steps", *tops))
        above = done
    alone = ends.select("tree", F.lit(0).cast("long").alias("run"), F.lit(None).cast("array<string>").alias("children"), "steps", *tops)
    alone = alone.join(nodes.filter("members = 1").select("tree"), "tree", "left_semi")
    above = alone if above is None else above.unionByName(alone)
    placed = nodes.withColumn("run", F.expr(f"place div {width}")).join(above, ["tree", "run"])
    return placed.withColumn("steps", F.when(F.col("children").isNull(), F.col("steps")).otherwise(_joined(F.col("place"), width))).drop("run", "children")


def _joined(place: Column, width: int) -> Column:
    return F.concat(F.array(_step(F.col("children"), (place % width).cast("int"))), F.col("steps"))


def with_proofs(leaves: DataFrame, group: str, order: str, digest: str, width: int = WIDTH) -> DataFrame:
    """``leaves`` with ``subroot`` (of the row's group), ``root`` (of all) and ``steps``, the proof that leads to it.

    Leaves of a group stand in the order of ``order``, equal ones in that of
    their digests, and groups in the order of their names; nulls come first
    and count as a group of their own.  ``width`` nodes at a time become one
    parent, the last ones of a level with fewer.  A lone leaf is its group's
    subroot, and a lone subroot is the root.  Every row gets a proof, repeated
    rows each their own.  Columns ``subroot``, ``root``, ``steps``, ``tree``,
    ``place`` and ``members`` of the input are not kept.
    """
    own = [c for c in leaves.columns if c not in ("subroot", "root", "steps", "tree", "place", "members")]
    # Group names that sort like the groups do, with null as the empty name.
    named = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.struct(*own).alias("row"),
                          F.col(order).alias("rank"), F.col(digest).alias("digest"))
    nodes = stored(numbered(stored(named, "leaves"), "tree", ["rank", "digest"]).drop("leader"), "leaves")
    levels = _levels(nodes, width)
    finished = [t.filter("members = 1").select("tree", "digest") for t in (nodes, *levels)]
    subroots = finished[0]
    for more in finished[1:]:
        subroots = subroots.unionByName(more)
    tops = stored(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", ["name"]).drop("leader"), "subroots")
    upper = _levels(tops, width)
    root = (upper[-1] if upper else tops).select("tree", F.col("digest").alias("root"), F.expr("cast(array() AS array<struct<before: string, after: string>>)").alias("steps"))
    ends = stored(_paths(tops, upper, root, width).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "steps"), "subroots")
    return _paths(nodes, levels, ends, width).select("row.*", "subroot", "root", "steps")
