"""Hash trees against a plain construction of every level."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.llm.manifest import folded_root, proof_digest, row_digest, with_proofs


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str], width: int) -> tuple[str, list[list[str]]]:
    """Root, and for each leaf its siblings on the way up."""
    proofs, holders = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), width)
        for s in runs:
            for k in range(s, min(s + width, len(nodes))):
                for leaf in holders[k]:
                    proofs[leaf] += nodes[s:k] + nodes[k + 1 : s + width]
        holders = [sum(holders[s : s + width], []) for s in runs]
        nodes = [sha("".join(nodes[s : s + width])) for s in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("width", [2, 3, 16])
def test_proofs_equal_a_plain_tree(spark, width):
    rnd = random.Random(width)
    sizes = {"web": 70, "b": 16, "ba": 17, "é": 1, "Z": 2, None: 5, "": 1}
    rows = [(rnd.choice([None, rnd.randrange(40), rnd.randrange(10**9)]), s, rnd.choice([None, "", "Tëxt", "twice"])) for s, n in sizes.items() for _ in range(n)]
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    leaves = docs.select("*", row_digest(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"), F.lit("mine").alias("place"), F.lit(0).alias("digest"))
    found = with_proofs(leaves, "source", "doc_id", "leaf", width)
    got = found.select("doc_id", "source", "text", "leaf", "subroot", "root", proof_digest(F.col("steps")), folded_root(F.col("leaf"), F.col("steps")),
                       folded_root(F.lit(sha("other")), F.col("steps")) == F.col("root")).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r[1]].append((r[0] is not None, r[0] or 0, leaf_of(r), r))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[2] for x in sorted(groups[s], key=lambda x: x[:3])], width) for s in names}
    root, above = tree([trees[s][0] for s in names], width)
    want = Counter()
    for s, up in zip(names, above):
        for x, proof in zip(sorted(groups[s], key=lambda x: x[:3]), trees[s][1]):
            want[(*x[3], x[2], trees[s][0], root, sha("".join(proof + up)), root)] += 1
    # Equal rows are told apart by their proofs only.
    assert Counter(tuple(r)[:8] for r in got) == want
    assert not any(r[8] for r in got)


def test_one_leaf_is_the_root_and_no_rows_give_none(spark):
    one = spark.createDataFrame([(1, None, "a")], "doc_id long, source string, leaf string")
    row = with_proofs(one, "source", "doc_id", "leaf").first()
    assert (row["subroot"], row["root"], row["steps"]) == ("a", "a", [])
    assert with_proofs(one.filter("false"), "source", "doc_id", "leaf").count() == 0
