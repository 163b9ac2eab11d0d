"""Near-duplicate documents by bottom-k sketches of one hash function.

A document is the set of its five-word shingles; two documents are linked when
they share three quarters of all their shingles.  The sketch of a document is
the k smallest hashes of its set:

1. Documents with equal sets are one class from here on.
2. Inverted lists of the sketch values show which classes overlap.  Linked
   classes share at least ``SHARED`` values (see there), so it is enough to
   list each class under its rarest values; what many documents have in common,
   such as a licence text, rarely brings two of them together.
3. In each list all classes are compared with one leader first.  Large groups
   of copies become one component that way, at one pair per member and list;
   members far from the leader are then tried with others.
   Of the lists that still hold several components, a class leaves when too
   many of its shingles occur in no other class there for it to be linked with
   any of them; edited copies that have drifted too far from all others go this
   way, without a comparison.  Only the pairs that remain, in the same list but
   in different components, are compared afterwards.
4. A pair is estimated on the union of both sketches, and if that does not rule
   it out, its full sets are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import stored
from riskloom.llm.components import components
from riskloom.llm.words import LOWER, chunks, gram_hashes, mixed, split_words, word_hashes
from riskloom.sources.tables import read_table

SHINGLE = 5
K = 64
#: Of the 64 smallest values of a union, on average 48 are in both sets of a linked pair; fewer than 29 have a chance of about 1 in 10 million.
SHARED = 29
#: Times that the rest of a list is compared with one more member of its largest component, another one in every list.
TURNS = 1
#: Most class ids (16 bytes each) that are sent to every task.
BROADCAST_ROWS = 2_000_000
_CLASS = "doc long, class binary, n_shingles long, sketch array<long>"


def _sets(texts: pa.Array):
    """The sorted distinct shingle hashes (63 bits) of each text; texts with fewer than five words have one shingle."""
    for part in chunks(texts):
        words = split_words(part)
        h = word_hashes(words, LOWER)
        grams = gram_hashes(h, SHINGLE) >> np.uint64(1)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= SHINGLE:
                yield np.unique(grams[a : b - SHINGLE + 1])
            else:
                yield gram_hashes(h[a:b], b - a) >> np.uint64(1) if b > a else np.zeros(0, np.uint64)


def _name(values: np.ndarray) -> bytes:
    """A 128-bit name of a set: the sums of two independent hashes of its values."""
    return mixed(np.stack([values, ~values])).sum(axis=1, dtype=np.uint64).tobytes() if len(values) else b""


def _sketches(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            sets = [(_name(s), len(s), s[:K].astype(np.int64)) for s in _sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s[0] for s in sets], pa.binary()), pa.array([s[1] for s in sets], pa.int64()), pa.array([s[2] for s in sets], pa.list_(pa.int64()))],
                ["doc", "class", "n_shingles", "sketch"])

    return docs.select(F.col(doc_id).cast("long"), F.coalesce(F.col(text).cast("string"), F.lit(""))).mapInArrow(run, _CLASS)


def _full_sets(docs: DataFrame, doc_id: str, text: str, needed: DataFrame) -> DataFrame:
    """(class, values) of the needed classes (columns class and doc, one of its documents)."""
    near = needed.select(F.col("doc").alias(doc_id))
    read = docs.select(doc_id, text).join(F.broadcast(near) if needed.count() <= BROADCAST_ROWS else near, doc_id, "left_semi")

    def run(batches):
        for batch in batches:
            sets = list(_sets(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array([_name(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())], ["class", "values"])

    found = read.select(F.coalesce(F.col(text).cast("string"), F.lit(""))).mapInArrow(run, "class binary, values binary")
    return found.join(needed.select("class"), "class", "left_semi").groupBy("class").agg(F.first("values").alias("values"))


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    side = lambda c: classes.select(F.col("class").alias(c), F.col("sketch").alias(f"s{c}"), F.col("n_shingles").alias(f"n{c}"))
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, K)
    both = F.size(F.array_intersect(union, F.array_intersect("sa", "sb")))
    whole = (F.col("na") <= K) & (F.col("nb") <= K)
    sizes = 4 * F.least("na", "nb") >= 3 * F.greatest("na", "nb")
    likely = pairs.join(side("a"), "a").filter(F.col("na") > 0).join(side("b"), "b").filter(sizes).filter(
        F.when(whole, 4 * F.size(F.array_intersect("sa", "sb")) >= 3 * F.size(F.array_union("sa", "sb"))).otherwise(both >= SHARED))
    likely = stored(likely.select("a", "b"), "pairs")
    ends = likely.select(F.col("a").alias("class")).unionByName(likely.select(F.col("b").alias("class"))).distinct()
    sets = stored(_full_sets(docs, doc_id, text, classes.join(ends, "class", "left_semi").select("class", "doc")), "sets")
    joined = likely.join(sets.select(F.col("class").alias("a"), F.col("values").alias("va")), "a").join(
        sets.select(F.col("class").alias("b"), F.col("values").alias("vb")), "b").select("a", "b", "va", "vb")

    def verify(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int(np.count_nonzero(y[at] == x))
                keep.append(100 * shared >= 75 * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(joined.mapInArrow(verify, "a binary, b binary"), "links")


def _open_lists(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """Entries of lists that still hold several components, with their own and the largest one of the list."""
    placed = lists.join(roots.withColumnRenamed("node", "class"), "class", "left").select("value", "class", F.coalesce("root", "class").alias("root"))
    per_root = placed.groupBy("value", "root").agg(F.count(F.lit(1)).alias("n"))
    main = per_root.groupBy("value").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("roots"))
    return placed.join(main.filter("roots > 1"), "value").select("value", "class", "root", "main")


def _shareable(open_lists: DataFrame, classes: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(class, n, s): size of the set of every class in the lists, and how many of its shingles another class in any of them has."""
    among = classes.join(open_lists.select("class").distinct(), "class", "left_semi").select("class", "doc", "n_shingles")
    among = stored(among, "open")

    def spread(batches):
        for batch in batches:
            for part in range(0, len(batch), 256):
                few = batch.slice(part, 256)
                sets = [np.frombuffer(v.as_buffer(), np.int64) for v in few.column(1)]
                owner = np.repeat(np.arange(len(sets)), [len(v) for v in sets])
                yield pa.RecordBatch.from_arrays([few.column(0).take(pa.array(owner)), pa.array(np.concatenate(sets))], ["class", "shingle"])

    shingles = _full_sets(docs, doc_id, text, among).mapInArrow(spread, "class binary, shingle long")
    own = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("held"), F.min("class").alias("class")).filter("held = 1")
    own = own.groupBy("class").agg(F.count(F.lit(1)).alias("own"))
    return among.join(own, "class", "left").select("class", F.col("n_shingles").alias("n"), (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("s"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included; ``class`` names its shingle set.  Texts without words, also null
    ones, are linked with nothing.  Repeated rows and ids each keep their row.
    """
    rows = stored(_sketches(docs, doc_id, text), "sketches")
    classes = stored(rows.filter("n_shingles > 0").groupBy("class").agg(
        F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "classes")

    entries = classes.select("class", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    common = entries.groupBy("value").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    least = F.least(F.lit(SHARED), F.ceil(F.col("size") * 0.75))
    # Values that no other class has are the rarest: they use up places first.
    places = F.col("size") - least + 1 - (F.col("size") - F.size("shared"))
    lists = entries.join(common, "value").groupBy("class", "size").agg(F.array_sort(F.collect_list(F.struct("held", "value"))).alias("shared"))
    # The text that a group was copied from shares more with the others than any copy does, so it leads best.
    central = F.aggregate("shared", F.lit(0).cast("long"), lambda n, e: n + e["held"])
    lists = lists.filter(places > 0).select("class", central.alias("central"), F.explode(F.slice("shared", 1, places.cast("int"))).alias("e"))
    lists = stored(lists.select("class", "central", F.col("e.value").alias("value")), "lists")

    leaders = lists.groupBy("value").agg(F.max(F.struct("central", "class")).alias("most"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    tried = lists.join(leaders.select("value", F.col("most.class").alias("leader")), "value").filter("class <> leader")
    tried = stored(tried.select(F.greatest("class", "leader").alias("a"), F.least("class", "leader").alias("b")).distinct(), "tried")
    links = _linked(tried, classes, docs, doc_id, text)

    roots = components(links)
    joined = lambda more: components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    for turn in range(TURNS):
        open_lists = _open_lists(lists, roots)
        speaker = open_lists.filter("root = main").groupBy("value").agg(F.min_by("class", F.xxhash64("value", "class", F.lit(turn))).alias("x"))
        asked = open_lists.filter("root <> main").join(speaker, "value").select(F.greatest("class", "x").alias("a"), F.least("class", "x").alias("b"))
        asked = stored(asked.distinct().join(tried, ["a", "b"], "left_anti"), "tried")
        tried = tried.unionByName(asked)
        roots = joined(_linked(asked, classes, docs, doc_id, text))
    open_lists = stored(_open_lists(lists, roots), "open")
    sizes = stored(_shareable(open_lists, classes, docs, doc_id, text), "sizes")
    # Sets of n and m shingles are linked if they share 3 / 7 of n + m or more.
    sized = open_lists.select("value", "class").join(sizes, "class")
    smallest = sized.groupBy("value").agg(F.min("n").alias("least"))
    able = sized.join(smallest, "value").filter("3 * (n + least) <= 7 * s").select("value", "class")
    able = stored(_open_lists(able, roots).join(sizes, "class"), "open")
    fewer = able.filter("root <> main").select("value", F.col("class").alias("x"), F.col("root").alias("rx"), F.col("n").alias("nx"), F.col("s").alias("sx"))
    others = able.select("value", F.col("class").alias("y"), F.col("root").alias("ry"), "main", F.col("n").alias("ny"), F.col("s").alias("sy"))
    rest = fewer.join(others, "value").filter("rx <> ry and (ry = main or x < y) and 3 * (nx + ny) <= 7 * least(sx, sy)")
    rest = rest.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    more = _linked(rest, classes, docs, doc_id, text)

    named = classes.select("class", "doc").join(joined(more).withColumnRenamed("node", "class"), "class", "left").select("class", F.coalesce("root", "class").alias("root"), "doc")
    smallest = named.groupBy("root").agg(F.min("doc").alias("component_id"))
    component = named.join(smallest, "root").select("class", "component_id")
    return rows.join(component, "class", "left").select(F.col("doc").alias("doc_id"), "class", "n_shingles", F.coalesce("component_id", "doc").alias("component_id"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of near-duplicates of every document, and whether it is the one to keep."""
    found = near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
