"""Removal of passages that occur earlier in the corpus, found through difference-cover anchors.

A passage counts as repeated when 20 consecutive words also start earlier.
Hashing every such window would send the whole corpus through the network
several times over.  Instead anchors of 14 words are hashed at positions 0, 1
and 3 modulo 7 only: for any two positions some common shift of at most 6
words takes both to such places, so two equal windows always share an aligned
anchor.  Anchors that occur once rule out everything around them.  Only the
windows around the others are extended to their full length and compared.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.cells import bucket_edges, dealt, one_text_column, packed, restored
from riskloom.llm.words import gram_hashes, split_words, word_hashes
from riskloom.sources.tables import read_table

WINDOW = 20
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1


class _Cell:
    """Words of a cell's documents, in order of document id."""

    def __init__(self, table: pa.Table) -> None:
        self.docs = table["doc"].to_numpy()
        order = np.argsort(self.docs, kind="stable")
        self.docs = self.docs[order]
        self.texts = one_text_column(table).take(pa.array(order))
        words = split_words(self.texts)
        self.first, self.text_of = words.first, words.text_of()
        self.hashes = word_hashes(words)
        self.place = np.arange(len(self.hashes)) - self.first[self.text_of]

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of n words from each word on, and whether they lie in one document."""
        h = gram_hashes(self.hashes, n)
        return h, self.text_of[: len(h)] == self.text_of[n - 1 :][: len(h)]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the anchors."""
        h, inside = self.grams(ANCHOR)
        at = np.flatnonzero(inside & np.isin(np.arange(PERIOD), COVER)[self.place[: len(h)] % PERIOD])
        return at, h[at]


def _member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``of``."""
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values if len(of) else np.zeros(len(values), bool)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs``.

    Words covered by a window that also starts earlier (in a document with a
    smaller id, or before it in the same one) are removed; all windows are
    judged on the input.  What is left is joined by single spaces.  Documents
    of fewer than 20 words keep everything; null texts have no words.  Rows
    with the same id count as the same document and each get a result.
    Windows are compared by 64-bit hashes.
    """
    rows, buckets = dealt(docs, doc_id, text)

    def ask_anchors(table: pa.Table) -> pa.Table:
        values, n = np.unique(_Cell(table).anchors()[1], return_counts=True)
        values = np.repeat(values, np.minimum(n, 2))  # twice: repeated within the cell
        edges = bucket_edges(values, buckets)
        full = np.flatnonzero(np.diff(edges))
        return pa.table({"bucket": pa.array(full, pa.int32()), "cell": pa.array([table["cell"][0].as_py()] * len(full), pa.int32()),
                         "hashes": pa.array([values[edges[b] : edges[b + 1]].tobytes() for b in full], pa.binary())})

    def answer_anchors(table: pa.Table) -> pa.Table:
        every = np.sort(packed(table, "hashes"))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        own = [np.unique(v[_member(v, repeated)]) for v in (np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist())]
        return pa.table({"cell": table["cell"], "hashes": pa.array([v.tobytes() for v in own], pa.binary())})

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return _WINDOWS.empty_table()
        cell = _Cell(table)
        at, anchors = cell.anchors()
        near = np.zeros(len(cell.hashes) + PERIOD + 1, np.int64)
        near[at[_member(anchors, np.sort(packed(answers, "hashes")))] + 1] = 1
        near = np.cumsum(near)
        h, inside = cell.grams(WINDOW)
        start = np.flatnonzero(inside & (near[PERIOD:][: len(h)] > near[: len(h)]))
        # The first document of the cell that holds each window speaks for it.
        values, first = np.unique(h[start], return_index=True)
        text = cell.text_of[start[first]]
        edges, out = bucket_edges(values, buckets), []
        for b in np.flatnonzero(np.diff(edges)).tolist():
            v, t = values[edges[b] : edges[b + 1]], text[edges[b] : edges[b + 1]]
            order = np.argsort(t, kind="stable")
            kinds, n = np.unique(t, return_counts=True)
            out.append((b, table["cell"][0].as_py(), v[order].tobytes(), cell.docs[kinds].tobytes(), n.tobytes()))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _WINDOWS.types)], schema=_WINDOWS) if out else _WINDOWS.empty_table()

    def answer_windows(table: pa.Table) -> pa.Table:
        values, n = packed(table, "hashes"), packed(table, "counts", np.int64)
        holder = np.repeat(packed(table, "docs", np.int64), n)
        order = np.lexsort((holder, values))
        new = np.diff(values[order], prepend=~values[order[:1]]) != 0
        least = np.empty_like(holder)
        least[order] = holder[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        later, at, out = least < holder, 0, []
        for x in table["hashes"].to_pylist():
            to = at + len(x) // 8
            out.append(values[at:to][later[at:to]].tobytes())
            at = to
        return pa.table({"cell": table["cell"], "hashes": pa.array(out, pa.binary())})

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _RESULT.empty_table()
        cell = _Cell(table)
        h, inside = cell.grams(WINDOW)
        start = np.flatnonzero(inside)
        h = h[start]
        elsewhere = np.sort(packed(answers, "hashes")) if len(answers) else np.zeros(0, np.uint64)
        # Order of starts in the corpus: equal ids share it.
        rank = np.concatenate([[0], np.cumsum(np.diff(cell.docs) != 0)])[cell.text_of[start]] << 32 | cell.place[start]
        order = np.argsort(rank, kind="stable")
        order = order[np.argsort(h[order], kind="stable")]
        new = np.diff(h[order], prepend=~h[order[:1]]) != 0
        first = rank[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        again = np.zeros(len(h), bool)
        again[order] = rank[order] > first
        again |= _member(h, elsewhere)
        change = np.zeros(len(cell.hashes) + 1, np.int64)
        np.add.at(change, start[again], 1)
        np.add.at(change, start[again] + WINDOW, -1)
        gone = np.cumsum(change)[:-1] > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        removed = removed[cell.first[1:]] - removed[cell.first[:-1]]
        kept = []
        for t, a, b, n in zip(cell.texts.cast(pa.binary()).to_pylist(), cell.first.tolist(), cell.first[1:].tolist(), removed.tolist()):
            words = t.split()
            kept.append(b" ".join(compress(words, (~gone[a:b]).tolist()) if n else words))
        return pa.Table.from_arrays([pa.array(cell.docs), pa.array(np.diff(cell.first)), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())], schema=_RESULT)

    # All steps are one plan, in which the texts are dealt to their cells once and read from there three times.
    anchors = rows.groupBy("cell").applyInArrow(ask_anchors, "bucket int, cell int, hashes binary")
    repeated = anchors.groupBy("bucket").applyInArrow(answer_anchors, "cell int, hashes binary")
    windows = rows.groupBy("cell").cogroup(repeated.groupBy("cell")).applyInArrow(ask_windows, "bucket int, cell int, hashes binary, docs binary, counts binary")
    later = windows.groupBy("bucket").applyInArrow(answer_windows, "cell int, hashes binary")
    done = rows.groupBy("cell").cogroup(later.groupBy("cell")).applyInArrow(finish, "doc long, n_words long, n_removed long, kept_text string")
    return done.select(restored().alias("doc_id"), "n_words", "n_removed", "kept_text")


_WINDOWS = pa.schema([("bucket", pa.int32()), ("cell", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("counts", pa.binary())])
_RESULT = pa.schema([("doc", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from every document as repeats, and a fingerprint of the text that is left."""
    found = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
