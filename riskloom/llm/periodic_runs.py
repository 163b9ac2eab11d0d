"""Passages that repeat themselves back to back, such as looped boilerplate: every periodic run of words in a text.

A run of period q matches itself shifted by q words, over at least 6 words
and at least q.  So sequences of k words are indexed for k = 6, 12, 24, ...:
level k answers for the lags from k to 2k - 1 (the first one for all below 12
too).  Each pair of places in one document with the same k words seeds an
extension along its diagonal.  A table with the furthest word covered so far
at each lag tells which seeds lie in a stretch that is already known.

Words that repeat at short distance would give a number of pairs that grows
with the square of the text.  Such an occurrence counts as a follower of the
one before it (at most k / 2 words back).  The first pair of any stretch has
at least one member that follows nothing, so pairs of two followers are left
out, and the number of pairs stays in proportion to the text.  Two places that
a chain of followers links lie in one run of shorter period: only neighbours
of a chain are extended.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.columns import add_text_columns
from riskloom.llm.words import chunks, gram_hashes, mixed, split_words, word_hashes

LEAST_LENGTH = 12
SEED = LEAST_LENGTH // 2
RUN_COLUMNS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Positions whose key may occur more than once: all that do, and a few others."""
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    shift = np.uint64(64 - max(10, min(26, len(keys).bit_length() + 3)))
    seen = np.zeros(1 << (64 - int(shift)), bool)
    seen[again >> shift] = True
    return np.flatnonzero(seen[keys >> shift])


def _spans(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from first[i] to last[i] - 1, and the i of each."""
    n = np.maximum(last - first, 0)
    owner = np.repeat(np.arange(len(n)), n)
    return owner, np.arange(len(owner)) + (first - (np.cumsum(n) - n))[owner]


def _seeds(words: np.ndarray, text_of: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) of the pairs of equal k-word sequences that level k answers for."""
    grams = gram_hashes(words, k)
    at = np.flatnonzero(text_of[: len(grams)] == text_of[k - 1 :][: len(grams)])
    keys = mixed(grams[at] + text_of[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    some = _repeated(keys)
    some = some[np.argsort(keys[some], kind="stable")]
    at, keys = at[some], keys[some]
    group = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
    line = group * (len(words) + 2 * k) + at  # groups lie further apart than any lag
    leads = np.diff(line, prepend=-k) > k // 2
    alone, chain = np.flatnonzero(leads), np.cumsum(leads)
    least, most = (1 if k == SEED else k), 2 * k - 1
    a, later = _spans(np.searchsorted(line, line[alone] + least), np.searchsorted(line, line[alone] + most, "right"))
    b, earlier = _spans(np.searchsorted(line, line[alone] - most), np.searchsorted(line, line[alone] - least, "right"))
    one, other = np.concatenate([alone[a], earlier]), np.concatenate([later, alone[b]])
    useful = (chain[one] != chain[other]) | (other == one + 1)
    place = at[one[useful]]
    return place, at[other[useful]] - place


def _extended(words: np.ndarray, place: np.ndarray, lag: np.ndarray, end: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, lag) of each stretch that matches itself at ``lag``; ``end`` is where the text of each seed ends."""
    order = np.lexsort((place, lag))
    place, lag, end = place[order], lag[order], end[order]
    # A seed right after another one of its diagonal is covered by that one's extension.
    first = np.flatnonzero((np.diff(lag, prepend=0) != 0) | (np.diff(place, prepend=-9) > 1))
    covered: dict[int, int] = {}
    found = []
    for i, q, stop in zip(place[first].tolist(), lag[first].tolist(), end[first].tolist()):
        if i < covered.get(q, 0):
            continue
        at, step = i + SEED, 64
        while at + q < stop:
            to = min(at + step, stop - q)
            differs = words[at:to] != words[at + q : to + q]
            k = int(differs.argmax())
            if differs[k]:
                at += k
                break
            at, step = to, step * 4
        covered[q] = at
        found.append((i, at + q, q))
    return found


def runs_of(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) of texts whose words (as hashes) are first[i]:first[i + 1], by start and then period."""
    sizes, found = np.diff(first), [(0, 0, 0)]
    k = SEED
    while (sizes >= 2 * k).any():
        text_of = np.repeat(np.arange(len(sizes)), sizes)
        long = (sizes >= 2 * k)[text_of]
        places = np.flatnonzero(long)
        some = words[places]
        place, lag = _seeds(some, text_of[places], k)
        ends = np.cumsum(np.where(sizes >= 2 * k, sizes, 0))[text_of[places[place]]]
        found += [(places[s], places[e - 1] + 1, q) for s, e, q in _extended(some, place, lag, ends) if e - s >= max(LEAST_LENGTH, 2 * q)]
        k *= 2
    runs = np.array(found, np.int64)[1:]
    # A run also matches itself at multiples of its period: the smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _describe(texts: pa.Array) -> list[pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    words = split_words(texts)
    first = words.first
    runs = runs_of(word_hashes(words), first)
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    whole = np.logical_and.reduceat(np.append(kept, True), first[:-1]) | (np.diff(first) == 0) if len(texts) else []
    collapsed = []
    for text, a, b, all_kept in zip(texts.cast(pa.binary()).to_pylist(), first.tolist(), first[1:].tolist(), whole):
        parts = text.split()
        collapsed.append(b" ".join(parts if all_kept else [parts[i] for i in np.flatnonzero(kept[a:b]).tolist()]))
    per_text = np.searchsorted(runs[:, 0], first)
    start = runs[:, 0] - np.repeat(first[:-1], np.diff(per_text))
    entries = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], fields=list(_RUN))
    return [pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), entries), pa.array(collapsed, pa.binary()).cast(pa.string())]


def _batch(texts: pa.Array) -> list[pa.Array]:
    parts = [_describe(few) for few in chunks(texts)] or [_describe(texts)]
    return [pa.concat_arrays(column) for column in zip(*parts)]


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed_text) for every row of ``docs``.

    A run is a stretch of at least 12 words that repeats its first ``period``
    words at least twice in all, as far as it goes; ``period`` is the smallest
    that fits.  Starts count words from 0.  ``collapsed_text`` keeps only the
    first period of every run, with single spaces between words.  Words are
    separated by ASCII white space.  Null and empty texts have no words, no
    runs and an empty collapsed text.  Repeated rows and null ids each get
    their own result; other columns are not passed on.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return add_text_columns(rows, "text", RUN_COLUMNS, _batch).drop("text")


def run_digests(found: DataFrame) -> DataFrame:
    """One line per result of ``periodic_runs``: its longest run, and fingerprints of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of smaller period.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    best = found.withColumn("best", longest)
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), (-F.col("best.shortness")).alias("length"),
        F.col("best.period").alias("period"), F.expr("-1000 * best.shortness div best.period").alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed_text", "UTF-8"), 256).alias("collapsed_sha256"))
