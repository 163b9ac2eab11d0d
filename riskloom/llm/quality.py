"""Document quality: a logistic regression over hashed word n-grams, trained with follow-the-regularised-leader updates.

Features are hashed single words and word pairs, and runs of one to three word
shapes (letter case, first and last byte, length, repetition of the word
before).  Shapes let the model see junk such as shouting, symbol noise, lists
of fragments and repeated words in any language.  A score is the sparse dot
product of the relative feature frequencies of a whole text with the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import add_text_columns
from riskloom.llm.words import chunks, gram_hashes, mixed, split_words, word_hashes
from riskloom.sources.tables import read_table

BITS = 18
#: Labelled rows used for fitting, at most about this many (chosen by a hash of the id); all rows are scored.
TRAINING_ROWS = 24_000
#: Rows that one shard learns from, and the updates it makes over them (more passes over a smaller shard).
SHARD_ROWS = 3_000
SHARD_UPDATES = 20_000


@dataclass
class QualityModel:
    """Weights by feature slot; the last one is the intercept."""

    weights: np.ndarray


def _feature_runs(texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray], int]:
    """Feature slots of a batch, one array per kind of n-gram, with the text that each slot belongs to."""
    words = split_words(texts)
    h, text_of = word_hashes(words), words.text_of()
    data = words.data
    lower = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data >= 97) & (data <= 122) | (data >= 128), out=lower[1:])
    upper = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data >= 65) & (data <= 90), out=upper[1:])
    kind = np.zeros(256, np.uint64)
    kind[33:128] = np.arange(33, 128)
    kind[48:58], kind[65:91], kind[97:123], kind[128:] = 1, 2, 3, 3
    repeats = np.zeros(len(h), np.uint64)
    repeats[1:] = (h[1:] == h[:-1]) & (text_of[1:] == text_of[:-1])
    size = words.ends - words.starts
    no_lower = (lower[words.ends] == lower[words.starts]) & (upper[words.ends] - upper[words.starts] > 1)
    shape = kind[data[words.starts]] if len(h) else np.zeros(0, np.uint64)
    for part, width in ((kind[data[words.ends - 1]] if len(h) else shape, 7), (no_lower, 1), (repeats, 1), (np.minimum(size, 15) // 3, 3)):
        shape = (shape << np.uint64(width)) | part.astype(np.uint64)
    shape = mixed(shape + np.uint64(1))
    slots, owners = [], []
    for items, n, salt in ((h, 1, 1), (h, 2, 2), (shape, 1, 3), (shape, 2, 4), (shape, 3, 5)):
        runs = gram_hashes(items, n) * np.uint64(2 * salt + 1)
        whole = text_of[: len(runs)] == text_of[n - 1 :] if len(runs) else np.zeros(0, bool)
        slots.append((runs >> np.uint64(64 - BITS)).astype(np.int64)[whole])
        owners.append(text_of[: len(runs)][whole])
    return slots, owners, len(texts)


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    out = []
    for part in chunks(texts):
        slots, owners, n = _feature_runs(part)
        total = np.full(n, weights[-1], float)
        for s, o in zip(slots, owners):
            total += np.bincount(o, weights[s], n) / np.maximum(np.bincount(o, minlength=n), 1)
        out.append(1 / (1 + np.exp(-np.clip(total, -35, 35))))
    return np.concatenate(out) if out else np.zeros(0)


def _fit_shard(examples: list[tuple[np.ndarray, np.ndarray, int]], updates: int, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Per-coordinate follow-the-regularised-leader updates over one shard of examples."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(zi, ni):
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))

    for epoch in range(-(-updates // len(examples))):
        for k in np.random.default_rng(epoch).permutation(len(examples)):
            slots, values, label = examples[k]
            zi, ni = z[slots], n[slots]
            w = weights(zi, ni)
            p = 1 / (1 + np.exp(-np.clip(w @ values, -35, 35)))
            g = (p - label) * values
            z[slots] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[slots] = ni + g * g
    return weights(z, n)


def _examples(texts: pa.Array, labels: list[int]) -> list[tuple[np.ndarray, np.ndarray, int]]:
    out, at = [], 0
    for part in chunks(texts):
        slots, owners, n = _feature_runs(part)
        edges = [np.searchsorted(o, np.arange(n + 1)) for o in owners]
        for i in range(n):
            own = [s[e[i] : e[i + 1]] for s, e in zip(slots, edges)]
            flat = np.concatenate([*own, [1 << BITS]])
            share = np.concatenate([*[np.full(len(s), 1 / len(s)) for s in own if len(s)], [1.0]])
            seen, back = np.unique(flat, return_inverse=True)
            out.append((seen, np.bincount(back, share), labels[at + i]))
        at += n
    return out


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", shards: int = 1, updates: int = SHARD_UPDATES,
                alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3) -> QualityModel:
    """Fits the classifier on labelled texts (label 1: good, 0: bad; rows with another label are left out).

    Shards are fitted side by side and their weights averaged, so the driver
    gets one weight vector of fixed size per shard.  Pass a bounded sample:
    the number of rows per shard decides the time.  Without any usable row
    every text scores 0.5; with one class only, the scores lean to that class.
    """
    rows = labelled.filter(F.col(label).isin(0, 1)).select(F.coalesce(F.col(text), F.lit("")).alias("t"), F.col(label).cast("int").alias("y"))

    def fit(batches):
        examples = []
        for batch in batches:
            examples += _examples(batch.column(0), batch.column(1).to_pylist())
        if examples:
            w = _fit_shard(examples, updates, alpha, beta, l1, l2)
            yield pa.RecordBatch.from_arrays([pa.array([w.astype("<f4").tobytes()]), pa.array([len(examples)], pa.int64())], ["w", "n"])

    got = rows.repartition(shards).mapInArrow(fit, "w binary, n long").collect()
    if not got:
        return QualityModel(np.zeros((1 << BITS) + 1, np.float32))
    return QualityModel(np.average([np.frombuffer(r["w"], "<f4") for r in got], axis=0, weights=[r["n"] for r in got]).astype(np.float32))


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: better) from each whole text; null and empty texts get the intercept's score."""
    weights = model.weights
    return add_text_columns(docs, text, "score double", lambda texts: [pa.array(_scores(texts, weights))])


def held_out(doc_id: str = "doc_id"):
    """True for the third of ids that never teaches the classifier."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fits on at most about ``rows`` labelled documents outside the held-out third, chosen by a hash of their id."""
    usable = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality").distinct()
    n = usable.count()
    share = min(1.0, rows / max(1, n))
    picked = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is bounded by ``rows``, so its ids may go to every executor.
    return fit_quality(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), shards=-(-min(n, rows) // SHARD_ROWS) or 1)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside a held-out third."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = with_quality(docs, fit_on_labels(docs, read_table(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
