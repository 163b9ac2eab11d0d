"""Token files: corpora as ids of a tokenizer, compressed with a grammar of repeated pairs.

Documents are put in order of their id and cut into parts of a million or so
ids.  In each part the most frequent pairs of neighbouring symbols are replaced
by new symbols, round after round, so that common words and phrases end up as
one symbol each.  A part stores the rules, the length of each rule's expansion
and where every document starts, so one document can be read without the rest.
Pairs never cross the end of a document.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.words import chunks
from riskloom.session import checkpoint_dir
from riskloom.sources.tables import read_table

END_ID = 1
PART_BYTES = 2 << 20
#: Rules of one part, replaced in rounds; a pair must occur this often in a round to get a rule.
MAX_RULES = 6_000
ROUNDS = 5
LEAST_USES = 12
_BINS = 18
REMEMBERED = 150_000
_PART = "shard int, part int, n_docs int, n_ids long, doc_ids binary, n_symbols binary, left binary, right binary, expansion binary, symbols binary"


class WordTokenizer:
    """Ids of texts by a tokenizer that treats words between ASCII white space on their own, with a memory for words."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.definition, self.tokenizer = definition, Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def __reduce__(self):
        return WordTokenizer, (self.definition,)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text, without special tokens."""
        if len(self.known) >= REMEMBERED:
            self.older, self.known = self.known, {}
        words = [t.split() for t in texts]
        known, older = self.known, self.older
        new = []
        for w in {w for ws in words for w in ws}.difference(known):
            if w in older:
                known[w] = older[w]
            else:
                new.append(w)
        for at in range(0, len(new), 2000):
            known.update(zip(new[at : at + 2000], self._new_words(new[at : at + 2000])))
        return [b"".join(map(known.__getitem__, ws)) for ws in words]


    def _new_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, from one call over all of them with a zero character in between."""
        texts = [w.decode("utf-8", "replace") for w in words]
        ids = np.array(self.tokenizer.encode(" \0 ".join(texts), add_special_tokens=False).ids, "<u4")
        between = np.flatnonzero(ids == self.tokenizer.encode("\0", add_special_tokens=False).ids[-1])
        if len(between) == len(words) - 1 and not any("\0" in t for t in texts):
            return [part.tobytes() for part in np.split(ids, np.concatenate([between, between + 1]).reshape(2, -1).T.ravel())[::2]]
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]


def compress(ids: np.ndarray, first_rule: int, end: int = END_ID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replaces frequent pairs round by round: (symbols, left sides, right sides); rule r is symbol ``first_rule + r``."""
    left, right = [np.zeros(0, np.uint32)], [np.zeros(0, np.uint32)]
    rules = 0
    for done in range(ROUNDS):
        if len(ids) < 2:
            break
        pairs = ids[:-1].astype(np.uint64) << np.uint64(32) | ids[1:]
        bins = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BINS)).astype(np.int32)
        stops = np.flatnonzero(ids == end)
        bins[stops[stops < len(bins)]] = 0
        bins[stops[stops > 0] - 1] = 0
        counts = np.bincount(bins, minlength=1 << _BINS)
        counts[0] = 0
        # One pair stands for each bin; another pair in the same bin waits for a later round.
        stands = np.zeros(1 << _BINS, np.uint64)
        stands[bins] = pairs
        room = (MAX_RULES - rules) // (ROUNDS - done)
        chosen = np.flatnonzero(counts >= LEAST_USES)
        if len(chosen) > room:
            chosen = chosen[np.argpartition(-counts[chosen], room)[:room]]
        if not len(chosen):
            break
        symbol = np.zeros(1 << _BINS, np.uint32)
        symbol[chosen] = first_rule + rules + np.arange(len(chosen), dtype=np.uint32)
        at = np.flatnonzero(symbol[bins])
        at = at[stands[bins[at]] == pairs[at]]
        # Of pairs that overlap in a row, every second one is replaced.
        runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
        keep = np.ones(len(ids), bool)
        keep[at + 1] = False
        new = symbol[bins[at]]
        ids = ids.copy()
        ids[at] = new
        ids = ids[keep]
        left.append((stands[chosen] >> np.uint64(32)).astype(np.uint32))
        right.append(stands[chosen].astype(np.uint32))
        rules += len(chosen)
    return ids, np.concatenate(left), np.concatenate(right)


def expansion_lengths(left: np.ndarray, right: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids that each rule stands for."""
    size = [1] * first_rule
    for a, b in zip(left.tolist(), right.tolist()):
        size.append(size[a] + size[b])
    return np.array(size[first_rule:], np.uint32)


class PartReader:
    """Reads documents back from one part."""

    def __init__(self, row: dict, first_rule: int) -> None:
        ints = lambda name: np.frombuffer(row[name], "<u4")
        self.symbols, self.first_rule = ints("symbols"), first_rule
        self.doc_ids = pa.array(np.frombuffer(row["doc_ids"], "<i8"))
        self.starts = np.concatenate([[0], np.cumsum(ints("n_symbols"), dtype=np.int64)])
        left, right, size = ints("left").tolist(), ints("right").tolist(), ints("expansion")
        self.size = np.concatenate([np.ones(first_rule, np.int64), size])
        self.first = np.concatenate([np.arange(first_rule), first_rule + np.cumsum(size, dtype=np.int64) - size])
        self.flat = np.concatenate([np.arange(first_rule, dtype=np.uint32), np.zeros(int(size.sum()), np.uint32)])
        first, sizes = self.first.tolist(), self.size.tolist()
        for r, (a, b) in enumerate(zip(left, right), first_rule):
            middle = first[r] + sizes[a]
            self.flat[first[r] : middle] = self.flat[first[a] : first[a] + sizes[a]]
            self.flat[middle : middle + sizes[b]] = self.flat[first[b] : first[b] + sizes[b]]

    def ids(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of documents ``first`` to ``last`` - 1 of the part, and where each of them starts (and the last ends)."""
        symbols = self.symbols[self.starts[first] : self.starts[last]]
        size = self.size[symbols]
        ends = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.first[symbols] - ends[:-1], size) + np.arange(ends[-1])
        return self.flat[at], ends[self.starts[first : last + 1] - self.starts[first]]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Writes the ids of all texts, in ascending order of ``doc_id``, as a table of compressed parts at ``path``.

    ``tokenizer`` is the JSON definition of a tokenizer that treats words
    between ASCII white space on their own.  Each document ends with id 1;
    null and empty texts have that id only.  Rows with the same id follow each
    other in order of their text; a null id comes first and is stored as the
    smallest number.
    """
    coder = WordTokenizer(tokenizer)
    first_rule = coder.tokenizer.get_vocab_size()
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("i"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("t"))

    def run(batches):
        shard, part = TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            at = 0
            for texts in chunks(batch.column(1), PART_BYTES):
                # Few texts at a time, so that their words stay in the processor's cache.
                coded = [ids for few in chunks(texts, PART_BYTES // 8) for ids in coder.encode(few.cast(pa.binary()).to_pylist())]
                ids = np.frombuffer(b"".join([x for c in coded for x in (c, end)]), "<u4")
                symbols, left, right = compress(ids, first_rule)
                stops = np.flatnonzero(symbols == END_ID) if END_ID < first_rule else None
                lengths = _document_lengths(symbols, stops, [len(c) // 4 + 1 for c in coded], left, right, first_rule)
                packed = [batch.column(0).slice(at, len(texts)).to_numpy().astype("<i8"), lengths, left, right, expansion_lengths(left, right, first_rule), symbols]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in ((shard, pa.int32()), (part, pa.int32()), (len(texts), pa.int32()), (len(ids), pa.int64()))]
                    + [pa.array([x.astype("<i8" if k == 0 else "<u4").tobytes()], pa.binary()) for k, x in enumerate(packed)],
                    [c.split()[0] for c in _PART.split(", ")])
                at, part = at + len(texts), part + 1

    ordered = rows.repartitionByRange("i").sortWithinPartitions("i", "t")
    ordered.mapInArrow(run, _PART).write.option("compression", "zstd").parquet(path)


def _document_lengths(symbols, stops, n_ids, left, right, first_rule) -> np.ndarray:
    """Symbols of each document: its ids may hold the end id as well, so ends are found by counting ids."""
    if len(stops) == len(n_ids):
        return np.diff(stops, prepend=-1)
    size = np.concatenate([np.ones(first_rule, np.int64), expansion_lengths(left, right, first_rule)])[symbols]
    return np.diff(np.searchsorted(np.cumsum(size), np.cumsum(n_ids)), prepend=-1)


def read_token_files(spark: SparkSession, path: str, first_rule: int) -> DataFrame:
    """Documents of a token file: (doc_id, start, ids), with ``start`` the number of ids before the document and ``ids`` packed 32-bit."""
    parts = spark.read.parquet(path)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shards = parts.groupBy("shard").agg(F.sum("n_ids").alias("all_ids"))
    shards = shards.select("shard", F.coalesce(F.sum("all_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    offsets = parts.select("shard", "part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("inner")).join(shards, "shard").select(
        "shard", "part", (F.col("base") + F.col("inner")).alias("before"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                reader = PartReader(row, first_rule)
                ids, ends = reader.ids(0, row["n_docs"])
                data = memoryview(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [reader.doc_ids, pa.array(row["before"] + ends[:-1]), pa.array([data[4 * a : 4 * b] for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary())],
                    ["doc_id", "start", "ids"])

    return parts.join(offsets, ["shard", "part"]).mapInArrow(run, "doc_id long, start long, ids binary")


def default_tokenizer() -> str:
    """Definition of the 49,000-entry word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Writes the corpus as token files (to ``out``, by default in the shared checkpoint folder) and returns what they hold.

    Per document: its place in the id stream, its length and a checksum of its ids.
    """
    from tokenizers import Tokenizer

    docs, definition = read_table(spark, sf_dir, "documents"), default_tokenizer()
    path = out or f"{checkpoint_dir(spark).rstrip('/')}/tokens/{uuid.uuid4().hex}"
    write_token_files(docs, path, definition)
    back = read_token_files(spark, path, Tokenizer.from_str(definition).get_vocab_size())
    return back.select(
        F.when(F.col("doc_id") > -(1 << 63), F.col("doc_id")).alias("doc_id"), "start",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
