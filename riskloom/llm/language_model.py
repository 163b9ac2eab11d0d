"""Language-model scores by logistic mixing of context predictors.

A text is predicted bit by bit.  Every byte is a path in a binary code tree
with short paths for common bytes, and each step of a path is one bit.
Predictors of several orders know how often each byte followed the last bytes
in all training documents.  The opinions are added up in the logistic domain
with weights that depend on the place in the tree and on how many orders know
the context.  A last table refines the mixed probability: it is averaged with
how often such a prediction came true.  The sum over a text is its log
probability, and so its size in bits.

All of this depends on a byte and the six before it only.  Cells of documents
therefore send their distinct grams of seven bytes to buckets of contexts.  A
bucket adds up the counts, learns the weights online on every gram of the
training documents, whose own occurrence is taken out of the counts while it
teaches, and answers each cell with one log probability per gram.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.cells import bucket_edges, dealt, one_text_column, packed, restored
from riskloom.llm.words import LOWER, chunks, raw_bytes, split_words, word_hashes
from riskloom.sources.tables import read_table

ORDERS = (1, 2, 3, 4, 6)
#: Byte that ends every text; UTF-8 never uses it.
END = 0xFF
#: How much evidence it takes to move the first weights.
STIFFNESS = 100.0
#: Predictions worked on at once, so that arrays stay in the processor's cache.
CHUNK = 1 << 15
#: Weights of one tree node: one set for each number of orders that know the context.
GATES = len(ORDERS) + 1
#: Steps of the refining table, and of the final probabilities.
STEPS = 24
FINE = 384
#: Parts in which learned sums are added up.
SLICES = 64
_END_WORD = np.uint64(0x5BD1E995A3C59AC3)
_BYTE = np.uint64(8)
_LEAF = np.uint64(0xFF)
_HALF = np.uint64(32)
_SHORT = np.uint64((1 << 24) - 1)
_DEAL = np.uint64(0x9E3779)
_UNDEAL = np.uint64(pow(0x9E3779, -1, 1 << 24))


@dataclass
class CodeTree:
    """Huffman paths of all byte values, the leaves numbered from left to right, so that every subtree is a range.

    ``leaf`` has the number of each byte, ``length`` the steps to each leaf,
    ``nodes`` and ``bits`` (step, leaf) the way there, and ``common`` how many
    steps two leaves share.  ``pairs`` and ``uses`` say how often each leaf
    follows the contexts of one and two bytes, which are few in any corpus.
    """

    leaf: np.ndarray
    length: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    common: np.ndarray
    pairs: np.ndarray
    uses: np.ndarray


def code_tree(counts: np.ndarray) -> CodeTree:
    """The tree for bytes that occur so often."""
    # Rare bytes count as a little more frequent, which keeps the longest paths short.
    least = int(counts.sum()) // 4096 + 1
    heap = [(max(int(c), least), b, b) for b, c in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
    members = {b: [b] for b in range(256)}
    for node in range(255):
        (n0, _, a), (n1, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        for bit, side in enumerate((a, b)):
            for byte in members[side]:
                paths[byte].append((node, bit))
        members[256 + node] = members.pop(a) + members.pop(b)
        heapq.heappush(heap, (n0 + n1, 256 + node, 256 + node))
    # The last merge lists all bytes from left to right.
    order = members[256 + 254]
    leaf = np.zeros(256, np.uint64)
    leaf[order] = np.arange(256)
    length = np.array([len(paths[byte]) for byte in order])
    nodes, bits = np.zeros((length.max(), 256), np.int64), np.zeros((length.max(), 256), np.uint8)
    for k, byte in enumerate(order):
        for step, (node, bit) in enumerate(reversed(paths[byte])):
            nodes[step, k], bits[step, k] = node, bit
    inside = np.arange(len(nodes))[:, None] < length
    common = ((nodes[:, :, None] == nodes[:, None, :]) & inside[:, :, None] & inside[:, None, :]).sum(axis=0) - 1
    return CodeTree(leaf, length, nodes, bits, common, np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each followed by the end byte, and where each text starts."""
    data, cut = raw_bytes(texts)
    out = np.full(len(data) + len(texts), END, np.uint8)
    keep = np.ones(len(out), bool)
    keep[cut[1:] + np.arange(len(texts))] = False
    out[keep] = data
    return out, cut[:-1] + np.arange(len(texts))


def _placed(grams: np.ndarray) -> np.ndarray:
    """Grams as numbers that start with their three-byte context, dealt evenly over its range: a bucket has whole contexts."""
    return ((grams >> _BYTE) * _DEAL & _SHORT) << _HALF | grams >> _HALF << _BYTE | grams & _LEAF


def _restored_grams(placed: np.ndarray) -> np.ndarray:
    return (placed >> _BYTE & _SHORT) << _HALF | ((placed >> _HALF) * _UNDEAL & _SHORT) << _BYTE | placed & _LEAF


def text_grams(tree: CodeTree, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte, which is its leaf after those of the six bytes before it (see ``_placed``), and where each text starts."""
    data, cut = raw_bytes(texts)
    # Ends before, between and after the texts, so that no context reaches into another text.
    wide = max(ORDERS)
    gaps = cut + wide * np.arange(len(cut))
    inside = np.ones(len(data) + wide * len(cut), bool)
    inside[(gaps[:, None] + np.arange(wide)).ravel()] = False
    leaves = np.full(len(inside) + 1, tree.leaf[END], np.uint8)
    leaves[1:][inside] = tree.leaf.astype(np.uint8)[data]
    inside[gaps[1:]] = True
    # Read backwards, eight bytes are a number with the last leaf in its lowest byte.
    backwards = np.concatenate([leaves[::-1], np.zeros(7, np.uint8)])
    keys = np.ndarray(len(inside), "<u8", backwards, strides=(1,))[::-1][inside]
    return _placed(keys & np.uint64((1 << 8 * wide + 8) - 1)), cut[:-1] + np.arange(len(texts))


class Contexts:
    """The distinct grams of a batch of texts, and what they ask the counts about.

    A prediction depends on the byte and on the longest context only, so each
    gram is looked up and scored once.  ``pairs`` are the (context, leaf) pairs
    of all orders, gram by gram, as numbers with the leaf in the lowest byte.
    """

    def __init__(self, tree: CodeTree, texts: pa.Array):
        keys, self.starts = text_grams(tree, texts)
        placed, self.number = np.unique(keys, return_inverse=True)
        self._ask(tree, placed, np.bincount(self.number, minlength=len(placed)))

    @classmethod
    def of_grams(cls, tree: CodeTree, placed: np.ndarray, times: np.ndarray) -> Contexts:
        """The same for distinct grams that occur so often."""
        asked = cls.__new__(cls)
        asked._ask(tree, placed, times)
        return asked

    def _ask(self, tree: CodeTree, placed: np.ndarray, times: np.ndarray) -> None:
        self.tree, self.grams, self.times = tree, _restored_grams(placed), times
        self.leaf = (self.grams & _LEAF).astype(np.int64)
        self.pairs = np.stack([self.grams & np.uint64((1 << 8 * k + 8) - 1) | np.uint64(k << 56) for k in ORDERS], axis=1).ravel()
        self.pair = np.arange(len(self.pairs)).reshape(-1, len(ORDERS)).T
        self.first = _starts(tree, self.pairs)[:-1][self.pair]

    def uses(self, counted: np.ndarray | None = None) -> np.ndarray:
        """How often the gram of each pair occurs in the texts, or in those marked in ``counted``."""
        times = self.times
        if counted is not None:
            times = np.bincount(self.number, np.repeat(counted, np.diff(self.starts, append=len(self.number))), len(self.grams))
        return np.repeat(times, len(ORDERS)).astype(np.int64)

    def steps(self, odds: np.ndarray, grams: np.ndarray):
        """For each step of the code tree: (positions in ``grams``, nodes, bits, weight sets, log-odds of a one by order)."""
        leaf, first = self.leaf[grams], self.first[:, grams]
        at = np.arange(len(grams))
        for step in range(len(self.tree.nodes)):
            at = at[self.tree.length[leaf[at]] > step]
            if not len(at):
                return
            node, bit = self.tree.nodes[step][leaf[at]], self.tree.bits[step][leaf[at]]
            x = odds[first[:, at] + step]
            yield at, node, bit, node * GATES + np.count_nonzero(x, axis=0), np.where(bit, x, -x)


def _starts(tree: CodeTree, pairs: np.ndarray) -> np.ndarray:
    """Where the path counts of each pair start, and the end of the last."""
    return np.concatenate([[0], np.cumsum(tree.length[(pairs & _LEAF).astype(np.int64)] + 1)])


def path_counts(tree: CodeTree, pairs: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """For each pair, how often its context was followed by a byte that leaves the pair's path at each step, then by its own byte.

    ``pairs`` hold whole contexts; the uses of equal pairs are added up.
    """
    given = pairs
    pairs, number = np.unique(pairs, return_inverse=True)
    uses = np.bincount(number, uses, len(pairs)).astype(np.int64)
    leaf, start = (pairs & _LEAF).astype(np.int64), _starts(tree, pairs)
    out = np.zeros(start[-1], np.int64)
    shared = np.full(len(pairs), -1)
    shared[1:] = np.where(pairs[1:] >> _BYTE == pairs[:-1] >> _BYTE, tree.common[leaf[1:], leaf[:-1]], -1)
    out[start[1:] - 1] = uses
    at, length, start = np.arange(len(pairs)), tree.length[leaf], start[:-1]

    def totals(step: int) -> np.ndarray:
        """Uses of all pairs that share context and path up to here."""
        new = shared[at] < step
        return np.add.reduceat(uses[at], np.flatnonzero(new))[np.cumsum(new) - 1]

    total = totals(0) if len(at) else uses
    for step in range(len(tree.nodes)):
        going = length[at] > step
        at, total = at[going], total[going]
        if not len(at):
            break
        further = totals(step + 1)
        out[start[at] + step] = total - further
        total = further
    place = _starts(tree, given)
    every = np.empty(place[-1], np.int64)
    for a in range(0, len(given), CHUNK):
        own = place[a : a + CHUNK + 1]
        every[own[0] : own[-1]] = out[np.repeat(start[number[a : a + CHUNK]] - own[:-1], np.diff(own)) + np.arange(own[0], own[-1])]
    return every


def path_odds(tree: CodeTree, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-odds of staying on each pair's path at every step, from its path counts; 0 only where the context is unknown."""
    start = _starts(tree, pairs)
    every = np.empty(start[-1], np.float32)
    for a in range(0, len(pairs), CHUNK):
        own = start[a : a + CHUNK + 1]
        left, odds = counts[own[0] : own[-1]], every[own[0] : own[-1]]
        passed = np.cumsum(left)
        stays = np.repeat(passed[own[1:] - own[0] - 1], np.diff(own)) - passed
        odds[:] = np.log((stays + 0.3) / (left + 0.3))
        odds[(stays == left) & (left > 0)] = 1e-6
    return every


@dataclass
class Mixer:
    """A trained mixer: code tree, weights by order and weight set, and the refining table."""

    tree: CodeTree
    weights: np.ndarray
    refined: np.ndarray

    @classmethod
    def untaught(cls, tree: CodeTree) -> Mixer:
        return cls(tree, np.full((len(ORDERS), 256 * GATES), 0.3, np.float32), np.tile(_middles(), (256, 1)).astype(np.float32))

    def logs(self, asked: Contexts, counts: np.ndarray) -> np.ndarray:
        """Natural log probability of the last byte of each gram, by the path counts of its pairs."""
        # The log probability of either bit, by node and log-odds in fine steps.
        odds = (np.arange(FINE) + 0.5) * 24 / FINE - 12
        ones = (_probability(odds) + self.refined[:, _level(odds)]) / 2
        logs = np.log(np.stack([1 - ones, ones], axis=1)).ravel()
        known, total = path_odds(self.tree, asked.pairs, counts), np.zeros(len(asked.grams))
        for a in range(0, len(total), CHUNK):
            own = total[a : a + CHUNK]
            for at, node, bit, gate, x in asked.steps(known, np.arange(a, a + len(own))):
                mixed = (self.weights[:, gate] * x).sum(axis=0)
                step = np.clip((mixed + 12) * (FINE / 24), 0, FINE - 1).astype(np.int64)
                own[at] += logs[(node * 2 + bit) * FINE + step]
        return total

    def log10(self, asked: Contexts, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of each text, its end included, by the path counts of its pairs."""
        return np.add.reduceat(self.logs(asked, counts)[asked.number], asked.starts) / np.log(10)

    def learn(self, asked: Contexts, counts: np.ndarray) -> np.ndarray:
        """One online pass over the grams, each weighing as often as it occurs, in an order without pattern.

        ``counts`` must not include the occurrence that is predicted.  A batch
        moves the weights against its error, by steps that the curvature of all
        batches so far shortens.  Returns sums that can be added to those of
        other grams: weights times uses, uses, and the bits that came true by
        node and predicted log-odds.
        """
        weights, used, seen = self.weights.astype(float), np.zeros(256 * GATES), np.zeros(256 * STEPS * 2)
        curve = np.tile(np.eye(len(ORDERS)) * STIFFNESS, (len(used), 1, 1))
        known = path_odds(self.tree, asked.pairs, counts)
        order = np.random.default_rng(0).permutation(np.flatnonzero(asked.times))
        for teaching in (True, False):
            for a in range(0, len(order), CHUNK):
                own = order[a : a + CHUNK]
                for at, node, bit, gate, x in asked.steps(known, own):
                    times = asked.times[own[at]]
                    mixed = (weights[:, gate] * x).sum(axis=0)
                    if not teaching:
                        used += np.bincount(gate, times, len(used))
                        seen += np.bincount((node * STEPS + _level(mixed)) * 2 + bit, times, len(seen))
                        continue
                    ones = _probability(mixed)
                    bent, error = times * ones * (1 - ones) * x, times * (bit - ones)
                    for i, j in zip(*np.tril_indices(len(ORDERS))):
                        curve[:, i, j] += np.bincount(gate, bent[i] * x[j], len(used))
                    slope = np.stack([np.bincount(gate, error * xi, len(used)) for xi in x], axis=1)
                    moved = np.flatnonzero(slope.any(axis=1))
                    full = np.tril(curve[moved]) + np.tril(curve[moved], -1).transpose(0, 2, 1)
                    weights[:, moved] += np.linalg.solve(full, slope[moved][:, :, None])[:, :, 0].T
        return np.concatenate([(weights * used).ravel(), used, seen])

    def taught(self, sums: np.ndarray) -> Mixer:
        """The mixer that the added sums of ``learn`` give; weights never used stay as they are."""
        weights, used, seen = np.split(sums, [self.weights.size, self.weights.size + 256 * GATES])
        mean = np.where(used > 0, weights.reshape(self.weights.shape) / np.maximum(used, 1), self.weights)
        seen = seen.reshape(256, STEPS, 2) + np.stack([1 - _middles(), _middles()], axis=-1)
        return Mixer(self.tree, mean.astype(np.float32), (seen[..., 1] / seen.sum(axis=-1)).astype(np.float32))


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -12, 12)))


def _level(odds: np.ndarray) -> np.ndarray:
    """Log-odds from -8 to 8 in equal steps."""
    return np.clip((odds + 8) * (STEPS / 16), 0, STEPS - 1).astype(np.int64)


def _middles() -> np.ndarray:
    return _probability((np.arange(STEPS) + 0.5) * 16 / STEPS - 8)


def held_out(doc_id):
    """True for the seventh of ids that teaches no model."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 7 == 2


def _fitted_tree(rows: DataFrame) -> CodeTree:
    """The code tree for the bytes of all training rows, with the counts of the shortest contexts."""

    def triples(batches):
        found, n = np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in batches:
            for texts in chunks(batch.column(0)):
                data, starts = _with_ends(texts)
                code = data.astype(np.int32)
                for back in (1, 2):
                    before = np.full(len(data), END, np.int32)
                    before[back:] = data[:-back]
                    for k in range(back):
                        before[(starts + k)[starts + k < len(data)]] = END
                    code |= before << 8 * back
                new, times = np.unique(code, return_counts=True)
                found, number = np.unique(np.concatenate([found, new]), return_inverse=True)
                n = np.bincount(number, np.concatenate([n, times]), len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], ["code", "n"])

    found = rows.filter("teaches").select("text").mapInArrow(triples, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    code, n = found["code"].to_numpy().astype(np.int64), found["n"].to_numpy().astype(np.int64)
    tree = code_tree(np.bincount(code & 255, n, 256).astype(np.int64))
    two = tree.leaf[code >> 16] << np.uint64(16) | tree.leaf[code >> 8 & 255] << _BYTE | tree.leaf[code & 255]
    pairs, number = np.unique(np.concatenate([np.uint64(1 << 56) | two & np.uint64(0xFFFF), np.uint64(2 << 56) | two]), return_inverse=True)
    return replace(tree, pairs=pairs, uses=np.bincount(number, np.tile(n, 2), len(pairs)).astype(np.int64))


def _cell_grams(tree: CodeTree, table: pa.Table):
    """For up to 256 texts of a cell at a time: their distinct grams, where the uses of each start, the text of each use, and which texts they are."""
    texts, at = one_text_column(table), 0
    while at < len(texts):
        few = next(chunks(texts.slice(at, 256)))
        keys, starts = text_grams(tree, few)
        keys = keys << _BYTE | np.repeat(np.arange(len(few), dtype=np.uint64), np.diff(starts, append=len(keys)))
        keys.sort()
        owner, keys = keys.astype(np.uint8), keys >> _BYTE
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        yield keys[first], first, owner, slice(at, at + len(few))
        at += len(few)


def _by_bucket(cell: int, first: int, edges: np.ndarray, keys: np.ndarray, uses: np.ndarray) -> pa.Table:
    """One row for each bucket that has keys; the buckets are numbered from ``first``."""
    full = np.flatnonzero(np.diff(edges)).tolist()
    shrunk = lambda x: pa.array([pa.compress(x[edges[b] : edges[b + 1]].tobytes(), "zstd", asbytes=True) for b in full], pa.binary())
    return pa.table({"bucket": pa.array([first + b for b in full], pa.int32()), "cell": pa.array([cell] * len(full), pa.int32()),
                     "size": pa.array(np.diff(edges)[full], pa.int32()), "keys": shrunk(keys), "uses": shrunk(uses.astype(np.uint32))})


def _ask_grams(tree: CodeTree, table: pa.Table, buckets: int) -> pa.Table:
    """The distinct grams of a cell, with their uses in training rows."""
    teaches, parts, times = table["teaches"].to_numpy(), [], []
    for grams, first, owner, rows in _cell_grams(tree, table):
        parts.append(grams)
        times.append(np.add.reduceat(teaches[rows].astype(np.int32)[owner], first))
    grams, number = np.unique(np.concatenate(parts), return_inverse=True)
    # A three-byte context goes to one bucket with all that follows it.
    edges = bucket_edges(grams >> _HALF << np.uint64(40), buckets)
    return _by_bucket(table["cell"][0].as_py(), 0, edges, grams, np.bincount(number, np.concatenate(times), len(grams)))


def _asked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a bucket was asked: distinct keys, their uses in all cells, and for each key of each row its number there."""
    grown = lambda name, kind: np.concatenate([np.frombuffer(pa.decompress(x, n * kind().itemsize, "zstd"), kind) for x, n in zip(table[name].to_pylist(), table["size"].to_pylist())])
    keys, number = np.unique(grown("keys", np.uint64), return_inverse=True)
    return keys, np.bincount(number, grown("uses", np.uint32), len(keys)).astype(np.int64), number


def _bucket_counts(tree: CodeTree, grams: np.ndarray, times: np.ndarray) -> tuple[Contexts, np.ndarray]:
    """All grams of a bucket and their path counts over all training rows."""
    asked = Contexts.of_grams(tree, grams, times)
    # Contexts of one and two bytes are spread over buckets; the tree has their totals.
    uses = np.where(asked.pairs >> np.uint64(56) > 2, asked.uses(), 0)
    known = _starts(tree, tree.pairs)[-1]
    return asked, path_counts(tree, np.concatenate([tree.pairs, asked.pairs]), np.concatenate([tree.uses, uses]))[known:]


def _answered(table: pa.Table, number: np.ndarray, values: np.ndarray) -> pa.Array:
    """The values of the keys that each row of a bucket asked about, packed."""
    ends = np.cumsum(table["size"].to_numpy())
    return pa.array([values[own].tobytes() for own in np.split(number, ends[:-1])], pa.binary())


def context_counts(rows: DataFrame, tree: CodeTree, buckets: int) -> DataFrame:
    """Path counts over all training rows for every context of each cell: (cell, bucket, weighs, paths).

    They are many times as large as the texts; scores are therefore computed where the counts are (see ``score_texts``).
    """

    def answer(table: pa.Table) -> pa.Table:
        grams, times, number = _asked(table)
        asked, counts = _bucket_counts(tree, grams, times)
        own = np.split(counts, asked.first[0, 1:])
        paths = [np.concatenate([own[k] for k in part]).astype(np.int64).tobytes() for part in np.split(number, np.cumsum(table["size"].to_numpy())[:-1])]
        return pa.table({"cell": table["cell"], "bucket": table["bucket"], "weighs": pa.array([False] * len(table)), "paths": pa.array(paths, pa.binary())})

    asked = rows.groupBy("cell").applyInArrow(lambda table: _ask_grams(tree, table, buckets), _ASKED)
    return asked.groupBy("bucket").applyInArrow(answer, "cell int, bucket int, weighs boolean, paths binary")


def _paths(answers: pa.Table) -> np.ndarray:
    return packed(answers.sort_by("bucket"), "paths", np.int64)


def _learned(asked: DataFrame, tree: CodeTree, buckets: int) -> DataFrame:
    """(slice, sums): what ``Mixer.learn`` returns for all buckets of grams, and in a last slice the tokens and types of those of words."""
    model = Mixer.untaught(tree)

    def learn(table: pa.Table) -> pa.Table:
        keys, times, _ = _asked(table)
        if table["bucket"][0].as_py() >= buckets:
            parts, first = [np.array([times.sum(), np.count_nonzero(times)], float)], SLICES
        else:
            grams, counts = _bucket_counts(tree, keys, times)
            # A byte does not count when it is predicted itself.
            counts[_starts(tree, grams.pairs)[1:] - 1] -= grams.uses() > 0
            parts, first = np.array_split(model.learn(grams, counts), SLICES), 0
        return pa.table({"slice": pa.array(range(first, first + len(parts)), pa.int32()), "sums": pa.array([x.tobytes() for x in parts], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = packed(table, "sums", np.float64).reshape(len(table), -1).sum(axis=0)
        return pa.table({"slice": table["slice"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    return asked.groupBy("bucket").applyInArrow(learn, "slice int, sums binary").groupBy("slice").applyInArrow(add, "slice int, sums binary")


def _fitted(learned: DataFrame, tree: CodeTree) -> DataFrame:
    """One row with the taught mixer and the totals of training words: (weights, refined, tokens, types)."""

    def teach(table: pa.Table) -> pa.Table:
        *sums, tokens, types = packed(table.sort_by("slice"), "sums", np.float64)
        taught = Mixer.untaught(tree).taught(np.array(sums))
        return pa.table({"weights": pa.array([taught.weights.tobytes()], pa.binary()), "refined": pa.array([taught.refined.tobytes()], pa.binary()),
                         "tokens": pa.array([int(tokens)]), "types": pa.array([int(types)])})

    return learned.groupBy().applyInArrow(teach, "weights binary, refined binary, tokens long, types long")


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every row of ``docs`` with a model learned from those not held out.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score).  ``score`` is the log10 probability by context mixing;
    ``base_score`` that of the lower-cased words and one end each, by their
    smoothed training counts.  Null and empty texts consist of their end.
    """
    rows, words_in = dealt(docs, doc_id, text, 2)
    rows = rows.withColumn("teaches", ~held_out(restored()))
    tree, buckets = _fitted_tree(rows), 2 * words_in

    def cell_words(table: pa.Table):
        """Distinct tokens of a cell (sorted hashes), and for each token its number there and its document."""
        h, owner, at = [np.full(len(table), _END_WORD)], [np.arange(len(table))], 0
        for texts in chunks(one_text_column(table)):
            words = split_words(texts)
            h.append(word_hashes(words, LOWER))
            owner.append(words.text_of() + at)
            at += len(texts)
        values, number = np.unique(np.concatenate(h), return_inverse=True)
        return values, number, np.concatenate(owner)

    def ask(table: pa.Table) -> pa.Table:
        values, number, owner = cell_words(table)
        n = np.bincount(number, table["teaches"].to_numpy()[owner], len(values))
        words = _by_bucket(table["cell"][0].as_py(), buckets, bucket_edges(values, words_in), values, n)
        return pa.concat_tables([_ask_grams(tree, table, buckets), words])

    def answer(table: pa.Table, fitted: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table({"cell": pa.array([], pa.int32()), "bucket": pa.array([], pa.int32()), "known": pa.array([], pa.binary()), "tokens": pa.array([], pa.int64()), "types": pa.array([], pa.int64())})
        keys, times, number = _asked(table)
        if table["bucket"][0].as_py() < buckets:
            weights, refined = (np.frombuffer(fitted[c][0].as_py(), np.float32) for c in ("weights", "refined"))
            times = Mixer(tree, weights.reshape(len(ORDERS), -1), refined.reshape(256, -1)).logs(*_bucket_counts(tree, keys, times)).astype(np.float32)
        totals = {c: pa.array([fitted[c][0].as_py()] * len(table), pa.int64()) for c in ("tokens", "types")}
        return pa.table({"cell": table["cell"], "bucket": table["bucket"], "known": _answered(table, number, times), **totals})

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _RESULT.empty_table()
        answers, size = answers.sort_by("bucket"), len(table)
        of_words = pc.greater_equal(answers["bucket"], buckets)
        all_tokens, types = answers["tokens"][0].as_py(), answers["types"][0].as_py()
        _, number, owner = cell_words(table)
        known = packed(answers.filter(of_words), "known", np.int64)[number]
        n = np.bincount(owner, minlength=size)
        base = np.bincount(owner, np.log10(known + 1.0), size) - n * np.log10(all_tokens + types + 1)
        parts = list(_cell_grams(tree, table))
        grams, logs = np.unique(np.concatenate([part[0] for part in parts])), packed(answers.filter(pc.invert(of_words)), "known", np.float32)
        scores = [np.bincount(texts, np.repeat(logs[np.searchsorted(grams, own)], np.diff(first, append=len(texts)))) / np.log(10) for own, first, texts, _ in parts]
        columns = [table["doc"], pa.array(~table["teaches"].to_numpy()), pa.array(n), pa.array(np.bincount(owner, known > 0, size).astype(np.int64)),
                   pa.array(np.full(size, all_tokens)), pa.array(base), pa.array(np.concatenate(scores))]
        return pa.Table.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], schema=_RESULT)

    asked = rows.groupBy("cell").applyInArrow(ask, _ASKED)
    fitted = _fitted(_learned(asked, tree, buckets), tree).withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets + words_in - 1))))
    answers = asked.groupBy("bucket").cogroup(fitted.groupBy("bucket")).applyInArrow(answer, "cell int, bucket int, known binary, tokens long, types long")
    done = rows.groupBy("cell").cogroup(answers.groupBy("cell")).applyInArrow(
        finish, "doc long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return done.select(restored().alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


_ASKED = "bucket int, cell int, size int, keys binary, uses binary"
_RESULT = pa.schema([("doc", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under the context-mixing model and under word counts."""
    return score_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
