"""Byte-pair encoding of SentencePiece models with a prefix table, and decoding.

An encoding has a useful property: whatever follows, the tokens that cover a
prefix of the text are the encoding of that prefix, and a row of tokens is an
encoding exactly when every two neighbours are.  So each prefix that ends at a
token has one last token.  The encoder stores it for every prefix: an automaton
lists the vocabulary entries that end at a position, and the one that fits the
last token before it is the answer.  The ids are then read backwards.  The cost
grows with the length of a text, even one without spaces.
"""

from __future__ import annotations

import codecs
import os
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import add_text_columns
from riskloom.sources.tables import read_table

SPACE = "▁"
#: Words and token pairs whose answers an encoder keeps; the older half goes when the newer one is full.
REMEMBERED = 300_000
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceTokenizer:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model that has byte fallback.

    The model file is read once, by the caller; copies sent to other machines
    carry the vocabulary.
    """

    def __init__(self, pieces: list[str], scores: list[float], normal: list[bool], begin: int, end: int, first_byte: int) -> None:
        self.pieces, self.scores, self.normal = pieces, scores, normal
        self.begin, self.end, self.first_byte = begin, end, first_byte
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._fits: dict[tuple[str, str], bool] = {}

    @classmethod
    def from_file(cls, path: str) -> PieceTokenizer:
        from sentencepiece import SentencePieceProcessor

        m = SentencePieceProcessor(model_file=path)
        ids = range(m.get_piece_size())
        normal = [not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i)) for i in ids]
        return cls([m.id_to_piece(i) for i in ids], [m.get_score(i) for i in ids], normal, m.bos_id(), m.eos_id(), m.piece_to_id("<0x00>"))

    def __reduce__(self):
        return PieceTokenizer, (self.pieces, self.scores, self.normal, self.begin, self.end, self.first_byte)

    @cached_property
    def ids(self) -> dict[str, int]:
        return {p: i for i, (p, n) in enumerate(zip(self.pieces, self.normal)) if n}

    @cached_property
    def ranks(self) -> dict[str, int]:
        order = sorted(self.ids.values(), key=lambda i: -self.scores[i])
        return {self.pieces[i]: r for r, i in enumerate(order)}

    @cached_property
    def endings(self) -> ahocorasick.Automaton:
        """Finds the entries that end at each position; every letter that some entry holds counts as one."""
        found = ahocorasick.Automaton()
        for p in {*self.ids, *"".join(self.ids)}:
            found.add_word(p, (p, len(p)))
        found.make_automaton()
        return found

    @cached_property
    def words_apart(self) -> bool:
        """Whether no entry goes on past a word's end, so that words can be encoded one by one."""
        return not any(SPACE in p.lstrip(SPACE) for p in self.ids)

    def merged(self, text: str) -> list[str]:
        """The encoding of a short text by its definition: join the best neighbours until none can be joined."""
        rank, never = self.ranks.get, len(self.ranks)
        parts = list(text)
        order = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while order and (best := min(order)) < never:
            i = order.index(best)
            parts[i] += parts.pop(i + 1)
            del order[i]
            if i:
                order[i - 1] = rank(parts[i - 1] + parts[i], never)
            if i < len(order):
                order[i] = rank(parts[i] + parts[i + 1], never)
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Whether the two tokens stay apart when they stand side by side (``before`` may be empty)."""
        key = before, piece
        known = self._fits.get(key)
        if known is None:
            if len(self._fits) >= REMEMBERED:
                self._fits.clear()
            known = self._fits[key] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return known

    def tokens(self, text: str) -> list[str]:
        """Tokens of one stretch of text in which spaces are already marked."""
        letters, known, fits = self._letters, self._fits.get, self.fits
        last: list[str | None] = [None] * (len(text) + 1) if letters.issuperset(text) else [None, *[None if c in letters else c for c in text]]
        last[0] = ""
        for at, (piece, size) in self.endings.iter(text):
            at += 1
            if last[at] is None:
                before = last[at - size]
                if before is not None and (fits(before, piece) if (seen := known((before, piece))) is None else seen):
                    last[at] = piece
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    @cached_property
    def _letters(self) -> frozenset[str]:
        return frozenset("".join(self.ids))

    @cached_property
    def _codes(self) -> dict[str, bytes]:
        return {p: i.to_bytes(4, "little") for p, i in self.ids.items()}

    def _packed(self, word: str) -> bytes:
        code = self._codes.get
        return b"".join([code(t) or np.array([self.first_byte + b for b in t.encode()], "<u4").tobytes() for t in self.tokens(word)])

    def encode(self, text: str) -> bytes:
        """Ids with begin and end id, as little-endian unsigned 32-bit integers."""
        marked = (SPACE + text).replace(" ", SPACE) if text else ""
        if self.words_apart:
            # A word starts at each mark that does not follow another mark.
            parts = marked.split(SPACE)
            words, gap = [], 0
            for p in parts[1:]:
                gap += 1
                if p:
                    words.append(SPACE * gap + p if gap > 1 else SPACE + p)
                    gap = 0
            if gap:
                words.append(SPACE * gap)
        else:
            words = [marked] if marked else []
        known, out = self._words, [self.begin.to_bytes(4, "little")]
        for w in words:
            ids = known.get(w)
            if ids is None:
                ids = self._older.get(w) or self._packed(w)
                if len(w) < 64:
                    if len(known) >= REMEMBERED:
                        self._older = known
                        known = self._words = {}
                    known[w] = ids
            out.append(ids)
        out.append(self.end.to_bytes(4, "little"))
        return b"".join(out)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Bytes of each id; begin and end have none, and an unknown id shows as a spaced double question mark."""
        own = [p.replace(SPACE, " ").encode() if n else b"" if i in (self.begin, self.end) else " ⁇ ".encode() for i, (p, n) in enumerate(zip(self.pieces, self.normal))]
        own[self.first_byte : self.first_byte + 256] = [bytes([b]) for b in range(256)]
        return pa.array(own, pa.binary())

    def decode(self, packed: bytes) -> str:
        """Text of packed ids, without the space that stands before every encoded text."""
        # Gathering the surfaces writes them one after the other, so the text is the data of that array.
        surfaces = self._surfaces.take(pa.array(np.frombuffer(packed, "<u4"))).buffers()[2]
        return surfaces.to_pybytes().decode("utf-8", "each_byte").removeprefix(" ") if surfaces else ""


def with_pieces(docs: DataFrame, tokenizer: PieceTokenizer, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` (packed little-endian 32-bit ids with begin and end id) and ``decoded``, the text they stand for.

    Null and empty texts have the begin and end id only and decode to an empty text.
    """

    def run(texts: pa.Array) -> list[pa.Array]:
        ids = [tokenizer.encode(t) for t in texts.to_pylist()]
        return [pa.array(ids, pa.binary()), pa.array([tokenizer.decode(x) for x in ids], pa.string())]

    return add_text_columns(docs, text, "piece_ids binary, decoded string", run)


def default_model() -> str:
    """The 32,000-entry model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and fingerprints of the ids and of the decoded text of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = with_pieces(docs, PieceTokenizer.from_file(default_model()))
    return coded.select(
        "doc_id",
        F.expr("octet_length(piece_ids) div 4").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
