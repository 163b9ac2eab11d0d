"""Secret scanning with one combined automaton for all rules.

Each rule is a regular expression for a secret.  All of them are compiled
together by subset construction and minimised into one table of transitions,
so a text is read byte by byte once, whatever the number of rules.  The table
reports where some rule has matched; the exact span is then found by running
the rule's own automaton backwards to the leftmost start and forwards to the
longest end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.columns import add_text_columns
from riskloom.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A secret is ``head`` and one or more bytes of ``tail``; matches with fewer than ``least`` of them are dropped.

    A dropped match still uses up its text: the next match of the rule starts after it.
    """

    kind: str
    head: str
    tail: str
    least: int = 1
    any_case: bool = False


#: The first three kinds have fixed definitions; the others add well-known key formats.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]", 6, True),
    Rule("access", r"AKIA", r"[A-Z0-9]", 16),
    Rule("hex", r"[0-9a-f]{6}", r"[0-9a-f]", 18),
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY", r"-", 5),
    Rule("code_host", r"gh[opsur]_", r"[A-Za-z0-9]", 36),
    Rule("chat", r"xox[abprs]-", r"[A-Za-z0-9-]", 10),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", r"[A-Za-z0-9_-]", 8),
    Rule("maps", r"AIza", r"[A-Za-z0-9_-]", 35),
)
BASE_KINDS = ("assign", "access", "hex")
_CONTINUATION = bytes(range(0x80, 0xC0))


class _Expression:
    """A parsed regular expression: nested tuples of byte sets (as 256-bit numbers), sequences, choices and repeats.

    Supports literals, ``\\x`` and punctuation escapes, ``[...]``, ``(...)``, ``|``, ``?``, ``*``, ``+``, ``{m}`` and ``{m,}``.
    """

    def __init__(self, text: str, any_case: bool) -> None:
        self.text, self.at, self.any_case = text, 0, any_case
        self.tree = self.choice()

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def choice(self) -> tuple:
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return ("or", options)

    def sequence(self) -> tuple:
        items = []
        while self.peek() not in ("", "|", ")"):
            item = self.item()
            while self.peek() and self.peek() in "?*+{":
                sign = self.take()
                if sign == "{":
                    end = self.text.index("}", self.at)
                    count, more, _ = self.text[self.at : end].partition(",")
                    self.at = end + 1
                    item = ("and", [item] * int(count) + [("star", item)] * bool(more))
                else:
                    item = {"?": ("or", [item, ("and", [])]), "*": ("star", item), "+": ("and", [item, ("star", item)])}[sign]
            items.append(item)
        return ("and", items)

    def item(self) -> tuple:
        c = self.take()
        if c == "(":
            inner = self.choice()
            self.take()
            return inner
        if c == "[":
            found = 0
            while self.peek() != "]":
                low = self.byte(self.take())
                high = low
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.take()
                    high = self.byte(self.take())
                for b in range(low, high + 1):
                    found |= self.either_case(b)
            self.take()
            return ("set", found)
        return ("set", self.either_case(self.byte(c)))

    def byte(self, c: str) -> int:
        if c != "\\":
            return ord(c)
        c = self.take()
        if c == "x":
            self.at += 2
            return int(self.text[self.at - 2 : self.at], 16)
        return ord(c)

    def either_case(self, b: int) -> int:
        letter = self.any_case and chr(b).isalpha()
        return 1 << b | (1 << (b ^ 32) if letter else 0)


class Automaton:
    """Deterministic automaton of several expressions.

    ``rows[state]`` lists the next state's row for each class of bytes, then
    the numbers of the expressions that have matched on arrival (None: none).
    With ``anywhere`` a match may start at any byte, otherwise only at the
    first one.
    """

    def __init__(self, expressions: list[tuple], anywhere: bool, backwards: bool = False) -> None:
        self._empty: list[list[int]] = []
        self._moves: list[tuple[int, int] | None] = []
        self._backwards = backwards
        accepts = {}
        starts = []
        for k, tree in enumerate(expressions):
            begin, end = self._node(), self._node()
            self._build(tree, begin, end)
            starts.append(begin)
            accepts[end] = k
        self._determine(frozenset(self._closure(starts)), accepts, anywhere)

    def _node(self) -> int:
        self._empty.append([])
        self._moves.append(None)
        return len(self._empty) - 1

    def _build(self, tree: tuple, begin: int, end: int) -> None:
        kind, inner = tree
        if kind == "set":
            step = self._node()
            self._empty[begin].append(step)
            self._moves[step] = (inner, end)
        elif kind == "or":
            for option in inner:
                self._build(option, begin, end)
        elif kind == "star":
            loop = self._node()
            self._empty[begin].append(loop)
            self._empty[loop].append(end)
            again = self._node()
            self._build(inner, loop, again)
            self._empty[again].append(loop)
        else:
            at = begin
            for part in reversed(inner) if self._backwards else inner:
                to = self._node()
                self._build(part, at, to)
                at = to
            self._empty[at].append(end)

    def _closure(self, nodes) -> set[int]:
        found, todo = set(nodes), list(nodes)
        while todo:
            for x in self._empty[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return found

    def _determine(self, start: frozenset, accepts: dict[int, int], anywhere: bool) -> None:
        sets = sorted({m[0] for m in self._moves if m})
        of_byte = [tuple(s >> b & 1 for s in sets) for b in range(256)]
        signatures = sorted(set(of_byte))
        self.classes = bytes(signatures.index(x) for x in of_byte)
        one_byte = [self.classes.index(k) for k in range(len(signatures))]
        states, todo, table = {start: 0}, [start], []
        while todo:
            here = todo.pop(0)
            moves = [self._moves[x] for x in here if self._moves[x]]
            row = []
            for b in one_byte:
                to = self._closure([end for allowed, end in moves if allowed >> b & 1])
                to = frozenset(to | start if anywhere else to)
                if to not in states:
                    states[to] = len(states)
                    todo.append(to)
                row.append(states[to])
            table.append((row, tuple(sorted(accepts[x] for x in here if x in accepts)) or None))
        self._minimise(table, states.get(frozenset()))

    def _minimise(self, table: list[tuple[list[int], tuple | None]], dead: int | None) -> None:
        """Merges states that no text tells apart, refining the split by accepted rules until it is stable."""
        group = [0] * len(table)
        marks: dict = {}
        for k, (_, accepted) in enumerate(table):
            group[k] = marks.setdefault(accepted, len(marks))
        while True:
            marks = {}
            finer = [marks.setdefault((group[k], *[group[x] for x in row]), len(marks)) for k, (row, _) in enumerate(table)]
            if len(marks) == len(set(group)):
                break
            group = finer
        self.rows: list[list] = [[] for _ in range(len(marks))]
        for k, (row, accepted) in enumerate(table):
            if not self.rows[finer[k]]:
                self.rows[finer[k]] += [*[self.rows[finer[x]] for x in row], accepted]
        self.start = self.rows[finer[0]]
        self.dead = self.rows[finer[dead]] if dead is not None else None

    def longest(self, classes: memoryview) -> int:
        """Length of the longest match from the first byte on; -1 if there is none."""
        row, found = self.start, -1
        if row[-1]:
            found = 0
        for i, c in enumerate(classes, 1):
            row = row[c]
            if row is self.dead:
                break
            if row[-1]:
                found = i
        return found


class Scanner:
    """All rules as one automaton, with the automata that fix the ends of a match."""

    def __init__(self, rules: tuple[Rule, ...] = RULES) -> None:
        self.rules = rules

    def __reduce__(self):
        return Scanner, (self.rules,)  # the tables are built again where they are used

    @cached_property
    def tables(self) -> tuple[Automaton, list[tuple[Automaton, Automaton, Automaton]]]:
        heads = [_Expression(r.head, r.any_case).tree for r in self.rules]
        tails = [_Expression(r.tail, r.any_case).tree for r in self.rules]
        whole = [("and", [h, t, ("star", t)]) for h, t in zip(heads, tails)]
        # The first byte of a tail is enough to report a match, which keeps the combined table small.
        return Automaton([("and", [h, t]) for h, t in zip(heads, tails)], anywhere=True), [
            (Automaton([w], False, backwards=True), Automaton([w], False), Automaton([h], False)) for h, w in zip(heads, whole)]

    def spans(self, data: bytes) -> list[tuple[int, str, int]]:
        """(start, kind, end) in bytes of every match, leftmost and not overlapping within a kind, by start and then rule."""
        combined, single = self.tables
        row, hits = combined.start, []
        for i, c in enumerate(data.translate(combined.classes), 1):
            row = row[c]
            if row[-1]:
                hits.append((i, row[-1]))
        done, found, views = [0] * len(self.rules), [], {}
        for end, matched in hits:
            for k in matched:
                if end <= done[k]:
                    continue
                back, ahead, head = single[k]
                if k not in views:  # the whole text once for each automaton; matches then read it in place
                    views[k] = [memoryview(x) for x in (data.translate(back.classes)[::-1], data.translate(ahead.classes),
                                                        data.translate(head.classes))]
                backwards, whole, heads = views[k]
                size = back.longest(backwards[len(data) - end : len(data) - done[k]])
                if size <= 0:
                    continue
                start = end - size
                done[k] = start + ahead.longest(whole[start:])
                if done[k] - start - head.longest(heads[start:]) >= self.rules[k].least:
                    found.append((start, k, done[k]))
        return [(start, self.rules[k].kind, end) for start, k, end in sorted(found)]

    def text_spans(self, text: bytes) -> list[dict]:
        """Spans of UTF-8 text in code points, end exclusive."""
        found = self.spans(text)
        points, last, count = {}, 0, 0
        for at in sorted({x for start, _, end in found for x in (start, end)}):
            count += len(text[last:at].translate(None, _CONTINUATION))
            points[at] = count
            last = at
        return [{"kind": kind, "start": points[start], "end": points[end]} for start, kind, end in found]


def with_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) for each whole text, empty where nothing is found.

    Positions are code points, end exclusive; null and empty texts have no secrets.
    """
    scanner = Scanner(rules)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([scanner.text_spans(t) for t in texts.cast(pa.binary()).to_pylist()], kind)]

    return add_text_columns(docs, text, "secrets array<struct<kind:string,start:bigint,end:bigint>>", scan)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three basic kinds, their fingerprint and all spans."""
    found = with_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
