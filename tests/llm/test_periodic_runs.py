"""Periodic runs against a comparison of every text with all of its own shifts."""

from __future__ import annotations

import random
import re
from collections import Counter

from riskloom.llm.periodic_runs import periodic_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_shifts(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) found by trying every period from the smallest on."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(12, 2 * q):
                found.setdefault((start, end + q), q)
            start = end + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def made_up_texts() -> list[str | None]:
    """Texts full of loops: few different words, Fibonacci words, and loops with single changed words."""
    rnd = random.Random(3)
    texts: list[str | None] = [None, "", " \t", "a " * 11, "a " * 12, "a b c d e f a b c d e f", "x " * 3000]
    a, b = "a", "a b"
    for _ in range(9):
        a, b = b, f"{b} {a}"
    texts += [a, b]
    for _ in range(150):
        base = [rnd.choice("abc") for _ in range(rnd.randrange(1, 40))]
        words = (base * 60)[: rnd.randrange(130)]
        for _ in range(rnd.randrange(3)):
            if words:
                words[rnd.randrange(len(words))] = rnd.choice("abc")
        texts.append(rnd.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_equal_all_shifts(spark):
    rows = [(i if i % 50 else None, t) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' AS runs", "1 AS n_words").repartition(3)
    want = Counter()
    for i, text in rows:
        words = WORD.findall(text or "")
        runs = runs_by_shifts(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        want[i, len(words), tuple(runs), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    got = periodic_runs(docs).collect()
    assert Counter((r["doc_id"], r["n_words"], tuple(tuple(x) for x in r["runs"]), r["collapsed_text"]) for r in got) == want


def test_plain_corpus_and_no_rows(spark, docs, no_docs, rows):
    got = periodic_runs(docs).collect()
    assert Counter((r["doc_id"], tuple(tuple(x) for x in r["runs"])) for r in got) == Counter((i, tuple(runs_by_shifts(WORD.findall(t or "")))) for i, t in rows)
    assert periodic_runs(no_docs).count() == 0


def test_longest_run_of_equal_ones_is_the_first(spark):
    text = " ".join(["a"] * 12 + ["z"] + ["b", "c"] * 6)
    row = run_digests(periodic_runs(spark.createDataFrame([(1, text), (2, "one")], "doc_id long, text string"))).orderBy("doc_id").collect()
    assert (row[0]["n_runs"], row[0]["start"], row[0]["length"], row[0]["period"], row[0]["exponent_milli"]) == (2, 0, 12, 1, 12000)
    assert (row[1]["n_runs"], row[1]["start"], row[1]["exponent_milli"]) == (0, None, None)
