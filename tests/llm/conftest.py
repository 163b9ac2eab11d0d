"""A corpus that is made up for the tests: copies, shared passages, odd characters, nulls, ties and empty texts."""

from __future__ import annotations

import random

import pytest

VOCABULARY = ["alpha", "Beta", "gamma,", "delta", "épsilon", "zeta.", "eta", "theta", "iota", "kappa", "42", "The", "the", "日本", "a-b", "ß"]


def corpus() -> list[tuple]:
    rnd = random.Random(7)
    words = lambda n: [rnd.choice(VOCABULARY) + str(rnd.randrange(30)) for _ in range(n)]
    shared = words(30)
    rows = []
    for i in range(60):
        own = words(rnd.randrange(20, 90))
        if i % 3 == 0:
            own[5:5] = shared
        rows.append((i, " ".join(own)))
    for i in range(60, 80):
        near = rows[i % 4 + 1][1].split(" ")
        near[rnd.randrange(len(near))] = f"changed{i}"
        rows.append((i, "  ".join(near) if i % 2 else "\n".join(near).upper()))
    rows += [(80, rows[1][1]), (81, None), (82, ""), (83, " \t\n"), (84, "one two"), (85, "ONE two"), (86, "x" * 20_000), (87, "again and " * 400),
             (88, "\0 ▁ <s> <|endoftext|>   😀"), (None, "a row without an id but with some words in it"), (1, rows[1][1])]
    return rows


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The corpus with columns whose names operators use for their own results."""
    full = [(i, t, "en", "src", 0, 0.0, "mine", 1) for i, t in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, score double, secrets string, bucket int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("false")
