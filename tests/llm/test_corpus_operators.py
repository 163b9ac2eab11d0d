"""Operators that compare texts of a whole corpus, against direct computations on a small one."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from riskloom.llm import cells, components, language_model, leaks, near_duplicates, repeated_passages, token_files, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(autouse=True)
def small_cells(monkeypatch):
    monkeypatch.setattr(cells, "CELL_BYTES", 3000)
    monkeypatch.setattr(cells, "BUCKET_BYTES", 9000)


def lower_words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def test_near_duplicates_equal_all_pairs(docs, rows, no_docs):
    sets = []
    for _, text in rows:
        w = lower_words(text)
        sets.append({tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    smallest = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None) for r in root}
    want = Counter((rows[k][0], len(sets[k]), smallest[root[k]]) for k in range(len(rows)))
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()) == want
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_repeats_equal_a_scan_in_order(docs, rows, no_docs):
    first = {}
    texts = {i: WORD.findall(t or "") for i, t in rows}
    order = sorted(texts, key=lambda i: (i is not None, i))
    for i in order:
        for k in range(len(texts[i]) - 19):
            first.setdefault(tuple(texts[i][k : k + 20]), (i, k))
    want = {}
    for i, w in texts.items():
        gone = {p for k in range(len(w) - 19) if first[tuple(w[k : k + 20])] != (i, k) for p in range(k, k + 20)}
        want[i] = (len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone))
    found = repeated_passages.remove_repeats(docs).collect()
    assert len(found) == len(rows) and {r["doc_id"]: tuple(r)[1:] for r in found} == want
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_leaks_equal_a_search_for_every_window(spark, docs, rows, no_docs):
    items = [(1, rows[3][1][:150]), (2, "one TWO"), (3, None), (4, "... !!"), (5, rows[10][1]), (6, "and again and again and again and again and again and again")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall((t or "").translate(ASCII_LOWER))
    windows = defaultdict(set)
    for i, t in items:
        w = split(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(str(i))
    want = Counter()
    for i, t in rows:
        w, hit, held = split(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    held |= own
        want[i, len(hit), tuple(sorted(held))] += 1
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = leaks.with_leaks(docs, bench)
    assert Counter((r["doc_id"], r["leaked_words"], tuple(r["leaked_items"])) for r in found.collect()) == want
    assert leaks.with_leaks(no_docs, bench).count() == 0 and leaks.with_leaks(docs, bench.filter("false")).filter("leaked_words > 0").count() == 0


def test_word_scores_and_model_scores(docs, rows, no_docs):
    tokens = [(i, lower_words(t) + [None]) for i, t in rows]
    out = lambda i: zlib.crc32(str("" if i is None else i).encode()) % 7 == 2
    counts = Counter(w for i, ws in tokens if not out(i) for w in ws)
    total, types = sum(counts.values()), len(counts)
    want = defaultdict(list)
    for i, ws in tokens:
        want[i].append((out(i), len(ws), sum(counts[w] > 0 for w in ws), total, round(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in ws), 6)))
    found = defaultdict(list)
    for r in language_model.score_texts(docs).collect():
        found[r["doc_id"]].append((r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)))
        assert -1e6 < r["score"] < 0
    assert found == want
    assert language_model.score_texts(no_docs).count() == 0


def test_context_counts_cover_every_training_document(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(cells, "CELL_BYTES", 20_000)
    dealt, buckets = cells.dealt(docs, "doc_id", "text")
    dealt = dealt.withColumn("teaches", ~language_model.held_out(cells.restored())).withColumn("weighs", F.lit(False))
    tree = language_model._fitted_tree(dealt)
    trained = [(t or "").encode() + b"\xff" for i, t in rows if zlib.crc32(str("" if i is None else i).encode()) % 7 != 2]
    uses = Counter((k, (b"\xff" * 6 + t)[at + 6 - k : at + 6], t[at]) for t in trained for at in range(len(t)) for k in language_model.ORDERS)
    of_context = defaultdict(Counter)
    for (_, context, byte), n in uses.items():
        of_context[context][byte] += n
    answers = language_model.context_counts(dealt, tree, buckets).filter("not weighs").toArrow()
    assert buckets > 1 and len(set(answers["cell"].to_pylist())) > 1
    for cell in dealt.toArrow().group_by("cell").aggregate([])["cell"].to_pylist():
        texts = dealt.filter(F.col("cell") == cell).toArrow()["text"].combine_chunks()
        asked = language_model.Contexts(tree, texts)
        paths = language_model._paths(answers.filter(pc.equal(answers["cell"], cell)))
        start = language_model._starts(tree, asked.pairs)
        byte_of = np.argsort(tree.leaf)
        for gram, pairs in zip(asked.grams.tolist(), asked.pair.T):
            *context, byte = [int(byte_of[gram >> 8 * k & 255]) for k in range(6, -1, -1)]
            for k, pair in zip(language_model.ORDERS, pairs):
                own = of_context[bytes(context[6 - k :])]
                found = paths[start[pair] : start[pair + 1]]
                assert found[-1] == own[byte] and found.sum() == own.total()


def test_the_longest_context_decides():
    # Made-up text: only the letter six bytes back tells what follows "-----".
    texts = pa.array(["a-----b c-----d " * 40] * 30)
    tree = language_model.code_tree(np.bincount(np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8), minlength=256))
    trained = language_model.Contexts(tree, texts)
    counts = language_model.path_counts(tree, trained.pairs, trained.uses())
    model = language_model.Mixer.untaught(tree)
    model = model.taught(model.learn(trained, counts))
    both = language_model.Contexts(tree, pa.concat_arrays([texts, pa.array(["a-----b c-----b "])]))
    uses = both.uses(np.arange(31) < 30)
    right, wrong = model.log10(both, language_model.path_counts(tree, both.pairs, uses))[[0, -1]]
    assert right / 40 > wrong + 1


def test_cells_ask_in_less_space_than_their_texts_take():
    rng = np.random.default_rng(3)
    texts = pa.array([" ".join(f"word{k}" for k in rng.integers(0, 5000, 300)) for _ in range(300)])
    tree = language_model.code_tree(np.bincount(np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8), minlength=256))
    table = pa.table({"cell": pa.array([0] * 300, pa.int32()), "text": texts, "teaches": pa.array([True] * 300)})
    assert language_model._ask_grams(tree, table, 4).nbytes < texts.nbytes / 2


def test_every_training_document_teaches_the_weights(spark):
    texts = [f"text {i} of a few words " * (i + 1) for i in range(12)]
    rows, buckets = cells.dealt(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text")
    rows = rows.withColumn("teaches", F.col("doc") != 7)
    tree = language_model._fitted_tree(rows)
    asked = rows.groupBy("cell").applyInArrow(lambda table: language_model._ask_grams(tree, table, buckets), language_model._ASKED)
    sums = np.frombuffer(b"".join(r["sums"] for r in language_model._learned(asked, tree, buckets).orderBy("slice").collect()), np.float64)
    used = sums[language_model.Mixer.untaught(tree).weights.size :][: 256 * language_model.GATES]
    taught = b"".join(t.encode() + b"\xff" for i, t in enumerate(texts) if i != 7)
    assert used.sum() == tree.length[tree.leaf[np.frombuffer(taught, np.uint8)].astype(int)].sum()


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    definition = token_files.default_tokenizer()
    library = Tokenizer.from_str(definition)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), definition)
    back = token_files.read_token_files(spark, str(tmp_path / "tokens"), library.get_vocab_size()).orderBy("start").collect()
    at = 0
    for r, (i, text) in zip(back, sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r["doc_id"], r["start"]) == (-(1 << 63) if i is None else i, at) and np.frombuffer(r["ids"], "<u4").tolist() == ids
        at += len(ids)


def test_grammar_expands_to_the_same_ids():
    rng = np.random.default_rng(2)
    ids = np.concatenate([np.tile([5, 6, 7, 5, 6], 300), rng.integers(2, 9, 4000), [1], np.full(500, 3), [1]]).astype(np.uint32)
    symbols, left, right = token_files.compress(ids, 10)
    size = token_files.expansion_lengths(left, right, 10)
    row = {"symbols": symbols, "left": left, "right": right, "expansion": size, "n_symbols": np.diff(np.flatnonzero(symbols == 1), prepend=-1)}
    reader = token_files.PartReader({k: v.astype("<u4").tobytes() for k, v in row.items()} | {"doc_ids": np.arange(2).tobytes()}, 10)
    assert len(symbols) < len(ids) / 2 and reader.ids(0, 2)[0].tolist() == ids.tolist()
    assert reader.ids(1, 2)[0].tolist() == [3] * 500 + [1]


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_VECTORS", 16)
    monkeypatch.setattr(vector_search, "TILE_QUERIES", 4)
    rng = np.random.default_rng(1)
    data = [(i, rng.integers(-3, 4, 5 if i % 9 else 3).tolist()) for i in range(150)]
    vectors = spark.createDataFrame(data, "id long, vector array<long>").repartition(20)
    found = vector_search.top_k(vectors.filter("id % 10 = 0"), vectors, 7).collect()
    want = set()
    for q, v in data[::10]:
        best = sorted((-int(np.dot(v, w)), i) for i, w in data if i != q and len(w) == len(v))[:7]
        want |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert vector_search.top_k(vectors.filter("false"), vectors, 7).count() == 0 == vector_search.top_k(vectors, vectors.filter("false"), 7).count()


def test_components_of_graphs_that_need_several_tasks(spark, monkeypatch):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55), (70, 70), (55, 50), (50, 60)]
    want = {i: 1 for i in range(2, 41)} | {55: 50, 60: 50}
    for limit in (1_000_000, 7):
        monkeypatch.setattr(components, "PART_EDGES", limit)
        found = components.components(spark.createDataFrame(edges, "a long, b long"))
        assert sorted(found.collect()) == sorted(want.items())
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0
