from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np

from tripmart.llm.decontamination import documents_contaminated, drop_contaminated, find_verbatim, longest_matches
from tripmart.llm.lexical_search import rank_documents
from tripmart.llm.whitening import above, largest_eigenpairs, whiten

ITEMS = "item_id long, text string, doc_id string"


def terms(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def ranked(texts: dict[int, str | None], item: str | None, top: int = 10) -> list[tuple[int, int]]:
    counts = {k: Counter(terms(t)) for k, t in texts.items()}
    full = {k: c for k, c in counts.items() if c}
    n, total = len(full), sum(c.total() for c in full.values())
    scores = {}
    for k, c in full.items():
        m = 25 + 75 * c.total() * n // total
        weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in o for o in full.values()) + 1)))
        scores[k] = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(item) if c[t])
    return sorted(((k, s) for k, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:top]


def made_up(rng: random.Random, n: int) -> str:
    return rng.choice([" ", "\n", ", "]).join(f"{rng.choice('ABcdé')}{int(rng.paretovariate(0.7)) % 400}" for _ in range(n))


def test_ranking_against_brute_force(spark, docs):
    rng = random.Random(8)
    texts = {i: made_up(rng, rng.choice([1, 5, 40, 300])) for i in range(150)} | {200: None, 201: "", 202: " ,;", 203: made_up(rng, 30_000)}
    texts |= {300 + i: texts[3] for i in range(15)}  # ties
    items = {i: made_up(rng, 12) for i in range(20)} | {50: texts[3], 51: None, 52: "", 53: "nowhere", 54: "c1 C1 c1 d2"}
    rows = rank_documents(docs([(k, t, "a") for k, t in texts.items()]).repartition(3), spark.createDataFrame([(k, t, "x") for k, t in items.items()], ITEMS)).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.item_id, r.rank)):
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(got[r.item_id])
    assert got == {k: found for k, t in items.items() if (found := ranked(texts, t))}


def test_ranking_of_empty_tables_and_rows_without_ids(spark, docs):
    items = spark.createDataFrame([(None, "one two", "x"), (1, "two", "x"), (1, "two", "x")], ITEMS)
    assert rank_documents(docs([]), items).collect() == []
    assert rank_documents(docs([(1, "a", "a")]), items.limit(0)).collect() == []
    rows = rank_documents(docs([(None, "two", "a"), (2, "two three", "a"), (3, "four", "a")]), items).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in rows) == [(0, 1, 2), (1, 1, 2), (1, 1, 2)]


def contaminated(text: str | None, items: list[tuple[int, str | None]]) -> tuple:
    words, hit, found = terms(text), set(), set()
    for item, body in items:
        own = terms(body)
        size = min(10, len(own))
        for a in range(len(own) - size + 1) if own else ():
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[a:a + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_contamination_against_brute_force(spark, docs, tmp_path):
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["der", "Wind", "es", "9", "weht"]) for _ in range(n))
    items = [(i, prose(rng.choice([12, 25, 60]))) for i in range(12)] + [(20, None), (21, ""), (22, "?!"), (23, "Drei kurze Worte"), (24, "solo"), (100, "a " * 30)]
    items.append((101, items[0][1]))
    texts = {1: None, 2: "", 3: "..", 4: prose(3000), 5: "neu solo, drei\nKURZE worte neu", 6: "a " * 11 + "b", 7: "a " * 9, 8: "solo" * 2}
    for i in range(10, 60):
        own = items[i % 12][1].split()
        a = rng.randrange(len(own))
        texts[i] = f"{prose(rng.randint(0, 9))} neu {' '.join(own[a:a + rng.randint(5, 30)])} {rng.choice(['', 'neu'])} {prose(5)}"
    docs([(k, t, "a") for k, t in texts.items()]).repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(*i, "x") for i in items], ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in documents_contaminated(spark, str(tmp_path)).collect()}
    assert got == {k: contaminated(t, items) for k, t in texts.items()}


def test_items_in_several_batches_add_up(spark, docs, monkeypatch):
    one_by_one = lambda items, *names: (items.where(f"item_id = {i}").selectExpr("item_id AS key", "text").toArrow() for i in (1, 2))
    monkeypatch.setattr("tripmart.llm.decontamination.in_batches", one_by_one)
    items = spark.createDataFrame([(1, "a b c", "x"), (2, "c d", "x")], ITEMS)
    rows = find_verbatim(docs([(1, "x a b c d", "a"), (2, "b c d", "a"), (3, "a b", "a")]), items).collect()
    assert {r.doc_id: ([tuple(s) for s in r.spans], r.items) for r in rows} == {1: ([(1, 5)], ["1", "2"]), 2: ([(1, 3)], ["2"]), 3: ([], [])}
    assert [r.doc_id for r in drop_contaminated(docs([(1, "x a b c d", "a"), (2, "b c d", "a"), (3, "a b", "a")]), items).collect()] == [3]


def test_clean_documents_stay_whole(spark, docs):
    rows = docs([(1, "one two three", "a"), (1, "four", "b"), (None, None, "c"), (2, "One, two!", "d")])
    items = spark.createDataFrame([(None, "one two", "x")], ITEMS)
    kept = drop_contaminated(rows, items)
    assert kept.columns == rows.columns and sorted(r.source for r in kept.collect()) == ["b", "c"]
    assert sorted((len(r.spans), r.items) for r in find_verbatim(rows, items).collect()) == [(0, []), (0, []), (1, []), (1, [])]
    assert drop_contaminated(rows, items.limit(0)).count() == 4 and find_verbatim(rows, items.limit(0)).count() == 4
    assert find_verbatim(docs([]), items).collect() == []


def test_longest_matches_and_where_they_are(spark, docs):
    items = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "z", "x"), (3, "b c", "x")], ITEMS)
    rows = longest_matches(docs([(7, "q b c d x", "a"), (5, "b c y a b", "a"), (6, "c d e", "a")]), items).collect()
    assert {r.item_id: (r.n_words, r.doc_id, r.word) for r in rows} == {1: (3, 6, 0), 3: (2, 5, 0)}


def test_largest_eigenpairs_against_a_full_solution():
    rng = np.random.default_rng(2)
    for size, spread in ((1, 1), (3, 1), (12, 0), (64, 0.02), (90, 3)):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        values = np.exp(spread * rng.normal(size=size))  # with no spread all are equal
        matrix = turn * values @ turn.T
        got, vectors = largest_eigenpairs((matrix + matrix.T) / 2, 4)
        assert np.allclose(got, np.sort(values)[::-1][:4], rtol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * got, atol=1e-12 * values.max()) and np.allclose(vectors.T @ vectors, np.eye(len(got)))
        assert above(matrix, float(np.median(values)) * (1 + 1e-9)) == (values > np.median(values) * (1 + 1e-9)).sum()
    assert len(largest_eigenpairs(np.diag([2.0, 0.0, 0.0]), 4)[0]) == 1 and len(largest_eigenpairs(np.zeros((3, 3)), 4)[0]) == 0


def test_whitening_against_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 7)) * np.arange(1, 8)
    vectors[200:] = vectors[0]
    odd = [None, [], [math.nan] * 7, [None] * 7, [math.inf] * 7]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate([*vectors.tolist(), *odd, [1.0, 2.0]])], "vec_id long, embedding array<double>, n int")
    rows = whiten(table).orderBy("vec_id", "component").collect()
    x = np.floor(256 * vectors).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    got = np.array([r.whitened for r in rows]).reshape(300, 4)  # the vector of another length has no variance
    assert np.allclose(got * np.sign(got[0] * expected[0]), expected, atol=1e-9)
    assert [r.deviation for r in rows[::4]] == [int(((len(fit) * v - fit.sum(axis=0)) ** 2).sum()) for v in x]
    assert {r.n for r in rows} == {len(fit)} and max(r.identity_error for r in rows) < 1e-9
    assert np.allclose([r.explained for r in rows[:4]], values / np.trace(np.cov(fit.T, bias=True)))
    assert whiten(table.limit(0)).collect() == []
