from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tripmart.llm import jaccard_join
from tripmart.llm.components import connected_components
from tripmart.llm.jaccard_join import drop_similar, link_similar, links_between
from tripmart.llm.vector_dedup import link_vectors
from tests.llm.conftest import words


def linked(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_links_odd_texts(docs):
    long = words(0, 3000)
    rows = [(1, None, None), (2, "", "a"), (3, " \t\n", "a"), (4, "One  two", "a"), (5, "one\ntwo", "b"), (6, "one two three", "b"),
            (7, long, "a"), (8, long + " tail", "a"), (9, words(0, 2000), "a"), (10, "a b c d e", "a"), (11, "A B C D E", None)]
    got = linked(link_similar(docs(rows)))
    assert got == {1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (1, 6), 7: (2996, 7), 8: (2997, 7), 9: (1996, 9),
                   10: (1, 10), 11: (1, 10)}


def test_threshold_is_inclusive_and_links_chain(docs):
    # 10 shingles each; b shares 8 of 10 with the union of a and b only when two differ at one end.
    base = words(0, 14)
    nine = words(1, 13)  # 9 of 10 shingles
    eight = words(2, 12)  # 8 of 10
    seven = words(3, 11)  # 7 of 10, but 7 of 8 with the last
    got = linked(link_similar(docs([(3, base, "a"), (2, eight, "a"), (9, seven, "a"), (7, nine, "a"), (1, words(50, 14), "a")])))
    assert {k: v[1] for k, v in got.items()} == {3: 2, 2: 2, 9: 2, 7: 2, 1: 1}


@pytest.mark.parametrize("block_sets, most_parts", [(jaccard_join.BLOCK_SETS, jaccard_join.MOST_PARTS), (3, 100), (3, 1)])
def test_groups_of_texts_against_brute_force(docs, monkeypatch, block_sets, most_parts):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(jaccard_join, "MOST_PARTS", most_parts)
    rng = random.Random(11)
    texts = [words(1000 * i, rng.randint(1, 60)).split() for i in range(25)]
    for _ in range(150):
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randint(0, 2)] = [f"new{rng.randrange(50)}"] * rng.randint(0, 1)
        texts.append(text)
    sets = [{tuple(t[i:i + 5]) for i in range(max(1, len(t) - 4))} if t else set() for t in texts]
    first = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((first[a], first[b]))
                first = [low if f == high else f for f in first]
    got = linked(link_similar(docs([(i, " ".join(t), "a") for i, t in enumerate(texts)])))
    assert got == {i: (len(s), f) for i, (s, f) in enumerate(zip(sets, first))}


def test_equal_rows_and_empty_tables(docs):
    kept = drop_similar(docs([(1, "x y", "a"), (1, "x y", "a"), (2, "x y", "a")]))
    assert [r.doc_id for r in kept.collect()] == [1, 1]
    assert kept.columns == ["doc_id", "text", "source", "component_id", "_key", "n_words"]
    assert link_similar(docs([])).collect() == []


def test_rows_without_a_key_are_no_duplicates(docs):
    kept = drop_similar(docs([(1, "x y", "a"), (2, "x y", "b"), (None, "x y", "c"), (None, "x y", "d"), (None, None, "e")])).collect()
    assert sorted((r.doc_id or 0, r.source) for r in kept) == [(0, "c"), (0, "d"), (0, "e"), (1, "a")]


def test_prefix_tree_finds_every_link():
    rng = random.Random(5)
    sets = [frozenset(rng.sample(range(60), rng.randint(1, 40))) for _ in range(30)]
    sets += [frozenset(rng.sample(sorted(s), max(1, len(s) - rng.randint(0, 8)))) for s in sets for _ in range(3)]
    arrays = [np.array(sorted(s), np.uint64) for s in sets]
    group = list(range(len(sets)))
    for i, j in links_between(arrays, arrays):
        assert 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
        group = [group[i] if g == group[j] else g for g in group]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if 100 * len(a & b) >= 80 * len(a | b):
                assert group[i] == group[j]


def test_components_of_paths_and_cycles(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(90, 70), (80, 90), (70, 80), (5, 5), (200, 100), (200, 100)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {70: 70, 80: 70, 90: 70, 100: 100, 200: 100}


def test_vectors_link_at_the_threshold(spark):
    turned = lambda c: [c, math.sqrt(1 - c * c), 0.0]
    rows = [(5, [2.0, 0.0, 0.0], 1), (3, turned(0.95), 2), (4, turned(0.5), 3), (1, None, 1), (2, [0.0, 0.0, 0.0], 1), (6, [float("nan"), 1.0, 0.0], 1),
            (7, [None, 1.0, 0.0], 1), (8, [2.0, 0.0, 0.0], 1), (9, [float("inf"), 0.0, 0.0], 1), (10, [1.0], 1), (11, [-2.0, 0.0, 0.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, links int")).collect()}
    alone = {i: (0, i, True) for i in (1, 2, 4, 6, 7, 9, 10, 11)}
    assert got == alone | {3: (2, 3, True), 5: (2, 3, False), 8: (2, 3, False)}
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def vector_links(x):
    """Every vector's number of links and the smallest index they reach."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    first = np.arange(len(x))
    while (lower := np.where(close, first[None], len(x)).min(axis=1)).tolist() != first.tolist():
        first = lower
    return {i: (int(close[i].sum()) - 1, int(first[i])) for i in range(len(x))}


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_vectors_against_brute_force(spark, spread, monkeypatch):
    monkeypatch.setattr("tripmart.llm.vector_dedup.CELL_VECTORS", 40)
    monkeypatch.setattr("tripmart.llm.vector_dedup.BLOCK", 30)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(12, 8))[rng.integers(0, 12, 400)] + spread * rng.normal(size=(400, 8))
    x[7] = x[300]
    expected, table = vector_links(x), spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table, exact=True).collect()} == expected
    near = {r.vec_id: r.n_links for r in link_vectors(table).collect()}
    assert all(near[i] <= n for i, (n, _) in expected.items())
    assert sum(near.values()) >= 0.9 * sum(n for n, _ in expected.values())


def test_vectors_of_every_length_link_among_themselves(spark, monkeypatch):
    monkeypatch.setattr("tripmart.llm.vector_dedup.CELL_VECTORS", 40)
    rng = np.random.default_rng(6)
    vectors, expected = [], {}
    for width, n in ((8, 200), (5, 100), (3, 20)):  # the last fits one cell
        x = rng.normal(size=(9, width))[rng.integers(0, 9, n)] + 0.1 * rng.normal(size=(n, width))
        x[1] = x[0]
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        expected |= {len(vectors) + i: int(c) - 1 for i, c in enumerate((unit @ unit.T >= 0.9).sum(axis=1))}
        vectors += x.tolist()
    got = link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), exact=True).collect()
    assert {r.vec_id: r.n_links for r in got} == expected
