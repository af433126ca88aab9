from __future__ import annotations

import random
import re

import numpy as np

from tripmart.llm.line_dedup import documents_without_repeated_lines, drop_repeated_units
from tripmart.llm.suffix_dedup import drop_repeated_strings, replace_with_kept
from tripmart.llm.suffix_order import order_suffixes
from tests.llm.conftest import words


def brute_force(texts: dict[int, str | None]) -> dict[int, bytes]:
    seen, kept = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        kept[key] = bytes(b for i, b in enumerate(data) if i not in gone)
    return kept


def test_repeated_strings_against_brute_force(docs):
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage, line = noise(130), noise(62)
    texts = {1: None, 2: "", 3: "short", 4: passage, 5: noise(50) + passage + noise(40), 6: noise(30) + passage[:99] + "Z", 7: passage[:100],
             8: "ab" * 300, 9: "ab" * 90, 10: "\0" * 250, 11: noise(400)}
    texts[12] = texts[11][:200] + "!" + texts[11][201:]
    texts[13] = texts[11]
    texts |= {20 + i: noise(60) + line + noise(60) for i in range(8)}
    texts[30] = noise(20) + texts[5][10:170] + texts[12][150:330]
    expected = {k: (len((texts[k] or "").encode()), v) for k, v in brute_force(texts).items()}
    for task_anchors in (50_000, 10, 1):  # the smaller, the more anchors are too frequent for one task
        rows = drop_repeated_strings(docs([(k, v, "a") for k, v in texts.items()]), task_anchors=task_anchors).collect()
        assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in rows} == expected
        assert len(rows) == len(texts)


def test_repeated_strings_of_rows_with_a_common_key_or_none(docs):
    one, other = words(0, 30), words(50, 30)
    rows = drop_repeated_strings(docs([(1, one, "a"), (1, one, "a"), (1, other, "a"), (2, one, "a"), (2, "new " * 5 + other, "a"), (None, one, "a")])).collect()
    assert sorted((r.doc_id or 0, r.kept.decode()) for r in rows) == [(0, one), (1, one), (1, one), (1, other), (2, ""), (2, "new " * 5)]


def test_kept_texts_keep_their_columns(docs):
    text = words(0, 40)
    rows = replace_with_kept(docs([(1, text, "a"), (1, text, "a"), (2, text, "b"), (3, "new " + text, None)]))
    assert rows.columns == ["doc_id", "text", "source", "component_id", "_key", "n_words"]
    assert sorted((r.doc_id, r.text) for r in rows.collect()) == [(1, text), (1, text), (3, "new ")]
    assert replace_with_kept(docs([])).collect() == []


def test_kept_texts_of_rows_without_a_key(docs):
    text = words(0, 40)
    rows = replace_with_kept(docs([(1, text, "a"), (2, text, "a"), (None, text, "b"), (None, text, "c"), (None, "", "d"), (None, None, "e")])).collect()
    assert sorted((r.doc_id or 0, r.text, r.source) for r in rows) == [(0, text, "b"), (0, text, "c"), (1, text, "a")]


def test_kept_texts_of_different_documents_with_one_key(docs):
    one, other = words(0, 40), words(50, 40)
    rows = replace_with_kept(docs([(1, one, "a"), (1, other, "b"), (1, "short", "c"), (2, "new " + other, "d")])).collect()
    assert sorted((r.doc_id, r.text, r.source) for r in rows) == [(1, "short", "c"), (1, one, "a"), (1, other, "b"), (2, "new ", "d")]


def test_suffix_order_with_long_common_beginnings():
    rng = random.Random(4)
    strings = []
    for _ in range(200):
        s = bytearray(rng.choice([b"x" * 60, b"y" * 60]))
        for _ in range(rng.randint(0, 2)):
            s[rng.randrange(60)] = rng.choice(b"wz")
        strings.append(bytes(s))
    groups = np.array([rng.randint(0, 2) for _ in strings])
    order = order_suffixes(groups, np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 60))
    ordered = [(groups[i], strings[i]) for i in order]
    assert sorted(order.tolist()) == list(range(200)) and ordered == sorted(ordered)


def test_repeated_lines(docs):
    line = "the same five words here"
    got = {r._1: r for r in drop_repeated_units(docs([
        (1, None, "a"), (2, f"{line}\nown text of this document\n{line}", "a"), (3, f"é\n THE same  five words here \nend", "a"), (4, "a b\na b", "a")]))
        .selectExpr("doc_id AS _1", "n_units", "removed", "kept_text").collect()}
    assert (got[1].n_units, got[1].removed, got[1].kept_text) == (1, [], "")
    assert ([tuple(s) for s in got[2].removed], got[2].kept_text) == ([(51, 24)], f"{line}\nown text of this document")
    assert ([tuple(s) for s in got[3].removed], got[3].kept_text) == ([(2, 27)], "é\nend")
    assert got[4].removed == []
    assert drop_repeated_units(docs([])).collect() == []


def test_repeated_lines_of_rows_with_a_common_key_or_none(docs):
    line, other = "the same five words here", "another line of five words"
    rows = drop_repeated_units(docs([(None, line, "a"), (1, line, "a"), (1, f"{other}\n{line}", "a"), (2, f"{line}\n{other}", "a")])).collect()
    assert sorted((r.doc_id or 0, r.kept_text) for r in rows) == [(0, line), (1, other), (1, line), (2, "")]


def test_short_repeated_lines_go_and_blank_ones_stay(docs):
    rows = drop_repeated_units(docs([(1, "All rights reserved.\n\nown\n ", "a"), (2, "\nall rights  reserved.\n \nown\nnew", "a")]), min_words=1).collect()
    assert {r.doc_id: (len(r.removed), r.kept_text) for r in rows} == {1: (0, "All rights reserved.\n\nown\n "), 2: (2, "\n \nnew")}


def test_repeated_sentences_against_brute_force(spark, docs, tmp_path):
    rng = random.Random(12)
    stock = [f"{words(20 * i, rng.choice([3, 9, 10, 15]))}{rng.choice('.!?')}" for i in range(30)]
    texts = {i: "".join(rng.choice(stock) + rng.choice([" ", "  ", "\n", "\n\n", ""]) for _ in range(rng.randint(0, 12))) for i in range(60)} | {99: None}
    docs([(k, t, "a") for k, t in texts.items()]).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    seen = set()
    for key, text in texts.items():
        expected, at = [], 0
        for unit in re.split(r"(\n|(?<=[.!?]) +)", text or ""):  # units and what parts them in turn
            form = " ".join(unit.lower().split())
            if len(form.split()) >= 10:
                if form in seen:
                    expected.append((at, len(unit)))
                seen.add(form)
            at += len(unit)
        assert [tuple(s) for s in got[key].removed] == expected and got[key].n_removed == len(expected)
        left = "".join(c for i, c in enumerate(text or "") if not any(a <= i < a + n for a, n in expected))
        assert got[key].kept_text.split() == left.split() and (expected or got[key].kept_text == (text or ""))
