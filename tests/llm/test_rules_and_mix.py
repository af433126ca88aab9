from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tripmart.llm.chat_format import format_conversations, parse_turns, read_back
from tripmart.llm.mixing import fill_budget, mix_sources, repeat_to_mix
from tripmart.llm.quality_rules import drop_low_quality, judge_quality
from tripmart.llm.url_rules import HOST_RULES, judge_urls, mine_rules, page_verdicts
from tests.llm.conftest import words


def counted(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places, repeated = {}, set()
    for i in range(len(found) - 7):
        places.setdefault(tuple(found[i:i + 8]), []).append(i)
    for starts in places.values():
        if len(starts) > 1:
            repeated.update(j for i in starts for j in range(i, i + 8))
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_against_plain_python(docs):
    clean = "the cat of the house and a dog in it is that for with " + words(0, 30)
    texts = [None, "", " \n ", "one", "a " * 40, clean, clean + "\n" + clean, words(0, 12) + " " + words(4, 20), "é#*$ \x0b<|>\n\n\x1c x\n x", clean.replace(" ", "** ")]
    got = {r["document"].doc_id: r for r in judge_quality(docs([(i, t, "a") for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == counted(text)
    assert [i for i in got if got[i].kept] == [5]
    assert [r.doc_id for r in drop_low_quality(docs([(i, t, "a") for i, t in enumerate(texts)])).collect()] == [5]
    assert drop_low_quality(docs([])).collect() == []


def test_budget_is_met_exactly_where_sizes_allow():
    sizes, counts = np.array([3, 7, 50, 9000]), np.array([5, 2, 100, 3])
    for budget in (0, 1, 3, 10, 29, 4999, 20_017, 10**9):
        taken = fill_budget(sizes, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and (taken * sizes).sum() <= budget
    assert (fill_budget(sizes, counts, 20_017) * sizes).sum() == 20_017


def test_mix_meets_targets(docs):
    rows = [(i, "w " * (1 + i % 9), "abc"[i % 3]) for i in range(600)] + [(900, None, None), (901, "one two", None)]
    got = mix_sources(docs(rows)).collect()
    assert len(got) == 602 and sorted(map(str, got)) == sorted(map(str, mix_sources(docs(rows)).collect()))
    total = sum(r.size for r in got)
    by = {s: [r for r in got if r.source == s] for s in ("a", "b", "c", None)}
    assert sum(rs[0].target for rs in by.values()) == pytest.approx(total)
    assert by[None][0].target == pytest.approx(6.0)  # three times its two words
    rest = total - 6
    assert [by[s][0].target for s in "abc"] == pytest.approx([rest * 5 / 8, rest * 2 / 8, rest / 8])
    for rs in by.values():
        assert abs(sum(r.copies * r.size for r in rs) - rs[0].target) < 3 and max(r.copies for r in rs) <= 3
    assert repeat_to_mix(docs(rows)).count() == sum(r.copies for r in got)
    assert mix_sources(docs([])).collect() == []


def test_conversations_survive_marks_in_texts(spark):
    # Made-up turns that imitate the template and its escapes.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", r"a <\| b <\\| c <|x|> <"), (1, 1, "assistant", None),
             (2, None, "assistant", ""), (2, 0, "odd\nrole<|nl|>", "x\n"), (None, 3, None, "\\"), (3, 0, "assistant", "plain")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", parse_turns(formatted.formatted).alias("turns")).collect()}
    assert back == {1: [("user", turns[0][3]), ("assistant", ""), ("assistant", turns[1][3])], 2: [("assistant", ""), ("odd\nrole<|nl|>", "x\n")],
                    None: [("", "\\")], 3: [("assistant", "plain")]}
    read = {r.conv_id: r for r in read_back(formatted).collect()}
    assert (read[1].n_turns, read[1].loss_chars, read[3].formatted_chars) == (3, len(turns[1][3]), len("<|im_start|>assistant\nplain<|im_end|>\n"))


def test_digests_of_conversations_against_plain_python(spark):
    # Made-up turns put together from pieces of the template.
    rng = random.Random(8)
    parts = ["<|im_start|>", "<|im_end|>", "assistant", "\n", "<", "|", "\\", "é🙂", "", "<\\|", "<|nl|>", " "]
    turns = [(c, t, rng.choice(["user", "assistant", "system"]), "".join(rng.choices(parts, k=rng.randint(0, 7)))) for c in range(60) for t in range(rng.randint(1, 6))]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: tuple(r)[1:5] for r in read_back(format_conversations(table)).collect()}
    expected = {}
    for c in range(60):
        said = [(role, text) for conv, _, role, text in turns if conv == c]
        learned = "".join(text for role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in said)
        expected[c] = (len(said), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got == expected
    assert read_back(format_conversations(table.limit(0))).collect() == []


def test_url_verdicts_against_plain_python(spark):
    # Made-up URLs put together from parts that rules ask for.
    rng = random.Random(9)
    hosts = ["example.com", "WWW.example.com", "a.www.example.com", "net", "b.net", "internet", "x.org", "spam.org", "com", "xcom", ""]
    paths = ["", "/", "/en", "/en/", "/en/es/", "/es/1", "/fr/?a=://b.net/es/", "?/en/", "#/fr/", "/ads/7", "/EN/"]
    urls = [rng.choice(["http://", "HTTPS://", "://", "http:/", ""]) + rng.choice(hosts) + rng.choice(paths) for _ in range(600)]
    needed = [["host=spam"], ["host=org", "path=ads"]]
    mined = spark.createDataFrame([(tokens, 0.9, 0.1) for tokens in needed], "tokens array<string>, confidence double, support double")

    def verdict(url):
        scheme, found, rest = url.partition("://")
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fitting = [(len(h + p), h + p, v) for h, p, v in HOST_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        if fitting:
            return host, path, *max(fitting)[1:]
        tokens = {f"host={x}" for x in host.split(".")} | {f"path={x}" for x in path.split("/")}
        return host, path, None, "block" if any(tokens.issuperset(n) for n in needed) else "allow"

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, mined).collect()}
    assert got == {i: verdict(url) for i, url in enumerate(urls)}
    assert {v for *_, rule, v in got.values() if rule is None} == {"allow", "block"}
    assert judge_urls(pages.limit(0), mined).collect() == []


def test_url_verdicts(spark):
    urls = {1: None, 2: "no scheme", 3: "HTTP://WWW.Example.COM/en/x?q#f", 4: "http://a.example.com/en/1", 5: "http://example.com/de/", 6: "x://b.net/fr/1", 7: "x://b.net/fr",
            8: "x://bad.org/spam/1", 9: "x://good.org/1", 10: "x://netexample.com/en/1", 11: "x://h#/y"}
    labelled = spark.createDataFrame([(["host=bad", "host=org"], True)] * 30 + [(["host=good", "host=org"], False)] * 60, "tokens array<string>, bad boolean")
    mined = mine_rules(labelled)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), mined).collect()}
    assert got == {1: ("", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
                   4: ("a.example.com", "/en/1", "example.com/en/", "block"), 5: ("example.com", "/de/", "com/", "allow"), 6: ("b.net", "/fr/1", "net/fr/", "block"),
                   7: ("b.net", "/fr", None, "allow"), 8: ("bad.org", "/spam/1", None, "block"), 9: ("good.org", "/1", None, "allow"),
                   10: ("netexample.com", "/en/1", "com/", "allow"), 11: ("h", "", None, "allow")}
    assert mine_rules(labelled.limit(0)).collect() == []


def test_labels_reach_pages_by_the_document_in_their_url(spark, tmp_path):
    # Made-up hosts; pages 0 to 59 show documents 59 to 0, the last 30 of them bad.
    ends = ["", "/", ".html", "?page=2", "#top"]
    pages = [(i, f"http://{'spam' if i < 30 else 'news'}.org/en/{59 - i}{ends[i % 5]}") for i in range(60)] + [(60, None), (61, "http://spam.org/en/" + "9" * 30)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame([(d, int(d < 30), 0) for d in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.page_id: r.verdict for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: "block" if i < 30 or i == 61 else "allow" for i in range(62)}
