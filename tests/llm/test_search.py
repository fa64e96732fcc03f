"""Ranked search against plain scoring, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from slotwatch.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def _plain(docs, items, k):
    found = [(doc_id, Counter(_terms(text))) for doc_id, text in docs if _terms(text)]
    n, words = len(found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    asked: dict[int, set] = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(_terms(text))
    out = []
    for item_id, terms in asked.items():
        scores = set()
        for doc_id, c in found:
            m = 50 + (50 * sum(c.values()) * n) // words
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if c[t])
            if s > 0:
                scores.add((-s, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    vocabulary = [f"W{k}" if k % 3 else f"é{k}Z" for k in range(120)]
    text = lambda n: "".join(draw.choice(vocabulary[: draw.choice([5, 40, 120])]) + draw.choice([" ", "\n", "-", ", "]) for _ in range(n))
    docs = [(k, text(draw.choice([1, 3, 20, 200]))) for k in range(300)]
    docs += [(900, None), (901, ""), (902, " .,;"), (903, text(30000)), (5, docs[5][1]), (5, "w1 w2")]
    docs += [(1000 + k, docs[7][1]) for k in range(60)]  # ties
    items = [(k, text(6)) for k in range(20)] + [(50, None), (51, "absent"), (52, "?!"), (3, "w1 w1"), (53, docs[7][1])]
    return docs, items


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_plain_scoring(spark, texts, monkeypatch, small):
    if small:  # several blocks of items and of postings, strata cut in parts
        monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 200)
        monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", 300)
        monkeypatch.setattr(lexical_search, "STRATUM_DOCS", 7)
    docs, items = texts
    index = lexical_search.build_index(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string"))
    found = lexical_search.search(index, spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"), k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == _plain(docs, items, 10)


def test_strata_hold_documents_of_one_normaliser(spark, texts):
    rows = lexical_search.build_index(spark.createDataFrame(texts[0], "doc_id long, text string")).strata.collect()
    for r in rows:
        assert r["tfs"] == sorted(set(r["tfs"]), reverse=True)
        assert r["ends"] == sorted(r["ends"])
        assert r["ends"][-1] == len(r["terms"]) == len(r["holders"])
        assert set(r["holders"]) == set(range(len(r["docs"])))


def test_search_without_documents_or_items(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert lexical_search.search(lexical_search.build_index(docs), spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
    index = lexical_search.build_index(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
    assert lexical_search.search(index, items).count() == 0
