"""Ranked search against a plain ranking of all documents, on made-up rows with ties, copies and odd texts."""

import math
import random
import re
from collections import Counter

import pytest

from sectorscope.llm import lexical_search
from sectorscope.llm.lexical_search import build_index, search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, hits=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in dict.fromkeys(items):
        scored = []
        for doc_id, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text) if t in c
            )
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        rows += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored, key=lambda s: s[:3])[:hits], 1)]
    return sorted(rows, key=str)


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Éa", "日本", "A1b"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 8, 8, 40])))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "--- ..."), (None, "w1 w2"), (5, "w1 w2"), (5, "w1 w2"), (1003, "w3," * 5000)]
    docs += [(2000 + i, "the same text w1") for i in range(40)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 20])))) for i in range(12)]
    return docs, items + [(90, None), (91, "never said"), (92, "w1 W1 w1"), (92, "w1 W1 w1"), (None, "w2"), (92, "the same text")]


@pytest.mark.parametrize("known", [True, False])
def test_ranking_equals_a_plain_one(spark, monkeypatch, known):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", 30)  # several rounds
    docs, items = made_up_rows()
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, m string")
    queries = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, term string")
    found = search(build_index(frame, queries if known else None), queries)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_ranking(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(build_index(docs.limit(0), items), items).collect() == []
    assert search(build_index(docs, items.limit(0)), items.limit(0)).collect() == []
    assert [r["doc_id"] for r in search(build_index(docs), items).collect()] == [1]
