"""Removal of repeated passages against a plain count of all strings, on made-up texts."""

import random

import numpy as np
import pytest

from sectorscope.llm import repeated_strings
from sectorscope.llm.repeated_strings import cut_repeats, other_starts, ranks


def plain_cut(docs, least, keep_first):
    seen = {}
    texts = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    for doc_id, text in sorted(texts, key=lambda d: (d[0] is None, d[0] or 0)):
        for i in range(len(text) - least + 1):
            seen.setdefault(text[i : i + least], []).append((doc_id, i))
    rows = []
    for doc_id, text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - least + 1):
            places = seen[text[i : i + least]]
            if len(places) > 1 and not (keep_first and places[0] == (doc_id, i)):
                gone[i : i + least] = [True] * least
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        rows.append((doc_id, len(text), sum(gone), spans, kept))
    return sorted(rows, key=str)


def made_up_docs():
    rng = random.Random(4)

    def words(n):
        return " ".join(rng.choice("alpha beta gamma delta épée 日本 zeta eta".split()) + str(rng.randrange(99)) for _ in range(n))

    passage, page = words(12), words(40)
    docs = [words(rng.randrange(40)) for _ in range(20)]
    docs += [words(rng.randrange(12)) + passage + words(rng.randrange(12)) for _ in range(40)]
    for _ in range(30):  # near copies
        copy = page.split()
        copy[rng.randrange(len(copy))] = "edit"
        docs.append(" ".join(copy))
    docs += [page] * 5 + ["a" * 150, "ab" * 80, passage + words(3) + passage, None, "", "short"]
    return [*enumerate(docs), (None, words(3) + passage)]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most_spans", [4096, 3])
def test_cuts_equal_plain_ones(spark, monkeypatch, keep_first, most_spans):
    monkeypatch.setattr(repeated_strings, "MOST_SPANS", most_spans)
    monkeypatch.setattr(repeated_strings, "POOL", 2000)
    docs = made_up_docs()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, gram int")
    found = sorted(((*r[:4], bytes(r[4])) for r in cut_repeats(frame, 50, keep_first).collect()), key=str)
    assert found == plain_cut(docs, 50, keep_first)


def test_rows_that_repeat_an_id(spark):
    text = "one passage of some length that is said twice"
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other " + text), (2, text)], "doc_id long, text string")
    assert {r["n_removed"] for r in cut_repeats(docs, 32, keep_first=False).collect()} == {len(text)}
    assert cut_repeats(docs.limit(0)).collect() == []


def test_suffix_order():
    data = b"banana bandana banana"
    found = ranks(data, 20)
    assert sorted(range(len(data)), key=lambda i: found[i]) == sorted(range(len(data)), key=lambda i: data[i:])
    data = b"the banana bandana the banana"
    earlier, later = other_starts(data, np.arange(len(data) - 9), 10)
    assert np.flatnonzero(earlier).tolist() == [19] and np.flatnonzero(later).tolist() == [0]
