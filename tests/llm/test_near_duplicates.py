"""The similarity join against all pairs, on small made-up texts with edits, shared passages and odd rows."""

import random
import re

from sectorscope.llm import ngram_join
from sectorscope.llm.ngram_join import near_duplicate_groups, one_of_each


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets, group = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in texts:
        for b in texts:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {(k, len(sets[k]), group[k]) for k in texts}


def made_up_texts():
    rng, texts = random.Random(3), [None, "", " \n", "One", "one", "a b", "b a"]
    for size in [*range(4, 40, 2), 80, 200]:
        words = [f"w{rng.randrange(500)}" for _ in range(size)]
        for _ in range(5):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, size // 40])):
                copy[rng.randrange(size)] = f"new{rng.randrange(9)}"
            texts.append(" ".join(copy))
    passage = [f"shared{i}" for i in range(52)]
    texts += [" ".join(passage + [f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(5, 40))]) for _ in range(60)]
    return dict(enumerate(texts))


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "extra") for k, t in texts.items()], "doc_id long, text string, class string")
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == brute_force(texts)


def test_empty_table_and_one_of_each(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "A b  c"), (3, None)], "doc_id long, text string")
    assert near_duplicate_groups(docs.limit(0)).collect() == []
    assert {r["doc_id"] for r in one_of_each(docs).collect()} == {1, 3}


def test_only_ids_are_broadcast(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(ngram_join, "broadcast_if_small", lambda df: sent.append(df.dtypes) or df)
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join([*words, f"end{i}"])) for i in range(4)], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicate_groups(docs).collect()} == {0}
    assert sent and all(len(columns) <= 2 and {kind for _, kind in columns} == {"bigint"} for columns in sent)


def test_a_shared_passage_makes_no_candidates(spark, monkeypatch):
    """Made-up texts that share a passage and have no links, beside one linked pair."""
    written = []
    monkeypatch.setattr(ngram_join, "write_and_reload", lambda df, path: written.append((path, df.checkpoint())) or written[-1][1])
    passage = [f"shared{i}" for i in range(40)]
    texts = {i: passage + [f"own{i}x{j}" for j in range(260)] for i in range(150)}
    texts[150] = texts[7][:-5] + ["other"]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == {
        (i, len(words) - 4, 7 if i == 150 else i) for i, words in texts.items()
    }
    subsets = next(df for path, df in written if "/subsets-" in path)
    assert subsets.select("class").distinct().count() < 10
