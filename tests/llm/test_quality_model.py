"""The word model against a plain-Python version of the same smoothing, and its verdicts on made-up texts."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorscope.llm import quality_model


def words(text):
    return ["\n", *re.findall(r"[^ \t-\r]+", text or ""), "\n"]


def smoothing(counts):
    n = Counter(counts)
    y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
    cut = [min(max(k - (k + 1) * y * n[k + 1] / n[k] if n[k] else k / 2, 0.1), k - 0.05) for k in (1, 2, 3)]
    return lambda c: cut[min(c, 3) - 1]


def plain_model(texts):
    """p(b | a) by interpolated modified Kneser-Ney smoothing, one word at a time."""
    pairs = Counter(p for t in texts for p in zip(words(t), words(t)[1:]))
    after, following = Counter(b for _, b in pairs), defaultdict(dict)
    for (a, b), n in pairs.items():
        following[a][b] = n
    cut, cut_after = smoothing(pairs.values()), smoothing(after.values())
    unknown = sum(map(cut_after, after.values())) / len(pairs) / (len(after) + 1)

    def p(b, a):
        lower = unknown + (max(after[b] - cut_after(after[b]), 0) / len(pairs) if b in after else 0)
        if a not in following:
            return lower
        total, own = sum(following[a].values()), following[a].get(b, 0)
        return (own - cut(own) if own else 0) / total + sum(map(cut, following[a].values())) / total * lower

    return p, list(after)


@pytest.mark.parametrize("frequent", [1, 20, 1 << 18])
def test_perplexity_equals_a_plain_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(quality_model, "FREQUENT", frequent)
    monkeypatch.setattr(quality_model, "GATHERED", 50)
    rng = np.random.default_rng(1)
    made = [" ".join(rng.choice(["la", "casa", "di", "e", "un", "Un", "gatto,", "è"], 12)) for _ in range(30)] + ["unica volta", "è  la\n\tcasa"]
    p, vocabulary = plain_model(made)
    assert sum(p(b, "la") for b in [*vocabulary, "never seen"]) == pytest.approx(1)
    texts = [*made, "la nuova casa", "x", "", None, " \n"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    model, unknown = quality_model.learn(quality_model.count_pairs(table.where(f"doc_id < {len(made)}")))
    found = {r["doc_id"]: r["perplexity"] for r in quality_model.perplexities(table, model, unknown).collect()}
    for i, text in enumerate(texts):
        steps = list(zip(words(text), words(text)[1:]))
        if len(steps) > 1:
            assert found.pop(i) == pytest.approx(math.exp(-sum(math.log(p(b, a)) for a, b in steps) / len(steps)))
    assert not found


def test_shuffled_words_and_noise_are_rejected(spark):
    # Made-up sentences in which each word allows few next ones; the last texts are deliberately corrupted.
    rng = np.random.default_rng(2)
    order = {i: rng.choice(60, 4) for i in range(60)}

    def text():
        at, found = 0, []
        for _ in range(80):
            at = int(rng.choice(order[at]))
            found.append(f"w{at}")
        return found

    good = [text() for _ in range(400)]
    shuffled = [list(rng.permutation(t)) for t in good[:50]]
    rows = [(i, " ".join(t), "it") for i, t in enumerate(good + shuffled)] + [(900, "$% w1& " * 30, "it"), (901, None, None), (902, " ", "it")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("gram", F.lit("a column of the user's own"))
    trusted = spark.range(300).withColumnRenamed("id", "doc_id")
    kept = {r["doc_id"] for r in quality_model.classify(table, trusted).where("kept").collect()}
    assert len(kept & set(range(400))) > 380 and not kept & set(range(400, 1000))


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    rows = [(1, "uno due tre", "it"), (1, "uno due tre", "it"), (None, "uno due", None), (None, None, None), (2, "", "it"), (3, "parola " * 50_000, "it")]
    table, nobody = spark.createDataFrame(rows, schema), spark.createDataFrame([], "doc_id long")
    for trusted in (nobody, spark.createDataFrame([(1,), (None,), (3,)], "doc_id long")):
        found = quality_model.classify(table, trusted).collect()
        assert len(found) == len(rows) and sum(r["perplexity"] is not None for r in found) == 4
        assert all(r["kept"] is False for r in found if r["perplexity"] is None)
    assert all(r["kept"] for r in quality_model.classify(table, nobody).where("perplexity is not null").collect())
    assert quality_model.classify(table.limit(0), nobody).count() == 0
