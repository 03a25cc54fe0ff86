"""Quality classifier: perplexity under a word n-gram model of trusted text.

The model predicts each word of a text from the one before it, by interpolated modified Kneser-Ney smoothing.
Case and marks belong to a word, and a border stands before the first word and after the last one.  The
probability of a pair of words splits into factors that each depend on a single n-gram:

    ln p(b | a) = ln p(unknown) + gain(b) + rest(a) + gain(a b)

``gain(b)`` says how much likelier ``b`` is than an unknown word, ``rest(a)`` is the share that ``a`` leaves to
words not seen after it, and ``gain(a b)`` is what seeing the pair adds.  N-grams that trusted text lacks add
nothing.  So a document's perplexity is a sum over its n-grams, and one join with the table of gains gives it,
however large that table is.  Only n-grams above a fixed share of all words are shipped to the tasks, which is
a bounded number; summing those up in place also keeps frequent words out of the join.

A document is kept when its perplexity is at most its language's limit: the ``QUANTILE`` of the perplexities of
the language's trusted documents that were held out from training.  A null language is a language of its own,
and one without such documents takes the limit of all.  Null, empty and blank texts have no perplexity and are
not kept.  Rows that share a ``doc_id`` (null included) are judged as one document; each of them is returned.
Without any trusted text, all documents that have words are kept.

Words are known by 31 bits of a hash: a word that shares its hash with another one counts as that one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.arrow import in_slices, only, text_bytes
from sectorscope.llm.shingles import blocks, word_hashes
from sectorscope.operators.sizing import broadcast_if_small
from sectorscope.session import scratch_path
from sectorscope.sources.tables import write_and_reload

QUANTILE = 0.99
HELD_OUT = 5  # one trusted document in so many sets the limits and isn't learned from
BORDER = 1
WORD_BITS = 32
FREQUENT = 1 << 18  # n-grams above this fraction of all words are summed up in place; there can't be more of them
GATHERED = 4_000_000  # n-grams that a task holds before it passes them on
ROWS = 100_000
GRAM_SCHEMA = "gram long, docs array<long>, gain double, n_words long"


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts with a border before, between and after them, and the number of words of each text."""
    hashes, starts = word_hashes(b" ".join(texts))
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    words = np.maximum(hashes >> np.uint64(33), BORDER + 1).astype(np.int64)
    return np.concatenate([[BORDER], np.insert(words, ends, BORDER)]), np.diff(ends, prepend=0)


def grams_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Single words (borders included) and pairs of words, the text that each place belongs to, and words per text."""
    words, counts = words_of(texts)
    return words[1:], words[:-1] << WORD_BITS | words[1:], np.repeat(np.arange(len(texts)), counts + 1)


def gathering(frequent: np.ndarray, gains: np.ndarray, unknown: float):
    """Batches of ``doc_id, text`` -> n-grams with the documents that hold them, as often as they do.

    Each document also has a row of its own, under a negative number, with its number of words and the sum of
    what is known in place: ``unknown`` for every word, and the gains of ``frequent`` n-grams (sorted).
    """

    def passed_on(grams: list[np.ndarray], docs: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        found = np.concatenate(grams)
        order = np.argsort(found, kind="stable")
        found, held = found[order], pa.chunked_array(docs, pa.int64()).combine_chunks().take(pa.array(order))
        first = np.flatnonzero(np.diff(found, prepend=-1))
        lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(found)), pa.int32()), held)
        names = pa.array(found[first])
        for at in range(0, len(names), ROWS):
            some = names[at : at + ROWS]
            yield pa.RecordBatch.from_arrays(
                [some, lists[at : at + ROWS], pa.nulls(len(some), pa.float64()), pa.nulls(len(some), pa.int64())],
                names=["gram", "docs", "gain", "n_words"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, docs, held = [], [], 0
        for batch in in_slices(batches):
            ids, texts = batch.column("doc_id").cast(pa.int64()), text_bytes(batch.column("text"))
            for a, b in blocks(texts):
                words, pairs, owner = grams_of(texts[a:b])
                sums = unknown * np.bincount(owner, minlength=b - a)
                for some in (words, pairs):
                    rest = np.ones(len(some), bool)
                    if len(frequent):
                        at = np.minimum(np.searchsorted(frequent, some), len(frequent) - 1)
                        rest = frequent[at] != some
                        sums += np.bincount(owner, np.where(rest, 0.0, gains[at]), b - a)
                    grams.append(some[rest])
                    docs.append(ids[a:b].take(pa.array(owner[rest])))
                    held += len(grams[-1])
                own = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1), pa.int32()), ids[a:b].take(pa.array(np.arange(b - a))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(-1 - np.arange(a, b)), own, pa.array(sums), pa.array(np.bincount(owner, minlength=b - a) - 1)],
                    names=["gram", "docs", "gain", "n_words"],
                )
                if held > GATHERED:
                    yield from passed_on(grams, docs)
                    grams, docs, held = [], [], 0
        if held:
            yield from passed_on(grams, docs)

    return run


NOTHING = np.zeros(0, np.int64), np.zeros(0)


def count_pairs(texts: DataFrame) -> DataFrame:
    """``gram, n`` for all pairs of neighbouring words in ``texts`` (``doc_id, text``); blank texts have none."""
    found = texts.where(F.col("text").rlike(r"[^ \t-\r]")).mapInArrow(gathering(*NOTHING, 0.0), GRAM_SCHEMA)
    return found.where(F.col("gram") >= 1 << WORD_BITS).groupBy("gram").agg(F.sum(F.size("docs")).cast("long").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """What is taken from n-grams seen once, twice, and more often."""
    of = counts.where("n <= 4").groupBy("n").count().collect()
    n = {r["n"]: r["count"] for r in of}
    one, two, three, four = (n.get(k, 0) for k in (1, 2, 3, 4))
    y = one / (one + 2 * two) if one else 0.5
    found = [k - (k + 1) * y * more / less if less else k * 0.5 for k, less, more in ((1, one, two), (2, two, three), (3, three, four))]
    return [min(max(d, 0.1), k - 0.05) for k, d in enumerate(found, 1)]


def taken(n: Column, d: list[float]) -> Column:
    return F.when(n == 1, d[0]).when(n == 2, d[1]).otherwise(d[2])


def learn(pairs: DataFrame) -> tuple[DataFrame, float]:
    """``gram, gain, n`` for all words and pairs in ``pairs`` (``gram, n``), and the logarithm of an unknown word's probability."""
    spark = pairs.sparkSession
    n, first, last = F.col("n"), F.shiftright("gram", WORD_BITS), F.col("gram").bitwiseAND((1 << WORD_BITS) - 1)
    # A word counts by how many different words it follows.
    after = pairs.groupBy(last.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    few, fewer = discounts(pairs), discounts(after)
    sums = after.agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("pairs"), F.sum(taken(n, fewer)).alias("spared")).first()
    unknown = sums["spared"] / sums["pairs"] / (sums["words"] + 1) if sums["words"] else 1.0
    before = pairs.groupBy(first.alias("word")).agg(F.sum("n").alias("total"), (F.sum(taken(n, few)) / F.sum("n")).alias("rest"))
    p = (n - taken(n, fewer)) / float(sums["pairs"] or 1) + unknown
    words = write_and_reload(after.select("word", p.alias("p")).join(before, "word"), scratch_path(spark, "words"))
    contexts = broadcast_if_small(words.select(F.col("word").alias("first"), "total", "rest"))
    lasts = broadcast_if_small(words.select(F.col("word").alias("last"), "p"))
    known = pairs.select("gram", "n", first.alias("first"), last.alias("last")).join(contexts, "first").join(lasts, "last")
    lower = F.col("rest") * F.col("p")
    seen = known.select("gram", F.log1p((n - taken(n, few)) / F.col("total") / lower).alias("gain"), "n")
    single = words.select(F.col("word").alias("gram"), (F.log("p") - float(np.log(unknown)) + F.log("rest")).alias("gain"), F.col("total").alias("n"))
    return seen.unionByName(single), float(np.log(unknown))


def perplexities(texts: DataFrame, model: DataFrame, unknown: float) -> DataFrame:
    """``doc_id, perplexity`` for the documents in ``texts`` (``doc_id, text``) that have words."""
    total = model.where(F.col("gram") < 1 << WORD_BITS).agg(F.sum("n")).first()[0] or 0
    frequent = model.where(F.col("n") * FREQUENT > 2 * total)  # words and pairs: at most FREQUENT rows in all
    shipped = frequent.select("gram", "gain").toPandas().sort_values("gram")
    found = texts.mapInArrow(gathering(shipped["gram"].to_numpy(np.int64), shipped["gain"].to_numpy(float), unknown), GRAM_SCHEMA)
    joined = found.join(model.select("gram", F.col("gain").alias("known")), "gram", "left")
    parts = joined.select(F.explode("docs").alias("doc_id"), F.coalesce("gain", "known").alias("gain"), "n_words").where("gain is not null")
    sums = parts.groupBy("doc_id").agg(F.sum("gain").alias("gain"), F.sum("n_words").alias("words"), F.count("n_words").alias("texts"))
    return sums.where("words > 0").select("doc_id", F.exp(-F.col("gain") / (F.col("words") + F.col("texts"))).alias("perplexity"))


def classify(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id, lang, perplexity, limit, kept`` for all ``docs``; ``trusted`` has the ``doc_id`` of those to learn from."""
    spark = docs.sparkSession
    known = broadcast_if_small(trusted.select(F.col("doc_id").alias("_known")).distinct())
    texts = only(docs, "doc_id", "lang", "text").join(known, F.col("doc_id") == F.col("_known"), "left").withColumn(
        "trusted", F.when(F.col("_known").isNotNull(), F.when(F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0, "held out").otherwise("learned"))
    )
    pairs = write_and_reload(count_pairs(texts.where("trusted = 'learned'").select("doc_id", "text")), scratch_path(spark, "pairs"))
    model, unknown = learn(pairs)
    model = write_and_reload(model, scratch_path(spark, "gains"))
    found = perplexities(texts.select("doc_id", "text"), model, unknown).withColumnRenamed("doc_id", "_doc_id")
    has_words = F.col("text").rlike(r"[^ \t-\r]")
    rows = texts.select("doc_id", "lang", "trusted", has_words.alias("has_words"))
    scored = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").withColumn("perplexity", F.when(F.col("has_words"), F.col("perplexity")))
    scored = write_and_reload(scored.select("doc_id", "lang", "trusted", "perplexity"), scratch_path(spark, "perplexity"))
    limit = F.percentile_approx("perplexity", quantile, 10000).alias("limit")
    good = scored.where("trusted = 'held out' and perplexity is not null")
    limits = broadcast_if_small(good.groupBy(F.col("lang").alias("_lang")).agg(limit))
    overall = F.lit(good.agg(limit).first()["limit"]).cast("double")
    joined = scored.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn("limit", F.coalesce("limit", overall))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))
    return joined.select("doc_id", "lang", "perplexity", "limit", kept.alias("kept"))
