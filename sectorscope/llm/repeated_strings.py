"""Removal of repeated passages: bytes covered by a string of 400 bytes that also starts somewhere else.

Suffix order tells where a string occurred before.  Suffixes are compared up to the length that counts, ties in order
of position; then the next earlier start of the same string, if there is one, stands right before a suffix, and the
next later one right behind it.  (These are the previous and next smaller positions of a longest-previous-factor
array whose lengths are capped.)

No task can sort the suffixes of a whole corpus, so those that may be equal are first brought together:

* Each string of 400 bytes picks one of its 64-byte grams: the least common, by counts over all documents.  Equal
  strings pick alike.  Neighbouring strings with the same pick form a span.  A gram that only one span picks is done.
* Spans with equal content are counted by digest.  All their strings repeat, and no text is moved for them.
* Only spans that share a gram but differ are fetched, one for each content, and sorted by suffix in pools of whole
  groups.  Groups too large for a pool compare their strings by digest in a distributed count instead.

The counts decide only which gram is picked, never the result.  Matches do not cross documents.  Null texts are empty.
Texts shorter than the length stay whole.  Rows may repeat a ``doc_id``; rows equal in ``doc_id`` and text are treated
alike, so both stay where the first occurrence does.  A very long text is one row, held in memory with a few numbers
for each of its bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.arrow import in_slices, only, text_bytes
from sectorscope.llm.shingles import ODD, mixed
from sectorscope.operators.sizing import broadcast_if_small
from sectorscope.session import scratch_path
from sectorscope.sources.tables import write_and_reload

LEAST = 400
BLOCK = 2_000_000  # bytes looked at together; a longer text is a block of its own
BUCKETS = 2**20  # grams are counted by bucket
POOL = 1_000_000  # bytes sorted together
MOST_SPANS = 4096  # of one gram, for sorting

SPAN_SCHEMA = "doc_id long, text_key long, gram long, content binary, first int, last int"
CONTENT_SCHEMA = "gram long, doc_id long, text_key long, first int, content binary"
COVER_SCHEMA = "doc_id long, text_key long, start int, end int"
CUT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def gram_width(least: int) -> int:
    """Bytes in a gram: a power of two, at most a quarter of the strings' length."""
    return 1 << ((least // 4).bit_length() - 1)


def gram_hashes(data: np.ndarray, least: int) -> np.ndarray:
    """A 64-bit hash of the gram at each position."""
    found, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < gram_width(least):
        found = found[:-width] * np.uint64(pow(int(ODD), 2 * width + 1, 2**64)) + found[width:]
        width *= 2
    return mixed(found)


def blocks(texts: list[bytes]) -> Iterator[tuple[list[int], bytes, np.ndarray]]:
    """Texts put together: their places in the list, the joined bytes, and where each text begins and the last ends."""
    chosen, size = [], 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK:
            yield joined(texts, chosen)
            chosen, size = [], 0
        chosen.append(i)
        size += len(text)
    if size:
        yield joined(texts, chosen)


def joined(texts: list[bytes], chosen: list[int]) -> tuple[list[int], bytes, np.ndarray]:
    return chosen, b"".join(texts[i] for i in chosen), np.cumsum([0, *[len(texts[i]) for i in chosen]])


def counting(least: int):
    """Texts -> buckets of grams that are far more common than usual, and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in in_slices(batches):
            for _, data, _ in blocks(text_bytes(batch.column("text"))):
                if len(data) >= least:
                    grams = gram_hashes(np.frombuffer(data, np.uint8), least)
                    counts += np.bincount((grams & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        common = np.flatnonzero(counts > 2 * counts.mean() + 8)
        yield pa.RecordBatch.from_arrays([pa.array(common.astype(np.int32)), pa.array(counts[common])], names=["bucket", "n"])

    return run


def costs_of(texts: DataFrame, least: int) -> np.ndarray:
    """For each bucket of grams how common it is, on a scale to 63."""
    rows = texts.select("text").mapInArrow(counting(least), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    costs = np.zeros(BUCKETS, np.uint8)
    costs[rows["bucket"].to_numpy(np.int64)] = np.minimum(3 * np.log2(rows["n"].to_numpy(np.float64)), 63)
    return costs


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(to_end[: len(values) - width + 1], from_start[width - 1 : len(values)])


def spans_in(data: bytes, borders: np.ndarray, costs: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that pick the same gram: text number, gram, first and last start in ``data``."""
    if len(data) < least:
        return (np.zeros(0, np.int64),) * 4
    grams = gram_hashes(np.frombuffer(data, np.uint8), least)
    cost = costs[(grams & np.uint64(BUCKETS - 1)).astype(np.int64)].astype(np.uint64)
    places = np.arange(len(grams), dtype=np.uint64)
    order = cost << np.uint64(58) | grams >> np.uint64(38) << np.uint64(32) | places
    picked = (least_ahead(order, least - gram_width(least) + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))[: len(picked)]
    starts = np.flatnonzero(np.arange(len(picked)) + least <= borders[text + 1])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    picked, text = picked[starts], text[starts]
    first = np.flatnonzero(np.concatenate([[True], (picked[1:] != picked[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(first[1:], len(starts)) - 1
    return text[first], grams[picked[first]].view(np.int64), starts[first], starts[last]


def spanning(costs: np.ndarray, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for chosen, data, borders in blocks(text_bytes(batch.column("text"))):
                text, grams, first, last = spans_in(data, borders, costs, least)
                digests = [hashlib.blake2b(data[a : b + least], digest_size=16).digest() for a, b in zip(first.tolist(), last.tolist())]
                rows, begins = pa.array(np.array(chosen)[text]), borders[text]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), pa.array(grams), pa.array(digests, pa.binary()),
                     pa.array((first - begins).astype(np.int32)), pa.array((last - begins).astype(np.int32))],
                    names=["doc_id", "text_key", "gram", "content", "first", "last"],
                )

    return run


def fetching(least: int):
    """Documents with the spans wanted of them -> the spans' bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 200):
            rows = []
            for doc_id, text_key, text, spans in zip(
                *[batch.column(c).to_pylist() for c in ("doc_id", "text_key")], text_bytes(batch.column("text")), batch.column("spans").to_pylist()
            ):
                rows += [(s["gram"], doc_id, text_key, s["first"], text[s["first"] : s["last"] + least]) for s in spans]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["gram", "doc_id", "text_key", "first", "content"])

    return run


def ranks(data: bytes, length: int) -> np.ndarray:
    """The place of each position's next ``length`` bytes (8 or more) in suffix order; equal strings have equal ranks.

    Ranks of 8 bytes are put together to ranks of 16, 32 and so on.  Past the end all bytes are zero.
    """
    values = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        values = values[:-width] << np.uint64(8 * width) | values[width:]
    found, known = np.unique(values[: len(data)], return_inverse=True)[1].astype(np.uint64), 8
    while known < length:
        step = min(known, length - known)
        behind = np.concatenate([found[step:] + np.uint64(1), np.zeros(min(step, len(found)), np.uint64)])
        found = np.unique(found << np.uint64(32) | behind, return_inverse=True)[1].astype(np.uint64)
        known += step
    return found


def other_starts(data: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the ascending ``starts`` whether its string also begins at an earlier one, and at a later one."""
    rank = ranks(data, length)[starts]
    order = np.argsort(rank, kind="stable")
    same = rank[order][1:] == rank[order][:-1]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def pool_covers(spans: list[tuple], least: int, keep_first: bool) -> list[tuple]:
    """Stretches (``doc_id, text_key, start, end``) of the pooled spans that repeat in the pool."""
    data = b"".join(s[4] for s in spans)
    counts = np.array([len(s[4]) - least + 1 for s in spans])
    span = np.repeat(np.arange(len(spans)), counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.cumsum([0, *[len(s[4]) for s in spans[:-1]]])
    earlier, later = other_starts(data, begins[span] + inside, least)
    found = np.flatnonzero(earlier if keep_first else earlier | later)
    if not len(found):
        return []
    breaks = np.flatnonzero((np.diff(found) != 1) | (np.diff(span[found]) != 0))
    firsts, lasts = found[np.append(0, breaks + 1)], found[np.append(breaks, len(found) - 1)]
    covers = []
    for i, a, b in zip(span[firsts].tolist(), inside[firsts].tolist(), inside[lasts].tolist()):
        _, doc_id, text_key, first, _ = spans[i]
        covers.append((doc_id, text_key, first + a, first + b + least))
    return covers


def sorting(least: int, keep_first: bool):
    """Spans sorted by gram -> what repeats, from pools of whole groups."""

    def batch_of(covers: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        columns = zip(*covers) if covers else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "text_key", "start", "end"])

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in in_slices(batches):
            yield from zip(*[batch.column(c).to_pylist() for c in ("gram", "doc_id", "text_key", "first", "content")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool, size = [], 0
        for _, group in groupby(rows_of(batches), key=lambda r: r[0]):
            for row in group:
                pool.append(row)
                size += len(row[4])
            if size >= POOL:
                yield batch_of(pool_covers(in_order(pool), least, keep_first))
                pool, size = [], 0
        if pool:
            yield batch_of(pool_covers(in_order(pool), least, keep_first))

    return run


def in_order(spans: list[tuple]) -> list[tuple]:
    """By document and position, which is the order in which occurrences are earlier or later; nulls last."""
    return sorted(spans, key=lambda s: (s[1] is None, s[1] or 0, s[2], s[3]))


def occurrence(start: str) -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", F.col(start).alias("at"))


def repeats(wanted: str, rows: DataFrame, start: str, keys: list[str], keep_first: bool) -> DataFrame:
    """The ``rows`` whose ``keys`` occur more than once, without the first occurrence if that is to stay."""
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min(occurrence(start)).alias("head"))
    found = rows.join(broadcast_if_small(write_and_reload(counted.where("n > 1"), scratch_path(rows.sparkSession, wanted))), keys)
    return found.where(occurrence(start) != F.col("head")) if keep_first else found


def covered(texts: DataFrame, least: int, keep_first: bool) -> DataFrame:
    """Stretches of ``texts`` (``doc_id, text_key, text``) to be removed: ``doc_id, text_key, start, end``."""
    spark = texts.sparkSession
    spans = write_and_reload(texts.mapInArrow(spanning(costs_of(texts, least), least), SPAN_SCHEMA), scratch_path(spark, "spans"))
    grams = write_and_reload(spans.groupBy("gram").count().where("count > 1").select("gram"), scratch_path(spark, "grams"))
    shared = write_and_reload(spans.join(broadcast_if_small(grams), "gram"), scratch_path(spark, "shared-spans"))
    whole = repeats("repeated-spans", shared, "first", ["gram", "content"], keep_first).select(
        "doc_id", "text_key", F.col("first").alias("start"), (F.col("last") + least).alias("end")
    )

    # One span for each content, where a gram has several.
    heads = shared.groupBy("gram", "content").agg(F.min(F.struct(occurrence("first").alias("o"), "last")).alias("h"))
    heads = write_and_reload(heads.select("gram", "h.o.doc_id", "h.o.text_key", F.col("h.o.at").alias("first"), "h.last"), scratch_path(spark, "heads"))
    groups = heads.groupBy("gram").agg(F.count(F.lit(1)).alias("spans")).where("spans > 1")
    differing = heads.join(broadcast_if_small(write_and_reload(groups, scratch_path(spark, "groups"))), "gram")
    wanted = differing.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("gram", "first", "last")).alias("spans"))
    fetched = with_rows(texts, wanted, "inner").mapInArrow(fetching(least), CONTENT_SCHEMA)
    fetched = write_and_reload(fetched.dropDuplicates(["gram", "doc_id", "text_key", "first"]), scratch_path(spark, "contents"))
    large = groups.where(F.col("spans") > MOST_SPANS).select("gram")
    pooled = fetched.join(F.broadcast(large), "gram", "left_anti") if large.limit(1).count() else fetched
    pooled = pooled.repartition("gram").sortWithinPartitions("gram").mapInArrow(sorting(least, keep_first), COVER_SCHEMA)
    if not large.limit(1).count():
        return whole.unionByName(pooled)
    return whole.unionByName(pooled).unionByName(counted_strings(fetched.join(large, "gram"), least, keep_first))


def counted_strings(spans: DataFrame, least: int, keep_first: bool) -> DataFrame:
    """What repeats among the strings of very large groups, by a count of the strings' digests."""
    each = spans.select("doc_id", "text_key", "first", "content", F.explode(F.sequence(F.lit(0), F.octet_length("content") - least)).alias("i"))
    strings = each.select(
        "doc_id", "text_key", (F.col("first") + F.col("i")).alias("start"), F.unhex(F.md5(F.expr(f"substring(content, i + 1, {least})"))).alias("string")
    )
    strings = write_and_reload(strings, scratch_path(spans.sparkSession, "strings"))
    return repeats("repeated-strings", strings, "start", ["string"], keep_first).select("doc_id", "text_key", "start", (F.col("start") + least).alias("end"))


def with_rows(texts: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``texts`` joined to a row for each text, by id (null equals null) and text."""
    rows = broadcast_if_small(write_and_reload(rows, scratch_path(texts.sparkSession, "by-text")))
    same = texts["doc_id"].eqNullSafe(rows["doc_id"]) & (texts["text_key"] == rows["text_key"])
    return texts.join(rows, same, how).select(texts["doc_id"], texts["text_key"], "text", rows[rows.columns[-1]])


def merging(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's stretches, put together where they overlap or touch, as pairs of 32-bit numbers."""
    for batch in in_slices(batches):
        merged = []
        for stretches in batch.column("stretches").to_pylist():
            starts, ends = np.array(sorted((s["start"], s["end"]) for s in stretches), np.int32).T
            reached = np.maximum.accumulate(ends)
            apart = np.flatnonzero(starts[1:] > reached[:-1])
            merged.append(np.stack([starts[np.append(0, apart + 1)], reached[np.append(apart, len(ends) - 1)]], axis=1).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(merged, pa.binary())], names=["doc_id", "text_key", "covers"]
        )


def cutting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts, rows = text_bytes(batch.column("text")), []
        for text, covers in zip(texts, batch.column("covers").to_pylist()):
            if not covers:
                rows.append((len(text), 0, 0, text))
                continue
            starts, ends = np.frombuffer(covers, np.int32).reshape(-1, 2).T.tolist()
            kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
            rows.append((len(text), len(text) - len(kept), len(starts), kept))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def cut_repeats(docs: DataFrame, least: int = LEAST, keep_first: bool = True) -> DataFrame:
    """All documents without their repeated passages: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    A passage is removed where ``least`` bytes of it (32 or more) also start at another place of any document; with
    ``keep_first`` only where they started before, in order of ``doc_id`` and position, so the first copy stays.
    ``kept`` holds the remaining bytes, which may begin or end inside a character.
    """
    text = F.coalesce("text", F.lit(""))
    texts = only(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    stretches = covered(texts, least, keep_first).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("stretches"))
    covers = stretches.mapInArrow(merging, "doc_id long, text_key long, covers binary")
    return with_rows(texts, covers, "left").mapInArrow(cutting, CUT_SCHEMA)
