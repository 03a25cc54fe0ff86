"""Ranked lexical search over a length-stratified index.

Terms are runs of ASCII letters, ASCII digits and non-ASCII characters; only A-Z is lower-cased.  The score of a
document sums, over the terms of the query, repeats included, the term's weight times its impact.  The impact
depends on two numbers only: the term's frequency in the document, and the document's length normaliser, an
integer percentage of the mean length.  So documents of equal normaliser form a stratum, and the postings of a
stratum are grouped by frequency: one impact is computed for each frequency, not for each posting.

``build_index`` writes one row per block of a stratum.  A stratum of any size is cut into blocks, so no task holds
one whole.  ``search`` bounds each query's score in a block from the highest frequencies there, visits the blocks
with the highest bounds first, and skips a block for every query whose best hits already beat its bound.

All arithmetic but the logarithm is on integers.  Null and empty texts have no terms: as documents they are not
counted and never found, as queries they find nothing.  Rows that repeat are documents of their own.  A null
``doc_id`` can be found and comes last among equal scores.  Queries that repeat an id and a text count once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.arrow import in_slices, only, text_bytes
from sectorscope.session import scratch_path
from sectorscope.sources.tables import write_and_reload

LENGTH_PERCENT = 75  # how much of the normaliser follows the document's length
SCALE = 1_000_000_000
BLOCK_DOCS = 1024
QUERY_TERMS = 50_000  # query terms in one round of search, which every task holds
MOST_KNOWN_TERMS = 1_000_000  # an index for more terms than this holds all terms instead
HITS = 10

# Bytes of terms, with A-Z lower-cased; every other byte is a blank.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)

COUNT_SCHEMA = "doc_id long, n long, terms array<binary>, tfs array<int>"
INDEX_SCHEMA = "m long, doc_ids array<long>, terms array<binary>, tfs array<int>, sizes array<int>, slots array<int>"
INDEX_COLUMNS = ["m", "doc_ids", "terms", "tfs", "sizes", "slots"]
HIT_SCHEMA = "query int, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def counting(known: frozenset[bytes] | None):
    """Texts -> their number of terms, and each term's frequency (of the ``known`` terms only, if given)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sizes, terms, tfs = [], [], []
            for text in text_bytes(batch.column("text")):
                found = terms_of(text)
                counts = Counter(found if known is None else filter(known.__contains__, found))
                sizes.append(len(found))
                terms.append(list(counts))
                tfs.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(terms, pa.list_(pa.binary())), pa.array(tfs, pa.list_(pa.int32()))],
                names=["doc_id", "n", "terms", "tfs"],
            )

    return run


def block_row(m: int, pieces: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Postings of some documents of one stratum: for each term and frequency, the documents' places in the block."""
    docs = pa.Table.from_batches(pieces).combine_chunks().to_batches()[0]
    terms, tfs = docs.column("terms").flatten().dictionary_encode(), docs.column("tfs").flatten().to_numpy()
    slots = np.repeat(np.arange(docs.num_rows, dtype=np.int32), pc.list_value_length(docs.column("terms")).to_numpy())
    codes = terms.indices.to_numpy()
    order = np.lexsort((slots, tfs, codes))
    codes, tfs = codes[order], tfs[order]
    first = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (tfs[1:] != tfs[:-1])]))
    values = [
        docs.column("doc_id"), terms.dictionary.take(pa.array(codes[first])), pa.array(tfs[first]),
        pa.array(np.diff(np.append(first, len(codes))).astype(np.int32)), pa.array(slots[order]),
    ]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values]
    return pa.RecordBatch.from_arrays([pa.array([m], pa.int64()), *lists], names=INDEX_COLUMNS)


def as_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents sorted by stratum -> index rows."""
    stratum, waiting = None, []
    for batch in in_slices(batches, BLOCK_DOCS):
        strata = batch.column("m").to_numpy()
        borders = [0, *(np.flatnonzero(np.diff(strata)) + 1).tolist(), len(strata)]
        for a, b in zip(borders, borders[1:]):
            if waiting and (strata[a] != stratum or sum(p.num_rows for p in waiting) + b - a > BLOCK_DOCS):
                yield block_row(stratum, waiting)
                waiting = []
            stratum = int(strata[a])
            waiting.append(batch.slice(a, b - a))
    if waiting:
        yield block_row(stratum, waiting)


@dataclass
class Index:
    """Blocks of postings, and the number of documents with a term."""

    blocks: DataFrame
    n_docs: int


def build_index(docs: DataFrame, queries: DataFrame | None = None) -> Index:
    """The index of all ``docs`` (``doc_id, text``), written to the shared folder.

    Give the ``queries`` (``text``) if they are known beforehand: only postings of their terms are kept then.
    """
    spark = docs.sparkSession
    counted = only(docs, "doc_id", "text").mapInArrow(counting(known_terms(queries)), COUNT_SCHEMA)
    counted = write_and_reload(counted.where("n > 0"), scratch_path(spark, "term-counts"))
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    normaliser = F.expr(f"{100 - LENGTH_PERCENT} + (({LENGTH_PERCENT} * n * {n_docs}L) div {max(n_terms, 1)}L)")
    strata = counted.where(F.size("terms") > 0).select(normaliser.alias("m"), "doc_id", "terms", "tfs")
    # The ranges are cut by document too, so a stratum with most of the documents spreads over many tasks.
    blocks = strata.repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id").mapInArrow(as_blocks, INDEX_SCHEMA)
    return Index(write_and_reload(blocks, scratch_path(spark, "index")), n_docs)


def known_terms(queries: DataFrame | None) -> frozenset[bytes] | None:
    if queries is None:
        return None
    terms = query_terms(only(queries, "text")).select("term").distinct().limit(MOST_KNOWN_TERMS + 1).toPandas()["term"]
    return frozenset(map(bytes, terms)) if len(terms) <= MOST_KNOWN_TERMS else None


def query_terms(queries: DataFrame) -> DataFrame:
    """A row for each query and distinct term, with the term's repeats: all columns but ``text``, ``term, repeats``."""
    kept = [f for f in queries.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            counts = [Counter(terms_of(t)) for t in text_bytes(batch.column("text"))]
            rows = pa.array(np.repeat(np.arange(len(counts)), [len(c) for c in counts]))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name).take(rows) for f in kept], pa.array([t for c in counts for t in c], pa.binary()),
                 pa.array([n for c in counts for n in c.values()], pa.int64())],
                names=[*[f.name for f in kept], "term", "repeats"],
            )

    return queries.mapInArrow(run, ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in kept], "term binary, repeats long"]))


def weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


class Queries:
    """Some queries as a matrix of weights, terms by queries, against which blocks are scored."""

    def __init__(self, rows: list[tuple[int, bytes, int]], weights: dict[bytes, int], count: int):
        self.place = {t: i for i, t in enumerate(weights)}
        exact = np.zeros((len(weights), count), np.int64)
        for query, term, repeats in rows:
            if term in weights:
                exact[self.place[term], query] = repeats * weights[term]
        # Doubles hold these sums exactly, and multiply faster, unless a query is extremely long.
        highest = int(exact.sum(axis=0).max(initial=0)) * (SCALE // 1000)
        self.weights = exact.astype(np.float64) if highest < 2**53 else exact

    def read(self, m: int, terms: list[bytes], tfs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each run of postings the term's row in the matrix (-1 if not asked for), and its impact."""
        rows = np.array([self.place.get(t, -1) for t in terms], np.int64)
        levels, level = np.unique(tfs.astype(np.int64), return_inverse=True)
        return rows, ((SCALE * levels) // (1000 * levels + 8 * m))[level]

    def bounds(self, rows: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """The most that a document of the block can score for each query."""
        highest = np.zeros(len(self.weights), self.weights.dtype)
        np.maximum.at(highest, rows[rows >= 0], impacts[rows >= 0].astype(highest.dtype))
        return highest @ self.weights


def bounding(queries: Queries):
    """Adds to each block the sum of its bounds over all queries, by which blocks are ordered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 16):
            bounds = []
            for m, terms, tfs in zip(*[batch.column(c).to_pylist() for c in ("m", "terms", "tfs")]):
                bounds.append(float(queries.bounds(*queries.read(m, terms, np.array(tfs))).sum()))
            yield batch.append_column("bound", pa.array(bounds, pa.float64()))

    return run


def best_of(scores: np.ndarray, ids: np.ndarray, named: np.ndarray, hits: int) -> np.ndarray:
    """Places of the highest scores; equal ones by ascending id, nulls last."""
    return np.lexsort((ids, ~named, -scores))[:hits]


def searching(queries: Queries, hits: int):
    """Blocks in the order of their bounds -> the best documents of all of them for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = queries.weights.shape[1]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))] * count
        needed = np.ones(count, np.int64)  # the least score that still counts
        for batch in in_slices(batches, 16):
            for m, ids, terms, tfs, sizes, slots in zip(*[batch.column(c).to_pylist() for c in INDEX_COLUMNS]):
                rows, impacts = queries.read(m, terms, np.array(tfs))
                open_queries = np.flatnonzero(queries.bounds(rows, impacts) >= needed)
                if not len(open_queries):
                    continue
                asked, column = np.unique(rows, return_inverse=True)
                found = np.zeros((len(ids), len(asked)), queries.weights.dtype)
                found[slots, np.repeat(column, sizes)] = np.repeat(impacts, sizes)
                first = int(asked[0] < 0)  # the column of terms that no query asks for
                scores = found[:, first:] @ queries.weights[np.ix_(asked[first:], open_queries)]
                named = np.array([i is not None for i in ids])
                ids = np.array([i or 0 for i in ids], np.int64)
                for q, own in zip(open_queries.tolist(), scores.T):
                    good = np.flatnonzero(own >= needed[q])
                    if len(good):
                        own = np.concatenate([best[q][0], own[good].astype(np.int64)])
                        own_ids, own_named = np.concatenate([best[q][1], ids[good]]), np.concatenate([best[q][2], named[good]])
                        top = best_of(own, own_ids, own_named, hits)
                        best[q] = own[top], own_ids[top], own_named[top]
                        if len(top) == hits:
                            needed[q] = own[top[-1]]
        scores, ids, named = [np.concatenate(column) for column in zip(*best)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(count, dtype=np.int32), [len(b[0]) for b in best])), pa.array(ids, mask=~named),
             pa.array(scores)],
            names=["query", "doc_id", "score"],
        )

    return run


def search(index: Index, queries: DataFrame, key: str = "item_id", hits: int = HITS) -> DataFrame:
    """The ``hits`` best documents for each of ``queries`` (``key, text``): ``key, rank, doc_id, score``.

    Queries are taken in rounds of a bounded number of terms, so that each task can hold a round's.
    """
    spark = queries.sparkSession
    asked = only(queries, key, "text").distinct()
    terms = query_terms(asked.select(F.col(key).alias("key"), F.xxhash64("text").alias("text_key"), "text"))
    terms = write_and_reload(terms, scratch_path(spark, "query-terms"))
    rounds = terms.count() // QUERY_TERMS + 1
    in_round = F.pmod(F.xxhash64("key", "text_key"), F.lit(rounds))
    found = [search_round(index, terms.where(in_round == r), hits) for r in range(rounds)]
    hits_found = found[0]
    for more in found[1:]:
        hits_found = hits_found.unionByName(more)
    return hits_found.withColumnRenamed("key", key)


def search_round(index: Index, terms: DataFrame, hits: int) -> DataFrame:
    spark = terms.sparkSession
    rows = [tuple(r) for r in terms.select("key", "text_key", "term", "repeats").collect()]
    names = {name: i for i, name in enumerate(dict.fromkeys(r[:2] for r in rows))}
    postings = index.blocks.select(F.explode(F.arrays_zip("terms", "sizes")).alias("p")).select("p.terms", "p.sizes")
    asked = terms.select(F.col("term").alias("terms")).distinct()
    frequencies = postings.join(F.broadcast(asked), "terms").groupBy("terms").agg(F.sum("sizes").alias("df")).collect()
    weights = {bytes(r["terms"]): weight(index.n_docs, r["df"]) for r in frequencies}
    matrix = Queries([(names[r[:2]], bytes(r[2]), r[3]) for r in rows], weights, len(names))

    ordered = index.blocks.mapInArrow(bounding(matrix), f"{INDEX_SCHEMA}, bound double").sortWithinPartitions(F.desc("bound"))
    found = ordered.drop("bound").mapInArrow(searching(matrix, hits), HIT_SCHEMA) if names else spark.createDataFrame([], HIT_SCHEMA)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= hits)
    keys = spark.createDataFrame([(i, name[0]) for name, i in names.items()], f"query int, key {terms.schema['key'].dataType.simpleString()}")
    return ranked.join(F.broadcast(keys), "query").select("key", "rank", "doc_id", "score")
