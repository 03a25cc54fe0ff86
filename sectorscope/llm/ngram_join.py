"""Similarity join of documents: all links of Jaccard similarity 0.75 or more between their word shingles.

Candidates come from a partition of the universe of shingles.  A hash assigns every shingle to a segment;
how many segments there are depends on the band of set sizes.  Two linked sets of sizes a and b differ in at
most (a + b) / 7 shingles, and each difference spoils one segment, so some segments hold the same subset in
both.  An index on subsets finds them:

* Large sets have more segments than linked ones can differ in.  They index as many subsets as differ at most and
  an eighth of their size more, so linked sets share several.  A set that shares fewer than that with all others
  together has no links.  The others give up the subsets that most sets hold, as many as leave one in common.
  Both sets of a pair order subsets alike, so what they keep still meets.
* Small sets have few segments.  They index each subset and its one-deletion neighbourhood (the subset
  without one of its shingles), which allows for one difference in each segment.
* A set that the hash spreads too unevenly for either also indexes some of its shingles one by one.

Sets near the upper border of a band are indexed in the next one too.  Equal sets form one class and are
indexed once per task.  Each group of classes that share a subset has a hub.  A class is first compared with the
few hubs that it meets most often, which joins nearly all copies; after that only classes of different components
are compared, and all of those are.  Every link is verified on the whole sets.

Texts are lower-cased in A-Z and split at ASCII white space; shingles have five words, shorter texts are one
shingle.  Null and empty texts have no shingles and no links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.llm.arrow import in_slices, only, text_bytes
from sectorscope.llm.rows import digest_of, keep_rows
from sectorscope.llm.shingles import mixed, shingle_sets
from sectorscope.operators.components import connected_components
from sectorscope.operators.sizing import broadcast_if_small
from sectorscope.session import scratch_path
from sectorscope.sources.tables import write_and_reload

PERCENT = 75
# Bands of set sizes by their first size, and the segments of each band that allows for one-deletions.
SMALL_BANDS = {3: 1, 6: 2, 12: 3}
FIRST_LARGE = 18
BANDS = [*SMALL_BANDS, *(FIRST_LARGE * 4**k for k in range(24))]
SKETCH = 8  # 64-bit words
HUBS = 8  # that each class is compared with before all classes of a group are
CLASS_SCHEMA = (
    f"doc_id long, digest binary, class long, n_shingles long, {', '.join(f's{i} long' for i in range(SKETCH))}, "
    "parities binary, common0 int, common1 int"
)
SET_SCHEMA = "class long, content binary"


def sets_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in in_slices(batches):
        yield batch, list(shingle_sets(text_bytes(batch.column("text"))))


def class_of(found: np.ndarray) -> int:
    """An id of the set itself, equal for equal sets."""
    return int(mixed(np.array([len(found)], np.uint64) + mixed(found ^ np.uint64(0x5555)).sum(dtype=np.uint64)).view(np.int64)[0])


def difference_bound(size: int) -> int:
    """The most shingles in which a set of this size and a linked one differ, whichever is larger."""
    return (size + size * 100 // PERCENT) * (100 - PERCENT) // (100 + PERCENT)


def describing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's class, set size and parity sketches (the bits that an odd number of its shingles hash to).

    One sketch has the same few words for all, to be compared in a join; the other grows with the set.
    """
    for batch, sets in sets_in(batches):
        bits = np.stack([np.bincount((s & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1 for s in sets])
        sketch = np.packbits(bits.astype(np.uint8), axis=1).view(np.int64)
        columns = [np.array([class_of(s) for s in sets]), np.array([len(s) for s in sets]), *sketch.T]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(map(digest_of, text_bytes(batch.column("text"))), pa.binary()),
             *[pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns], pa.array([parities(s) for s in sets], pa.binary()),
             *[pa.array(c, pa.int32()) for c in zip(*map(in_common, sets))]],
            names=["doc_id", "digest", "class", "n_shingles", *[f"s{i}" for i in range(SKETCH)], "parities", "common0", "common1"],
        )


def bands_of(size: int) -> list[int]:
    """The bands that a set is indexed in: its own, and the next one if a linked set may lie there."""
    if size < BANDS[0]:  # such sets are linked to equal ones only
        return []
    band = int(np.searchsorted(BANDS, size, "right")) - 1
    return [band, band + 1] if 100 * size >= PERCENT * BANDS[band + 1] else [band]


def segment_starts(found: np.ndarray, band: int) -> np.ndarray:
    """Where each segment begins: shingles are sorted and segments are ranges of their upper half, so each is a slice."""
    segments = SMALL_BANDS[BANDS[band]] if band < len(SMALL_BANDS) else BANDS[band + 1] // 2
    segment = ((found >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    return np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))


def spare(size: int) -> int:
    """How many subsets a large set indexes beyond those that a linked set may lack."""
    return size // 8


def in_common(found: np.ndarray) -> list[int]:
    """How many subsets any linked set shares at least, in bands of even and of odd number."""
    least, smallest_linked = [1, 1], -(-PERCENT * len(found) // 100)
    for band in bands_of(len(found)):
        if band >= len(SMALL_BANDS):
            subsets = len(segment_starts(found, band))
            least[band % 2] = max(1, min(subsets - difference_bound(len(found)), spare(smallest_linked)))
    return least


def band_keys(found: np.ndarray, band: int) -> np.ndarray:
    """The keys of a set's subsets; the lowest bit tells bands of even and odd number apart."""
    small, needed, first = band < len(SMALL_BANDS), difference_bound(len(found)) + 1, segment_starts(found, band)
    scattered = mixed(found + np.uint64(band + 1))
    keys = np.add.reduceat(scattered, first)
    if small:
        sizes = np.diff(np.append(first, len(found)))
        uneven = len(first) < SMALL_BANDS[BANDS[band]] or sizes.min() < 2
        keys = np.concatenate([keys, (np.repeat(keys, sizes) - scattered)[np.repeat(sizes, sizes) > 1]])
    else:
        uneven = len(first) < needed
    keys = mixed(keys ^ np.uint64(band))
    if uneven:
        keys = np.concatenate([keys, mixed(np.sort(mixed(found))[:needed] ^ np.uint64(band + 64))])
    elif not small:
        keys = np.sort(keys)[: difference_bound(len(found)) + max(1, spare(len(found)))]
    return keys & ~np.uint64(1) | np.uint64(band % 2)


def indexing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each class, once per task."""
    seen = set()
    for _, sets in sets_in(batches):
        keys, classes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for found in sets:
            if len(found) and (own := class_of(found)) not in seen:
                seen.add(own)
                for band in bands_of(len(found)):
                    keys.append(band_keys(found, band))
                    classes.append(np.full(len(keys[-1]), own))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(classes))], names=["subset", "class"]
        )


def parities(found: np.ndarray) -> bytes:
    """A parity sketch with two to four bits a shingle: 1/32 of the set's own size."""
    size = max(8, 1 << int(2 * len(found) - 1).bit_length())
    odd = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """The sketch as it would be with ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint8).reshape(-1, size), axis=0)


def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``class, text`` -> each class's set.

    Where a ``doc_id`` repeats, other texts come along with a class's own; they are left out.
    """
    for batch, sets in sets_in(batches):
        own = [(c, s) for c, s in zip(batch.column("class").to_pylist(), sets) if class_of(s) == c]
        yield pa.RecordBatch.from_arrays(
            [pa.array([c for c, _ in own], pa.int64()), pa.array([s.tobytes() for _, s in own], pa.binary())], names=["class", "content"]
        )


def sifting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with their sketches -> those whose sketches differ in no more bits than linked sets may in shingles."""
    for batch in batches:
        near = []
        for one, other, total in zip(*[batch.column(c).to_pylist() for c in ("one", "other", "total")]):
            size = min(len(one), len(other))
            differing = int(np.bitwise_count(folded(one, size) ^ folded(other, size)).sum())
            near.append(differing * (100 + PERCENT) <= total * (100 - PERCENT))
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def verifying(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of whole sets -> those linked."""
    for batch in in_slices(batches, 200):
        linked = []
        for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist()):
            total = len(one) // 8 + len(other) // 8
            both = np.sort(np.concatenate([np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)]))
            shared = int((both[1:] == both[:-1]).sum())
            linked.append(100 * shared >= PERCENT * (total - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def verified(pairs: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The linked pairs among ``pairs`` (``a, b``).  Only pairs that exact sketches leave open have their whole sets moved.

    Sketches are as many as there are classes, so they are shuffled and never gathered in one process.
    """
    ends = [sketches.select(F.col("class").alias(c), F.col("parities").alias(p), F.col("n_shingles").alias(n)) for c, p, n in (("a", "one", "n"), ("b", "other", "m"))]
    both = pairs.join(ends[0], "a").join(ends[1], "b")
    both = both.select("a", "b", "one", "other", (F.col("n") + F.col("m")).alias("total"))
    near = both.mapInArrow(sifting, "a long, b long").checkpoint(eager=True)
    return with_both(near, docs, sketches).mapInArrow(verifying, "a long, b long")


def with_both(pairs: DataFrame, docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``a, b`` with both classes' sets (``one, other``), made again from one text of each."""
    classes = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(sketches.select("class", "doc_id"), "class")
    classes = write_and_reload(classes, scratch_path(docs.sparkSession, "paired-classes"))
    chosen = docs.join(broadcast_if_small(classes), "doc_id").select("class", "text")
    sets = write_and_reload(chosen.mapInArrow(whole_sets, SET_SCHEMA), scratch_path(docs.sparkSession, "sets"))
    heads = sets.join(broadcast_if_small(pairs.select(F.col("a").alias("class")).distinct()), "class", "left_semi")
    ours = sets.select(F.col("class").alias("b"), F.col("content").alias("other")).join(broadcast_if_small(pairs), "b")
    return ours.join(heads.select(F.col("class").alias("a"), F.col("content").alias("one")), "a").select("a", "b", "one", "other")


def may_link(a: str, b: str) -> Column:
    """False for pairs that their sizes or sketches rule out: sketches differ in no more bits than sets in shingles."""
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    bits = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(SKETCH)])
    return (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & (bits * (100 + PERCENT) <= (n + m) * (100 - PERCENT))


def largest_parts(placed: DataFrame) -> DataFrame:
    """The component with most classes of each group, and how many components the group has."""
    return placed.groupBy("subset", "component").count().groupBy("subset").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("parts")
    )


def hub_pairs(placed: DataFrame) -> DataFrame:
    """Classes (``a, b``) outside their groups' largest components with hubs inside, the same for all of a group.

    While all classes count as one component, every class is paired.  A class takes the hubs that it meets in most
    groups, which are those most like it.
    """
    groups = placed.select("subset", "class", "component").join(largest_parts(placed), "subset")
    groups = groups.where((F.col("component") == 0) | (F.col("parts") > 1))
    inside = F.when(F.col("component") == F.col("largest"), F.col("class"))
    hubs = groups.groupBy("subset").agg(F.min_by(inside, F.when(inside.isNotNull(), F.xxhash64("subset", "class", "component"))).alias("hub"))
    looking = groups.where((F.col("component") == 0) | (F.col("component") != F.col("largest"))).join(hubs, "subset")
    votes = looking.where(F.col("class") != F.col("hub")).groupBy("class", "hub").count()
    ranked = F.sort_array(F.collect_list(F.struct("count", "hub")), asc=False)
    stars = votes.groupBy("class").agg(F.slice(ranked, 1, HUBS).alias("hubs")).select("class", F.explode("hubs.hub").alias("hub"))
    return stars.select(F.least("hub", "class").alias("a"), F.greatest("hub", "class").alias("b")).distinct()


def rarest(held: DataFrame, classes: DataFrame) -> DataFrame:
    """``subset, class``: of the subsets that each class shares, ``n`` times held, all but the commonest that it can do without."""
    needs = classes.groupBy("class").agg(F.first("common0").alias("common0"), F.first("common1").alias("common1"))
    odd = F.col("subset").bitwiseAND(F.lit(1))
    own = Window.partitionBy("class", "odd")
    placed = held.withColumn("odd", odd).select(
        "subset", "class", "odd", F.count(F.lit(1)).over(own).alias("all"), F.row_number().over(own.orderBy("n", "subset")).alias("place")
    )
    least = F.when(F.col("odd") == 1, F.col("common1")).otherwise(F.col("common0"))
    return placed.join(needs, "class").where(F.col("place") <= F.col("all") - least + 1).select("subset", "class")


def links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of classes (``a, b``) whose connected components are those of all links."""
    spark = docs.sparkSession
    alike = Window.partitionBy("subset")
    held = docs.mapInArrow(indexing, "subset long, class long").select(
        "subset", "class", F.min("class").over(alike).alias("first"), F.max("class").over(alike).alias("last"), F.count(F.lit(1)).over(alike).alias("n")
    )
    held = held.where(F.col("first") < F.col("last")).select("subset", "class", "n").distinct()
    shared = write_and_reload(rarest(held, classes), scratch_path(spark, "subsets"))
    sketches = classes.drop("common0", "common1").groupBy("class").agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in classes.columns[3:-2]])
    sketches = write_and_reload(sketches.join(shared.select("class").distinct(), "class"), scratch_path(spark, "sketches"))

    # First each class with hubs of its groups, then those still apart with hubs among the classes that were joined.
    found = spark.createDataFrame([], "a long, b long")
    placed = shared.withColumn("component", F.lit(0))
    for _ in range(2):
        pairs = possible(hub_pairs(placed), sketches)
        found = write_and_reload(found.unionByName(verified(pairs, docs, sketches)), scratch_path(spark, "links"))
        labels = sketches.select("class").join(connected_components(found, "a", "b"), F.col("class") == F.col("node"), "left")
        placed = shared.join(labels.select("class", F.coalesce("component", "class").alias("component")), "class")
    # Then all classes of a group that are still apart: those outside its largest component with all others.
    placed = placed.join(largest_parts(placed).where(F.col("parts") > 1), "subset").join(sketches.drop("doc_id", "parities"), "class")
    placed = write_and_reload(placed, scratch_path(spark, "apart"))
    outside = placed.where(F.col("component") != F.col("largest"))
    apart = outside.alias("x").join(placed.alias("y"), "subset").where((F.col("x.component") != F.col("y.component")) & may_link("x", "y"))
    pairs = apart.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct()
    return found.unionByName(verified(pairs.checkpoint(eager=True), docs, sketches))


def possible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    sketches = sketches.drop("parities")
    joined = pairs.join(sketches.alias("p"), F.col("a") == F.col("p.class")).join(sketches.alias("q"), F.col("b") == F.col("q.class"))
    return joined.where(may_link("p", "q")).select("a", "b").checkpoint(eager=True)


def grouped_rows(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, digest, n_shingles, first``, the smallest ``doc_id`` and digest that links lead to."""
    spark = docs.sparkSession
    docs = only(docs, "doc_id", "text")
    classes = write_and_reload(docs.mapInArrow(describing, CLASS_SCHEMA), scratch_path(spark, "classes"))
    filled = classes.where(F.col("n_shingles") > 0)
    found = connected_components(links(docs, filled), "a", "b")
    labelled = filled.join(found, filled["class"] == found["node"], "left").select(
        "doc_id", "digest", "n_shingles", F.coalesce("component", "class").alias("label")
    )
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    smallest = labelled.groupBy("label").agg(F.min(row).alias("first"))
    empty = classes.where(F.col("n_shingles") == 0).select("doc_id", "digest", "n_shingles", row.alias("first"))
    return labelled.join(smallest, "label").select("doc_id", "digest", "n_shingles", "first").unionByName(empty)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``, the smallest ``doc_id`` that links lead to.

    Rows that repeat a ``doc_id`` are listed each; they are linked as their texts are.
    """
    return grouped_rows(docs).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, one of the smallest ``doc_id``."""
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("digest") == F.col("first.digest"))
    return keep_rows(docs, grouped_rows(docs).select("doc_id", "digest", is_first.alias("kept")))
