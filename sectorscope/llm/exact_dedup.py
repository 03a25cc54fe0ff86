"""Exact deduplication of documents through content-defined chunk recipes.

Two texts are equal when they are identical after lower-casing A-Z.  A text is cut into chunks where
a hash of the last eight bytes meets a condition, so equal passages are cut alike wherever they stand.
Each chunk gets a verified identifier, its SHA-256 and length, and a document becomes the ordered list
of its chunks' identifiers, its recipe.  Documents are equal when their recipes are.  Only recipes
(a few dozen bytes per 16 KB of text) are shuffled: no document text ever is.

Null and empty texts are equal to each other.  Of equal texts the row with the largest ``doc_id`` stays;
should ``doc_id`` itself repeat, each row is listed, and all rows of the kept ``doc_id`` are marked kept.
``drop_duplicates`` decides row by row and leaves exactly one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.arrow import only, text_bytes
from sectorscope.llm.rows import digest_of, keep_rows

LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
MEAN_CHUNK = 16384  # bytes, a power of two
LEAST_CHUNK = 4096
RECIPE_SCHEMA = "doc_id long, text_sha256 string, recipe array<binary>, digest binary"


def chunk_ends(data: bytes) -> list[int]:
    """End offsets of the content-defined chunks of ``data``; the last one is its length."""
    if len(data) <= LEAST_CHUNK:
        return [len(data)]
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    pairs = b[:-1] * np.uint32(0x9E3779B1) + b[1:]
    fours = pairs[:-2] * np.uint32(0x85EBCA77) + pairs[2:]
    eights = fours[:-4] * np.uint32(0xC2B2AE3D) + fours[4:]
    ends, last = [], 0
    for end in (np.flatnonzero(eights >> np.uint32(18) == 0) + 8).tolist():
        if end - last >= LEAST_CHUNK:
            ends.append(end)
            last = end
    if last < len(data):
        ends.append(len(data))
    return ends


def recipe_of(data: bytes) -> tuple[str, list[bytes]]:
    """SHA-256 of the whole text, and the identifiers of its chunks in order."""
    whole = hashlib.sha256(data)
    ends = chunk_ends(data)
    if len(ends) == 1:
        return whole.hexdigest(), [whole.digest() + len(data).to_bytes(8, "big")]
    chunks = [data[a:b] for a, b in zip([0, *ends], ends)]
    return whole.hexdigest(), [hashlib.sha256(c).digest() + len(c).to_bytes(8, "big") for c in chunks]


def recipe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = text_bytes(batch.column("text"))
        found = [recipe_of(t.translate(LOWER_ASCII)) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array([f[0] for f in found], pa.string()),
             pa.array([f[1] for f in found], pa.list_(pa.binary())), pa.array([digest_of(t) for t in texts], pa.binary())],
            names=["doc_id", "text_sha256", "recipe", "digest"],
        )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Groups are formed by a partial aggregation, so a text repeated in a third of all rows is counted
    where it is read; its rows then meet one group row in a join that adaptive execution splits.
    """
    recipes = only(docs, "doc_id", "text").mapInArrow(recipe_batches, RECIPE_SCHEMA)
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text; all columns stay as they are."""
    recipes = only(docs, "doc_id", "text").mapInArrow(recipe_batches, RECIPE_SCHEMA)
    row = F.struct("doc_id", "digest")
    last = recipes.groupBy("recipe").agg(F.max(row).alias("last"))
    return keep_rows(docs, recipes.join(last, "recipe").select("doc_id", "digest", (row == F.col("last")).alias("kept")))
