"""Choice of single rows where ``doc_id`` may repeat: a row is known by its ``doc_id`` and its text's digest."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.sizing import broadcast_if_small
from sectorscope.session import scratch_path
from sectorscope.sources.tables import write_and_reload


def digest_of(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def digest(text: Column) -> Column:
    """The same digest from Spark's own expressions; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def is_row(docs: DataFrame, rows: DataFrame) -> Column:
    """Join condition between ``docs`` and ``rows`` (``_doc_id, _digest``)."""
    return docs["doc_id"].eqNullSafe(rows["_doc_id"]) & (digest(docs["text"]) == rows["_digest"])


def keep_rows(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` (``doc_id, digest, kept``, a row for each) keeps, one of those that agree in both.

    Only rows that go or repeat are listed, so most texts pass without being shuffled.
    """
    counted = judged.groupBy(F.col("doc_id").alias("_doc_id"), F.col("digest").alias("_digest")).agg(
        F.bool_or("kept").alias("_kept"), F.count(F.lit(1)).alias("_n")
    )
    listed = write_and_reload(counted.where("not _kept or _n > 1"), scratch_path(docs.sparkSession, "rows"))
    repeated = broadcast_if_small(listed.where("_kept"))
    listed = broadcast_if_small(listed)
    again = docs.join(repeated, is_row(docs, repeated), "left_semi").withColumn("_digest", digest(F.col("text")))
    return docs.join(listed, is_row(docs, listed), "left_anti").unionByName(again.dropDuplicates(["doc_id", "_digest"]).drop("_digest"))
