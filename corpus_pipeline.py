"""The corpus pipeline: from raw documents to packed training sequences.

``run(spark, tables_dir)`` applies the stages in order.  Each stage takes what the one before it kept,
written as Parquet to the shared scratch folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorscope.llm import exact_dedup, jobs, ngram_join, packing, personal_data, quality_rules
from sectorscope.session import scratch_path
from sectorscope.sources.tables import read_table, write_and_reload


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return ngram_join.one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Personal data in the texts gives way to its kind in brackets."""
    return personal_data.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: the pieces of all documents, with their ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.BYTE_PAIR_FILE))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_and_reload(stage(spark, docs, tables_dir), scratch_path(spark, name))
    return STAGES[-1][1](spark, docs, tables_dir)
