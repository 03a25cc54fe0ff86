"""Shared loading for the ready-made jobs: every job reads its tables from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorscope.sources.tables import read_profiles, read_revisions, read_table


class Tables:
    """Lazy readers of the tables in ``tables_dir`` (``<name>.parquet`` each)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def profiles(self) -> DataFrame:
        return read_profiles(self.spark, self.dir)

    def revisions(self) -> DataFrame:
        return read_revisions(self.spark, self.dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return lambda: read_table(self.spark, self.dir, name)
