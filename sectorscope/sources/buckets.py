"""A stored table that is updated in key buckets: a commit replaces some buckets and leaves the others alone.

A row's bucket is a hash of its key.  New rows are written to a folder that nobody reads yet; one log entry per
replaced bucket, all appended by one job, then makes them current.  Until that job ends every reader sees the
old buckets, and a run that fails its checks is never seen at all.  One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.sources.logs import AppendLog
from sectorscope.sources.parts import cluster_by_part, hash_part

NUM_BUCKETS = 64


class BucketedTable:
    def __init__(self, spark: SparkSession, root: str, key: str = "login", num_buckets: int = NUM_BUCKETS):
        self.spark, self.root, self.key, self.num_buckets = spark, root.rstrip("/"), key, num_buckets
        self.log = AppendLog(spark, f"{self.root}/_log")

    def bucket(self) -> Column:
        return hash_part(self.key, self.num_buckets)

    def _current(self, kind: str) -> dict[int | None, str | None]:
        """The latest folder of each bucket (null once a bucket is empty), or of another published table."""
        latest = self.log.entries().where(F.col("kind") == kind).groupBy("part").agg(F.max_by("path", "version").alias("path"))
        return {r["part"]: r["path"] for r in latest.collect()}

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some ``buckets``."""
        folders = self._current("bucket")
        paths = [path for part, path in folders.items() if path and (buckets is None or part in buckets)]
        return self.spark.read.parquet(*(paths or [self._current("columns")[None]]))

    def read_published(self, name: str) -> DataFrame:
        """A table that was published together with the latest commit that brought one of this ``name``."""
        return self.spark.read.parquet(self._current(name)[None])

    def commit(
        self,
        rows: DataFrame,
        replaced: list[int] | None = None,
        check: Callable[[DataFrame], dict[str, str]] | None = None,
        fold: list[Column] | None = None,
    ) -> None:
        """Make ``rows`` the content of the ``replaced`` buckets (all when None).

        ``check`` gets the written rows before anybody else does.  It raises to refuse them, or returns the names and
        folders of other tables to be published in the same moment.  ``fold`` makes one row of all rows with a key, by
        these aggregates.  It happens where the rows are brought together for writing, so it needs no shuffle of its own.
        """
        path = f"{self.root}/rows-{uuid.uuid4().hex[:12]}"
        clustered = cluster_by_part(rows.withColumn("part", self.bucket()), self.num_buckets, self.key, salt="_salt" if fold else None)
        if fold:
            clustered = clustered.groupBy("part", "_salt", self.key).agg(*fold).drop("_salt")
        clustered.limit(0).drop("part").write.parquet(f"{path}/columns")
        clustered.write.partitionBy("part").parquet(f"{path}/buckets")
        written = self.spark.read.schema(clustered.schema).parquet(f"{path}/buckets")
        others = check(written.drop("part")) if check else {}
        filled = {r["part"] for r in written.select("part").distinct().collect()}
        last = self.log.entries().agg(F.max("version")).first()[0]
        version = 1 if last is None else last + 1
        entries = [
            ("bucket", part, f"{path}/buckets/part={part}" if part in filled else None, None, version)
            for part in (range(1, self.num_buckets + 1) if replaced is None else replaced)
        ]
        entries.append(("columns", None, f"{path}/columns", None, version))
        self.log.append(entries + [(name, None, folder, None, version) for name, folder in others.items()])
