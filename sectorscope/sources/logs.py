"""Append-only commit logs and versioned tables on plain Parquet.

A commit is one small Parquet file added by a Spark write job.  Spark publishes a job's files only
when the job commits, so a log entry is either fully there or absent: a job that dies half-way
leaves no entry.  Readers take the log as the truth and ignore any data folder it does not name.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)


class AppendLog:
    """Records appended one Spark job at a time below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def append(self, rows: list[tuple]) -> None:
        """Append rows ``(kind, part, path, tag, version)`` in one atomic job (no-op for none)."""
        if rows:
            self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


class VersionedTable:
    """A table replaced atomically: each version is a new folder, the log names the current one.

    ``commit`` writes the new rows to a folder nobody reads yet and then appends one log entry;
    until that entry exists every reader keeps seeing the previous version, so a rewrite "in place"
    is one atomic change.  ``tag`` records what produced a version (e.g. a stream batch id) so that
    a replayed producer can see that its work is already committed.  One writer at a time: of two
    commits made at once, the later replaces the earlier.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = AppendLog(spark, f"{self.root}/_log")

    def _latest(self):
        rows = (
            self.log.entries()
            .where(F.col("kind") == "version")
            .orderBy(F.col("version").desc())
            .limit(1)
            .collect()
        )
        return rows[0] if rows else None

    def current_path(self) -> str | None:
        latest = self._latest()
        return latest["path"] if latest else None

    def current_version(self) -> int:
        latest = self._latest()
        return int(latest["version"]) if latest else 0

    def has_tag(self, tag: str) -> bool:
        return self.log.entries().where((F.col("kind") == "version") & (F.col("tag") == tag)).limit(1).count() > 0

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.current_path()
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def commit(self, df: DataFrame, tag: str | None = None) -> str:
        version = self.current_version() + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("overwrite").parquet(path)
        self.log.append([("version", None, path, tag, version)])
        return path
