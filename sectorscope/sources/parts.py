"""Resumable part-wise jobs.

Rows are assigned to ``num_parts`` parts by a value fixed per row (by default a hash of the key, so
a login always lands in the same part).  The input is staged once, partitioned by part, so every
later batch reads only its own part folders.  Parts are processed in batches; each batch is one
Spark job writing one folder per part, after which the batch's parts are committed in the log.  A
part counts as done only once committed: a restart skips committed parts and redoes any part that
was started but not committed (its half-written folder is never read).  Parts of one batch run as
parallel tasks, not in a serial loop.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.sources.logs import AppendLog


class NoPartsFound(RuntimeError):
    """Raised when a combine step finds no committed part."""


def hash_part(key: str | Column, num_parts: int) -> Column:
    """Part number 1..num_parts of a key value: fixed by the value alone, independent of N."""
    key_col = F.col(key) if isinstance(key, str) else key
    return (F.pmod(F.xxhash64(key_col), F.lit(num_parts)) + 1).cast("int")


def cluster_by_part(df: DataFrame, num_parts: int, key: str | None = None, salt: str | None = None) -> DataFrame:
    """``df`` shuffled so that each part's rows sit in a few tasks before a ``partitionBy("part")`` write.

    Written as they come, every task would hold rows of every part and write one file per part:
    tasks x parts files.  Here each part is spread over ``shuffle.partitions / num_parts`` tasks by
    a salt, which caps the files near ``spark.sql.shuffle.partitions`` while no part has to fit into
    one task.  The salt is a hash of ``key`` when the rows carry it, else the input task's partition
    id; both give a retried task the same rows, and neither depends on the column types.  With ``salt`` it stays as a
    column of this name, so that rows grouped by part, salt and key are already where they belong.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = max(1, n // num_parts)
    # The key's hash is taken with another seed than the part's, so the salt is independent of it.
    seed = F.xxhash64(F.lit("salt"), F.col(key)) if key is not None and key in df.columns else F.spark_partition_id()
    salted = F.pmod(seed, F.lit(spread))
    if salt is not None:
        df, salted = df.withColumn(salt, salted), F.col(salt)
    return df.repartition(max(n, num_parts), F.col("part"), salted)


class PartRun:
    """Folder layout of one resumable job below ``root``.

    ``root/input/<id>/part=N``    staged input, one folder per part
    ``root/parts/batch=<id>/part=N``  outputs, one folder per part and attempt
    ``root/_committed``           log of staged inputs and committed parts
    ``root/columns/<id>``         an empty table with the output's columns, for runs without any output row
    ``root/combined/<id>``        combined result, outside the parts folder
    """

    def __init__(self, spark: SparkSession, root: str, num_parts: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.num_parts = num_parts
        self.log = AppendLog(spark, f"{self.root}/_committed")

    @property
    def parts_root(self) -> str:
        return f"{self.root}/parts"

    def committed(self) -> dict[int, str]:
        """Committed part -> batch id (the first commit wins if a part was ever committed twice)."""
        rows = self.log.entries().where(F.col("kind") == "part").select("part", "tag", "version").collect()
        done: dict[int, tuple[int, str]] = {}
        for row in rows:
            if row["part"] not in done or row["version"] < done[row["part"]][0]:
                done[row["part"]] = (row["version"], row["tag"])
        return {part: tag for part, (_, tag) in done.items()}

    def staged_input(self, df: DataFrame, part_col: Column, key: str | None = None) -> DataFrame:
        """The input partitioned by part, staged on the first run and reused by every restart."""
        rows = self.log.entries().where(F.col("kind") == "input").limit(1).collect()
        if rows:
            return self.spark.read.parquet(rows[0]["path"])
        path = f"{self.root}/input/{uuid.uuid4().hex[:12]}"
        staged = cluster_by_part(df.withColumn("part", part_col), self.num_parts, key)
        staged.write.mode("overwrite").partitionBy("part").parquet(path)
        self.log.append([("input", None, path, None, 0)])
        return self.spark.read.parquet(path)

    def run(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        key: str | None = None,
        part_col: Column | None = None,
        parts_per_batch: int = 10,
        stop_after: int | None = None,
        start_at: int = 1,
    ) -> list[int]:
        """Process every uncommitted part from ``start_at`` on; return the parts committed by this call.

        ``transform`` maps the rows of some parts (with their ``part`` column) to output rows that
        keep ``part``.  ``stop_after`` ends the run once that many parts are committed in total,
        which is how an interrupted run is reproduced.  ``start_at`` leaves the parts below it for
        another call, e.g. to restart by hand from the part where a failed run stopped.
        """
        if part_col is None:
            if key is None:
                raise ValueError("give key or part_col")
            part_col = hash_part(key, self.num_parts)
        done = self.committed()
        if not 1 <= start_at <= self.num_parts:
            raise ValueError(f"start_at must be within 1..{self.num_parts}")
        todo = [p for p in range(start_at, self.num_parts + 1) if p not in done]
        if stop_after is not None:
            todo = todo[: max(0, stop_after - len(done))]
        if not todo:
            return []
        staged = self.staged_input(df, part_col, key)
        newly = []
        for start in range(0, len(todo), parts_per_batch):
            batch = todo[start : start + parts_per_batch]
            batch_id = "b" + uuid.uuid4().hex[:12]  # non-numeric, so partition discovery keeps it text
            out = transform(staged.where(F.col("part").isin(batch)))
            if not done and not newly:
                out.limit(0).write.parquet(f"{self.root}/columns/{batch_id}")
            out = cluster_by_part(out, len(batch), key)
            out.write.mode("overwrite").partitionBy("part").parquet(f"{self.parts_root}/batch={batch_id}")
            self.log.append([("part", p, None, batch_id, len(done) + len(newly) + i) for i, p in enumerate(batch)])
            newly.extend(batch)
        return newly

    def combine(self, out_path: str | None = None) -> DataFrame:
        """All committed parts as one table (with ``part``), optionally written outside the parts root.

        Fails when no part was committed; when all committed parts are empty, so is the table.  Uncommitted attempt folders are pruned away by the
        partition filter on (batch, part), so a redone part is never read twice.
        """
        done = self.committed()
        if not done:
            raise NoPartsFound(f"no committed part below {self.root}")
        by_batch: dict[str, list[int]] = {}
        for part, batch in done.items():
            by_batch.setdefault(batch, []).append(part)
        try:
            rows = self.spark.read.option("mergeSchema", "true").option("basePath", self.parts_root).parquet(self.parts_root)
        except AnalysisException as missing:  # every committed part was empty: no folder was written
            if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.spark.read.option("recursiveFileLookup", "true").parquet(f"{self.root}/columns")
        keep = None
        for batch, parts in by_batch.items():
            cond = (F.col("batch") == batch) & F.col("part").isin(parts)
            keep = cond if keep is None else keep | cond
        combined = rows.where(keep).drop("batch")
        if out_path is not None:
            combined.write.mode("overwrite").parquet(out_path)
            return self.spark.read.parquet(out_path)
        return combined
