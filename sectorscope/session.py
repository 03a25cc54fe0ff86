"""Session helpers: a configured SparkSession and per-run scratch folders under the checkpoint dir."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on.  AQE re-plans joins and coalesces shuffle partitions
# at run time; skew-join splits a hot login that would otherwise land in one task.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.mergeSchema": "false",
}


def build_session(master: str | None = None, app_name: str = "sectorscope", conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the library's recommended settings (extra ``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS/S3/...) so that lineage cuts and scratch tables survive
    executor loss.  Only a local-mode session without it gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running sectorscope jobs")
    root = tempfile.mkdtemp(prefix="sectorscope-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job (nothing is ever written there before)."""
    return f"{checkpoint_root(spark)}/sectorscope/{name}-{uuid.uuid4().hex[:12]}"
