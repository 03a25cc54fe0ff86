"""Structured Streaming jobs over the profile change feed.

Both jobs read revision files dropped into a folder, a few files per micro-batch.  The profile state is
a stored table with one row per revised login; each micro-batch upserts the logins it names, rewriting only
their buckets.  The profiles that the stream started from never change, so they lie beside it and meet it when
the state is read.  The hourly counts are small (one row per hour and change type) and are kept in
a versioned table that each micro-batch replaces by one atomic commit tagged with its batch id, so
a batch replayed after a restart is recognised and not applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sectorscope.plans import changes as ch
from sectorscope.sources.buckets import BucketedTable
from sectorscope.sources.logs import VersionedTable
from sectorscope.sources.tables import PROFILE_SCHEMA, REVISION_SCHEMA, write_table

LATENESS = "30 days"
WINDOW = "1 hour"


def revision_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(REVISION_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def start_profile_state_stream(
    spark: SparkSession,
    source_dir: str,
    state: BucketedTable,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep the winning revision of every login current in ``state`` (started by ``store_profiles``).

    The fold per login (latest ``changed_at``, ties by larger ``revision_id``; earliest change) gives the same
    row when a revision comes twice, so a batch replayed after a restart changes nothing.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        winners = ch.revision_state_rows(batch, PROFILE_SCHEMA).drop("_p").groupBy("login").agg(*ch.winner_folds()).persist()
        touched = [r[0] for r in winners.select(state.bucket()).distinct().collect()]
        if touched:
            state.commit(state.read(touched).unionByName(winners), replaced=touched, fold=ch.winner_folds())
        winners.unpersist()

    return (
        revision_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def store_profiles(profiles: DataFrame, state: BucketedTable) -> None:
    """Start the state table: the profiles as they are now, and no revisions."""
    path = write_table(profiles, f"{state.root}/profiles-{uuid.uuid4().hex[:12]}")
    no_revisions = ch.initial_state(profiles, REVISION_SCHEMA).drop("_p").limit(0)
    state.commit(no_revisions, check=lambda _: {"profiles": path})


def current_profiles(state: BucketedTable) -> DataFrame:
    """The profiles as of the last micro-batch."""
    rows = ch.initial_state(state.read_published("profiles"), REVISION_SCHEMA).unionByName(state.read(), allowMissingColumns=True)
    return ch.finalize_state(ch.fold_state(rows), PROFILE_SCHEMA)


COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("change", T.StringType()),
        T.StructField("n_revisions", T.LongType()),
    ]
)


def start_revision_count_stream(
    spark: SparkSession,
    source_dir: str,
    result_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    lateness: str = LATENESS,
) -> tuple[StreamingQuery, VersionedTable]:
    """Hourly counts of distinct revisions per change type, accepting rows ``lateness`` late.

    Copies are dropped within the watermark, and so are rows behind it, which makes their windows final.  What is
    left of a micro-batch is counted and added to the result table, so the stream itself remembers revision ids only.
    """
    table = VersionedTable(spark, result_root)
    if table.current_version() == 0:
        table.commit(spark.createDataFrame([], COUNT_SCHEMA), tag="initial")

    def add(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if table.has_tag(tag):
            return
        new = batch.groupBy(F.window("changed_at", WINDOW).start.alias("window_start"), "change").agg(
            F.count(F.lit(1)).alias("n_revisions")
        )
        counts = table.read().unionByName(new).groupBy("window_start", "change").agg(F.sum("n_revisions").alias("n_revisions"))
        table.commit(counts, tag=tag)

    unique = (
        revision_stream(spark, source_dir, files_per_batch)
        .select("revision_id", "change", "changed_at")
        .withWatermark("changed_at", lateness)
        .dropDuplicatesWithinWatermark(["revision_id"])
    )
    query = (
        unique.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query, table
