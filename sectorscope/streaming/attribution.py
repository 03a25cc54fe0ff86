"""Attribution of profile changes as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sectorscope.plans.changes import DELETE
from sectorscope.plans.countries import attribute_countries
from sectorscope.plans.sectors import SECTORS, attribute_sectors, sector_flags_text
from sectorscope.plans.upkeep import Dictionaries
from sectorscope.streaming.changes import revision_stream


def attributed_revisions(revisions: DataFrame, d: Dictionaries) -> DataFrame:
    """``revision_id, login, changed_at, sectors, organizations, countries``, each revision judged by itself.

    Deletes are left out; copies of a revision are attributed alike and meet in one row, as both steps give a row per
    key.  Several values are joined in one cell, '' when none.
    """
    kept = revisions.where(F.col("change") != DELETE)
    as_profiles = kept.select(
        F.col("revision_id").cast("string").alias("login"), "company", "location", "bio", "author_email",
        F.lit(None).cast("array<string>").alias("socialaccounts"), F.struct("revision_id", "login", "changed_at").alias("_r"),
    )
    sectors = attribute_sectors(as_profiles, d.organizations, d.email_domains, carry_profile_columns=True)
    cells = [F.split(f"organization_{channel}_{s}", r"\|") for s in SECTORS for channel in ("company", "email")]
    named = F.array_sort(F.array_distinct(F.flatten(F.filter(F.array(*cells), lambda c: c.isNotNull()))))
    rows = sectors.select("login", "_r", sector_flags_text(sectors).alias("sectors"), F.array_join(named, "|").alias("organizations"))
    countries = attribute_countries(as_profiles, d.places, d.email_domains).groupBy("login").agg(
        F.array_join(F.array_sort(F.collect_set("country")), " | ").alias("countries")
    )
    return rows.join(countries, "login", "left").select("_r.*", "sectors", "organizations", F.coalesce("countries", F.lit("")).alias("countries"))


def start_attribution_stream(
    spark: SparkSession, source_dir: str, d: Dictionaries, out_root: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Attribute the revisions of each micro-batch and write them to the batch's own folder.

    The checkpoint records which files a batch holds.  A batch that is run again after a restart overwrites its
    folder with the same rows, so no revision is lost or written twice.
    """

    def attribute(batch: DataFrame, batch_id: int) -> None:
        attributed_revisions(batch, d).write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}")

    stream = revision_stream(spark, source_dir, files_per_batch).writeStream.foreachBatch(attribute)
    return stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def attributed_so_far(spark: SparkSession, out_root: str) -> DataFrame:
    """All attributed revisions; one that was delivered again in a later batch counts once."""
    return spark.read.parquet(out_root).drop("batch").dropDuplicates(["revision_id"])
