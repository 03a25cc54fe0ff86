"""The streams over the change feed keep no more than they need from one micro-batch to the next."""

from datetime import datetime, timedelta
from glob import glob
from sectorscope.session import scratch_path
from sectorscope.sources.tables import REVISION_SCHEMA
from sectorscope.streaming.changes import  start_revision_count_stream

START = datetime(2026, 1, 1)


def drop(spark, folder, revisions):
    # Made-up revisions: (revision_id, days after the start, change).
    rows = [(i, "u", 1, change, START + timedelta(days=d), START, None, None, None, None, False) for i, d, change in revisions]
    spark.createDataFrame(rows, REVISION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_hourly_counts_remember_revision_ids_only(spark):
    root = scratch_path(spark, "counts")
    # A copy in the next file, a late row of a counted hour, and, once the stream is far ahead, one that is too late.
    for rows in ([(1, 0, "update"), (2, 0, "update"), (3, 0, "delete")], [(2, 0, "update"), (4, 0, "update"), (5, 50, "update")], [(6, 0, "update"), (7, 50, "update")]):
        drop(spark, f"{root}/drop", rows)
        query, table = start_revision_count_stream(spark, f"{root}/drop", f"{root}/out", f"{root}/checkpoint")
        query.awaitTermination()
    counts = {((r[0] - START).days, r[1]): r[2] for r in table.read().collect()}
    assert counts == {(0, "update"): 3, (0, "delete"): 1, (50, "update"): 2}
    assert len(glob(f"{root.removeprefix('file:')}/checkpoint/state/*")) == 1
