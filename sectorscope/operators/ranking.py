"""Global ranks and contiguous part slices without a single-task sort.

A global ``row_number()`` with no partition moves every row into one task.  Instead rows are
range-partitioned by the order key (Spark samples the boundaries), sorted inside each range, and
the rank is the row's position in its range plus the number of rows in all earlier ranges.  The
per-range counts are one small row per range, gathered on the driver to form the offsets.  The
ranged rows are written once first, so both the counts and the ranks see the same ranges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.session import scratch_path


def global_rank(df: DataFrame, order: str | Column | list, num_ranges: int | None = None) -> DataFrame:
    """``df`` plus ``rank``: the 1-based row number in ``order``.

    ``order`` is a column name or sort expression, or a list of them (``F.desc(...)`` etc.); rows
    equal in the whole order get consecutive ranks in no fixed order, so give a unique order for a
    repeatable result.
    """
    spark = df.sparkSession
    orders = [F.col(o) if isinstance(o, str) else o for o in (order if isinstance(order, list) else [order])]
    n_ranges = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "ranked")
    (
        df.repartitionByRange(n_ranges, *orders)
        .withColumn("_range", F.spark_partition_id())
        .write.mode("overwrite")
        .parquet(path)
    )
    ranged = spark.read.parquet(path)
    counts = sorted((r["_range"], r["n"]) for r in ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = {}, 0
    for rng, n in counts:
        offsets[rng] = total
        total += n
    offset_map = F.create_map(*[x for rng, off in offsets.items() for x in (F.lit(rng), F.lit(off))]) if offsets else None
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*orders))
    if offset_map is None:
        return ranged.drop("_range").withColumn("rank", F.lit(None).cast("long"))
    return ranged.withColumn("rank", (offset_map[F.col("_range")] + local).cast("long")).drop("_range")


def assign_parts(df: DataFrame, order_col: str, num_parts: int = 100) -> DataFrame:
    """Contiguous slices of ``ceiling(N / num_parts)`` rows by ``order_col``: adds rank and part.

    Parts above ``ceiling(N / size)`` stay empty and no row is repeated.
    """
    ranked = global_rank(df, order_col)
    n = ranked.count()
    size = max(1, math.ceil(n / num_parts))
    return ranked.withColumn("part", (F.floor((F.col("rank") - 1) / F.lit(size)) + 1).cast("int"))
