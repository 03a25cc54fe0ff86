"""Data-quality checks that guard joins: repeated keys, keys without partner, row counts.

Every check comes as a lazy DataFrame of offending rows plus an ``assert_*`` action that raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(AssertionError):
    """A data check found rows that break the declared contract of a join or a table."""


def duplicate_keys(df: DataFrame, key: str = "login") -> DataFrame:
    """``(key, n_rows)`` for every key value occurring in two or more rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def unmatched_keys(df: DataFrame, reference: DataFrame, key: str = "login") -> DataFrame:
    """``(key, n_rows)`` for key values of ``df`` absent from ``reference``; null is such a value."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    ref = reference.select(key).where(F.col(key).isNotNull())
    return counted.join(ref, counted[key].eqNullSafe(ref[key]), "left_anti")


def assert_empty(df: DataFrame, what: str) -> None:
    """Raise CheckFailed when ``df`` has any row (looks at one row at most)."""
    sample = df.limit(5).collect()
    if sample:
        raise CheckFailed(f"{what}: e.g. {[r.asDict() for r in sample]}")


def assert_unique(df: DataFrame, key: str = "login", what: str = "table") -> None:
    assert_empty(duplicate_keys(df, key), f"repeated {key} in {what}")


def assert_all_matched(df: DataFrame, reference: DataFrame, key: str = "login", what: str = "table") -> None:
    assert_empty(unmatched_keys(df, reference, key), f"{what} has {key} values without partner")


def row_count_check(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row ``(n_profiles, n_merged, ok)`` comparing the row counts of two tables."""
    a = expected.select(F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    b = actual.select(F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    return (
        a.unionByName(b)
        .agg(F.sum("_a").cast("long").alias("n_profiles"), F.sum("_b").cast("long").alias("n_merged"))
        .select(
            F.coalesce("n_profiles", F.lit(0)).alias("n_profiles"),
            F.coalesce("n_merged", F.lit(0)).alias("n_merged"),
        )
        .withColumn("ok", F.col("n_profiles") == F.col("n_merged"))
    )


def assert_same_count(expected: DataFrame, actual: DataFrame, what: str = "result") -> tuple[int, int]:
    """Raise CheckFailed unless both tables have the same number of rows; return the counts."""
    row = row_count_check(expected, actual).first()
    if not row["ok"]:
        raise CheckFailed(f"{what} has {row['n_merged']} rows, expected {row['n_profiles']}")
    return row["n_profiles"], row["n_merged"]


def assert_not_empty(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise CheckFailed(f"{what} is empty")
