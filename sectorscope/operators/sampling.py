"""Repeatable uniform samples without replacement.

Rows are ranked by a seeded hash of their key, which makes the choice independent of partitioning
and file order (``rand()`` is not) and uniform over rows because the hash behaves as a random
permutation of the keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.text import as_col


def sample_key(key: str | Column, seed: int) -> Column:
    """A seeded 64-bit hash of the key: the sample order."""
    return F.xxhash64(as_col(key), F.lit(int(seed)))


def sample_rows(df: DataFrame, n: int, seed: int = 0, key: str = "login") -> DataFrame:
    """Exactly ``min(n, rows)`` rows: those with the smallest seeded key hash (key breaks ties).

    Planned as a top-k (each task keeps its n best, then one merge of those), for report-sized n.
    """
    h = sample_key(key, seed)
    return df.withColumn("_h", h).orderBy("_h", key).limit(int(n)).drop("_h")


def unit_hash(key: str | Column, seed: int) -> Column:
    """Seeded hash of the key mapped to [0, 1)."""
    return (F.pmod(F.xxhash64(as_col(key), F.lit(int(seed))), F.lit(1 << 53)) / F.lit(float(1 << 53))).cast("double")


def bernoulli_fraction(min_rows: int, total_rows: int, margin_sigmas: float = 6.0) -> float:
    """Inclusion probability giving at least ``min_rows`` of ``total_rows`` with overwhelming odds.

    The count of a Bernoulli sample is Binomial(N, p); asking for min_rows plus six standard
    deviations makes a short sample a practical impossibility.  1.0 when the table is small.
    """
    if total_rows <= min_rows:
        return 1.0
    target = min_rows + margin_sigmas * math.sqrt(min_rows)
    return min(1.0, target / total_rows)


def key_sample(df: DataFrame, fraction: float, seed: int = 0, key: str = "login") -> DataFrame:
    """Rows whose seeded key hash falls below ``fraction``: uniform, repeatable, no shuffle.

    Because the choice is a function of the key alone, the same filter applied to other tables
    keyed by the same column selects exactly the matching rows there (sample before joining).
    """
    if fraction >= 1.0:
        return df
    return df.where(unit_hash(key, seed) < F.lit(fraction))
