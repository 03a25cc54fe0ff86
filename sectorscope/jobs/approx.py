"""Approximate jobs for very large inputs: distinct counts, frequent companies, sampled report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.functions.text import squeeze_space
from sectorscope.jobs.common import Tables
from sectorscope.operators.sampling import bernoulli_fraction, key_sample
from sectorscope.plans import merge as mp
from sectorscope.plans.report import coverage_report

# 2^12 retained hashes: exact below about 4,000 distinct values, about 1.6% relative standard
# error above (so 5% is three standard errors).
THETA_LG_NOM_ENTRIES = 12
# Values that a frequent-items sketch keeps: errors stay below 0.04% of all rows.
TRACKED_VALUES = 10_000
TOP_COMPANIES = 50
REPORT_SAMPLE_ROWS = 100_000
REPORT_SEED = 11


def approx_logins(df: DataFrame) -> DataFrame:
    """One row: exact rows and estimated distinct logins (null counted as one value)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (
            F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("login", THETA_LG_NOM_ENTRIES)), F.lit(0))
            + F.coalesce(F.max(F.col("login").isNull().cast("int")), F.lit(0))
        ).cast("long").alias("n_logins_est"),
    )


def approx_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows (exact) and distinct logins (theta sketch) of the three merge inputs."""
    t = Tables(spark, tables_dir)
    tables = {"profiles": t.profiles(), "sector_assignments": t.sector_assignments(), "geo_assignments": t.geo_assignments()}
    out = None
    for name, df in tables.items():
        row = approx_logins(df).select(F.lit(name).alias("table_name"), "n_rows", "n_logins_est")
        out = row if out is None else out.unionByName(row)
    return out


def frequent_values(values: DataFrame, top: int, tracked: int = TRACKED_VALUES) -> DataFrame:
    """Up to ``top`` frequent values of column ``value`` with estimated counts ``n_est``.

    One frequent-items sketch per task, merged at the end: memory is bounded by ``tracked`` values
    and estimates are off by at most 3.5 / ``tracked`` of all rows.
    """
    found = values.agg(F.expr(f"approx_top_k(value, {top}, {tracked})").alias("found"))
    return found.select(F.inline("found")).select(F.col("item").alias("value"), F.col("count").alias("n_est"))


def approx_top_companies(spark: SparkSession, tables_dir: str, top: int = TOP_COMPANIES) -> DataFrame:
    """The most frequent normalized company texts with estimated counts."""
    p = Tables(spark, tables_dir).profiles()
    values = p.select(squeeze_space("company").alias("value")).where(F.col("value").isNotNull() & (F.col("value") != ""))
    return frequent_values(values, top).select(F.col("value").alias("company"), "n_est")


def approx_coverage_report(
    spark: SparkSession, tables_dir: str, min_rows: int = REPORT_SAMPLE_ROWS, seed: int = REPORT_SEED
) -> DataFrame:
    """The coverage report on a uniform sample of at least ``min_rows`` profiles (all when fewer).

    The sample is a seeded hash of the login, so the same filter picks the matching sector and
    country rows before the merge: the merge itself runs on the sample only.
    """
    t = Tables(spark, tables_dir)
    profiles = t.profiles()
    fraction = bernoulli_fraction(min_rows, profiles.count())
    sample = [key_sample(df, fraction, seed) for df in (profiles, t.sector_assignments(), t.geo_assignments())]
    return coverage_report(mp.merged_view(*sample))
