"""Report jobs over the merged profiles: shares, waterfalls, US flags, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.jobs.merge import merged
from sectorscope.plans import report as rp
from sectorscope.plans.sectors import SECTORS


def _metrics(names: list[str] | None):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return rp.coverage_report(merged(spark, tables_dir), names)

    return job


coverage_report = _metrics(None)
coverage_report.__doc__ = "All 34 coverage, waterfall, sector and US metrics from one scan of the merged table."
country_coverage_any = _metrics(["any_country"])
country_waterfall_cumulative = _metrics([f"waterfall_{s}" for s in rp.WATERFALL])
country_waterfall_increment = _metrics([f"added_{s}" for s in rp.WATERFALL[1:]])
blank_company = _metrics(["no_company"])
blank_location = _metrics(["no_location"])
sector_shares = _metrics([f"sector_{s}" for s in SECTORS])
source_coverage = _metrics([f"country_from_{s}" for s in rp.SINGLE_SOURCES])
sector_country_coverage = _metrics([f"country_from_{s}" for s in SECTORS])
us_waterfall_increment = _metrics(
    [f"us_cumulative_{s}" for s in rp.WATERFALL] + [f"us_added_{s}" for s in rp.WATERFALL[1:]]
)
us_share = _metrics(["us_users"])
us_sector_shares = _metrics([f"us_sector_{s}" for s in SECTORS])


def country_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged profiles by the first source giving a country: location, email, academic, government."""
    return rp.waterfall_table(rp.report_counts(merged(spark, tables_dir)), "n_")


def us_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged profiles found in the United States by location, else email, academic, government."""
    return rp.waterfall_table(rp.report_counts(merged(spark, tables_dir)), "us_")


def flag_us(spark: SparkSession, tables_dir: str) -> DataFrame:
    """is_us per merged profile."""
    return rp.flag_us(merged(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """The first six merged profiles in login order."""
    m = merged(spark, tables_dir)
    return m.orderBy("login").limit(n).select("login", "company", "location", "country_location", "academic", "business")


def top_us_government_orgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Government organizations of users located exactly in the United States, by users."""
    return rp.top_us_government_orgs(merged(spark, tables_dir))


def users_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged profiles per country of their location cell, with share of all."""
    return rp.users_by_country(merged(spark, tables_dir))


def country_sector_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged profiles per location country and sector."""
    return rp.country_sector_matrix(merged(spark, tables_dir))
