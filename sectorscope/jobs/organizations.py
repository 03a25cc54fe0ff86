"""Organization jobs over company texts: alias groups, spelling variants, fuzzy resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorscope.jobs.common import Tables
from sectorscope.plans import organizations
from sectorscope.session import scratch_path
from sectorscope.sources.tables import write_and_reload, write_table


def company_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins grouped by shared company text or shared (not common) email domain, transitively."""
    return organizations.alias_groups(Tables(spark, tables_dir).profiles())


def near_duplicate_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of company texts that look like spellings of one organization, with the kind of variant."""
    return organizations.near_duplicate_companies(Tables(spark, tables_dir).profiles())


def near_duplicate_companies_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the spelling variants, on pairs of texts that people have judged."""
    t = Tables(spark, tables_dir)
    return organizations.variant_quality(t.profiles(), t.company_pairs())


def fuzzy_organization_resolution(spark: SparkSession, tables_dir: str, threshold_path: str | None = None) -> DataFrame:
    """Company texts without an exact dictionary phrase, resolved to the closest organization.

    Give the ``threshold_path`` that ``fuzzy_organization_resolution_labelled`` saved to use the threshold chosen there.
    """
    t = Tables(spark, tables_dir)
    least = organizations.MIN_SIMILARITY
    if threshold_path is not None:
        least = spark.read.parquet(threshold_path).first()["threshold"] / 100
    return organizations.fuzzy_organizations(t.profiles(), t.organizations(), least)


def fuzzy_organization_resolution_labelled(spark: SparkSession, tables_dir: str, threshold_path: str | None = None) -> DataFrame:
    """The resolver's precision and recall at each similarity threshold; the chosen one is saved at ``threshold_path``."""
    t = Tables(spark, tables_dir)
    rows = organizations.resolver_quality(t.organizations(), t.company_resolutions())
    rows = write_and_reload(rows, scratch_path(spark, "resolver-quality"))
    write_table(rows.where("chosen").select("threshold"), threshold_path or scratch_path(spark, "resolver-threshold"))
    return rows
