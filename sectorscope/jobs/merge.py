"""Merge jobs: cleaning steps, collapse, joins, checks and the validated merge."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.functions.casts import stringify
from sectorscope.jobs.common import Tables
from sectorscope.operators import checks
from sectorscope.operators.collapse import first_per_key, record_counts as record_counts_op
from sectorscope.plans import merge as mp
from sectorscope.session import scratch_path
from sectorscope.sources.buckets import BucketedTable

log = logging.getLogger(__name__)


def stringify_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile column as text, the way the country job reads profiles."""
    return stringify(Tables(spark, tables_dir).profiles()).select(
        "login", "user_id", "isemployee", "followers", "socialaccounts", "created_at", "company"
    )


def select_country_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login and every country_ column of the geo rows."""
    return mp.select_prefix(Tables(spark, tables_dir).geo_assignments(), ["login"], "country_")


def null_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector cells made only of NA and '|' turned into nulls."""
    return mp.null_placeholders(Tables(spark, tables_dir).sector_assignments()).select(
        "login", "organization_company_academic", "organization_email_academic", "country_academic", "academic",
        "country_business", "country_government", "country_nonprofit",
    )


def employee_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site staff marked as business users of the site in the United States."""
    return mp.employee_override(Tables(spark, tables_dir).sector_assignments()).select(
        "login", "isemployee", "business", "organization_company_business", "country_business"
    )


def recode_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two country names renamed in every country_ column, whole cells only."""
    return mp.recode_countries(Tables(spark, tables_dir).sector_assignments()).select(
        "login", "country_academic", "country_business", "country_government", "country_nonprofit"
    )


def collapse_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country rows collapsed to one cell per column and login ('' when nothing is left)."""
    return mp.collapse_countries(Tables(spark, tables_dir).geo_assignments())


def collapse_countries_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As collapse_countries, null instead of '' when nothing is left."""
    return mp.collapse_countries(Tables(spark, tables_dir).geo_assignments(), on_empty=None)


def first_per_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One whole sector row per login: the smallest row in column order."""
    return first_per_key(Tables(spark, tables_dir).sector_assignments(), "login").select(
        "login", "isemployee", "academic", "organization_company_academic", "business", "government", "nonprofit"
    )


def duplicate_keys(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Logins occurring more than once in the sector rows; ``strict`` fails when there are any."""
    sectors = Tables(spark, tables_dir).sector_assignments()
    if strict:
        checks.assert_unique(sectors, "login", "sector rows")
    return checks.duplicate_keys(sectors, "login")


def unmatched_keys(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Geo-row logins without a profile (null login included); ``strict`` fails when there are any."""
    t = Tables(spark, tables_dir)
    if strict:
        checks.assert_all_matched(t.geo_assignments(), t.profiles(), "login", "country rows")
    return checks.unmatched_keys(t.geo_assignments(), t.profiles(), "login")


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct logins of the three merge inputs."""
    t = Tables(spark, tables_dir)
    return record_counts_op(
        {"profiles": t.profiles(), "sector_assignments": t.sector_assignments(), "geo_assignments": t.geo_assignments()}
    )


def merge_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean unique sector rows full-outer-joined to collapsed country rows (null matches null)."""
    t = Tables(spark, tables_dir)
    left = first_per_key(mp.clean_sector_rows(t.sector_assignments()), "login")
    return mp.join_one_to_one(left, mp.collapse_countries(t.geo_assignments()), validate=True).select(
        "login", "isemployee", "academic", "business", "government", "nonprofit", "country_business",
        "country_location", "country_email", "country_bio", "country_socialaccounts",
    )


def merge_left_with_dropped(profiles: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profiles left-joined to ``right`` on login, and the right rows that found no profile."""
    keys = profiles.select("login")
    kept = profiles.drop("isemployee").join(right, "login", "left")
    dropped = right.join(keys, right["login"].eqNullSafe(keys["login"]), "left_anti")
    return kept, dropped


def merge_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile with the joined attribution columns; right rows without profile dropped."""
    t = Tables(spark, tables_dir)
    kept, dropped = merge_left_with_dropped(t.profiles(), mp.merge_full(t.sector_assignments(), t.geo_assignments()))
    n_dropped = dropped.count()
    log.info("merge_left dropped %d attribution rows without a profile", n_dropped)
    return kept.select("login", "company", "location", "isemployee", "academic", "country_location", "country_email")


def merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged table as a lazy plan (used by the report jobs)."""
    t = Tables(spark, tables_dir)
    return mp.merged_view(t.profiles(), t.sector_assignments(), t.geo_assignments())


def run_merge(spark: SparkSession, tables_dir: str, out_root: str) -> tuple[DataFrame, dict]:
    """The validated merge: counts, quarantine, orphan and row-count checks, written table.

    Writes ``out_root/quarantine`` (geo rows with null login) and publishes the result below ``out_root/merged``
    once its written rows passed the checks.  Raises CheckFailed on an orphan login or a row-count mismatch, and
    then leaves what was published before as it is.
    """
    t = Tables(spark, tables_dir)
    profiles, sectors, geo = t.profiles(), t.sector_assignments(), t.geo_assignments()
    counts = record_counts_op({"profiles": profiles, "sector_assignments": sectors, "geo_assignments": geo}).collect()
    report = {"counts": {r["table_name"]: (r["n_rows"], r["n_logins"]) for r in counts}}
    for name, (n_rows, n_logins) in report["counts"].items():
        log.info("%s: %d rows, %d distinct logins", name, n_rows, n_logins)

    geo.where(F.col("login").isNull()).write.mode("overwrite").parquet(f"{out_root}/quarantine")
    rows = mp.cogrouped(profiles, mp.clean_sector_rows(sectors), geo.where(F.col("login").isNotNull()))
    store = BucketedTable(spark, f"{out_root}/merged")

    def check(written: DataFrame) -> dict[str, str]:
        checks.assert_empty(written.where("not _in_profiles").select("login"), "sector or geo logins missing from profiles")
        report["n_profiles"], report["n_merged"] = checks.assert_same_count(profiles, written, "merged table")
        return {}

    store.commit(mp.recode_countries(rows), check=check)
    return store.read().drop("_in_profiles"), report


def merge_attributions(spark: SparkSession, tables_dir: str, validate: bool = True) -> DataFrame:
    """Merge of profiles, sector rows and country rows into one row per profile.

    With ``validate`` (the default) the merge is checked and written: key counts are logged,
    null-login country rows are quarantined, and an orphan login or a row-count mismatch raises.
    Without it the result is the same rows as a lazy plan that runs no check, for callers that
    compose it into a larger job over inputs they already trust.
    """
    if not validate:
        return merged(spark, tables_dir)
    result, _ = run_merge(spark, tables_dir, scratch_path(spark, "merge"))
    return result


def row_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of profiles against rows of the merged table; fails when they differ."""
    t = Tables(spark, tables_dir)
    out = checks.row_count_check(t.profiles(), merged(spark, tables_dir))
    if not out.first()["ok"]:
        raise checks.CheckFailed("merged table row count differs from profiles")
    return out
