"""Data-quality and review jobs: dictionary upkeep, unmatched terms, bad emails, reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorscope.functions.text import email_problem, normalized_domain, squeeze_space, trim_space, us_keyword_country
from sectorscope.jobs.common import Tables
from sectorscope.jobs.upkeep import dictionaries
from sectorscope.operators.matching import match_phrases, normalize_dictionary
from sectorscope.plans import dictionary_usage
from sectorscope.plans.sectors import SECTORS, attribute_sectors
from sectorscope.session import scratch_path

TOP_TERMS = 100
TOP_ORGANIZATIONS = 20
UNITED_STATES = "United States"


def exclude_assigned_us(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo rows of logins that never got United States from their location (null login is a group)."""
    geo = Tables(spark, tables_dir).geo_assignments()
    return exclude_groups_with_us(geo)


def exclude_groups_with_us(geo: DataFrame) -> DataFrame:
    us = geo.where(F.col("country_location") == UNITED_STATES).select("login").distinct()
    return geo.join(us, geo["login"].eqNullSafe(us["login"]), "left_anti")


def supplement_us_rows(geo: DataFrame, profiles: DataFrame) -> DataFrame:
    """All geo rows plus, for logins without a US location row whose profile location has US
    keywords, one copy of each of their rows with country_location 'United States'."""
    keyword = profiles.where(us_keyword_country("location").isNotNull()).select("login")
    copies = (
        exclude_groups_with_us(geo.where(F.col("login").isNotNull()))
        .join(keyword, "login", "left_semi")
        .withColumn("country_location", F.lit(UNITED_STATES))
        .withColumn("added", F.lit(True))
    )
    return geo.withColumn("added", F.lit(False)).unionByName(copies)


def supplement_us(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo rows with United States copies appended for misread US keyword locations."""
    t = Tables(spark, tables_dir)
    return supplement_us_rows(t.geo_assignments(), t.profiles())


def _dictionary_problems(df: DataFrame, name: str, entry: str, payload: list[str], tidy) -> DataFrame:
    e = F.col(entry)
    n_rows = df.groupBy(entry).agg(F.count(F.lit(1)).alias("n_rows"))
    untidy = df.where(e != tidy(e)).select(entry).distinct().withColumn("problem", F.lit("untidy"))
    repeated = (
        df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(entry).distinct()
        .withColumn("problem", F.lit("repeated"))
    )
    key = df.withColumn("_norm", tidy(e))
    ambiguous_norm = (
        key.groupBy("_norm").agg(F.count_distinct(F.struct(*payload)).alias("_k")).where("_k > 1").select("_norm")
    )
    ambiguous = (
        key.join(ambiguous_norm, "_norm", "left_semi").select(entry).distinct().withColumn("problem", F.lit("ambiguous"))
    )
    return (
        untidy.unionByName(repeated).unionByName(ambiguous)
        .join(n_rows, entry, "inner")
        .select(F.lit(name).alias("dictionary"), F.col(entry).alias("entry"), "problem", "n_rows")
    )


def dictionary_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary entries that need upkeep: untidy, repeated rows, ambiguous mappings."""
    t = Tables(spark, tables_dir)

    def tidy_phrase(c):
        return F.lower(trim_space(c))

    return (
        _dictionary_problems(t.organizations(), "organizations", "phrase", ["organization", "sector", "country"], tidy_phrase)
        .unionByName(_dictionary_problems(t.places(), "places", "phrase", ["country"], tidy_phrase))
        .unionByName(
            _dictionary_problems(t.email_domains(), "email_domains", "domain", ["organization", "sector", "country"],
                                 normalized_domain)
        )
    )


def dictionary_entry_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many profiles each dictionary entry matches, and how many depend on it alone."""
    return dictionary_usage.dictionary_entry_usage(Tables(spark, tables_dir).profiles(), dictionaries(spark, tables_dir))


def unmatched_location_terms(spark: SparkSession, tables_dir: str, top: int = TOP_TERMS) -> DataFrame:
    """The most common location texts that no place phrase matches."""
    t = Tables(spark, tables_dir)
    profiles = t.profiles().select("login", "location").where(
        F.col("location").isNotNull() & (F.length(trim_space("location")) > 0)
    )
    matched = match_phrases(profiles, "location", normalize_dictionary(t.places(), values=["country"])).select("login")
    terms = (
        profiles.join(matched, "login", "left_anti")
        .groupBy(squeeze_space("location").alias("term"))
        .agg(F.count(F.lit(1)).alias("n_profiles"))
    )
    best = terms.orderBy(F.col("n_profiles").desc(), F.col("term")).limit(top)
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_profiles").desc(), F.col("term"))).cast("int")
    )


def quarantine_bad_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles with a present but unusable author email, with the reason; written aside."""
    p = Tables(spark, tables_dir).profiles()
    bad = p.select("login", "author_email", email_problem("author_email").alias("reason")).where(
        F.col("author_email").isNotNull() & F.col("reason").isNotNull()
    )
    path = scratch_path(spark, "quarantine-emails")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def usable_email_profiles(profiles: DataFrame) -> DataFrame:
    """The profiles that continue to matching: null or usable author emails."""
    return profiles.where(F.col("author_email").isNull() | email_problem("author_email").isNull())


def sector_organizations(sectors: DataFrame) -> DataFrame:
    """(sector, organization, login) once per login for each organization in its sector cells."""
    parts = []
    for s in SECTORS:
        orgs = F.array_union(
            F.coalesce(F.split(f"organization_company_{s}", r"\|"), F.array().cast("array<string>")),
            F.coalesce(F.split(f"organization_email_{s}", r"\|"), F.array().cast("array<string>")),
        )
        parts.append(sectors.select(F.lit(s).alias("sector"), F.explode(orgs).alias("organization"), "login"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_organizations_by_sector(spark: SparkSession, tables_dir: str, top: int = TOP_ORGANIZATIONS) -> DataFrame:
    """The organizations with most attributed users in each sector, ranked."""
    t = Tables(spark, tables_dir)
    sectors = attribute_sectors(t.profiles(), t.organizations(), t.email_domains())
    counts = sector_organizations(sectors).groupBy("sector", "organization").agg(F.count(F.lit(1)).alias("n_users"))
    rank = F.row_number().over(Window.partitionBy("sector").orderBy(F.col("n_users").desc(), F.col("organization")))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)


def latest_labels(reviews: DataFrame) -> DataFrame:
    """(login, label): the sector of each login's latest review (ties by larger review_id)."""
    return reviews.groupBy("login").agg(F.max_by("sector", F.struct("reviewed_at", "review_id")).alias("label"))


def attribution_vs_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector: agreement of rule-based flags with the latest manual review."""
    t = Tables(spark, tables_dir)
    profiles = t.profiles()
    labels = latest_labels(t.review_labels()).join(profiles.select("login"), "login", "left_semi")
    sectors = attribute_sectors(profiles.join(labels, "login", "left_semi"), t.organizations(), t.email_domains())
    both = labels.join(sectors, "login", "inner")
    aggs = []
    for s in SECTORS:
        pred = F.col(s) == 1
        lab = F.col("label") == s
        aggs += [
            F.count_if(pred & lab).alias(f"{s}_tp"),
            F.count_if(pred & ~lab).alias(f"{s}_fp"),
            F.count_if(~pred & lab).alias(f"{s}_fn"),
        ]
    wide = both.agg(*aggs)
    rows = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("sector"), F.col(f"{s}_tp").alias("tp"), F.col(f"{s}_fp").alias("fp"),
                             F.col(f"{s}_fn").alias("fn"))
                    for s in SECTORS
                ]
            )
        ).alias("r")
    ).select("r.*")
    return rows.select(
        "sector", "tp", "fp", "fn",
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")).alias("recall"),
    )


def reviewer_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins reviewed more than once with conflicting sectors."""
    r = Tables(spark, tables_dir).review_labels()
    g = r.groupBy("login").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.array_sort(F.collect_set("sector")).alias("_s"),
        F.max_by("sector", F.struct("reviewed_at", "review_id")).alias("latest_sector"),
    )
    return g.where(F.size("_s") >= 2).select("login", "n_reviews", F.array_join("_s", ",").alias("sectors"), "latest_sector")




def detector_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of rebuilt sector and country attribution with the stored detector outputs."""
    from sectorscope.plans.parity import detector_parity as parity

    t = Tables(spark, tables_dir)
    return parity(
        t.profiles(), t.organizations(), t.places(), t.email_domains(), t.sector_assignments(), t.geo_assignments()
    )
