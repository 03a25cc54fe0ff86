"""Sector attribution: academic, business, government and nonprofit in one pass.

For every profile, the company text is matched against the organization phrases and the author
email against the email domains.  Both dictionaries are one lookup table, so the profiles are read
once: each row is exploded into its word windows, its domain's suffixes and one marker row, which
are joined to the lookup together.  The matches of a login are gathered by a single shuffle on
``login``; the marker row gives profiles without any match their row (flags 0, cells null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.text import domain_suffixes, email_domain, join_or_null, tokens
from sectorscope.operators.matching import normalize_dictionary, normalize_domains, phrase_lengths, word_windows
from sectorscope.operators.sizing import broadcast_if_small

SECTORS = ["academic", "business", "government", "nonprofit"]

def organization_dictionary(organizations: DataFrame) -> DataFrame:
    """Organization phrases normalized: ``(phrase, n_tokens, organization, sector, country)``."""
    return normalize_dictionary(organizations, values=["organization", "sector", "country"])


def domain_dictionary(email_domains: DataFrame) -> DataFrame:
    """Email domains normalized: ``(domain, organization, sector, country)``."""
    return normalize_domains(email_domains, values=["organization", "sector", "country"])


def lookup_table(org_dict: DataFrame, domain_dict: DataFrame) -> DataFrame:
    """Both dictionaries as ``(channel, text, n_tokens, organization, sector, country, found)``."""
    values = ["organization", "sector", "country"]
    phrases = org_dict.select(F.lit("company").alias("channel"), F.col("phrase").alias("text"), "n_tokens", *values)
    domains = domain_dict.select(F.lit("email").alias("channel"), F.col("domain").alias("text"), F.lit(1).alias("n_tokens"), *values)
    return phrases.unionByName(domains).withColumn("found", F.lit(True))


def lookup_keys(lengths: list[int]) -> Column:
    """Everything of a profile that the lookup may hold, as structs of (channel, text, n_tokens, pos), and a marker.

    ``pos`` is the position of a word window in the company text, or how many labels of the email domain are left out.
    """
    def key(channel: str | None, text: Column, n_tokens: Column, pos: Column) -> Column:
        return F.struct(
            F.lit(channel).cast("string").alias("channel"), text.alias("text"), n_tokens.cast("int").alias("n_tokens"),
            pos.cast("int").alias("pos"),
        )

    marker = F.array(key(None, F.lit(None).cast("string"), F.lit(None), F.lit(None)))
    company = F.transform(word_windows(F.col("_toks"), lengths), lambda w: key("company", w["phrase"], w["n_tokens"], w["pos"]))
    email = F.transform(domain_suffixes(F.col("_domain")), lambda d, i: key("email", d, F.lit(1), i))
    none = F.slice(marker, 1, 0)
    return F.concat(marker, F.coalesce(company, none), F.coalesce(email, none))


def sector_matches(profiles: DataFrame, org_dict: DataFrame, domain_dict: DataFrame, carried: list[str]) -> DataFrame:
    """``(login, _m, _p)``: a row per dictionary hit, ``_m`` a struct of its values, and one row per profile
    with ``_m`` null and its ``carried`` columns in ``_p``."""
    keys = profiles.select(
        "login", *carried, tokens("company").alias("_toks"), email_domain("author_email").alias("_domain")
    ).select("login", *carried, F.explode(lookup_keys(phrase_lengths(org_dict) or [1])).alias("_k"))
    is_marker = F.col("_k.channel").isNull()
    rows = keys.select("login", "_k.*", F.when(is_marker, F.struct(F.lit(True).alias("_row"), *carried)).alias("_p"))
    hits = rows.join(broadcast_if_small(lookup_table(org_dict, domain_dict)), ["channel", "text", "n_tokens"], "left")
    match = F.struct("sector", "channel", "pos", "organization", "country")
    return hits.where("found or _p is not null").select("login", F.when(F.col("found"), match).alias("_m"), "_p")


def of_longest_domain(matches: Column) -> Column:
    """All company matches, and those email matches that leave out the fewest labels and name an organization."""
    fewest = F.array_min(F.transform(F.filter(matches, lambda m: m["channel"] == F.lit("email")), lambda m: m["pos"]))
    named = lambda m: m["organization"].isNotNull() & m["sector"].isNotNull()
    return F.filter(matches, lambda m: named(m) & ((m["channel"] == F.lit("company")) | (m["pos"] == fewest)))


def sector_columns(matches: Column, sector: str) -> list[Column]:
    """Flag, company organizations, email organizations and countries of one sector.

    Company organizations are ordered by first match position, then by code point; email
    organizations and countries by code point.  Cells are joined by '|' and null when empty.
    """
    of_sector = F.filter(matches, lambda m: m["sector"] == F.lit(sector))
    by_company = F.filter(of_sector, lambda m: m["channel"] == F.lit("company"))
    by_email = F.filter(of_sector, lambda m: m["channel"] == F.lit("email"))
    company_orgs = F.array_distinct(
        F.transform(
            F.array_sort(F.transform(by_company, lambda m: F.struct(m["pos"].alias("pos"), m["organization"].alias("org")))),
            lambda x: x["org"],
        )
    )
    email_orgs = F.array_sort(F.array_distinct(F.transform(by_email, lambda m: m["organization"])))
    countries = F.array_sort(
        F.array_distinct(F.filter(F.transform(of_sector, lambda m: m["country"]), lambda c: c.isNotNull()))
    )
    company_cell = join_or_null(company_orgs, "|")
    email_cell = join_or_null(email_orgs, "|")
    flag = F.when((F.size(company_orgs) > 0) | (F.size(email_orgs) > 0), F.lit(1)).otherwise(F.lit(0))
    return [
        flag.alias(sector),
        company_cell.alias(f"organization_company_{sector}"),
        email_cell.alias(f"organization_email_{sector}"),
        join_or_null(countries, "|").alias(f"country_{sector}"),
    ]


def sector_output_columns(sectors: list[str] = SECTORS) -> list[str]:
    cols = []
    for s in sectors:
        cols += [s, f"organization_company_{s}", f"organization_email_{s}", f"country_{s}"]
    return cols


def attribute_sectors(
    profiles: DataFrame,
    organizations: DataFrame,
    email_domains: DataFrame,
    sectors: list[str] = SECTORS,
    carry_profile_columns: bool = False,
) -> DataFrame:
    """One row per profile login with flag, organizations and countries of each sector.

    ``organizations`` and ``email_domains`` are the raw dictionaries (normalized here).  With
    ``carry_profile_columns`` every profile column is kept unchanged ahead of the sector columns.
    """
    carried = [c for c in profiles.columns if c != "login"] if carry_profile_columns else []
    matches = sector_matches(profiles, organization_dictionary(organizations), domain_dictionary(email_domains), carried)
    grouped = matches.groupBy("login").agg(F.collect_list("_m").alias("_ms"), F.max("_p").alias("_p"))
    grouped = grouped.select("login", of_longest_domain(F.col("_ms")).alias("_ms"), "_p")
    cells = [column for s in sectors for column in sector_columns(F.col("_ms"), s)]
    return grouped.select("login", *[F.col(f"_p.{c}").alias(c) for c in carried], *cells)


def sector_flags_text(df: DataFrame, sectors: list[str] = SECTORS) -> Column:
    """Names of the sectors whose flag is 1, in sector order, joined by ','; '' when none."""
    return F.concat_ws(",", *[F.when(F.col(s) == 1, F.lit(s)) for s in sectors])
