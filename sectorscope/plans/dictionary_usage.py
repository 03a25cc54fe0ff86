"""Which dictionary entries earn their keep: how many profiles each matches, and how many depend on it alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.text import domain_suffixes, email_domain
from sectorscope.operators.matching import match_phrases, normalize_dictionary, normalize_domains
from sectorscope.operators.sizing import broadcast_if_small
from sectorscope.plans.countries import source_texts
from sectorscope.plans.upkeep import Dictionaries


def entry_usage(name: str, entries: DataFrame, matches: DataFrame) -> DataFrame:
    """Counts for all ``entries`` (``entry``) from ``matches`` (``login, entry``, repeats allowed).

    The matches of a profile are gathered once, as a set that the dictionary bounds: a set of one is a profile that
    depends on that entry alone.
    """
    per_profile = matches.groupBy("login").agg(F.collect_set("entry").alias("found"))
    used = per_profile.select(F.explode("found").alias("entry"), (F.size("found") == 1).alias("alone")).groupBy("entry").agg(
        F.count(F.lit(1)).alias("n_profiles"), F.count_if("alone").alias("n_alone")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_profiles", "n_alone")]
    return entries.distinct().join(used, "entry", "left").select(F.lit(name).alias("dictionary"), "entry", *counts)


def dictionary_entry_usage(profiles: DataFrame, d: Dictionaries) -> DataFrame:
    """``dictionary, entry, n_profiles, n_alone`` for every normalized entry, unused ones included."""
    organizations, places = normalize_dictionary(d.organizations, values=[]), normalize_dictionary(d.places, values=[])
    domains = normalize_domains(d.email_domains, values=[]).select(F.col("domain").alias("entry"))
    named = match_phrases(profiles.select("login", "company"), "company", organizations)
    located = match_phrases(source_texts(profiles), "text", places)
    suffixes = profiles.select("login", F.explode(domain_suffixes(email_domain("author_email"))).alias("entry"))
    entry = F.col("phrase").alias("entry")
    return (
        entry_usage("organizations", organizations.select(entry), named.select("login", entry))
        .unionByName(entry_usage("places", places.select(entry), located.select("login", entry)))
        .unionByName(entry_usage("email_domains", domains, suffixes.join(broadcast_if_small(domains), "entry")))
    )
