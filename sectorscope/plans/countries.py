"""Country attribution from location, bio, social links and email, with the US supplement.

The long form ``(login, source, country, first_pos, ...)`` is the primary result: a profile may
name several countries in several sources, and the long form needs no decision on how to lay them
out.  ``places_wide`` collapses it to one cell per source.

All sources are matched by one phrase join over a stacked ``(login, source, text)`` view, so the
place dictionary is joined once, not once per source.  The match rows are shuffled once by
``login``, source and country, and the same aggregation settles the US supplement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.text import UNITED_STATES, join_or_null, us_keyword_country
from sectorscope.operators.matching import match_domains, match_phrases, normalize_dictionary, normalize_domains

TEXT_SOURCES = ["location", "bio", "socialaccounts"]
SOURCES = ["location", "bio", "socialaccounts", "email"]


def place_dictionary(places: DataFrame) -> DataFrame:
    """Place phrases normalized: ``(phrase, n_tokens, country)``."""
    return normalize_dictionary(places, values=["country"])


def source_texts(profiles: DataFrame) -> DataFrame:
    """``(login, source, text)``: location, bio, and social links joined by one space."""
    texts = {
        "location": F.col("location"),
        "bio": F.col("bio"),
        "socialaccounts": F.array_join(F.col("socialaccounts"), " "),
    }
    stacked = F.array(*[F.struct(F.lit(s).alias("source"), texts[s].alias("text")) for s in TEXT_SOURCES])
    return profiles.select("login", F.inline(stacked)).where(F.col("text").isNotNull())


def place_matches(profiles: DataFrame, place_dict: DataFrame, domain_dict: DataFrame) -> DataFrame:
    """``(login, source, country, pos)``, one row per match (email rows at pos 0)."""
    text = match_phrases(source_texts(profiles), "text", place_dict, keep=["login", "source"]).select(
        "login", "source", "country", F.col("pos").cast("int").alias("pos")
    )
    email = (
        match_domains(profiles.select("login", "author_email"), "author_email", domain_dict)
        .where(F.col("country").isNotNull())
        .select("login", F.lit("email").alias("source"), "country", F.lit(0).alias("pos"))
    )
    return text.unionByName(email)


def places_long(profiles: DataFrame, places: DataFrame, email_domains: DataFrame, normalized: bool = False) -> DataFrame:
    """One row per distinct (login, source, country): first_pos and number of match positions.

    With ``normalized`` the dictionaries are taken as already normalized (``place_dictionary``,
    ``normalize_domains``), as a job running many batches prepares them once.
    """
    if not normalized:
        places, email_domains = place_dictionary(places), normalize_domains(email_domains)
    matches = place_matches(profiles, places, email_domains)
    return (
        matches.repartition("login")
        .groupBy("login", "source", "country")
        .agg(F.min("pos").alias("first_pos"), F.count_distinct("pos").cast("int").alias("n_matches"))
    )


def attribute_countries(
    profiles: DataFrame, places: DataFrame, email_domains: DataFrame, normalized: bool = False
) -> DataFrame:
    """``(login, source, country, first_pos, supplemented)`` with the US supplement applied.

    Locations with a US keyword join the matches as rows of their own, so one aggregation finds
    which of them a dictionary match already covers.  Existing rows are never removed or changed (a
    Jersey row stays next to the added one).
    """
    if not normalized:
        places, email_domains = place_dictionary(places), normalize_domains(email_domains)
    matches = place_matches(profiles, places, email_domains).withColumn("added", F.lit(False))
    keyword = profiles.where(us_keyword_country("location").isNotNull()).select(
        "login",
        F.lit("location").alias("source"),
        F.lit(UNITED_STATES).alias("country"),
        F.lit(None).cast("int").alias("pos"),
        F.lit(True).alias("added"),
    )
    return (
        matches.unionByName(keyword)
        .groupBy("login", "source", "country")
        .agg(F.min("pos").alias("first_pos"), F.bool_and("added").alias("supplemented"))
    )


def _is_source(source: str):
    return lambda c: c["source"] == F.lit(source)


def places_wide(country_rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per profile: the countries of each source in one ' | '-joined cell (null if none).

    Countries are ordered by first position, then code point, supplemented rows last.  Profiles
    without any country join the same aggregation through a marker row, so they get four nulls
    without a join back to the profiles.
    """
    rows = country_rows.select(
        "login", F.struct("source", "supplemented", "first_pos", "country").alias("_c")
    )
    markers = profiles.select("login", F.lit(None).cast(rows.schema["_c"].dataType).alias("_c"))
    grouped = markers.unionByName(rows).groupBy("login").agg(F.collect_list("_c").alias("_cs"))
    out = [F.col("login")]
    for s in SOURCES:
        of_source = F.filter("_cs", _is_source(s))
        ordered = F.array_sort(
            F.transform(of_source, lambda c: F.struct(c["supplemented"].alias("a"), c["first_pos"].alias("b"), c["country"].alias("c")))
        )
        countries = F.array_distinct(F.transform(ordered, lambda x: x["c"]))
        out.append(join_or_null(countries, " | ").alias(f"country_{s}"))
    return grouped.select(*out)
