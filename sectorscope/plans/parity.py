"""Parity of rebuilt attribution with stored detector outputs.

The rebuilt sector and country attribution of the profiles is compared, login by login, with the
sector and country rows that an earlier detector run stored for the same profiles.  Multi-value
cells are compared as sets (order and repeats do not matter; placeholders and the text NA count as
no value), flags as values.  The result is one summary row per compared column.

Sector rows are compared wide (one row per login on both sides, one join on login); country rows
are compared long: ``(login, source, country)`` triples of both sides meet in one full outer join,
so no login's values are ever gathered into one list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.text import PLACEHOLDER_PATTERN
from sectorscope.operators.collapse import first_per_key
from sectorscope.plans import countries, sectors
from sectorscope.plans.merge import null_placeholders

MISSING = "NA"
STORED_GEO_COLUMNS = {
    "country_location": "location",
    "country_bio": "bio",
    "country_socialaccounts": "socialaccounts",
    "country_email": "email",
}
SUMMARY_COLUMNS = ["output", "column", "n_compared", "n_equal", "agreement", "n_missing_stored", "n_missing_rebuilt"]


def value_set(cell: str | Column) -> Column:
    """The distinct values of a '|'-joined cell, trimmed and sorted; NA and '' dropped; null -> []."""
    c = F.col(cell) if isinstance(cell, str) else cell
    pieces = F.transform(F.split(F.coalesce(c, F.lit("")), r"\|"), lambda p: F.trim(p))
    kept = F.filter(pieces, lambda p: (p != "") & (p != MISSING) & ~p.rlike(PLACEHOLDER_PATTERN))
    return F.array_sort(F.array_distinct(kept))


def sector_parity(rebuilt: DataFrame, stored: DataFrame, profiles: DataFrame, sector_names: list[str] = sectors.SECTORS) -> DataFrame:
    """Summary rows for the sector output: flags by value, organization and country cells as sets.

    ``stored`` may hold several rows per login; the first in column order is compared (as the
    merge keeps it).  Logins are compared when they are in the profiles and in ``stored``.
    """
    stored_one = first_per_key(null_placeholders(stored), "login")
    columns = sectors.sector_output_columns(sector_names)
    r = rebuilt.join(profiles.select("login"), "login", "left_semi").select(
        "login", F.lit(True).alias("_r"), *[F.col(c).alias(f"r_{c}") for c in columns]
    )
    s = stored_one.select("login", F.lit(True).alias("_s"), *[F.col(c).alias(f"s_{c}") for c in columns])
    joined = r.join(s, "login", "full_outer")
    both = F.col("_r").isNotNull() & F.col("_s").isNotNull()
    equal = []
    for c in columns:
        if c in sector_names:
            same = F.col(f"r_{c}").cast("int").eqNullSafe(F.col(f"s_{c}").cast("int"))
        else:
            same = value_set(f"r_{c}") == value_set(f"s_{c}")
        equal.append(F.count_if(both & same).alias(c))
    counts = joined.agg(
        F.count_if(both).alias("_n"),
        F.count_if(F.col("_s").isNull()).alias("ms"),
        F.count_if(F.col("_r").isNull()).alias("mr"),
        *equal,
    )
    long = counts.select(
        "_n", "ms", "mr", F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c))]).alias("column", "n_equal")
    )
    return _summary(long, "sector")


def country_parity(rebuilt_long: DataFrame, stored: DataFrame, profiles: DataFrame) -> DataFrame:
    """Summary rows for the country output: per source, equal country sets per login.

    ``rebuilt_long`` is ``(login, source, country)``; ``stored`` the wide geo rows (several per
    login).  Stored rows without a login cannot be compared and are left out.  Logins are compared
    when they are in the profiles and have at least one stored row.
    """
    stored_rows = stored.where(F.col("login").isNotNull())
    stacked = F.array(*[F.struct(F.lit(src).alias("source"), F.col(col).alias("country"))
                        for col, src in STORED_GEO_COLUMNS.items() if col in stored.columns])
    stored_long = (
        stored_rows.select("login", F.inline(stacked))
        .select("login", "source", F.trim("country").alias("country"))
        .where(F.col("country").isNotNull() & (F.col("country") != "") & (F.col("country") != MISSING))
        .distinct()
    )
    presence = (
        profiles.select("login", F.lit(True).alias("_p"))
        .join(stored_rows.select("login").distinct().withColumn("_s", F.lit(True)), "login", "full_outer")
    )
    compared = presence.where(F.col("_p").isNotNull() & F.col("_s").isNotNull()).select("login")
    rebuilt = rebuilt_long.select("login", "source", "country").distinct().join(compared, "login", "left_semi")
    stored_c = stored_long.join(compared, "login", "left_semi")
    differing = (
        rebuilt.withColumn("_r", F.lit(True))
        .join(stored_c.withColumn("_t", F.lit(True)), ["login", "source", "country"], "full_outer")
        .where(F.col("_r").isNull() | F.col("_t").isNull())
        .select("login", "source")
        .distinct()
        .select("source", F.lit(0).alias("_n"), F.lit(0).alias("ms"), F.lit(0).alias("mr"), F.lit(1).alias("_d"))
    )
    sources = F.array(*[F.lit(s) for s in STORED_GEO_COLUMNS.values()])
    per_login = presence.select(
        F.explode(sources).alias("source"),
        (F.col("_p").isNotNull() & F.col("_s").isNotNull()).cast("int").alias("_n"),
        F.col("_s").isNull().cast("int").alias("ms"),
        F.col("_p").isNull().cast("int").alias("mr"),
        F.lit(0).alias("_d"),
    )
    long = (
        per_login.unionByName(differing)
        .groupBy("source")
        .agg(F.sum("_n").alias("_n"), F.sum("ms").alias("ms"), F.sum("mr").alias("mr"), F.sum("_d").alias("_d"))
        .select("_n", "ms", "mr", F.concat(F.lit("country_"), "source").alias("column"), (F.col("_n") - F.col("_d")).alias("n_equal"))
    )
    return _summary(long, "country")


def _summary(long: DataFrame, output: str) -> DataFrame:
    return long.select(
        F.lit(output).alias("output"),
        "column",
        F.col("_n").cast("bigint").alias("n_compared"),
        F.col("n_equal").cast("bigint").alias("n_equal"),
        F.try_divide(F.col("n_equal").cast("double"), F.col("_n").cast("double")).alias("agreement"),
        F.col("ms").cast("bigint").alias("n_missing_stored"),
        F.col("mr").cast("bigint").alias("n_missing_rebuilt"),
    )


def detector_parity(
    profiles: DataFrame,
    organizations: DataFrame,
    places: DataFrame,
    email_domains: DataFrame,
    stored_sectors: DataFrame,
    stored_geo: DataFrame,
) -> DataFrame:
    """Summary of agreement between rebuilt and stored attribution, one row per compared column."""
    rebuilt_sectors = sectors.attribute_sectors(profiles, organizations, email_domains)
    rebuilt_countries = countries.attribute_countries(profiles, places, email_domains)
    return sector_parity(rebuilt_sectors, stored_sectors, profiles).unionByName(
        country_parity(rebuilt_countries, stored_geo, profiles)
    ).select(*SUMMARY_COLUMNS)
