"""Merge of profiles, sector rows and country rows into one cleaned row per profile login.

The three inputs are cogrouped by a single aggregation over their union, keyed by ``login``:
each profile contributes its columns, each sector row its cleaned columns (the smallest whole row
is kept), each country row its values (gathered as sets).  That is one shuffle for the whole
merge, with partial aggregation on the map side, instead of a chain of joins that shuffles the
intermediate results again.  Rows whose login has no profile are kept apart by a flag so the
validated job can refuse them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sectorscope.functions.text import UNITED_STATES, is_placeholder
from sectorscope.operators.checks import assert_unique
from sectorscope.operators.collapse import collapse_values, first_per_key

GEO_COLUMNS = ["country_location", "country_bio", "country_socialaccounts", "country_email"]
MERGED_GEO_ORDER = ["country_location", "country_email", "country_bio", "country_socialaccounts"]

# Country names renamed in every country_ column after the merge (whole cells only).
COUNTRY_RECODE = {"Czech Republic": "Czechia", "Hong Kong": "China"}

# What the site's own staff get in the business columns.
EMPLOYEE_OVERRIDE = {
    "business": 1,
    "organization_company_business": "GitHub",
    "country_business": UNITED_STATES,
}

GEO_SEPARATOR = " | "
MISSING_TEXT = "NA"


def columns_with_prefix(df: DataFrame, prefix: str, ignore_case: bool = True) -> list[str]:
    if ignore_case:
        return [c for c in df.columns if c.lower().startswith(prefix.lower())]
    return [c for c in df.columns if c.startswith(prefix)]


def select_prefix(df: DataFrame, keys: list[str], prefix: str, ignore_case: bool = True) -> DataFrame:
    """Key columns plus every column whose name starts with ``prefix``, in input order."""
    picked = [c for c in df.columns if c in keys or c in columns_with_prefix(df, prefix, ignore_case)]
    return df.select(*picked)


def null_placeholders(df: DataFrame, cols: list[str] | None = None, skip: tuple[str, ...] = ("login",)) -> DataFrame:
    """Cells made only of 'NA' and '|' become null in every string column but ``skip``.

    Non-string columns (the int flags) are never touched.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]
    return df.select(*[F.when(~is_placeholder(c), F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def override_when(df: DataFrame, cond: Column, values: dict[str, object]) -> DataFrame:
    """Where ``cond`` is true set ``values``; where false keep; where null the cells become null."""
    return df.select(
        *[
            F.when(cond, F.lit(values[c]).cast(df.schema[c].dataType)).when(~cond, F.col(c)).alias(c)
            if c in values
            else F.col(c)
            for c in df.columns
        ]
    )


def employee_override(sectors: DataFrame, flag: str = "isemployee") -> DataFrame:
    return override_when(sectors, F.col(flag), EMPLOYEE_OVERRIDE)


def recode(df: DataFrame, cols: list[str], mapping: dict[str, str] = COUNTRY_RECODE) -> DataFrame:
    """Whole-cell rename of values in ``cols``; cells holding them inside longer text stay."""
    if not cols:
        return df
    return df.replace(mapping, subset=cols)


def recode_countries(df: DataFrame, mapping: dict[str, str] = COUNTRY_RECODE) -> DataFrame:
    return recode(df, columns_with_prefix(df, "country_"), mapping)


def clean_sector_rows(sectors: DataFrame) -> DataFrame:
    """Placeholders to null, then the employee override."""
    return employee_override(null_placeholders(sectors))


def collapse_countries(geo: DataFrame, on_empty: str | None = "") -> DataFrame:
    """One row per login (null is a group) with each country column collapsed to one cell."""
    cols = [c for c in GEO_COLUMNS if c in geo.columns]
    return collapse_values(geo, "login", cols, sep=GEO_SEPARATOR, drop=(MISSING_TEXT,), on_empty=on_empty)


def cogrouped(profiles: DataFrame, sectors: DataFrame, geo: DataFrame) -> DataFrame:
    """Merged rows of every login found in any input, with ``_in_profiles`` telling orphans apart.

    ``geo`` must not hold null logins (set them aside first); ``sectors`` is the cleaned table.  If it
    carries profile columns, those of ``profiles`` count.
    """
    profile_cols = [c for c in profiles.columns if c not in ("login", "isemployee")]
    sector_cols = [c for c in sectors.columns if c != "login" and c not in profile_cols]
    geo_cols = [c for c in GEO_COLUMNS if c in geo.columns]
    p_type = T.StructType([profiles.schema[c] for c in profile_cols])
    s_type = T.StructType([sectors.schema[c] for c in sector_cols])

    def side(df: DataFrame, p: Column, s: Column, g: dict[str, Column], tag: int) -> DataFrame:
        return df.select(
            "login",
            p.alias("_p"),
            s.alias("_s"),
            *[g.get(c, F.lit(None).cast("string")).alias(c) for c in geo_cols],
            F.lit(tag).alias("_g"),
        )

    none_p = F.lit(None).cast(p_type)
    none_s = F.lit(None).cast(s_type)
    u = (
        side(profiles, F.struct(*profile_cols), none_s, {}, 0)
        .unionByName(side(sectors, none_p, F.struct(*sector_cols), {}, 0))
        .unionByName(
            side(geo, none_p, none_s, {c: F.when(F.col(c) != MISSING_TEXT, F.col(c)) for c in geo_cols}, 1)
        )
    )
    aggs = [F.max("_p").alias("_p"), F.min("_s").alias("_s"), F.max("_g").alias("_g")]
    aggs += [F.array_sort(F.collect_set(c)).alias(c) for c in geo_cols]
    grouped = u.groupBy("login").agg(*aggs)
    geo_cells = {c: F.when(F.col("_g") == 1, F.array_join(c, GEO_SEPARATOR)).alias(c) for c in geo_cols}
    return grouped.select(
        "login",
        *[F.col(f"_p.{c}").alias(c) for c in profile_cols],
        *[F.col(f"_s.{c}").alias(c) for c in sector_cols],
        *[geo_cells[c] for c in MERGED_GEO_ORDER if c in geo_cells],
        F.col("_p").isNotNull().alias("_in_profiles"),
    )


def merged_view(profiles: DataFrame, sectors: DataFrame, geo: DataFrame) -> DataFrame:
    """The merged table as a lazy plan, without the checks (for reports over a trusted merge).

    Sector and country rows whose login has no profile are dropped; the validated job in
    ``sectorscope.jobs.merge`` refuses them instead.
    """
    rows = cogrouped(profiles, clean_sector_rows(sectors), geo.where(F.col("login").isNotNull()))
    return recode_countries(rows.where("_in_profiles").drop("_in_profiles"))


def merge_full(sectors: DataFrame, geo: DataFrame) -> DataFrame:
    """Deduplicated clean sector rows full-outer-joined to collapsed country rows, null = null."""
    return join_one_to_one(first_per_key(clean_sector_rows(sectors), "login"), collapse_countries(geo))


def join_one_to_one(left: DataFrame, right: DataFrame, validate: bool = False) -> DataFrame:
    """Sector rows full-outer-joined to collapsed country rows.  The null login of one side meets that of the other.

    With ``validate`` a login that occurs twice on a side fails; without it the sides are trusted to be unique.
    """
    if validate:
        assert_unique(left, "login", "sector rows")
        assert_unique(right, "login", "country rows")
    joined = left.join(right, left["login"].eqNullSafe(right["login"]), "full_outer")
    return joined.select(
        F.coalesce(left["login"], right["login"]).alias("login"),
        *[left[c] for c in left.columns if c != "login"],
        *[right[c] for c in MERGED_GEO_ORDER if c in right.columns],
    )
