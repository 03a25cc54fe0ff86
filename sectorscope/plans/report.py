"""Coverage report over the merged profiles.

Every metric is a conditional count over the merged table, so all of them are folded into one
aggregation: one scan of the merged table, one (single-row) result, then unpivoted to
``(metric, value)``.  Values are unrounded percentages; a share of an empty population is null
(``try_divide``), never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.ranking import global_rank
from sectorscope.functions.text import UNITED_STATES, contains_any, is_blank, split_cell
from sectorscope.plans.sectors import SECTORS

WATERFALL = ["location", "email", "academic", "government"]
SINGLE_SOURCES = ["location", "email", "bio", "socialaccounts"]
US_COLUMNS = [f"country_{s}" for s in WATERFALL]


def is_us(df: DataFrame | None = None) -> Column:
    """True when location, email, academic or government country mentions the United States."""
    return contains_any(US_COLUMNS, UNITED_STATES)


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _pct(n: Column, total: Column) -> Column:
    return F.try_divide(n.cast("double") * F.lit(100.0), total.cast("double"))


def waterfall_steps(cols: list[str], test) -> list[Column]:
    """Per step: earlier columns null and ``test`` true for this one (first source wins)."""
    steps = []
    for i, c in enumerate(cols):
        cond = test(F.col(c))
        for earlier in cols[:i]:
            cond = F.col(earlier).isNull() & cond
        steps.append(cond)
    return steps


def country_waterfall_counts() -> list[Column]:
    steps = waterfall_steps(US_COLUMNS, lambda c: c.isNotNull())
    return [_count_if(s).alias(f"n_{name}") for s, name in zip(steps, WATERFALL)]


def us_waterfall_counts() -> list[Column]:
    steps = waterfall_steps(US_COLUMNS, lambda c: c.contains(UNITED_STATES))
    return [_count_if(s).alias(f"us_{name}") for s, name in zip(steps, WATERFALL)]


def report_counts(merged: DataFrame) -> DataFrame:
    """One row of every count the metrics need (single scan of ``merged``)."""
    us = is_us()
    aggs = [
        F.count(F.lit(1)).alias("n"),
        _count_if(F.coalesce(*[F.col(c) for c in US_COLUMNS]).isNotNull()).alias("n_any"),
        *country_waterfall_counts(),
        _count_if(is_blank("company")).alias("n_no_company"),
        _count_if(is_blank("location")).alias("n_no_location"),
        *[_count_if(F.col(s) == 1).alias(f"n_sector_{s}") for s in SECTORS],
        *[F.count(f"country_{s}").alias(f"n_from_{s}") for s in SINGLE_SOURCES + SECTORS],
        *us_waterfall_counts(),
        _count_if(us).alias("n_us"),
        *[_count_if(us & (F.col(s) == 1)).alias(f"n_us_{s}") for s in SECTORS],
    ]
    return merged.agg(*aggs)


def _cumulative(prefix: str, names: list[str]) -> list[Column]:
    total = None
    out = []
    for name in names:
        c = F.col(f"{prefix}{name}")
        total = c if total is None else total + c
        out.append(total)
    return out


def metric_columns() -> list[tuple[str, Column]]:
    """(metric name, value expression over the counts row), in report order."""
    n = F.col("n")
    metrics: list[tuple[str, Column]] = [("any_country", _pct(F.col("n_any"), n))]
    cum = [_pct(c, n) for c in _cumulative("n_", WATERFALL)]
    metrics += [(f"waterfall_{s}", v) for s, v in zip(WATERFALL, cum)]
    metrics += [(f"added_{s}", cum[i] - cum[i - 1]) for i, s in enumerate(WATERFALL) if i > 0]
    metrics.append(("no_company", _pct(F.col("n_no_company"), n)))
    metrics += [(f"sector_{s}", _pct(F.col(f"n_sector_{s}"), n)) for s in SECTORS]
    metrics += [(f"country_from_{s}", _pct(F.col(f"n_from_{s}"), n)) for s in SINGLE_SOURCES + SECTORS]
    us_cum = [_pct(c, n) for c in _cumulative("us_", WATERFALL)]
    metrics += [(f"us_cumulative_{s}", v) for s, v in zip(WATERFALL, us_cum)]
    metrics += [(f"us_added_{s}", us_cum[i] - us_cum[i - 1]) for i, s in enumerate(WATERFALL) if i > 0]
    metrics.append(("us_users", _pct(F.col("n_us"), n)))
    metrics += [(f"us_sector_{s}", _pct(F.col(f"n_us_{s}"), F.col("n_us"))) for s in SECTORS]
    metrics.append(("no_location", _pct(F.col("n_no_location"), n)))
    return metrics


def metrics_table(counts: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``(metric, value)`` rows for ``names`` (all 34 when None), from the one-row counts."""
    wanted = [(m, v) for m, v in metric_columns() if names is None or m in names]
    wide = counts.select(*[v.cast("double").alias(m) for m, v in wanted])
    return wide.unpivot([], [m for m, _ in wanted], "metric", "value")


def coverage_report(merged: DataFrame, names: list[str] | None = None) -> DataFrame:
    return metrics_table(report_counts(merged), names)


def waterfall_table(counts: DataFrame, prefix: str) -> DataFrame:
    """``(step, n_users)`` of the four waterfall steps, zero steps included."""
    return counts.select(*[F.col(f"{prefix}{s}").cast("long").alias(s) for s in WATERFALL]).unpivot(
        [], WATERFALL, "step", "n_users"
    )


def flag_us(merged: DataFrame) -> DataFrame:
    return merged.select("login", is_us().alias("is_us"))


def top_groups(df: DataFrame, key: str, count_name: str = "n_users") -> DataFrame:
    """Rows per ``key`` value (null is a group), largest first, ties by key with null last, ranked.

    The groups are counted with a map-side partial aggregate, then ranked by range partitions, so
    no task has to hold every group however many distinct values the key has.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return global_rank(counted, [F.col(count_name).desc(), F.col(key).asc_nulls_last()])


def top_us_government_orgs(merged: DataFrame) -> DataFrame:
    rows = merged.where(F.col("country_location") == UNITED_STATES)
    return top_groups(rows, "organization_company_government").select(
        "organization_company_government", "n_users", F.col("rank").cast("int")
    )


def location_countries(merged: DataFrame) -> DataFrame:
    """(login, country) for each distinct country named in a row's collapsed location cell."""
    return merged.select(
        "login", F.explode(F.array_distinct(split_cell("country_location", " | "))).alias("country"), *SECTORS
    )


def users_by_country(merged: DataFrame) -> DataFrame:
    """Rows per location country with its share of all merged rows.

    The total is a scalar subquery (one partially aggregated count, evaluated once and used as a
    constant), so the per-country rows need neither a join nor a window over all of them.
    """
    per_country = location_countries(merged).groupBy("country").agg(F.count(F.lit(1)).alias("n_users"))
    total = merged.agg(F.count(F.lit(1)).alias("_n")).scalar()
    return per_country.select("country", "n_users", _pct(F.col("n_users"), total).alias("share"))


def country_sector_matrix(merged: DataFrame) -> DataFrame:
    """Rows per (location country, sector); 'none' for rows with no sector flag equal to 1."""
    countries = F.array_distinct(split_cell("country_location", " | "))
    with_country = merged.select(
        F.explode(F.when(F.size(countries) > 0, countries).otherwise(F.array(F.lit(None).cast("string")))).alias("country"),
        *SECTORS,
    )
    labels = F.array(
        *[F.when(F.col(s) == 1, F.lit(s)) for s in SECTORS],
        F.when(~F.exists(F.array(*[F.coalesce(F.col(s) == 1, F.lit(False)) for s in SECTORS]), lambda x: x), F.lit("none")),
    )
    return (
        with_country.select("country", F.explode(F.filter(labels, lambda x: x.isNotNull())).alias("sector"))
        .groupBy("country", "sector")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
