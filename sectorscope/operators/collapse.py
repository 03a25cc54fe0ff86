"""Per-key collapse of several rows into one: multi-valued cells, first rows, counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.text import as_col


def collapse_values(
    df: DataFrame,
    key: str,
    cols: list[str],
    sep: str = " | ",
    drop: tuple[str, ...] = ("NA",),
    on_empty: str | None = "",
) -> DataFrame:
    """One row per ``key`` (null is one group); each column becomes its distinct kept values.

    Kept values are non-null and not in ``drop``; they are sorted by code point and joined by
    ``sep``.  A group with no kept value gives ``on_empty`` ('' by default, or null).  The sets are
    built with partial aggregation, so a key with very many rows is combined map-side before the
    shuffle.
    """
    aggs = []
    for c in cols:
        kept = F.when(~F.col(c).isin(*drop), F.col(c)) if drop else F.col(c)
        values = F.array_sort(F.collect_set(kept))
        joined = F.array_join(values, sep)
        if on_empty is None:
            joined = F.when(F.size(values) > 0, joined)
        elif on_empty != "":
            joined = F.when(F.size(values) > 0, joined).otherwise(F.lit(on_empty))
        aggs.append(joined.alias(c))
    return df.groupBy(key).agg(*aggs)


def first_per_key(df: DataFrame, key: str, order_by: list[str | Column] | None = None) -> DataFrame:
    """One whole, unchanged row per ``key``: the first by ``order_by``.

    Without ``order_by`` rows are compared column by column in table order, nulls first, text by
    code point, and the smallest is kept: an aggregation of ``min`` over the row as a struct,
    combined map-side, so a hot key never gathers its rows in one task.  With ``order_by`` (sort
    expressions such as ``F.col("x").desc()``; the whole row breaks ties) it is a rank filter,
    which Catalyst plans with a partial per-partition limit before the shuffle.
    """
    cols = df.columns
    if order_by:
        order = [as_col(c) for c in order_by] + [F.col(c).asc_nulls_first() for c in cols]
        rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
        return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
    row = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(F.col(key).alias("_key")).agg(F.min(row).alias("_row")).select("_row.*")


def count_distinct_with_null(c: str | Column) -> Column:
    """Distinct values of a column, null counted as one more value when present."""
    col = as_col(c)
    return F.count_distinct(col) + F.max(col.isNull().cast("int"))


def record_counts(tables: dict[str, DataFrame], key: str = "login") -> DataFrame:
    """Rows ``(table_name, n_rows, n_logins)``: all rows and distinct keys (null is a value)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows"), count_distinct_with_null(key).alias("n_logins")).select(
            F.lit(name).alias("table_name"), "n_rows", F.coalesce("n_logins", F.lit(0)).cast("long").alias("n_logins")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
