"""Type-wise casts of any column to text, in the notation of R's ``as.character``.

Spark's own cast writes ``true``, ``1.0`` and timestamps in the session time zone; the country job
compares text produced the R way, so every type gets an explicit rule here.  All rules are
built-in expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def timestamp_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' in UTC, with '.ffffff' only when the microseconds are non-zero.

    Computed from epoch microseconds, so the session time zone plays no part.
    """
    micros = F.unix_micros(ts)
    seconds = F.floor(micros / _MICROS_PER_SECOND).cast("long")
    frac = (micros - seconds * _MICROS_PER_SECOND).cast("long")
    days = F.floor(seconds / _SECONDS_PER_DAY).cast("int")
    of_day = (seconds - days.cast("long") * _SECONDS_PER_DAY).cast("int")
    clock = F.concat_ws(
        ":",
        _two(F.floor(of_day / 3600).cast("int")),
        _two(F.floor((of_day % 3600) / 60).cast("int")),
        _two(of_day % 60),
    )
    base = F.concat(F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"), F.lit(" "), clock)
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        frac == 0, base
    ).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))


def _quoted(element: Column) -> Column:
    escaped = F.regexp_replace(F.regexp_replace(element, r"\\", r"\\\\"), '"', r'\\"')
    return F.when(element.isNull(), F.lit("NA")).otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))


def string_list_text(arr: Column) -> Column:
    """c("a", "b") for a list, character(0) for an empty one, null for null; NA for null elements."""
    return F.when(F.size(arr) == 0, F.lit("character(0)")).otherwise(
        F.concat(F.lit("c("), F.array_join(F.transform(arr, _quoted), ", "), F.lit(")"))
    )


def double_text(c: Column) -> Column:
    """Whole numbers without '.0'; others with up to 15 significant digits, trailing zeros cut."""
    whole = (F.abs(c) < F.lit(1e15)) & (c == F.floor(c))
    general = F.regexp_replace(F.format_string("%.15g", c), r"\.?0+(e|$)", "$1")
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(c), F.lit("NaN"))
        .when(whole, c.cast("long").cast("string"))
        .otherwise(general)
    )


def as_text(c: Column, data_type: T.DataType) -> Column:
    """Text form of one column by its type."""
    if isinstance(data_type, T.StringType):
        return F.make_valid_utf8(c)
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return c.cast("string")
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return double_text(c.cast("double"))
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c.cast("timestamp"))
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, T.ArrayType) and isinstance(data_type.elementType, T.StringType):
        return string_list_text(c)
    if isinstance(data_type, T.ArrayType):
        return string_list_text(F.transform(c, lambda e: as_text(e, data_type.elementType)))
    return F.to_json(c)


def stringify(df: DataFrame) -> DataFrame:
    """Every column cast to text by ``as_text``; names and order kept, nulls stay null."""
    return df.select(*[as_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])
