"""Join-side sizing: broadcast a side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side (rows, and bytes of cell data) that is shipped whole to every executor.  Beyond
# either bound the join falls back to a shuffled equi-join on the same key, with no change in code.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Per-row overhead of a broadcast hash relation (key hash, pointers, row header), in bytes.
ROW_OVERHEAD_BYTES = 32
# Bytes of one value of a fixed-width type (others count 8).
FIXED_WIDTH_BYTES = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.FloatType: 4, T.DateType: 4,
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.TimestampNTZType: 8, T.DecimalType: 16,
}


def cell_bytes(field: T.StructField) -> Column:
    """Bytes of one cell: the UTF-8/binary length of variable-width values, the type size otherwise."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(c)), F.lit(0))
    return F.lit(FIXED_WIDTH_BYTES.get(type(field.dataType), 8))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df``.

    Rows and bytes are measured exactly by one small job that reads at most ``max_rows + 1`` rows
    of the (already reduced) side, so the broadcast never grows with the large side of the join.
    """
    widths = [cell_bytes(f) for f in df.schema.fields]
    row_bytes = sum(widths[1:], widths[0]) if widths else F.lit(0)
    measured = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("b")
    ).first()
    n, size = measured["n"], measured["b"] + measured["n"] * ROW_OVERHEAD_BYTES
    return F.broadcast(df) if n <= max_rows and size <= max_bytes else df
