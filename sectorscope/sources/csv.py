"""CSV in the review-file format: header row, text quoted, null written as an unquoted NA.

Spark's CSV writer quotes its null marker when every value is quoted, and its reader forgets
whether a value was quoted, so a real text 'NA' and a null could not be told apart.  Lines are
therefore built and taken apart with Spark expressions.  Every task writes one file, which starts
with the header and holds a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "NA"
QUOTED = '"[^"]*+(?:""[^"]*+)*+"'
RECORD = rf'(?:{QUOTED}|[^"\r\n])++'
CELL = rf'(?:^|,)({QUOTED}|[^,"]*+)'


def _cell(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    elif isinstance(data_type, T.BooleanType):
        quoted = F.when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    else:
        quoted = c.cast("string")
    return F.coalesce(quoted, F.lit(NULL_TEXT))


def csv_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row: cells joined by commas, strings quoted, nulls as unquoted NA."""
    cells = [_cell(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *cells).alias("line"))


def _header(df: DataFrame) -> str:
    return ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)


def write_csv(df: DataFrame, path: str, single_file: bool = False, rows_per_file: int = 1_000_000) -> str:
    """Write ``df`` below ``path``; every file begins with the header line.

    ``single_file`` gathers the rows into one file (for report-sized outputs such as a review
    sample); otherwise the rows are dealt out to files of about ``rows_per_file`` rows.
    """
    header = _header(df)
    lines = csv_lines(df)
    lines = lines.coalesce(1) if single_file else lines.repartition(1 + df.count() // rows_per_file)

    def with_header(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"line": [header]})
        yield from batches

    out = lines.mapInPandas(with_header, "line string")
    # A second file of the same task would have no header, so the session's own limit is switched off.
    out.write.mode("overwrite").option("lineSep", "\n").option("maxRecordsPerFile", 0).text(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of every CSV file below ``path`` (header skipped), cast to ``schema``."""
    files = spark.read.text(path, wholetext=True)
    records = files.select(F.posexplode(F.regexp_extract_all("value", F.lit(RECORD), F.lit(0)))).where("pos > 0")
    cells = records.select(F.regexp_extract_all("col", F.lit(CELL), F.lit(1)).alias("cells"))
    return cells.select(*[_typed(_text(F.get("cells", F.lit(i))), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def _text(cell: Column) -> Column:
    """A cell without its quotes; null when it is an unquoted NA."""
    inner = F.replace(F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
    return F.when(cell.startswith('"'), inner).when(cell != NULL_TEXT, cell)


def _typed(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.BooleanType):
        return F.when(c == "TRUE", F.lit(True)).when(c == "FALSE", F.lit(False))
    return c.cast(data_type)
