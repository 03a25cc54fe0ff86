"""Parquet tables: declared schemas, checked reads, overwrite writes and multi-file reads."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of the profiles input.  ``login`` is the key and must be a string.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("login", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("bio", T.StringType()),
        T.StructField("socialaccounts", T.ArrayType(T.StringType())),
        T.StructField("author_email", T.StringType()),
        T.StructField("isemployee", T.BooleanType()),
        T.StructField("followers", T.IntegerType()),
        T.StructField("public_repos", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("change", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("bio", T.StringType()),
        T.StructField("author_email", T.StringType()),
        T.StructField("isemployee", T.BooleanType()),
    ]
)


class SchemaMismatch(ValueError):
    """Input whose columns or types break the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` dataset per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one table; Catalyst prunes columns and pushes filters into the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def check_schema(actual: T.StructType, declared: T.StructType, key: str | None = None) -> None:
    """Raise SchemaMismatch when a declared column is absent or has another type."""
    fields = {f.name: f.dataType for f in actual.fields}
    if key is not None and key not in fields:
        raise SchemaMismatch(f"key column {key!r} is missing")
    problems = []
    for field in declared.fields:
        if field.name not in fields:
            problems.append(f"{field.name}: missing")
        elif fields[field.name] != field.dataType:
            problems.append(f"{field.name}: {fields[field.name].simpleString()} != {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_checked(spark: SparkSession, path: str, declared: T.StructType, key: str | None = None) -> DataFrame:
    """Read Parquet with a declared schema after checking every file against it.

    The footers of all files are merged first, which shows a column that has another type in any of them.  A file
    without the key would give null keys; it is found by counting keys per file, which reads that column alone.  So
    bad input is refused before a row is returned, instead of failing (or silently nulling) mid-job.
    """
    try:
        merged_schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as conflict:
        if "CANNOT_MERGE_SCHEMAS" not in str(conflict.java_exception):
            raise
        raise SchemaMismatch(f"files of {path} differ in the type of a column") from conflict
    check_schema(merged_schema, declared, key)
    rows = spark.read.schema(declared).parquet(path)
    if key is not None and len(rows.inputFiles()) > 1:
        keys = rows.select(F.col("_metadata.file_path").alias("file"), key).groupBy("file").agg(F.count(key).alias("n"))
        without = keys.where("n = 0").limit(1).collect()
        if without:
            raise SchemaMismatch(f"{without[0]['file']} has no {key!r}")
    return rows


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profiles table with its declared schema checked."""
    return read_checked(spark, table_path(tables_dir, "profiles"), PROFILE_SCHEMA, key="login")


def read_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile change feed with its declared schema checked."""
    return read_checked(spark, table_path(tables_dir, "profile_revisions"), REVISION_SCHEMA, key="revision_id")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet (overwrite replaces earlier output, never appends) and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table and continue from the written copy (cuts lineage)."""
    write_table(df, path, partition_by=partition_by)
    return df.sparkSession.read.parquet(path)


def read_parts(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Every Parquet file below ``root``, at any depth, stacked by column name.

    Files may hold different column sets or orders; the footers are merged so a column absent
    from a file is null in its rows.  Folder names are not turned into columns.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if schema is not None:
        return reader.schema(schema).parquet(root)
    return reader.option("mergeSchema", "true").parquet(root)
