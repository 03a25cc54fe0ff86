"""Input/output jobs: checked scans, Parquet and CSV round trips, part files, samples."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sectorscope.jobs.common import Tables
from sectorscope.jobs.merge import merged
from sectorscope.operators.checks import CheckFailed
from sectorscope.operators.ranking import assign_parts as assign_parts_op
from sectorscope.operators.sampling import sample_rows as sample_rows_op
from sectorscope.session import scratch_path
from sectorscope.sources.csv import read_csv, write_csv
from sectorscope.sources.tables import read_parts, write_table

SAMPLE_SEED = 20250311


def scan_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profiles table, refused before any row is read if its schema breaks the declared one."""
    return Tables(spark, tables_dir).profiles()


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector rows written twice in overwrite mode to one folder, then read back."""
    df = Tables(spark, tables_dir).sector_assignments()
    path = scratch_path(spark, "parquet-roundtrip")
    write_table(df, path)
    write_table(df, path)
    return spark.read.parquet(path).select(
        "login", "isemployee", "academic", "organization_company_academic", "country_academic", "business",
        "country_business", "government", "country_government", "nonprofit", "country_nonprofit",
    )


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geo rows written as CSV (header, text quoted, null as unquoted NA) and read back."""
    df = Tables(spark, tables_dir).geo_assignments()
    path = scratch_path(spark, "csv-roundtrip")
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


def combine_parts(spark: SparkSession, parts_root: str, out_path: str) -> DataFrame:
    """Every part file below ``parts_root`` as one table, written to ``out_path`` outside it.

    Fails when no part file exists.  Reading starts at the parts folder, so the combined output
    (kept elsewhere) is never read back into itself by a rerun.
    """
    if out_path.rstrip("/").startswith(parts_root.rstrip("/") + "/"):
        raise ValueError("the combined table must be written outside the parts folder")
    try:
        rows = read_parts(spark, parts_root)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise CheckFailed(f"no part found below {parts_root}") from exc
    if rows.isEmpty():
        raise CheckFailed(f"no part rows found below {parts_root}")
    rows.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def assign_parts(spark: SparkSession, tables_dir: str, num_parts: int = 100) -> DataFrame:
    """Contiguous slices of profiles by login order: ceil(rows / num_parts) logins per part."""
    p = Tables(spark, tables_dir).profiles().select("login")
    return assign_parts_op(p, "login", num_parts).select("login", "rank", "part")


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly min(n, rows) profiles, uniform without replacement, repeatable for a seed."""
    p = Tables(spark, tables_dir).profiles()
    return sample_rows_op(p, n, seed).select("login", "company", "location")


def export_merged_sample(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = SAMPLE_SEED) -> DataFrame:
    """A uniform sample of merged profiles written as one CSV file for review; returns it read back."""
    cols = ["login", "company", "location", "country_location", "country_email", "academic", "business",
            "government", "nonprofit"]
    sample = sample_rows_op(merged(spark, tables_dir), n, seed).select(*cols)
    path = scratch_path(spark, "review-sample")
    write_csv(sample, path, single_file=True)
    return read_csv(spark, path, sample.schema)


def read_part_files(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file below ``root``, at any depth, stacked by column name."""
    return read_parts(spark, root)

