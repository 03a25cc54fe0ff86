import os
import re

import pytest
from pyspark.sql import functions as F

from sectorscope.jobs import merge, quality
from sectorscope.jobs.common import Tables
from sectorscope.plans import countries, report, sectors
from sectorscope.sources.tables import read_profiles


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_waterfall_steps_sum_to_any(spark, data_root, folder):
    m = merge.merged(spark, os.path.join(data_root, folder))
    counts = report.report_counts(m).first()
    assert sum(counts[f"n_{s}"] for s in report.WATERFALL) == counts["n_any"]
    us_steps = sum(counts[f"us_{s}"] for s in report.WATERFALL)
    assert us_steps <= counts["n"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_supplement_never_removes_or_changes_rows(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    geo = Tables(spark, tables).geo_assignments()
    out = quality.supplement_us(spark, tables)
    original = out.where(~F.col("added")).drop("added")
    assert original.exceptAll(geo).count() == 0 and geo.exceptAll(original).count() == 0
    assert out.where(F.col("added") & (F.col("country_location") != "United States")).count() == 0


def test_attribution_independent_of_partitioning_and_order(spark, tiny):
    t = Tables(spark, tiny)
    results = []
    for parts in (1, 7, 200):
        profiles = read_profiles(spark, tiny).repartition(parts).orderBy(F.rand(parts))
        rows = sectors.attribute_sectors(profiles, t.organizations(), t.email_domains())
        c_rows = countries.attribute_countries(profiles, t.places(), t.email_domains())
        results.append((sorted(map(tuple, rows.collect()), key=repr), sorted(map(tuple, c_rows.collect()), key=repr)))
    assert results[0] == results[1] == results[2]


def test_coverage_report_scans_each_table_once(spark, tiny):
    m = merge.merged(spark, tiny)
    plan = report.coverage_report(m)._jdf.queryExecution().executedPlan().toString()
    for table in ("profiles", "sector_assignments", "geo_assignments"):
        scans = re.findall(r"FileScan parquet [^\n]*" + table + r"\.parquet", plan)
        assert len(scans) == 1, table
