"""A profiles folder with one bad file is refused before any row is returned."""

import pytest

from sectorscope.session import scratch_path
from sectorscope.sources.tables import SchemaMismatch, read_profiles


@pytest.mark.parametrize("bad", ["cast(user_id as string) as user_id", None])
def test_one_bad_file_is_refused(spark, tiny, bad):
    profiles, folder = spark.read.parquet(f"{tiny}/profiles.parquet"), scratch_path(spark, "profiles")
    profiles.repartition(3).write.parquet(f"{folder}/profiles.parquet")
    assert read_profiles(spark, folder).count() == profiles.count()
    one = profiles.limit(5).drop("login") if bad is None else profiles.limit(5).selectExpr("login", bad)
    one.write.mode("append").parquet(f"{folder}/profiles.parquet")
    with pytest.raises(SchemaMismatch):
        read_profiles(spark, folder)
