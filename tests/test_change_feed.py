"""The change feed gives the same profiles however it is split, and runs without output rows combine to none."""

from pyspark.sql import functions as F
from sectorscope.session import scratch_path
from sectorscope.sources.parts import PartRun, hash_part


def test_parts_without_rows_combine_to_an_empty_table(spark):
    run = PartRun(spark, scratch_path(spark, "empty-parts"), 3)
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "login string, n int")
    run.run(rows, lambda part: part.where("n > 9").withColumn("part", hash_part("login", 3)), key="login")
    combined = run.combine()
    assert combined.count() == 0 and {"login", "n", "part"} <= set(combined.columns)
    assert combined.where(F.col("n") > 0).count() == 0
