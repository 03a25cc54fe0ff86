import collections
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sectorscope.functions.text import squeeze_space
from sectorscope.jobs import approx
from sectorscope.jobs.common import Tables
from sectorscope.operators.sampling import sample_rows
from sectorscope.plans import countries
from sectorscope.sources.parts import NoPartsFound, PartRun
from sectorscope.sources.tables import read_profiles

ROW_COLUMNS = ["login", "source", "country", "first_pos", "supplemented"]


def test_sample_independent_of_partitioning_and_order(spark, tiny):
    profiles = read_profiles(spark, tiny).select("login", "company")
    picks = []
    for parts in (1, 7, 50):
        shuffled = profiles.repartition(parts).orderBy(F.rand(parts))
        picks.append({r["login"] for r in sample_rows(shuffled, 37, seed=5).collect()})
    assert len(picks[0]) == 37
    assert picks[0] == picks[1] == picks[2]
    assert {r["login"] for r in sample_rows(profiles, 37, seed=6).collect()} != picks[0]


def test_sample_larger_than_table_returns_all(spark, tiny):
    profiles = read_profiles(spark, tiny)
    n = profiles.count()
    assert sample_rows(profiles, n + 100, seed=1).count() == n


def test_sample_is_uniform_over_many_seeds(spark):
    # Each of 20 keys should be drawn about equally often over 400 seeds of a 5-of-20 sample.
    df = spark.createDataFrame([(f"k{i}",) for i in range(20)], "login string")
    counts = collections.Counter()
    for seed in range(400):
        counts.update(r["login"] for r in sample_rows(df, 5, seed=seed).collect())
    expected = 400 * 5 / 20
    assert all(abs(c - expected) < 0.3 * expected for c in counts.values())
    assert len(counts) == 20


def test_approx_top_companies_error_bound(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r["company"]: r["n_est"] for r in approx.approx_top_companies(spark, tables).collect()}
    values = (
        Tables(spark, tables).profiles().select(squeeze_space("company").alias("c"))
        .where(F.col("c").isNotNull() & (F.col("c") != ""))
    )
    exact = {r["c"]: r["n"] for r in values.groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    bound = 0.001 * total
    assert len(got) <= 50
    for value, n_est in got.items():
        assert n_est <= exact[value] and exact[value] - n_est <= bound
    for value, n in exact.items():
        if n > 0.01 * total:
            assert value in got


def one_shot_rows(spark, tables):
    t = Tables(spark, tables)
    rows = countries.attribute_countries(t.profiles(), t.places(), t.email_domains())
    return sorted(tuple(r) for r in rows.select(*ROW_COLUMNS).collect())


def test_combine_refuses_when_nothing_committed(spark):
    root = tempfile.mkdtemp(prefix="parts-test-")
    with pytest.raises(NoPartsFound):
        PartRun(spark, root, 10).combine()


@pytest.mark.parametrize("num_ranges", [1, 3, 7])
def test_global_rank_by_several_keys_equals_sorted_positions(spark, num_ranges):
    from sectorscope.operators.ranking import global_rank

    # Made-up groups: repeated counts, a null key, and more groups than ranges.
    rows = [(f"org{i % 13:02d}" if i % 17 else None, (i * 7) % 5) for i in range(60)]
    rows = list({k: (k, n) for k, n in rows}.values())
    df = spark.createDataFrame(rows, "key string, n int")
    ranked = global_rank(df, [F.col("n").desc(), F.col("key").asc_nulls_last()], num_ranges=num_ranges)
    got = [(r["key"], r["n"], r["rank"]) for r in ranked.orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert got == [(k, n, i + 1) for i, (k, n) in enumerate(expected)]


def test_part_files_stay_near_shuffle_partitions(spark):
    import glob

    # Made-up keys spread over many input tasks: unclustered, every task would write every part.
    df = spark.range(0, 4000, numPartitions=32).select(F.format_string("user%05d", "id").alias("login"), "id")
    root = tempfile.mkdtemp(prefix="parts-test-")
    run = PartRun(spark, root, 10)
    run.run(df, lambda rows: rows, key="login", parts_per_batch=10)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for folder in ("input", "parts"):
        files = glob.glob(os.path.join(root, folder, "*", "part=*", "*.parquet"))
        assert 10 <= len(files) <= max(shuffle_partitions, 10)
    combined = run.combine()
    assert combined.count() == 4000
    assert combined.select("login").distinct().count() == 4000


def test_start_at_outside_the_parts_is_refused(spark):
    root = tempfile.mkdtemp(prefix="parts-test-")
    df = spark.range(10).select(F.col("id").cast("string").alias("login"))
    with pytest.raises(ValueError):
        PartRun(spark, root, 5).run(df, lambda rows: rows, key="login", start_at=6)


def test_parts_of_rows_with_a_map_column_given_only_a_part_column(spark):
    df = spark.range(0, 500, numPartitions=16).select(
        F.col("id").cast("string").alias("login"), F.create_map(F.lit("k"), F.col("id")).alias("attrs")
    )
    root = tempfile.mkdtemp(prefix="parts-test-")
    run = PartRun(spark, root, 7)
    run.run(df, lambda rows: rows, part_col=F.pmod(F.crc32("login"), F.lit(7)) + 1)
    got = run.combine()
    assert got.count() == 500
    assert got.where(F.col("attrs")["k"].cast("string") != F.col("login")).count() == 0
