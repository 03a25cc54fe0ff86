import glob
import os
import tempfile

from sectorscope.jobs import approx, merge
from sectorscope.sources.csv import read_csv, write_csv

DDL = "login string, note string, n int"


def test_csv_na_rules_and_round_trip(spark):
    # Made-up rows with the awkward cells: null, '', the text NA, comma, quote, line break.
    rows = [("a", None, 1), ("b", "", None), ("c", "NA", 3), ("d", 'say "hi", then\nleave', 4)]
    df = spark.createDataFrame(rows, DDL)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    write_csv(df, path, single_file=True)
    files = glob.glob(os.path.join(path, "part-*"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    lines = text.split("\n")
    assert lines[0] == '"login","note","n"'
    assert '"a",NA,1' in lines and '"b","",NA' in lines and '"c","NA",3' in lines
    back = {tuple(r) for r in read_csv(spark, path, df.schema).collect()}
    assert back == set(rows)


def test_csv_many_files_each_with_header(spark):
    df = spark.createDataFrame([(f"u{i}", "x", i) for i in range(50)], DDL).coalesce(1)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    write_csv(df, path, rows_per_file=10)
    files = glob.glob(os.path.join(path, "part-*"))
    assert len(files) >= 2
    assert all(open(f, encoding="utf-8").readline().rstrip("\n") == '"login","note","n"' for f in files)
    assert read_csv(spark, path, df.schema).count() == 50


def test_approx_record_counts_within_bound(spark, data_root):
    for folder in ("sf0.001", "sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        exact = {r["table_name"]: (r["n_rows"], r["n_logins"]) for r in merge.record_counts(spark, tables).collect()}
        est = {r["table_name"]: (r["n_rows"], r["n_logins_est"]) for r in approx.approx_record_counts(spark, tables).collect()}
        assert set(est) == set(exact)
        for name, (n_rows, n_logins) in exact.items():
            assert est[name][0] == n_rows
            if n_logins < 1000:
                assert est[name][1] == n_logins
            else:
                assert abs(est[name][1] - n_logins) <= 0.05 * n_logins


def test_export_sample_is_distinct_merged_rows(spark, tiny):
    from sectorscope.jobs import io

    sample = io.export_merged_sample(spark, tiny, n=50, seed=3)
    merged = merge.merged(spark, tiny).select(*sample.columns)
    assert sample.count() == 50 == sample.select("login").distinct().count()
    assert sample.exceptAll(merged).count() == 0
    again = io.export_merged_sample(spark, tiny, n=50, seed=3)
    assert {r["login"] for r in again.collect()} == {r["login"] for r in sample.collect()}
    other = io.export_merged_sample(spark, tiny, n=50, seed=4)
    assert {r["login"] for r in other.collect()} != {r["login"] for r in sample.collect()}
