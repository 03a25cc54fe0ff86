import pytest
from pyspark.sql import functions as F

from sectorscope.jobs import merge
from sectorscope.operators.checks import CheckFailed, assert_same_count, duplicate_keys, unmatched_keys
from sectorscope.operators.collapse import collapse_values, first_per_key, record_counts
from sectorscope.plans import merge as mp


def test_override_null_flag_nulls_all_three(spark):
    df = spark.createDataFrame(
        [("a", True, 0, "X", "Peru"), ("b", False, 0, "X", "Peru"), ("c", None, 0, "X", "Peru")],
        "login string, isemployee boolean, business int, organization_company_business string, country_business string",
    )
    got = {r[0]: tuple(r)[2:] for r in mp.employee_override(df).collect()}
    assert got == {"a": (1, "GitHub", "United States"), "b": (0, "X", "Peru"), "c": (None, None, None)}


def test_collapse_empty_and_null_variants(spark):
    geo = spark.createDataFrame(
        [("a", "Peru"), ("a", "NA"), ("a", "Chile"), ("a", "Peru"), ("b", "NA"), ("b", None), (None, "Fiji"),
         ("c", "peru"), ("c", " Peru")],
        "login string, country_location string",
    )
    empty = {r[0]: r[1] for r in collapse_values(geo, "login", ["country_location"]).collect()}
    assert empty == {"a": "Chile | Peru", "b": "", None: "Fiji", "c": " Peru | peru"}
    nulls = {r[0]: r[1] for r in collapse_values(geo, "login", ["country_location"], on_empty=None).collect()}
    assert nulls["b"] is None and nulls["a"] == "Chile | Peru"


def test_first_per_key_smallest_whole_row_nulls_first(spark):
    df = spark.createDataFrame(
        [("a", 1, "z"), ("a", None, "y"), ("a", 1, "b"), ("b", 2, None), ("b", 2, "a")], "login string, x int, s string"
    )
    got = {tuple(r) for r in first_per_key(df, "login").collect()}
    assert got == {("a", None, "y"), ("b", 2, None)}
    ordered = {tuple(r) for r in first_per_key(df, "login", order_by=[F.col("s").desc()]).collect()}
    assert ("a", 1, "z") in ordered


def test_record_counts_null_is_a_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("B",), ("b",)], "login string")
    assert record_counts({"t": df}).first().asDict() == {"table_name": "t", "n_rows": 5, "n_logins": 4}


def test_checks(spark):
    left = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "login string")
    ref = spark.createDataFrame([("a",), ("b",)], "login string")
    assert {tuple(r) for r in duplicate_keys(left).collect()} == {("a", 2)}
    assert {tuple(r) for r in unmatched_keys(left, ref).collect()} == {(None, 1), ("c", 1)}
    with pytest.raises(CheckFailed):
        assert_same_count(left, ref)


def test_recode_whole_cells_only(spark):
    df = spark.createDataFrame(
        [("a", "Hong Kong", "Hong Kong|France"), ("b", "Czech Republic", " Hong Kong"), ("c", None, "hong kong")],
        "login string, country_x string, country_y string",
    )
    got = {r[0]: tuple(r)[1:] for r in mp.recode_countries(df).collect()}
    assert got == {"a": ("China", "Hong Kong|France"), "b": ("Czechia", " Hong Kong"), "c": (None, "hong kong")}


def test_merged_view_one_row_per_profile(spark, odd):
    from sectorscope.jobs.merge import merged

    m = merged(spark, odd)
    p = spark.read.parquet(f"{odd}/profiles.parquet")
    assert m.count() == p.count()
    assert m.groupBy("login").count().where("count > 1").count() == 0


def test_validated_merge_refuses_orphan_logins(spark):
    from sectorscope.operators.checks import assert_empty

    profiles = spark.createDataFrame([("a", 1)], "login string, user_id bigint")
    sectors = spark.createDataFrame([("a", True), ("zz", False)], "login string, isemployee boolean")
    geo = spark.createDataFrame([("a", "Peru")], "login string, country_location string")
    rows = mp.cogrouped(profiles, sectors, geo)
    with pytest.raises(CheckFailed):
        assert_empty(rows.where(~F.col("_in_profiles")), "orphans")


def test_unvalidated_merge_is_lazy_and_equal_to_validated(spark, tiny):
    from sectorscope.jobs.merge import merge_attributions

    lazy = merge_attributions(spark, tiny, validate=False)
    checked = merge_attributions(spark, tiny)
    assert sorted(lazy.columns) == sorted(checked.columns)
    cols = sorted(checked.columns)
    assert lazy.select(*cols).exceptAll(checked.select(*cols)).count() == 0
    assert checked.select(*cols).exceptAll(lazy.select(*cols)).count() == 0


def test_strict_key_checks_refuse_repeated_and_unmatched_logins(spark, odd):
    for job in (merge.duplicate_keys, merge.unmatched_keys):
        assert job(spark, odd).count() > 0
        with pytest.raises(CheckFailed):
            job(spark, odd, strict=True)
