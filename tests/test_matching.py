from pyspark.sql import functions as F

from sectorscope.functions.text import domain_suffixes, email_domain
from sectorscope.operators.matching import (
    keep_longest,
    match_domains,
    match_phrases,
    normalize_dictionary,
    normalize_domains,
)


def places(spark):
    rows = [("jersey", "Jersey"), ("new jersey", "United States"), ("Georgia ", "Georgia"),
            ("georgia", "United States"), ("nation_1", "Nation One"), ("東京", "Japan"), ("são paulo", "Brazil"),
            ("!!!", "Nowhere")]
    return normalize_dictionary(spark.createDataFrame(rows, "phrase string, country string"), values=["country"])


def test_nested_overlapping_and_whole_words(spark):
    # Made-up profile locations for the test.
    texts = spark.createDataFrame(
        [("a", "Newark, New Jersey"), ("b", "nation_10 / nation_1"), ("c", "東京, SÃO PAULO"), ("d", None),
         ("e", ""), ("f", "Atlanta, GEORGIA")],
        "login string, location string",
    )
    got = {tuple(r) for r in match_phrases(texts, "location", places(spark)).select("login", "pos", "phrase", "country").collect()}
    assert got == {
        ("a", 1, "new jersey", "United States"), ("a", 2, "jersey", "Jersey"),
        ("b", 1, "nation_1", "Nation One"),
        ("c", 0, "東京", "Japan"), ("c", 1, "são paulo", "Brazil"),
        ("f", 1, "georgia", "Georgia"), ("f", 1, "georgia", "United States"),
    }


def test_phrase_match_plan_is_broadcast_equi_join(spark):
    texts = spark.createDataFrame([("a", "New Jersey")], "login string, location string")
    plan = match_phrases(texts, "location", places(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_keep_longest_drops_covered_spans_only(spark):
    rows = [("a", 1, 2, "new jersey"), ("a", 2, 1, "jersey"), ("a", 2, 1, "jersey inc"), ("a", 0, 1, "newark"),
            ("b", 0, 1, "x"), ("b", 0, 1, "y")]
    m = spark.createDataFrame(rows, "login string, pos int, n_tokens int, phrase string")
    got = {tuple(r) for r in keep_longest(m, ["login"]).collect()}
    assert got == {("a", 1, 2, "new jersey"), ("a", 0, 1, "newark"), ("b", 0, 1, "x"), ("b", 0, 1, "y")}


def test_domain_longest_suffix(spark):
    domains = normalize_domains(
        spark.createDataFrame(
            [("x.edu.example", "X Univ", "academic", "US"), ("CS.X.EDU.EXAMPLE.", "X CS", "academic", "US"),
             ("edu.example", None, None, "US"), ("mail.example", None, None, "DE")],
            "domain string, organization string, sector string, country string",
        )
    )
    emails = spark.createDataFrame(
        [("a", "me@cs.x.edu.example"), ("b", " ME@lab.X.edu.example "), ("c", "me@ax.edu.example"),
         ("d", "me@other.org"), ("e", "x@"), ("f", None)],
        "login string, author_email string",
    )
    got = {tuple(r) for r in match_domains(emails, "author_email", domains).collect()}
    assert got == {
        ("a", "cs.x.edu.example", "X CS", "academic", "US"),
        ("b", "x.edu.example", "X Univ", "academic", "US"),
        ("c", "edu.example", None, None, "US"),
    }


def test_dictionary_normalization_dedupes(spark):
    d = normalize_dictionary(
        spark.createDataFrame([(" Acme  Corp", "Acme"), ("acme corp", "Acme"), ("ACME-CORP", "Acme")],
                              "phrase string, organization string"),
        values=["organization"],
    )
    assert [tuple(r) for r in d.collect()] == [("acme corp", 2, "Acme")]
    assert d.where(F.col("n_tokens") == 0).count() == 0


def test_broadcast_only_below_both_bounds(spark):
    from sectorscope.operators.sizing import broadcast_if_small

    small = spark.createDataFrame([("a" * 10, 1)] * 10, "k string, v int")
    wide = spark.createDataFrame([("a" * 1000, 1)] * 10, "k string, v int")
    probe = spark.createDataFrame([("a" * 10,)], "k string")

    def plan(side):
        return probe.join(side, "k")._jdf.queryExecution().executedPlan().toString()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(broadcast_if_small(small, max_rows=100, max_bytes=10_000))
        assert "BroadcastHashJoin" not in plan(broadcast_if_small(small, max_rows=5))
        assert "BroadcastHashJoin" not in plan(broadcast_if_small(wide, max_rows=100, max_bytes=5_000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_phrases_that_start_in_the_text_are_cut_from_it(spark):
    texts = spark.createDataFrame([("a", "in new york, new")], "login string, company string")
    words = spark.createDataFrame(
        [("new york", "York Ltd"), ("new york city works", "City Works"), ("new", "New Co")], "phrase string, organization string"
    )
    matches = match_phrases(texts, "company", normalize_dictionary(words))
    assert {(r["pos"], r["organization"]) for r in matches.collect()} == {(1, "York Ltd"), (1, "New Co"), (3, "New Co")}
    # A list of every run of words would be flattened.
    assert "flatten(" not in matches._jdf.queryExecution().optimizedPlan().toString()


def test_domain_is_computed_once_for_all_its_suffixes(spark):
    suffixes = domain_suffixes(email_domain("email"))
    assert str(suffixes).count("split(") == 1
    rows = spark.createDataFrame([("a@CS.x.edu.",), ("a@edu",), ("a",), (None,)], "email string").select(suffixes)
    assert [r[0] for r in rows.collect()] == [["cs.x.edu", "x.edu", "edu"], ["edu"], None, None]
