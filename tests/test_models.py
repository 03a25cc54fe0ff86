import random

from pyspark.sql import functions as F

from sectorscope.plans import classifiers
from sectorscope.plans.parity import sector_parity, value_set
from sectorscope.sources.tables import read_profiles, read_table

PROFILE_DDL = "login string, company string, bio string, location string, author_email string, followers int, public_repos int"


def made_up_profiles(spark, n=400, seed=7):
    # Made-up profiles whose company and email words decide the sector, so a model can learn it.
    rng = random.Random(seed)
    words = {
        "academic": (["University of", "Institute of"], "uni.edu.example"),
        "business": (["Labs", "Systems Inc."], "corp.example.com"),
        "government": (["Ministry of", "Office of"], "state.gov.example"),
        "nonprofit": (["Foundation", "Society"], "fund.org.example"),
        "none": ([""], "mail.example"),
    }
    rows, reviews = [], []
    for i in range(n):
        sector = rng.choice(list(words) + ["business", "business"])
        pieces, domain = words[sector]
        company = f"{rng.choice(pieces)} Name{i % 13}".strip() if sector != "none" else None
        rows.append((f"u{i}", company, None, None, f"u{i}@{domain}", i % 50, i % 7))
        reviews.append((i, f"u{i}", sector, f"2026-01-{1 + i % 28:02d} 00:00:00"))
    profiles = spark.createDataFrame(rows, PROFILE_DDL)
    labels = spark.createDataFrame(reviews, "review_id bigint, login string, sector string, reviewed_at string").withColumn(
        "reviewed_at", F.to_timestamp("reviewed_at")
    )
    return profiles, labels


def test_latest_review_wins_ties_by_largest_id(spark):
    profiles = spark.createDataFrame([("a", None, None, None, None, 0, 0), ("b", None, None, None, None, 0, 0)], PROFILE_DDL)
    reviews = spark.createDataFrame(
        [(1, "a", "academic", "2026-01-01"), (2, "a", "business", "2026-02-01"), (3, "b", "none", "2026-03-01"),
         (4, "b", "nonprofit", "2026-03-01"), (5, "zz", "business", "2026-03-01")],
        "review_id bigint, login string, sector string, reviewed_at string",
    ).withColumn("reviewed_at", F.to_timestamp("reviewed_at"))
    got = {r["login"]: classifiers.SECTOR_LABELS[int(r["label"])] for r in classifiers.latest_review_labels(reviews, profiles).collect()}
    assert got == {"a": "business", "b": "nonprofit"}


def test_sector_classifier_beats_majority_when_features_carry_the_label(spark):
    profiles, reviews = made_up_profiles(spark)
    model, ev = classifiers.train_sector_classifier(profiles, reviews)
    assert ev.n_test > 40
    assert ev.accuracy >= ev.baseline + 0.05
    preds = classifiers.predict_sectors(model, profiles)
    rows = preds.collect()
    assert len(rows) == profiles.count() == preds.select("login").distinct().count()
    assert all(r["predicted_sector"] in classifiers.SECTOR_LABELS and 0.0 <= r["score"] <= 1.0 for r in rows)


def test_sector_predictions_repeatable(spark, tiny):
    profiles = read_profiles(spark, tiny)
    reviews = read_table(spark, tiny, "review_labels")
    m1, e1 = classifiers.train_sector_classifier(profiles, reviews)
    m2, e2 = classifiers.train_sector_classifier(profiles, reviews)
    p1 = {tuple(r) for r in classifiers.predict_sectors(m1, profiles).collect()}
    p2 = {tuple(r) for r in classifiers.predict_sectors(m2, profiles).collect()}
    assert p1 == p2 and e1 == e2


def test_bio_classifier_learns_country_words(spark):
    # Made-up bios that name a city of the profile's country.
    rng = random.Random(3)
    cities = {"France": "lyon", "Japan": "osaka", "Brazil": "recife"}
    rows, country_rows = [], []
    for i in range(300):
        country = rng.choice(list(cities))
        rows.append((f"u{i}", None, f"coding in {cities[country]} most days", None, None, 0, 0))
        if i < 240:
            country_rows.append((f"u{i}", "location", country))
    profiles = spark.createDataFrame(rows, PROFILE_DDL)
    rules = spark.createDataFrame(country_rows, "login string, source string, country string")
    model, classes, ev = classifiers.train_bio_country_classifier(profiles, rules)
    assert classes == sorted(cities)
    assert ev.accuracy >= ev.baseline + 0.05
    preds = {r["login"]: r["predicted_country"] for r in classifiers.predict_bio_countries(model, classes, profiles, rules).collect()}
    assert set(preds) == {f"u{i}" for i in range(240, 300)}
    for i in range(240, 300):
        assert cities[preds[f"u{i}"]] in rows[i][2]


def test_value_set_ignores_order_repeats_and_placeholders(spark):
    df = spark.createDataFrame([("B|A|A",), ("A | B",), ("NA|NA",), (None,), ("",), ("NA",)], "c string")
    got = [r[0] for r in df.select(value_set("c")).collect()]
    assert got == [["A", "B"], ["A", "B"], [], [], [], []]


def test_sector_parity_counts(spark):
    cols = "login string, academic int, organization_company_academic string, organization_email_academic string, country_academic string"
    # The rebuilt table has a row for every profile, as attribution gives.
    rebuilt = spark.createDataFrame([("a", 1, "X|Y", None, "France"), ("b", 0, None, None, None), ("d", 0, None, None, None)], cols)
    stored = spark.createDataFrame(
        [("a", 1, "Y|X", "NA", "France"), ("b", 1, "NA|NA", None, None), ("b", 0, None, None, None), ("c", 1, "Z", None, None)],
        cols,
    )
    profiles = spark.createDataFrame([("a",), ("b",), ("d",)], "login string")
    got = {r["column"]: tuple(r)[2:] for r in sector_parity(rebuilt, stored, profiles, ["academic"]).collect()}
    # b's first stored row in column order is (b, 0, ...), equal to the rebuilt row.
    assert got["academic"] == (2, 2, 1.0, 1, 1)
    assert got["organization_company_academic"] == (2, 2, 1.0, 1, 1)
