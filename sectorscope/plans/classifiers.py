"""Learned attribution: a sector classifier taught by review labels, and a country-from-bio
classifier taught by the countries that location and email already give.

Both are Spark ML pipelines over built-in expressions: text is cut into prefixed word tokens by
the same JVM-side tokenizer the dictionary matching uses, hashed into a sparse vector
(``HashingTF``, no vocabulary to collect), and fed to a distributed learner (multinomial logistic
regression, or naive Bayes, whose training is one aggregation).  Scoring is a map-only transform
of every profile.  The held-out fifth is chosen by a hash of the login and a seed, so a run is
repeatable and needs no shuffle to split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.text import as_col, email_domain, tokens
from sectorscope.session import ensure_checkpoint_dir

SECTOR_LABELS = ["academic", "business", "government", "nonprofit", "none"]
SEED = 42
HELD_OUT_FOLDS = 5


@dataclass
class Evaluation:
    """Held-out quality of a trained model."""

    n_train: int
    n_test: int
    accuracy: float | None
    baseline: float | None
    majority_label: str | None


def held_out(key: str | Column, seed: int = SEED, folds: int = HELD_OUT_FOLDS) -> Column:
    """True for the fold of rows kept out of training: one in ``folds`` by a hash of the key."""
    return F.pmod(F.xxhash64(as_col(key), F.lit(seed)), F.lit(folds)) == 0


def prefixed(tokens_col: Column, prefix: str) -> Column:
    return F.transform(F.coalesce(tokens_col, F.array().cast("array<string>")), lambda t: F.concat(F.lit(prefix), t))


def profile_terms(profiles: DataFrame) -> Column:
    """Word features of a profile: company, bio, location words, and the email domain's labels.

    Each source keeps its own prefix, so 'berlin' in a location and in a bio are two features.
    """
    domain = email_domain("author_email")
    labels = F.split(domain, r"\.")
    domain_terms = F.concat(
        prefixed(F.when(domain.isNotNull(), F.array(domain)), "d="),
        prefixed(labels, "dl="),
    )
    return F.concat(
        prefixed(tokens("company"), "c="),
        prefixed(tokens("bio"), "b="),
        prefixed(tokens("location"), "l="),
        domain_terms,
    )


def latest_review_labels(reviews: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(login, label)``: the sector of each reviewed profile's latest review, as a label index.

    Latest = largest ``reviewed_at``, ties by largest ``review_id``.  Logins not in the profiles
    are left out.
    """
    w = Window.partitionBy("login").orderBy(F.col("reviewed_at").desc(), F.col("review_id").desc())
    latest = reviews.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    codes = F.array(*[F.lit(s) for s in SECTOR_LABELS])
    return (
        latest.join(profiles.select("login"), "login", "left_semi")
        .select("login", (F.array_position(codes, F.col("sector")) - 1).cast("double").alias("label"))
        .where(F.col("label") >= 0)
    )


def sector_features(profiles: DataFrame) -> DataFrame:
    return profiles.select(
        "login",
        profile_terms(profiles).alias("terms"),
        F.log1p(F.coalesce(F.col("followers"), F.lit(0)).cast("double")).alias("log_followers"),
        F.log1p(F.coalesce(F.col("public_repos"), F.lit(0)).cast("double")).alias("log_repos"),
    )


def sector_pipeline(num_features: int = 1 << 16, reg: float = 0.5) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features, binary=True),
            VectorAssembler(inputCols=["tf", "log_followers", "log_repos"], outputCol="features"),
            LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=30),
        ]
    )


def _evaluate(predictions: DataFrame, label_names: Column) -> tuple[float | None, float | None, str | None, int]:
    """Accuracy, majority share and majority label of held-out predictions (one small aggregation)."""
    counts = predictions.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("hit")
    )
    rows = counts.collect()  # one row per class: a handful
    n = sum(r["n"] for r in rows)
    if n == 0:
        return None, None, None, 0
    top = max(rows, key=lambda r: (r["n"], -r["label"]))
    names = predictions.sparkSession.range(1).select(label_names.alias("names")).first()["names"]
    return sum(r["hit"] for r in rows) / n, top["n"] / n, names[int(top["label"])], n


def train_sector_classifier(profiles: DataFrame, reviews: DataFrame, seed: int = SEED) -> tuple[PipelineModel, Evaluation]:
    """Fit on four fifths of the labelled profiles; evaluate on the held-out fifth."""
    # Written once to the shared checkpoint folder: the fit, the held-out score and the count all
    # read it, instead of each repeating the review window and the profile join.
    ensure_checkpoint_dir(profiles.sparkSession)
    labelled = latest_review_labels(reviews, profiles).join(sector_features(profiles), "login").checkpoint(eager=True)
    test_flag = held_out("login", seed)
    train, test = labelled.where(~test_flag), labelled.where(test_flag)
    model = sector_pipeline().fit(train)
    accuracy, baseline, majority, n_test = _evaluate(
        model.transform(test), F.array(*[F.lit(s) for s in SECTOR_LABELS])
    )
    return model, Evaluation(train.count(), n_test, accuracy, baseline, majority)


def predict_sectors(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """``(login, predicted_sector, score)`` for every profile; score = probability of that sector."""
    codes = F.array(*[F.lit(s) for s in SECTOR_LABELS])
    scored = model.transform(sector_features(profiles))
    return scored.select(
        "login",
        F.element_at(codes, F.col("prediction").cast("int") + 1).alias("predicted_sector"),
        F.array_max(vector_to_array("probability")).alias("score"),
    )


# ---- country from bio -------------------------------------------------------------------------

TEACHING_SOURCES = ["location", "email"]


def rule_countries(country_rows: DataFrame) -> DataFrame:
    """``(login, countries)``: distinct countries that location and email give each login."""
    return (
        country_rows.where(F.col("source").isin(TEACHING_SOURCES))
        .groupBy("login")
        .agg(F.array_sort(F.collect_set("country")).alias("countries"))
    )


def bio_features(profiles: DataFrame) -> DataFrame:
    return profiles.select("login", tokens("bio").alias("terms")).where(F.size("terms") > 0)


def bio_pipeline(num_features: int = 1 << 16, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
            NaiveBayes(modelType="multinomial", smoothing=smoothing),
        ]
    )


def train_bio_country_classifier(
    profiles: DataFrame, country_rows: DataFrame, seed: int = SEED
) -> tuple[PipelineModel, list[str], Evaluation]:
    """Fit on profiles with one rule country and a bio; evaluate on a held-out fifth of them.

    Profiles whose location and email name several different countries are ambiguous teachers and
    are left out of training.  Classes are the teaching countries, indexed in code-point order.
    """
    known = rule_countries(country_rows).where(F.size("countries") == 1).select(
        "login", F.element_at("countries", 1).alias("country")
    )
    ensure_checkpoint_dir(profiles.sparkSession)
    labelled = known.join(bio_features(profiles), "login").checkpoint(eager=True)
    classes = [r["country"] for r in labelled.select("country").distinct().orderBy("country").collect()]
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("country")) - 1
    labelled = labelled.withColumn("label", index.cast("double"))
    test_flag = held_out("login", seed)
    train, test = labelled.where(~test_flag), labelled.where(test_flag)
    model = bio_pipeline().fit(train)
    accuracy, baseline, majority, n_test = _evaluate(model.transform(test), F.array(*[F.lit(c) for c in classes]))
    return model, classes, Evaluation(train.count(), n_test, accuracy, baseline, majority)


def predict_bio_countries(model: PipelineModel, classes: list[str], profiles: DataFrame, country_rows: DataFrame) -> DataFrame:
    """``(login, predicted_country, score)`` for profiles with a bio but no location or email country."""
    placed = country_rows.where(F.col("source").isin(TEACHING_SOURCES)).select("login")
    unplaced = bio_features(profiles).join(placed, "login", "left_anti")
    names = F.array(*[F.lit(c) for c in classes])
    return model.transform(unplaced).select(
        "login",
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_country"),
        F.array_max(vector_to_array("probability")).alias("score"),
    )
