"""Learned attribution jobs: sector from reviewed profiles, country from bio text.

Each job trains its model, saves it below the session's checkpoint folder for reuse (the path is
in the matching ``*_quality`` result), and returns the predictions.  The ``*_quality`` jobs report
held-out accuracy next to the majority-label baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorscope.jobs.common import Tables
from sectorscope.plans import classifiers, countries
from sectorscope.session import ensure_checkpoint_dir, scratch_path

QUALITY_SCHEMA = (
    "model string, model_path string, n_train bigint, n_test bigint, held_out_accuracy double, "
    "majority_share double, majority_label string"
)


def _quality(spark: SparkSession, model: str, path: str, ev: classifiers.Evaluation) -> DataFrame:
    row = (model, path, ev.n_train, ev.n_test, ev.accuracy, ev.baseline, ev.majority_label)
    return spark.createDataFrame([row], QUALITY_SCHEMA)


def _train_sectors(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    profiles = t.profiles()
    model, ev = classifiers.train_sector_classifier(profiles, t.text_labels().withColumnRenamed("label_id", "review_id"))
    path = scratch_path(spark, "sector-classifier")
    model.write().overwrite().save(path)
    return profiles, model, ev, path


def sector_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted sector and its probability for every profile, from a model taught by reviews."""
    profiles, model, _, _ = _train_sectors(spark, tables_dir)
    return classifiers.predict_sectors(model, profiles)


def sector_classifier_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the sector classifier against the majority-label share."""
    _, _, ev, path = _train_sectors(spark, tables_dir)
    return _quality(spark, "sector_classifier", path, ev)


def _train_bio(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    profiles = t.profiles()
    # The rule countries teach the model and pick the profiles to predict: computed once.
    ensure_checkpoint_dir(spark)
    rows = countries.attribute_countries(profiles, t.places(), t.email_domains()).checkpoint(eager=True)
    model, classes, ev = classifiers.train_bio_country_classifier(profiles, rows)
    path = scratch_path(spark, "bio-country-classifier")
    model.write().overwrite().save(path)
    return profiles, rows, model, classes, ev, path


def bio_country_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted country from bio text for profiles that location and email do not place."""
    profiles, rows, model, classes, _, _ = _train_bio(spark, tables_dir)
    return classifiers.predict_bio_countries(model, classes, profiles, rows)


def bio_country_classifier_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the country-from-bio classifier against the majority-country share."""
    *_, ev, path = _train_bio(spark, tables_dir)
    return _quality(spark, "bio_country_classifier", path, ev)
