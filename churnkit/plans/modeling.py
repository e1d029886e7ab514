"""Jobs that train, reuse, evaluate and apply the churn classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import model as ml
from churnkit.plans.features import CHURN_FEATURES_SQL, build_churn_features
from churnkit.schemas import FEATURE_COLUMNS
from churnkit.session import work_root
from churnkit.sources.model_versions import ModelVersions
from churnkit.sources.tables import replace_table

PREDICTIONS_TABLE = "churn_predictions"

TRAINING_SET_SQL = f"""
SELECT user_id, canal, country, gender, age_group, churn, order_count, total_amount, total_item,
       platform, event_count, session_count, days_since_creation, days_since_last_activity, days_last_event
FROM ({CHURN_FEATURES_SQL}) f
"""


def default_model_path(spark: SparkSession) -> str:
    """Where the shop's churn model is kept: a fixed place in the shared work folder."""
    return f"{work_root(spark)}/models/churn_model"


def select_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped training set drawn from the feature table."""
    return ml.training_set(build_churn_features(spark, data_dir), ml.DEFAULT_MAX_ROWS)


def train_and_save_model(spark: SparkSession, data_dir: str, seed: int = 0,
                         budget_seconds: float = ml.DEFAULT_BUDGET_SECONDS, path: str | None = None) -> DataFrame:
    """Train on the capped training set, publish the best model where scoring looks for it, and score every feature row."""
    features = build_churn_features(spark, data_dir)
    trained = ml.train_churn_model(ml.training_set(features, ml.DEFAULT_MAX_ROWS, seed), seed, budget_seconds)
    ModelVersions(spark, path or default_model_path(spark)).publish(trained.model)
    scored = ml.predict(trained.model, features)
    return scored.select("user_id", "churn", "churn_prediction", "churn_probability")


def load_or_train_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Reuse the saved model or train one; report which, and how many rows it scored."""
    features = build_churn_features(spark, data_dir)
    model, source = ml.load_or_train(path or default_model_path(spark), ml.training_set(features))
    scored = ml.predict(model, features)
    return scored.agg(F.count(F.lit(1)).alias("rows_scored")).select(
        F.lit(source).alias("source"), F.col("rows_scored").cast("bigint"))


def score_with_model(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Score every feature row with the saved (or newly trained) model; store ``churn_predictions``."""
    features = build_churn_features(spark, data_dir)
    model, _ = ml.load_or_train(path or default_model_path(spark), ml.training_set(features))
    scored = ml.predict(model, features)
    return replace_table(scored.select("churn_prediction", *FEATURE_COLUMNS), PREDICTIONS_TABLE)


def retrain_monthly(spark: SparkSession, data_dir: str, path: str | None = None, seed: int = 0,
                    budget_seconds: float = ml.DEFAULT_BUDGET_SECONDS) -> DataFrame:
    """Train on every labelled feature row, publish the next model version, and store each row's prediction from it.

    ``path`` is the folder of the model's versions.  The version is published only
    once it is saved in full, and the predictions come from the published version as loaded back.
    """
    features = build_churn_features(spark, data_dir)
    versions = ModelVersions(spark, path or default_model_path(spark))
    number = versions.publish(ml.train_churn_model(ml.training_set(features, None), seed, budget_seconds).model)
    scored = ml.predict(versions.load(number), features)
    return replace_table(scored.select("user_id", "churn", "churn_prediction", "churn_probability",
                                       F.lit(number).alias("model_version")), PREDICTIONS_TABLE)


def evaluate_model(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Held-out quality of the classifier trained on the uncapped training set."""
    features = build_churn_features(spark, data_dir)
    return ml.evaluate_holdout(ml.training_set(features, None), seed)
