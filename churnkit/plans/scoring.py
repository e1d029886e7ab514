"""Jobs that score the feature table with the fixed weights model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators.scoring import explain_scores, register_scoring_function, score_fixed
from churnkit.plans.features import CHURN_FEATURES_SQL, build_churn_features
from churnkit.plans.inputs import read_source
from churnkit.schemas import FEATURE_COLUMNS, SCORING_FIELDS
from churnkit.sources.tables import replace_table

PREDICTIONS_TABLE = "churn_predictions"
SCORING_FUNCTION = "predict_churn"

_NUMERIC_INPUTS = [f for f in SCORING_FIELDS if f not in ("user_id", "canal", "country", "platform")]
_CATEGORY_INPUTS = ["canal", "country", "platform"]

# Expected-result SQL (DuckDB): the linear score from the weights table, term by term.
_Z_SQL = " + ".join(
    ["(SELECT coalesce(sum(weight), 0) FROM churn_weights WHERE feature IS NULL)"]
    + [f"coalesce(f.{c} * (SELECT sum(weight) FROM churn_weights WHERE feature = '{c}' AND level IS NULL), 0)"
       for c in _NUMERIC_INPUTS]
    + [f"coalesce((SELECT sum(weight) FROM churn_weights WHERE feature = '{c}' AND level = f.{c}), 0)"
       for c in _CATEGORY_INPUTS]
)

SCORE_CHURN_FIXED_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}), z AS (SELECT f.*, {_Z_SQL} AS z FROM f)
SELECT CASE WHEN z >= 0 THEN 1.0 ELSE 0.0 END AS churn_prediction, {", ".join(FEATURE_COLUMNS)} FROM z
"""

CHURN_SCORE_FUNCTION_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}), z AS (SELECT f.*, {_Z_SQL} AS z FROM f)
SELECT user_id, CASE WHEN z >= 0 THEN 1.0 ELSE 0.0 END AS churn_prediction FROM z
"""


_INPUTS = sorted(_NUMERIC_INPUTS + _CATEGORY_INPUTS)
_ADDED_SQL = ", ".join(
    [f"coalesce(p.{c} * (SELECT sum(weight) FROM churn_weights WHERE feature = '{c}' AND level IS NULL), 0) AS {c}" for c in _NUMERIC_INPUTS]
    + [f"coalesce((SELECT sum(weight) FROM churn_weights WHERE feature = '{c}' AND level = p.{c}), 0) AS {c}" for c in _CATEGORY_INPUTS])
_EFFECTS_SQL = ", ".join(f"{{'less': -round({c} - avg({c}) OVER (), 9), 'name': '{c}'}}" for c in _INPUTS)

CHURN_REASONS_SQL = f"""
WITH a AS (SELECT p.user_id, {_ADDED_SQL} FROM churn_predictions_mar p),
e AS (SELECT user_id, (SELECT coalesce(sum(weight), 0) FROM churn_weights WHERE feature IS NULL) + {" + ".join(_INPUTS)} AS z,
             [{_EFFECTS_SQL}] AS effects FROM a)
SELECT user_id, 1 / (1 + exp(-z)) AS churn_probability,
       list_transform(list_sort(list_filter(effects, lambda x: x.less < -0.000001))[1:3], lambda x: x.name) AS reasons FROM e
"""


def score_with_fixed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every feature row with ``churn_weights`` and store ``churn_predictions``."""
    features = build_churn_features(spark, data_dir)
    weights = read_source(spark, data_dir, "churn_weights")
    return replace_table(score_fixed(features, weights), PREDICTIONS_TABLE)


def score_through_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``predict_churn(struct)`` and apply it in SQL to every feature row."""
    features = build_churn_features(spark, data_dir)
    weights = read_source(spark, data_dir, "churn_weights")
    register_scoring_function(spark, SCORING_FUNCTION, weights, features)
    fields = ", ".join(SCORING_FIELDS)
    return spark.sql(
        f"SELECT user_id, {SCORING_FUNCTION}(struct({fields})) AS churn_prediction FROM churn_features")


def name_churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each user of the last stored run is expected to churn: up to three inputs, for those who call them."""
    return explain_scores(read_source(spark, data_dir, "churn_predictions_mar"), read_source(spark, data_dir, "churn_weights"), _INPUTS)
