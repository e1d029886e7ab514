"""Scoring with a fixed logistic churn model stored as a weights table.

The weights table has one row per term: the intercept (no feature), a numeric
term (a feature, no level) or a category term (a feature and the level it
matches).  The score is one SQL expression, whatever the number of terms: the
intercept and each column's numeric weight stand in it as numbers, and the weight of a
category's level is looked up in the weights table, which Spark runs as a join.  The SQL scoring
function returns the same expression, so both give identical values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.schemas import SCORING_FIELDS

CARRIED_ONLY = {"user_id"}


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def contributions_sql(weights: DataFrame, columns: list[str], row: str, terms: str) -> dict[str | None, str]:
    """SQL of what each column adds to the linear score, and the intercept under None; null and unknown values add 0.

    ``row`` names the row or struct that holds ``columns``, and ``terms`` the
    weights table in SQL.  Only totals per column are read here.
    """
    inputs = [c for c in columns if c not in CARRIED_ONLY]
    usable = weights.where(F.col("weight").isNotNull() & (F.col("feature").isNull() | F.col("feature").isin(inputs)))
    by_level = (F.col("feature").isNotNull() & F.col("level").isNotNull()).alias("by_level")
    totals = usable.groupBy("feature", by_level).agg(F.sum("weight").alias("weight")).collect()
    parts: dict[str | None, list[str]] = {}
    for total in sorted(totals, key=lambda t: (t["feature"] or "", t["by_level"])):
        feature, value = total["feature"], f"{row}.`{total['feature']}`"
        if feature is None:
            part = _sql_double(total["weight"])
        elif total["by_level"]:
            part = (f"coalesce((SELECT sum(weight) FROM {terms} AS t WHERE t.feature = {_sql_string(feature)} "
                    f"AND t.level = CAST({value} AS STRING)), CAST(0 AS DOUBLE))")
        else:
            part = f"coalesce(CAST({value} AS DOUBLE) * {_sql_double(total['weight'])}, CAST(0 AS DOUBLE))"
        parts.setdefault(feature, []).append(part)
    return {feature: " + ".join(found) for feature, found in parts.items()}


def prediction_sql(weights: DataFrame, columns: list[str], row: str, terms: str) -> str:
    """SQL of the predicted class: 1.0 when the linear score is at least 0, else 0.0 (see :func:`contributions_sql`)."""
    score = " + ".join(contributions_sql(weights, columns, row, terms).values()) or "0"
    return f"CASE WHEN {score} >= 0 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END"


def score_fixed(features: DataFrame, weights: DataFrame) -> DataFrame:
    """``churn_prediction`` (1.0 when the linear score is at least 0) ahead of every feature column."""
    prediction = prediction_sql(weights, features.columns, "f", "{terms}")
    return features.sparkSession.sql(f"SELECT {prediction} AS churn_prediction, f.* FROM {{features}} AS f", features=features, terms=weights)


def register_scoring_function(spark: SparkSession, name: str, weights: DataFrame, features: DataFrame,
                              fields: list[str] = SCORING_FIELDS) -> str:
    """Register SQL function ``name(struct) -> double`` returning the fixed model's class.

    The struct carries ``fields`` typed as in ``features``.  The function looks
    levels up in the session view ``<name>_terms``, which holds ``weights``.
    """
    weights.createOrReplaceTempView(f"{name}_terms")
    types = {f.name: f.dataType.simpleString() for f in features.schema.fields}
    struct_type = ", ".join(f"`{f}`: {types[f]}" for f in fields)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRUCT<{struct_type}>) "
        f"RETURNS DOUBLE RETURN {prediction_sql(weights, fields, 's', f'`{name}_terms`')}"
    )
    return name


def explain_scores(rows: DataFrame, weights: DataFrame, inputs: list[str], most: int = 3, least_effect: float = 1e-6) -> DataFrame:
    """Every row's ``user_id``, ``churn_probability`` and ``reasons``: the inputs that raise its score most above the average.

    An input's effect is what it adds to the linear score, less the mean of that over
    all rows.  Up to ``most`` inputs with an effect above ``least_effect`` are named, the
    greatest first, equal ones by name.
    """
    parts = contributions_sql(weights, inputs, "f", "{terms}")
    intercept = parts.pop(None, "CAST(0 AS DOUBLE)")
    columns = ", ".join(["f.user_id", f"{intercept} AS `_intercept`", *[f"{sql} AS `{name}`" for name, sql in parts.items()]])
    added = rows.sparkSession.sql(f"SELECT {columns} FROM {{rows}} AS f", rows=rows, terms=weights)
    if parts:
        means = added.agg(*[F.avg(f"`{name}`").alias(name) for name in parts]).first()
    # Rounding keeps the order of equal effects free of the last digits of sums.
    effects = [F.struct((-F.round(F.col(f"`{name}`") - F.lit(means[name] or 0.0), 9)).alias("less"), F.lit(name).alias("name")) for name in parts]
    found = F.filter(F.array(*effects), lambda e: e["less"] < -least_effect) if parts else F.array().cast("array<struct<less:double,name:string>>")
    score = sum((F.col(f"`{name}`") for name in parts), F.col("_intercept"))
    return added.select("user_id", (1 / (1 + F.exp(-score))).alias("churn_probability"), F.slice(F.array_sort(found), 1, most)["name"].alias("reasons"))
