"""Fixed-weight scoring three ways, and the trained classifier's quality and persistence."""

import math
import random

import pytest
from churnkit.operators.scoring import register_scoring_function, score_fixed
from churnkit.schemas import SCORING_FIELDS
from churnkit.plans.modeling import retrain_monthly
from churnkit.session import new_run_dir

WEIGHTS = [
    ("intercept", None, None, -0.5), ("age_group", "age_group", None, 0.2), ("gender", "gender", None, -0.4),
    ("order_count", "order_count", None, 0.1), ("canal=PHONE", "canal", "PHONE", 0.7),
    ("country=USA", "country", "USA", 0.9), ("platform=ios", "platform", "ios", 0.3),
    ("platform=o'dd", "platform", "o'dd", 5.0),
]
FEATURE_SCHEMA = ("user_id string, age_group int, canal string, country string, gender int, order_count bigint, "
                  "total_amount bigint, total_item bigint, platform string, event_count bigint, session_count bigint, "
                  "days_since_creation int, days_since_last_activity int, days_last_event int, churn int")


def brute_force(row):
    w = {(f, lv): wt for _, f, lv, wt in WEIGHTS}
    z = w[(None, None)]
    for f in ("age_group", "gender", "order_count"):
        z += (row[f] or 0) * w[(f, None)] if row[f] is not None else 0.0
    for f in ("canal", "country", "platform"):
        z += w.get((f, row[f]), 0.0) if row[f] is not None else 0.0
    return 1.0 if z >= 0 else 0.0


def make_rows(n, seed=3):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        age = rng.choice([None] + list(range(11)))
        gender = rng.choice([0, 1, None])
        canal = rng.choice(["WEBAPP", "PHONE", "MOBILE", None, "webapp"])
        country = rng.choice(["FR", "USA", "SPAIN"])
        platform = rng.choice(["ios", "android", "other", None, "iOS", "o'dd"])
        orders = rng.randint(1, 8)
        signal = 0.4 * (age or 0) - 1.2 * (gender or 0) + (1.5 if country == "USA" else 0) - 0.3 * orders
        churn = 1 if signal + rng.gauss(0, 1) > -0.5 else 0
        out.append((f"u{i}", age, canal, country, gender, orders, orders * 30, orders * 2, platform,
                    orders * 4, orders, rng.randint(0, 700), rng.randint(0, 31), rng.randint(0, 45), churn))
    return out


@pytest.fixture(scope="module")
def features(spark):
    return spark.createDataFrame(make_rows(1500), FEATURE_SCHEMA)


def test_fixed_scores_match_brute_force(spark, features):
    weights = spark.createDataFrame(WEIGHTS, "term string, feature string, level string, weight double")
    got = {r["user_id"]: r["churn_prediction"] for r in score_fixed(features, weights).collect()}
    expected = {r["user_id"]: brute_force(r) for r in features.collect()}
    assert got == expected
    register_scoring_function(spark, "predict_test", weights, features)
    features.createOrReplaceTempView("scoring_input")
    sql = spark.sql(f"SELECT user_id, predict_test(struct({', '.join(SCORING_FIELDS)})) AS p FROM scoring_input")
    assert {r["user_id"]: r["p"] for r in sql.collect()} == expected


def test_table_and_function_agree_on_many_terms(spark):
    """50,000 levels of one category; neither way of scoring has a limit."""
    weights = spark.range(50_000).selectExpr("concat('l', id) AS term", "'canal' AS feature", "concat('level ', id) AS level", "id % 7 - 3.0D AS weight")
    weights = weights.unionByName(spark.createDataFrame([("i", None, None, 0.5), ("n", "gender", None, -1.0)], "term string, feature string, level string, weight double"))
    rows = spark.range(60_000).selectExpr("concat('u', id) AS user_id", "concat('level ', id) AS canal", "CAST(id % 2 AS INT) AS gender")
    scored = score_fixed(rows, weights)
    register_scoring_function(spark, "predict_many", weights, rows, ["user_id", "canal", "gender"])
    scored.createOrReplaceTempView("scored_many")
    row = spark.sql("""SELECT count(*) AS n, count_if(churn_prediction != predict_many(struct(user_id, canal, gender))) AS differ,
        count_if(churn_prediction != IF(0.5 - gender + IF(substr(canal, 7) < 50000, substr(canal, 7) % 7 - 3, 0) >= 0, 1, 0)) AS wrong FROM scored_many""").first()
    assert tuple(row) == (60_000, 0, 0)


def test_monthly_retraining_publishes_and_scores_every_row(spark, test_data):
    folder = new_run_dir(spark, "monthly-test")
    runs = [retrain_monthly(spark, f"{test_data}/sf0.001", folder, budget_seconds=0) for _ in range(2)]
    assert [{r["model_version"] for r in run.collect()} for run in runs] == [{1}, {2}]
    assert runs[1].count() == spark.table("churn_features").count()
    assert runs[1].where("churn_probability NOT BETWEEN 0 AND 1 OR churn_prediction NOT IN (0, 1)").count() == 0
