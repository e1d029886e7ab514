"""Jobs over the stored prediction runs of February and March."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import monitoring
from churnkit.plans.inputs import read_source

EARLIER, LATER = "churn_predictions_feb", "churn_predictions_mar"

PREDICTION_DRIFT_SQL = f"""
WITH a AS (SELECT user_id, bool_or(churn_prediction = 1) AS p FROM {EARLIER} GROUP BY ALL),
b AS (SELECT user_id, bool_or(churn_prediction = 1) AS p FROM {LATER} GROUP BY ALL)
SELECT canal, country, count(*) AS users, count(*) FILTER (a.p != b.p) AS changed,
       count(*) FILTER (a.p != b.p) / count(*) AS changed_share
FROM (SELECT DISTINCT user_id, canal, country FROM {LATER}) JOIN a USING (user_id) JOIN b USING (user_id)
GROUP BY canal, country
"""


def _drift_sql(name: str, numeric: bool) -> str:
    share = lambda table, test: f"(SELECT count(*) FILTER ({name} {test} v) / count({name}) FROM {table})"
    test = "<=" if numeric else "="
    total = "max(d)" if numeric else "sum(d) / 2"
    return f"""
SELECT '{name}' AS input, (SELECT count(*) - count({name}) FROM {EARLIER}) AS earlier_nulls,
       (SELECT count(*) - count({name}) FROM {LATER}) AS later_nulls, {total} AS drift
FROM (SELECT abs({share(EARLIER, test)} - {share(LATER, test)}) AS d
      FROM (SELECT {name} AS v FROM {EARLIER} UNION SELECT {name} FROM {LATER}) WHERE v IS NOT NULL)
"""


INPUT_DRIFT_SQL = " UNION ALL ".join([_drift_sql(name, True) for name in monitoring.NUMERIC_INPUTS]
                                     + [_drift_sql(name, False) for name in monitoring.TEXT_INPUTS])

PREDICTION_OUTCOMES_SQL = f"""
WITH runs AS (SELECT 'feb' AS run, user_id, churn, churn_prediction FROM {EARLIER}
              UNION ALL SELECT 'mar', user_id, churn, churn_prediction FROM {LATER}),
p AS (SELECT run, user_id, CASE WHEN bool_or(churn_prediction = 1) THEN 1.0 ELSE 0.0 END AS churn_prediction
      FROM runs GROUP BY run, user_id HAVING NOT bool_or(churn = 1)),
u AS (SELECT id AS user_id, bool_or(churn) AS churned FROM shop_users GROUP BY id),
grid AS (SELECT * FROM (VALUES ('feb'), ('mar')) r(run), (VALUES (0.0), (1.0)) s(churn_prediction))
SELECT run, churn_prediction, count(user_id) AS users, count(*) FILTER (churned) AS churned,
       count(*) FILTER (churned) / nullif(count(user_id), 0) AS churn_rate
FROM grid LEFT JOIN (SELECT * FROM p JOIN u USING (user_id)) USING (run, churn_prediction)
GROUP BY run, churn_prediction
"""

CAMPAIGN_EMAILS_SQL = f"""
WITH a AS (SELECT id AS user_id, lower(trim(email)) AS email, try_strptime(last_activity_date, '%m-%d-%Y %H:%M:%S') AS seen_at
           FROM shop_users WHERE id IN (SELECT user_id FROM {LATER} WHERE churn_prediction = 1) AND trim(email) != ''),
newest AS (SELECT * FROM a QUALIFY rank() OVER (PARTITION BY user_id ORDER BY seen_at DESC NULLS LAST) = 1)
SELECT email, list_sort(list(DISTINCT user_id)) AS user_ids FROM newest GROUP BY email
"""


def compare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of users whose prediction changed between the runs, per channel and country."""
    return monitoring.prediction_drift(read_source(spark, data_dir, EARLIER), read_source(spark, data_dir, LATER))


def compare_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input moved between the runs, to tell when to train anew."""
    return monitoring.input_drift(read_source(spark, data_dir, EARLIER), read_source(spark, data_dir, LATER))


def compare_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether users predicted to churn have left more often since."""
    runs = {"feb": read_source(spark, data_dir, EARLIER), "mar": read_source(spark, data_dir, LATER)}
    return monitoring.prediction_outcomes(runs, read_source(spark, data_dir, "shop_users"))


def list_campaign_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom a retention campaign should email after the latest run."""
    return monitoring.campaign_emails(read_source(spark, data_dir, LATER), read_source(spark, data_dir, "shop_users"))
