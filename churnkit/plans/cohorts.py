"""Dashboard view of sign-up cohorts, readable from every session of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.plans.cleaning import CLEAN_ORDERS_SQL, CLEAN_USERS_SQL, build_silver_orders, build_silver_users
from churnkit.sources.tables import publish_shared_view

# The month is taken in UTC whatever the reading session's time zone.
COHORT_VIEW_SPARK_SQL = """
WITH members AS (
  SELECT trunc(date_from_unix_date(CAST(floor(unix_seconds(creation_date) / 86400) AS INT)), 'MM') AS signup_month,
         country, user_id, max(coalesce(churn = 1, false)) AS churned
  FROM silver_users WHERE user_id IS NOT NULL GROUP BY 1, 2, 3),
spending AS (SELECT user_id, sum(amount) AS amount FROM silver_orders WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT signup_month, country, count(*) AS users, count_if(churned) AS churned, count(spending.user_id) AS buyers,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount
FROM members LEFT JOIN spending ON members.user_id = spending.user_id
GROUP BY signup_month, country
"""

COHORT_REPORT_SQL = f"""
WITH u AS (SELECT DISTINCT CAST(date_trunc('month', creation_date) AS DATE) AS signup_month, country, user_id
           FROM ({CLEAN_USERS_SQL}) WHERE user_id IS NOT NULL),
gone AS (SELECT DISTINCT CAST(date_trunc('month', creation_date) AS DATE) AS signup_month, country, user_id, true AS churned
         FROM ({CLEAN_USERS_SQL}) WHERE churn = 1),
o AS (SELECT user_id, sum(amount) AS amount FROM ({CLEAN_ORDERS_SQL}) GROUP BY user_id)
SELECT u.signup_month, u.country, count(*) AS users, count(gone.churned) AS churned, count(o.user_id) AS buyers,
       CAST(coalesce(sum(o.amount), 0) AS BIGINT) AS total_amount
FROM u LEFT JOIN o ON u.user_id = o.user_id
LEFT JOIN gone ON u.user_id = gone.user_id AND u.country IS NOT DISTINCT FROM gone.country
              AND u.signup_month IS NOT DISTINCT FROM gone.signup_month
GROUP BY u.signup_month, u.country
"""


def publish_cohort_report(spark: SparkSession, data_dir: str, schema: str = "default") -> DataFrame:
    """Store the cleaned users and orders, and publish view ``cohort_report`` over them in ``schema``.

    It holds users, buyers, spending and churn per sign-up month and country, from
    the tables' current rows: sessions that are already open see a replaced table at their next read.
    """
    build_silver_users(spark, data_dir)
    build_silver_orders(spark, data_dir)
    return publish_shared_view(spark, f"{schema}.cohort_report", COHORT_VIEW_SPARK_SQL)
