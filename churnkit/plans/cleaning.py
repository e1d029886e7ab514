"""Jobs that build the cleaned (silver) tables from the raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators.clean import clean_events, clean_orders, clean_users
from churnkit.plans.inputs import read_source
from churnkit.sources.tables import replace_table

# Expected-result SQL (DuckDB) for the cleaned tables over the raw tables.
TITLE_CASE_SQL = "array_to_string(list_transform(string_split({c}, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ')"

CLEAN_USERS_SQL = f"""
SELECT id AS user_id,
       sha1(email) AS email,
       try_strptime(creation_date, '%m-%d-%Y %H:%M:%S') AS creation_date,
       try_strptime(last_activity_date, '%m-%d-%Y %H:%M:%S') AS last_activity_date,
       {TITLE_CASE_SQL.format(c='firstname')} AS firstname,
       {TITLE_CASE_SQL.format(c='lastname')} AS lastname,
       address, canal, country,
       CAST(trunc(gender) AS INTEGER) AS gender,
       CAST(trunc(age_group) AS INTEGER) AS age_group,
       CAST(churn AS INTEGER) AS churn
FROM shop_users
"""

CLEAN_ORDERS_SQL = """
SELECT CAST(trunc(amount) AS INTEGER) AS amount,
       id AS order_id,
       user_id,
       CAST(trunc(item_count) AS INTEGER) AS item_count,
       try_strptime(transaction_date, '%m-%d-%Y %H:%M:%S') AS creation_date
FROM shop_orders
"""

CLEAN_EVENTS_SQL = """
SELECT user_id, session_id, event_id, "date", platform, action, url FROM app_events
"""


def build_silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``shop_users`` and store it as table ``silver_users``."""
    return replace_table(clean_users(read_source(spark, data_dir, "shop_users")), "silver_users")


def build_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ``shop_orders`` and store it as table ``silver_orders``."""
    return replace_table(clean_orders(read_source(spark, data_dir, "shop_orders")), "silver_orders")


def build_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the event columns of ``app_events`` and store them as table ``silver_events``."""
    return replace_table(clean_events(read_source(spark, data_dir, "app_events")), "silver_events")
