"""Jobs that run the data checks of the cleaned tables and store their violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import quality
from churnkit.operators.clean import clean_orders, clean_users
from churnkit.plans.cleaning import CLEAN_ORDERS_SQL, CLEAN_USERS_SQL
from churnkit.plans.inputs import read_source
from churnkit.sources.tables import replace_table

QUARANTINE_TABLE = "quarantine_negative_totals"

# Expected-result SQL (DuckDB) of each check over the raw tables.
USER_ID_UNIQUE_SQL = f"""
SELECT user_id, count(*) AS n_records FROM ({CLEAN_USERS_SQL}) u
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
"""

USER_ID_NOT_NULL_SQL = f"SELECT * FROM ({CLEAN_USERS_SQL}) u WHERE user_id IS NULL"

CHURN_ACCEPTED_SQL = f"""
SELECT churn, count(*) AS n_records FROM ({CLEAN_USERS_SQL}) u
WHERE churn IS NOT NULL AND churn NOT IN (0, 1) GROUP BY churn
"""

ORDER_ID_UNIQUE_SQL = f"""
SELECT order_id, count(*) AS n_records FROM ({CLEAN_ORDERS_SQL}) o
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

ORDER_USER_EXISTS_SQL = f"""
SELECT o.user_id FROM ({CLEAN_ORDERS_SQL}) o
WHERE o.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({CLEAN_USERS_SQL}) u WHERE u.user_id = o.user_id)
"""

USER_TOTAL_NONNEGATIVE_SQL = f"""
SELECT user_id, CAST(sum(amount) AS BIGINT) AS total_amount FROM ({CLEAN_ORDERS_SQL}) o
GROUP BY user_id HAVING NOT (sum(amount) >= 0)
"""

CHECK_SUMMARY_SQL = f"""
SELECT 'unique_user_id' AS "check", count(*) AS failures FROM ({USER_ID_UNIQUE_SQL})
UNION ALL SELECT 'not_null_user_id', count(*) FROM ({USER_ID_NOT_NULL_SQL})
UNION ALL SELECT 'accepted_values_churn', count(*) FROM ({CHURN_ACCEPTED_SQL})
UNION ALL SELECT 'unique_order_id', count(*) FROM ({ORDER_ID_UNIQUE_SQL})
UNION ALL SELECT 'relationships_order_user_id', count(*) FROM ({ORDER_USER_EXISTS_SQL})
UNION ALL SELECT 'orders_amount_above_zero', count(*) FROM ({USER_TOTAL_NONNEGATIVE_SQL})
"""
DATA_CHECK_SUMMARY_SQL = f"""
SELECT "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM ({CHECK_SUMMARY_SQL})
"""


def _users(spark, data_dir):
    return clean_users(read_source(spark, data_dir, "shop_users"))


def _orders(spark, data_dir):
    return clean_orders(read_source(spark, data_dir, "shop_orders"))


def find_duplicate_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned user ids held by more than one row."""
    return quality.check_unique(_users(spark, data_dir), "user_id")


def find_null_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned user rows without an id."""
    return quality.check_not_null(_users(spark, data_dir), "user_id")


def find_bad_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn labels other than 0 and 1, with counts."""
    return quality.check_accepted_values(_users(spark, data_dir), "churn", [0, 1])


def find_duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null order ids held by more than one row."""
    return quality.check_unique(_orders(spark, data_dir), "order_id")


def find_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose non-null user id matches no cleaned user."""
    return quality.check_relationship(_orders(spark, data_dir), "user_id", _users(spark, data_dir), "user_id")


def find_negative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users (null-user group included) whose summed order amount is negative."""
    return quality.check_group_total(_orders(spark, data_dir), "user_id", "amount", 0)


def quarantine(violations: DataFrame, table: str = QUARANTINE_TABLE) -> DataFrame:
    """Store a check's violations as a table, replacing an earlier copy."""
    return replace_table(violations, table)


def quarantine_negative_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the negative-total violations as ``quarantine_negative_totals``."""
    return quarantine(find_negative_totals(spark, data_dir))


def run_all_checks(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Run the six checks, store the negative totals, and report failures per check."""
    checks = quality.shop_checks(users, orders)
    checks["orders_amount_above_zero"] = quarantine(checks["orders_amount_above_zero"])
    return quality.summarize_checks(checks)


def summarize_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check report of the cleaned source tables."""
    return run_all_checks(_users(spark, data_dir), _orders(spark, data_dir))
