"""Jobs that build per-user statistics and the churn feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.functions import as_of_sql
from churnkit.operators import features as feat
from churnkit.operators.clean import clean_events, clean_orders, clean_users
from churnkit.plans.cleaning import (CLEAN_EVENTS_SQL, CLEAN_ORDERS_SQL, CLEAN_USERS_SQL, build_silver_events,
                                     build_silver_orders, build_silver_users)
from churnkit.plans.inputs import cleaned_inputs, read_source
from churnkit.schemas import REFERENCE_TIME
from churnkit.sources.tables import publish_view, replace_table

# Expected-result SQL (DuckDB) for the statistics and features over the raw tables.
ORDER_STATS_SQL = f"""
SELECT user_id,
       count(*) AS order_count,
       CAST(sum(amount) AS BIGINT) AS total_amount,
       CAST(sum(item_count) AS BIGINT) AS total_item,
       max(creation_date) AS last_transaction
FROM ({CLEAN_ORDERS_SQL}) o
GROUP BY user_id
"""

EVENT_STATS_SQL = f"""
SELECT user_id,
       max(platform) AS platform,
       count(*) AS event_count,
       count(DISTINCT session_id) AS session_count,
       max(try_strptime("date", '%m-%d-%Y %H:%M:%S')) AS last_event
FROM ({CLEAN_EVENTS_SQL}) e
GROUP BY user_id
"""

CHURN_FEATURES_SQL = f"""
WITH u AS ({CLEAN_USERS_SQL}), os AS ({ORDER_STATS_SQL}), es AS ({EVENT_STATS_SQL})
SELECT u.user_id, u.email, u.creation_date, u.last_activity_date, u.firstname, u.lastname,
       u.address, u.canal, u.country, u.gender, u.age_group, u.churn,
       os.order_count, os.total_amount, os.total_item, os.last_transaction,
       es.platform, es.event_count, es.session_count, es.last_event,
       CAST(date_diff('day', CAST(u.creation_date AS DATE), DATE '2026-04-01') AS INTEGER) AS days_since_creation,
       CAST(date_diff('day', CAST(u.last_activity_date AS DATE), DATE '2026-04-01') AS INTEGER) AS days_since_last_activity,
       CAST(date_diff('day', CAST(es.last_event AS DATE), DATE '2026-04-01') AS INTEGER) AS days_last_event
FROM u
JOIN os ON u.user_id = os.user_id
JOIN es ON u.user_id = es.user_id
"""

UNSCORED_USERS_SQL = """
WITH ids AS (SELECT DISTINCT id AS user_id FROM shop_users),
flags AS (
  SELECT user_id,
         coalesce(user_id IN (SELECT user_id FROM shop_orders WHERE user_id IS NOT NULL), false) AS has_orders,
         coalesce(user_id IN (SELECT user_id FROM app_events WHERE user_id IS NOT NULL), false) AS has_events
  FROM ids)
SELECT user_id, has_orders, has_events FROM flags WHERE NOT (has_orders AND has_events)
"""

ORDER_COUNT_HISTOGRAM_SQL = """
WITH v AS (SELECT user_id, count(*) AS c FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id),
b AS (SELECT min(c) AS lo, max(c) AS hi FROM v),
x AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(30, (c - lo) * 30 // (hi - lo) + 1) END AS bin FROM v, b),
n AS (SELECT bin, count(*) AS users FROM x GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin,
       b.lo + (g.bin - 1) * ((b.hi - b.lo) / 30.0) AS "lower",
       b.lo + g.bin * ((b.hi - b.lo) / 30.0) AS "upper",
       CAST(coalesce(n.users, 0) AS BIGINT) AS users
FROM g CROSS JOIN b LEFT JOIN n ON g.bin = n.bin
ORDER BY g.bin
"""

# Spark SQL of the feature query over the stored cleaned tables, published as a view.
# As in the DataFrame version, events are reduced to (user, platform) pairs by a
# hash aggregate before the platform is chosen.
FEATURES_VIEW_SPARK_SQL = """
WITH os AS (
  SELECT user_id, count(1) AS order_count, CAST(sum(amount) AS BIGINT) AS total_amount,
         CAST(sum(item_count) AS BIGINT) AS total_item, max(creation_date) AS last_transaction
  FROM silver_orders WHERE user_id IS NOT NULL GROUP BY user_id),
ep AS (
  SELECT user_id, max(CASE WHEN n > 0 THEN platform END) AS platform
  FROM (SELECT user_id, platform, count(1) AS n FROM silver_events WHERE user_id IS NOT NULL
        GROUP BY user_id, platform)
  GROUP BY user_id),
ec AS (
  SELECT user_id, count(1) AS event_count, count(DISTINCT session_id) AS session_count,
         max(try_to_timestamp(concat(`date`, ' +0000'), 'MM-dd-yyyy HH:mm:ss Z')) AS last_event
  FROM silver_events WHERE user_id IS NOT NULL GROUP BY user_id),
es AS (SELECT ec.user_id, ep.platform, ec.event_count, ec.session_count, ec.last_event
       FROM ec JOIN ep ON ec.user_id = ep.user_id)
SELECT u.user_id, u.email, u.creation_date, u.last_activity_date, u.firstname, u.lastname,
       u.address, u.canal, u.country, u.gender, u.age_group, u.churn,
       os.order_count, os.total_amount, os.total_item, os.last_transaction,
       es.platform, es.event_count, es.session_count, es.last_event,
       CAST(floor({ref} / 86400) - floor(unix_seconds(u.creation_date) / 86400) AS INT) AS days_since_creation,
       CAST(floor({ref} / 86400) - floor(unix_seconds(u.last_activity_date) / 86400) AS INT) AS days_since_last_activity,
       CAST(floor({ref} / 86400) - floor(unix_seconds(es.last_event) / 86400) AS INT) AS days_last_event
FROM silver_users u
JOIN os ON u.user_id = os.user_id
JOIN es ON u.user_id = es.user_id
"""


def build_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user order statistics of the cleaned ``shop_orders``."""
    return feat.order_stats(clean_orders(read_source(spark, data_dir, "shop_orders")))


def build_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user event statistics of the cleaned ``app_events``."""
    return feat.event_stats(clean_events(read_source(spark, data_dir, "app_events")))


def build_churn_features(spark: SparkSession, data_dir: str, as_of=REFERENCE_TIME) -> DataFrame:
    """Build the churn feature table from the source tables and store it as ``churn_features``."""
    users, orders, events = cleaned_inputs(spark, data_dir)
    return replace_table(feat.churn_features(users, orders, events, as_of), "churn_features")


def list_unscored_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users the feature table leaves out, with which activity they lack."""
    users = clean_users(read_source(spark, data_dir, "shop_users"))
    return feat.unscored_users(users, read_source(spark, data_dir, "shop_orders"),
                               read_source(spark, data_dir, "app_events"))


def features_view_sql(as_of=REFERENCE_TIME) -> str:
    """Spark SQL of the feature query over the stored cleaned tables."""
    return FEATURES_VIEW_SPARK_SQL.format(ref=as_of_sql(as_of))


def publish_features_view(spark: SparkSession, data_dir: str, as_of=REFERENCE_TIME) -> DataFrame:
    """Store the cleaned tables, then publish the feature query over them as view
    ``churn_features_view``; every read of the view recomputes from the current tables."""
    build_silver_users(spark, data_dir)
    build_silver_orders(spark, data_dir)
    build_silver_events(spark, data_dir)
    return publish_view(spark, "churn_features_view", features_view_sql(as_of))


def build_order_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by order count in thirty equal-width bins."""
    return feat.order_count_histogram(build_order_stats(spark, data_dir), 30)


def estimate_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user approximate distinct session counts with exact event counts."""
    return feat.session_count_approx(read_source(spark, data_dir, "app_events"))
