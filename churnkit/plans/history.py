"""Jobs that look at orders and events as they stood in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators import history
from churnkit.plans.cleaning import CLEAN_EVENTS_SQL, CLEAN_ORDERS_SQL
from churnkit.plans.inputs import cleaned_inputs, read_source

CUTOFFS = ["2026-03-08", "2026-03-15", "2026-03-22", "2026-03-29", "2026-04-01"]

ORDER_ATTRIBUTION_SQL = f"""
WITH o AS (SELECT *, row_number() OVER () AS n FROM ({CLEAN_ORDERS_SQL})),
e AS (SELECT *, try_strptime("date", '%m-%d-%Y %H:%M:%S') AS event_time FROM ({CLEAN_EVENTS_SQL}))
SELECT o.order_id, o.user_id, o.creation_date, o.amount, e.event_time, e.platform, e.session_id, e.url
FROM o LEFT JOIN e ON o.user_id = e.user_id AND e.event_time <= o.creation_date
QUALIFY row_number() OVER (PARTITION BY o.n ORDER BY e.event_time DESC NULLS LAST, e.platform DESC NULLS LAST,
                           e.session_id DESC NULLS LAST, e.url DESC NULLS LAST) = 1
"""

FEATURE_HISTORY_SQL = f"""
WITH c AS (SELECT unnest({CUTOFFS})::TIMESTAMP AS cutoff),
o AS (SELECT cutoff, user_id, count(*) AS order_count, CAST(sum(amount) AS BIGINT) AS total_amount,
             CAST(sum(item_count) AS BIGINT) AS total_item, max(creation_date) AS last_transaction
      FROM c JOIN ({CLEAN_ORDERS_SQL}) ON creation_date < cutoff GROUP BY ALL),
e AS (SELECT cutoff, user_id, count(*) AS event_count, count(DISTINCT session_id) AS session_count, max(seen_at) AS last_event
      FROM c JOIN (SELECT *, try_strptime("date", '%m-%d-%Y %H:%M:%S') AS seen_at FROM ({CLEAN_EVENTS_SQL})) ON seen_at < cutoff
      GROUP BY ALL)
SELECT cutoff, user_id, order_count, total_amount, total_item, last_transaction, event_count, session_count, last_event,
       CAST(date_diff('day', CAST(last_event AS DATE), CAST(cutoff AS DATE)) AS INTEGER) AS days_last_event
FROM o JOIN e USING (cutoff, user_id)
"""


SNAPSHOTS = {"churn_predictions_feb": "2026-02-01 00:00:00", "churn_predictions_mar": "2026-03-01 00:00:00",
             "shop_users": "2026-04-01 00:00:00"}
_PROFILES_SQL = " UNION ALL ".join(
    f"SELECT {'id' if name == 'shop_users' else 'user_id'} AS user_id, TIMESTAMP '{taken}' AS taken, canal, country, CAST(churn AS INTEGER) AS churn FROM {name}"
    for name, taken in SNAPSHOTS.items())

PROFILE_HISTORY_SQL = f"""
WITH s AS (SELECT user_id, taken, max(canal) AS canal, max(country) AS country, max(churn) AS churn
           FROM ({_PROFILES_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id, taken),
c AS (SELECT *, lag(taken) OVER w IS NULL AS first_one, lag(canal) OVER w IS DISTINCT FROM canal OR lag(country) OVER w IS DISTINCT FROM country
             OR lag(churn) OVER w IS DISTINCT FROM churn AS differs FROM s WINDOW w AS (PARTITION BY user_id ORDER BY taken)),
v AS (SELECT user_id, taken AS valid_from, lead(taken) OVER (PARTITION BY user_id ORDER BY taken) AS valid_to, canal, country, churn,
             CASE WHEN first_one THEN TIMESTAMP '0001-01-01' ELSE taken END AS counts_from FROM c WHERE first_one OR differs),
a AS (SELECT user_id, creation_date AS happened, 1 AS orders, amount, 0 AS events FROM ({CLEAN_ORDERS_SQL})
      UNION ALL SELECT user_id, try_strptime("date", '%m-%d-%Y %H:%M:%S'), 0, NULL, 1 FROM ({CLEAN_EVENTS_SQL}))
SELECT v.user_id, valid_from, valid_to, canal, country, churn, CAST(coalesce(sum(orders), 0) AS BIGINT) AS order_count,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_amount, CAST(coalesce(sum(events), 0) AS BIGINT) AS event_count
FROM v LEFT JOIN a ON v.user_id = a.user_id AND happened >= counts_from AND (valid_to IS NULL OR happened < valid_to)
GROUP BY ALL
"""


def attribute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit every order to its buyer's last app event before it."""
    _, orders, events = cleaned_inputs(spark, data_dir)
    return history.attribute_orders(orders, events)


def build_feature_history(spark: SparkSession, data_dir: str, cutoffs: list[str] = CUTOFFS) -> DataFrame:
    """Activity features as they stood on several dates, to train without knowledge of the future."""
    _, orders, events = cleaned_inputs(spark, data_dir)
    return history.feature_history(orders, events, cutoffs)


def build_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel, country and churn status of each user over time, with the orders and events under each version."""
    users = {name: read_source(spark, data_dir, name) for name in SNAPSHOTS}
    users["shop_users"] = users["shop_users"].withColumnRenamed("id", "user_id")
    _, orders, events = cleaned_inputs(spark, data_dir)
    return history.profile_history([(taken, users[name]) for name, taken in SNAPSHOTS.items()], orders, events)
