"""Cleaning and feature rules on a small hand-computed case, odd rows included."""

import datetime as dt

from churnkit.operators.clean import clean_events, clean_orders, clean_users
from churnkit.operators.features import (churn_features, count_histogram, event_stats, order_stats,
                                         session_count_approx, unscored_users)
from churnkit.schemas import EVENTS_RAW, FEATURE_COLUMNS, ORDERS_RAW, USERS_RAW

AS_OF = "2024-02-01 00:00:00"

# Invented users, orders and events for the test.
USERS = [
    ("u1", "aNNe-marie", "x", "ann@example.com", "1 Road", "WEBAPP", "FR", "01-15-2023 00:00:00",
     "01-31-2024 23:59:00", 1.0, 3.7, True),
    ("u2", "BO", "y", None, "2 Road", None, "USA", "12-01-2023 00:00:00", "01-10-2024 08:00:00", 0.0, 5.0, False),
    ("u3", "cy", "z", "c@example.com", "3 Road", "PHONE", "SPAIN", "12-01-2023 00:00:00", "01-10-2024 08:00:00",
     None, None, False),
    ("u4", "di", "w", "d@example.com", "4 Road", "MOBILE", "FR", "12-01-2023 00:00:00", "01-10-2024 08:00:00",
     1.0, 2.0, True),
    (None, " d'orval ", "v", "e@example.com ", "5 Road", "webapp", "FR", "not a date", "01-10-2024 08:00:00",
     1.0, 2.0, None),
]
ORDERS = [
    ("u1", "o1", "01-05-2024 10:00:00", 2.0, 40.0),
    ("u1", None, "01-06-2024 09:00:00", 1.0, 10.9),
    ("u2", "o3", "01-07-2024 08:00:00", 3.0, 90.0),
    ("u3", None, "01-08-2024 08:00:00", 1.0, 0.0),
    (None, "o5", "01-09-2024 08:00:00", 1.0, -5.0),
    ("u2", "o6", "01-02-2024 08:00:00", None, -59.99),
]
EVENTS = [
    ("u1", "e1", None, "12-31-2023 12:00:00", "view", "s1", "https://a.example/x"),
    ("u1", "e2", "ios", "01-20-2024 12:00:00", "log", "s1", "https://a.example/y"),
    ("u1", "e3", "ios", "01-20-2024 13:00:00", None, None, "https://a.example/z"),
    ("u2", "e4", "android", "01-05-2024 07:00:00", "click", None, "https://a.example/w"),
    ("u4", "e5", "other", "01-05-2024 07:00:00", "view", "s2", "https://a.example/v"),
    (None, "e6", "ios", "01-05-2024 07:00:00", "view", "s3", "https://a.example/v"),
]


def frames(spark):
    users = clean_users(spark.createDataFrame(USERS, USERS_RAW))
    orders = clean_orders(spark.createDataFrame(ORDERS, ORDERS_RAW))
    events = clean_events(spark.createDataFrame(EVENTS, EVENTS_RAW))
    return users, orders, events


def test_clean_users_rules(spark):
    users, _, _ = frames(spark)
    got = {r["address"][0]: r for r in users.collect()}
    assert got["1"]["email"] == "85e20fa15f500fa17c1b6975c6647445094c26d9"
    assert got["1"]["firstname"] == "Anne-marie"
    assert got["5"]["firstname"] == " D'orval "
    assert got["1"]["creation_date"] == dt.datetime(2023, 1, 15)
    assert got["1"]["age_group"] == 3 and got["1"]["churn"] == 1
    assert got["2"]["email"] is None and got["2"]["churn"] == 0
    assert got["3"]["gender"] is None
    assert got["5"]["creation_date"] is None and got["5"]["churn"] is None
    assert users.count() == len(USERS)


def test_clean_orders_truncates_toward_zero(spark):
    _, orders, _ = frames(spark)
    amounts = sorted(r["amount"] for r in orders.collect())
    assert amounts == [-59, -5, 0, 10, 40, 90]
    assert orders.where("item_count is null").count() == 1


def test_stats_keep_null_group(spark):
    _, orders, events = frames(spark)
    o = {r["user_id"]: r for r in order_stats(orders).collect()}
    assert (o["u1"]["order_count"], o["u1"]["total_amount"], o["u1"]["total_item"]) == (2, 50, 3)
    assert o[None]["total_amount"] == -5
    assert o["u2"]["total_item"] == 3 and o["u2"]["total_amount"] == 31
    e = {r["user_id"]: r for r in event_stats(events).collect()}
    assert (e["u1"]["event_count"], e["u1"]["session_count"]) == (3, 1)
    assert e["u1"]["platform"] in ("ios", None)
    assert e["u2"]["session_count"] == 0
    assert e[None]["event_count"] == 1 and e[None]["platform"] == "ios"
    assert e["u1"]["last_event"] == dt.datetime(2024, 1, 20, 13)


def test_churn_features_hand_computed(spark):
    users, orders, events = frames(spark)
    f = churn_features(users, orders, events, AS_OF)
    assert f.columns == FEATURE_COLUMNS
    got = {r["user_id"]: r for r in f.collect()}
    assert set(got) == {"u1", "u2"}
    u1, u2 = got["u1"], got["u2"]
    assert (u1["days_since_creation"], u1["days_since_last_activity"], u1["days_last_event"]) == (382, 1, 12)
    assert (u2["days_since_creation"], u2["days_since_last_activity"], u2["days_last_event"]) == (62, 22, 27)
    assert u2["platform"] == "android" and u2["last_transaction"] == dt.datetime(2024, 1, 7, 8)


def test_as_of_changes_only_day_counts(spark):
    users, orders, events = frames(spark)
    a = churn_features(users, orders, events, AS_OF)
    b = churn_features(users, orders, events, "2024-03-01 00:00:00")
    fixed = FEATURE_COLUMNS[:-3]
    assert sorted(a.select(fixed).collect()) == sorted(b.select(fixed).collect())
    diff = a.join(b.select("user_id", b["days_last_event"].alias("later")), "user_id")
    assert all(r["later"] - r["days_last_event"] == 29 for r in diff.collect())


def test_repeated_user_rows_repeat_features(spark):
    users, orders, events = frames(spark)
    doubled = users.unionByName(users.where("user_id = 'u1'"))
    assert churn_features(doubled, orders, events, AS_OF).where("user_id = 'u1'").count() == 2


def test_unscored_users_partition_ids(spark):
    users, orders, events = frames(spark)
    got = {r["user_id"]: (r["has_orders"], r["has_events"]) for r in unscored_users(users, orders, events).collect()}
    assert got == {"u3": (True, False), "u4": (False, True), None: (False, False)}


def test_histogram_bins_exact(spark):
    values = spark.createDataFrame([(v,) for v in [1, 1, 2, 4, 31]], "order_count long")
    h = {r["bin"]: r for r in count_histogram(values, "order_count", 30).collect()}
    assert len(h) == 30 and sum(r["users"] for r in h.values()) == 5
    assert h[1]["users"] == 2 and h[2]["users"] == 1 and h[4]["users"] == 1 and h[30]["users"] == 1
    assert h[1]["lower"] == 1.0 and h[30]["upper"] == 31.0
    same = count_histogram(spark.createDataFrame([(3,), (3,)], "order_count long"), "order_count", 30)
    assert {r["bin"]: r["users"] for r in same.collect()}[1] == 2


def test_session_estimate_small_groups_exact(spark):
    _, _, events = frames(spark)
    got = {r["user_id"]: r["sessions_approx"] for r in session_count_approx(events).collect()}
    assert got["u1"] == 1 and got["u2"] == 0


def test_session_estimates_within_bound(spark, test_data):
    from pyspark.sql import functions as F

    events = spark.read.parquet(f"{test_data}/sf0.1/app_events.parquet")
    approx = session_count_approx(events)
    exact = event_stats(events).select(F.col("user_id").alias("uid"), "session_count")
    joined = approx.join(exact, approx["user_id"].eqNullSafe(exact["uid"]))
    worst = joined.agg(F.max(F.abs(F.col("sessions_approx") - F.col("session_count"))
                             / F.greatest(F.col("session_count"), F.lit(1)))).first()[0]
    assert worst <= 0.2
    assert joined.where((F.col("session_count") <= 1) & (F.col("sessions_approx") != F.col("session_count"))).count() == 0
