"""The whole refresh is idempotent, and the published view follows its tables."""

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from churnkit.operators.clean import clean_events, clean_orders, clean_users
from churnkit.plans.features import features_view_sql
from churnkit.schemas import EVENTS_RAW, ORDERS_RAW, USERS_RAW
from churnkit.session import path_exists
from churnkit.sources.tables import publish_view, replace_table

# Invented shop rows for the test: one active user, one without events, one order with a null user.
USERS = [
    ("u1", "Ann", "Lee", "a@x.example", "1 Rd", "PHONE", "USA", "01-15-2025 00:00:00", "03-30-2026 10:00:00",
     1.0, 8.0, True),
    ("u2", "Bo", "Kim", "b@x.example", "2 Rd", "WEBAPP", "FR", "02-15-2025 00:00:00", "03-20-2026 10:00:00",
     0.0, 2.0, False),
]
ORDERS = [("u1", "o1", "03-03-2026 10:00:00", 2.0, 40.0), ("u2", "o2", "03-04-2026 10:00:00", 1.0, -50.0),
          (None, "o3", "03-05-2026 10:00:00", 1.0, 10.0)]
EVENTS = [("u1", "e1", "ios", "03-10-2026 10:00:00", "view", "s1", "https://x/p"),
          ("u1", "e2", "ios", "01-25-2026 10:00:00", "view", "s2", "https://x/q")]
WEIGHTS = [("intercept", None, None, 0.1), ("country=USA", "country", "USA", 0.9)]


def test_view_reads_current_tables(spark):
    users = clean_users(spark.createDataFrame(USERS, USERS_RAW))
    replace_table(users, "silver_users")
    replace_table(clean_orders(spark.createDataFrame(ORDERS, ORDERS_RAW)), "silver_orders")
    replace_table(clean_events(spark.createDataFrame(EVENTS, EVENTS_RAW)), "silver_events")
    view = publish_view(spark, "features_view_test", features_view_sql())
    assert [r["user_id"] for r in view.collect()] == ["u1"]
    more = EVENTS + [("u2", "e3", "android", "03-12-2026 10:00:00", "log", None, "https://x/r")]
    replace_table(clean_events(spark.createDataFrame(more, EVENTS_RAW)), "silver_events")
    assert sorted(r["user_id"] for r in spark.table("features_view_test").collect()) == ["u1", "u2"]


def test_replace_keeps_previous_version_readable(spark):
    first = replace_table(spark.createDataFrame([(1,), (2,)], "n int"), "versioned_test")
    old_rows = first.collect()
    second = replace_table(spark.createDataFrame([(3,)], "n int"), "versioned_test")
    assert [r["n"] for r in second.collect()] == [3]
    assert sorted(r["n"] for r in first.collect()) == sorted(r["n"] for r in old_rows) == [1, 2]
    replace_table(spark.table("versioned_test").selectExpr("n + 1 AS n"), "versioned_test")
    assert [r["n"] for r in spark.table("versioned_test").collect()] == [4]


def test_readers_never_miss_a_table_that_is_replaced(spark):
    """Another open session reads in a loop while the table changes rows and columns; it only ever sees whole versions."""
    replace_table(spark.range(1).selectExpr("id", "0 AS version"), "swapped_test")
    other, seen, stop = spark.newSession(), [], threading.Event()

    def read():
        while not stop.is_set():
            seen.append({tuple(sorted(r.asDict())): r["version"] for r in other.table("swapped_test").collect()})

    with ThreadPoolExecutor(1) as pool:
        reading = pool.submit(read)
        for version in range(1, 8):
            extra = ["'x' AS note"] if version % 2 else []
            replace_table(spark.range(version + 1).selectExpr("id", f"{version} AS version", *extra), "swapped_test", keep_versions=6)
            assert other.table("swapped_test").count() == version + 1
        stop.set()
        reading.result()
    assert len(seen) > 3 and all(len(rows) == 1 for rows in seen)


def test_old_versions_go_after_the_stated_number(spark):
    kept = [replace_table(spark.range(n), "retained_test", keep_versions=2) for n in range(1, 5)]
    assert [kept[2].count(), kept[3].count()] == [3, 4]
    folders = [kept[n].inputFiles()[0].rsplit("/", 1)[0] for n in range(4)]
    assert [path_exists(spark, folder) for folder in folders] == [False, False, True, True]
