"""The shared cohort view, and order attribution over hours without events."""

from datetime import datetime

from churnkit.operators.history import attribute_orders
from churnkit.plans.cohorts import publish_cohort_report
from churnkit.sources.tables import replace_table


def test_cohort_report_follows_its_tables_in_other_sessions(spark, test_data):
    publish_cohort_report(spark, f"{test_data}/sf0.001", "reports")
    other = spark.newSession()
    read = lambda: other.table("reports.cohort_report").selectExpr("sum(users)", "sum(buyers)").first()
    assert read()[1] > 0
    replace_table(spark.table("silver_users").where("user_id IS NOT NULL").limit(1), "silver_users")
    assert read()[0] == 1


def test_last_event_carries_over_hours_and_never_comes_from_later(spark):
    at = lambda hour, minute=0: datetime(2026, 3, 1, hour, minute)
    orders = spark.createDataFrame(
        [("before", "u", at(1), 1), ("same", "u", at(2), 1), ("hours later", "u", at(9), 1), ("hours later", "u", at(9), 1),
         ("nobody", None, at(9), 1), ("no time", "u", None, 1), ("no events", "v", at(9), 1)],
        "order_id string, user_id string, creation_date timestamp, amount int")
    events = spark.createDataFrame(
        [("u", "03-01-2026 02:00:00", None, "s1", "first"), ("u", "03-01-2026 03:10:00", "ios", None, "second"),
         ("u", "03-01-2026 09:00:01", "web", "s3", "too late"), ("u", "no date", "web", "s4", "undated"),
         (None, "03-01-2026 02:00:00", "web", "s5", "unknown")],
        "user_id string, date string, platform string, session_id string, url string")
    found = sorted((r.order_id, r.url, r.platform) for r in attribute_orders(orders, events).collect() if r.url)
    assert found == [("hours later", "second", "ios"), ("hours later", "second", "ios"), ("same", "first", None)]
    assert attribute_orders(orders, events).count() == 7
    assert attribute_orders(orders, events.limit(0)).where("event_time IS NULL").count() == 7
