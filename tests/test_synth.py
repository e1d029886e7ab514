"""Generators: exact sizes, the stated rates, and the same rows under any partitioning."""

from pyspark.sql import functions as F

from churnkit.operators import synth
from churnkit.operators.udf import apply_row_function

AS_OF = "2026-03-31 12:00:00"


def test_users_size_rates_and_repeatability(spark):
    users = synth.synth_users(spark, seed=5, as_of=AS_OF, partitions=3).cache()
    assert users.count() == 101_333
    stats = users.agg(
        F.avg(F.col("id").isNull().cast("double")).alias("null_id"),
        F.avg("gender").alias("gender"),
        F.avg((F.col("canal") == "WEBAPP").cast("double")).alias("webapp"),
        F.avg((F.col("country") == "USA").cast("double")).alias("usa"),
        F.max("age_group").alias("max_age"),
    ).first()
    assert abs(stats["null_id"] - 0.02) < 0.01 and abs(stats["gender"] - 0.7) < 0.01
    assert abs(stats["webapp"] - 0.5 / 0.91) < 0.01 and abs(stats["usa"] - 1 / 3) < 0.01
    assert stats["max_age"] == 10.0
    assert users.where(F.col("last_activity_date").substr(1, 2) != "03").count() == 0
    other = synth.synth_users(spark, seed=5, as_of=AS_OF, partitions=7)
    assert users.exceptAll(other).count() == 0


def test_orders_events_and_labels(spark):
    users = synth.synth_users(spark, seed=2, as_of=AS_OF)
    orders = synth.synth_orders(users, 2, AS_OF, key_col="_key").cache()
    per_user = orders.count() / 101_333
    assert abs(per_user - 1.756) / 1.756 < 0.02
    items = orders.agg(F.avg((F.col("item_count") == 2.0).cast("double"))).first()[0]
    assert abs(items - 0.5) < 0.01
    assert orders.where((F.col("amount") < 10) | (F.col("amount") > 120)).count() == 0
    events = synth.synth_events(orders, 2, AS_OF, key_col="_key")
    assert events.count() == 4 * orders.count()
    labelled = synth.synth_churn_labels(users, orders, events, 2, AS_OF, key_col="_key")
    shares = labelled.groupBy("_rule").agg(F.avg(F.col("churn").cast("double")).alias("p")).collect()
    for r in shares:
        assert abs(r["p"] - (0.85 if r["_rule"] else 0.25)) < 0.02
    unkeyed = synth.synth_orders(users.drop("_key").repartition(5), 2, AS_OF)
    again = synth.synth_orders(users.drop("_key").repartition(3), 2, AS_OF)
    assert unkeyed.exceptAll(again).count() == 0


def test_row_function_per_row(spark):
    df = spark.createDataFrame([("a",), (None,), ("bcd",)], "s string")
    out = {r["s"]: r["value"] for r in apply_row_function(df, "s", lambda v: None if v is None else v.upper()).collect()}
    assert out == {"a": "A", None: None, "bcd": "BCD"}
    n = apply_row_function(df, None, lambda: "x", random=True).where("value = 'x'").count()
    assert n == 3


def test_signup_days_follow_cohort_windows(spark):
    users = synth.synth_users(spark, seed=8, as_of="2026-03-31 12:00:00")
    days = users.select(F.to_date(F.col("creation_date"), "MM-dd-yyyy HH:mm:ss").alias("d"), "_key")
    recent = days.where(F.col("_key") >= synth.OLD_USERS)
    lo, hi = recent.agg(F.min("d"), F.max("d")).first()
    assert str(lo) >= "2024-05-10" and str(hi) <= "2026-03-30"
    old = days.where(F.col("_key") < synth.OLD_USERS).agg(F.min("d"), F.max("d")).first()
    assert str(old[0]) >= "2012-01-01" and str(old[1]) <= "2015-12-31"
    assert users.where(~F.col("creation_date").endswith("00:00:00")).count() == 0
