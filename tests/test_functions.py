"""Scalar expressions: URL rewriting, zone-independent times, day counts and draws."""

from pyspark.sql import functions as F

from churnkit.functions import (as_of_seconds, days_between, format_epoch, parse_time, rewrite_url_host,
                                sha1_hex, uniform, weighted_choice)


def test_url_rewrite_every_match_case_sensitive(spark):
    df = spark.createDataFrame([
        ("https://a.example/p/q?x=1",), ("http://b.example/r https://c.example/s",), ("HTTP://d.example/t",),
        ("no scheme here",), (None,), ("https://nohostslash",),
    ], "url string")
    got = [r[0] for r in df.select(rewrite_url_host(F.col("url"), "https://shop.example.com/")).collect()]
    assert got == ["https://shop.example.com/p/q?x=1", "https://shop.example.com/r https://shop.example.com/s",
                   "HTTP://d.example/t", "no scheme here", None, "https://nohostslash"]
    dollar = df.limit(1).select(rewrite_url_host(F.col("url"), "https://x.example/$1/")).first()[0]
    assert dollar == "https://x.example/$1/p/q?x=1"


def test_times_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("03-31-2026 23:30:00",), ("bad",), (None,)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = df.select(
            F.unix_seconds(parse_time("s")).alias("epoch"),
            days_between(as_of_seconds("2026-04-01 00:00:00"), parse_time("s")).alias("days"),
            format_epoch(F.unix_seconds(parse_time("s"))).alias("text"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0]["epoch"] == 1774999800 and rows[0]["days"] == 1 and rows[0]["text"] == "03-31-2026 23:30:00"
    assert rows[1]["epoch"] is None and rows[2]["days"] is None


def test_days_between_negative_when_later(spark):
    df = spark.createDataFrame([("04-03-2026 01:00:00",)], "s string")
    assert df.select(days_between(as_of_seconds("2026-04-01 23:00:00"), parse_time("s"))).first()[0] == -2


def test_sha1_keeps_case_and_spaces(spark):
    df = spark.createDataFrame([("ann@example.com",), ("Ann@example.com ",), (None,)], "e string")
    got = [r[0] for r in df.select(sha1_hex("e")).collect()]
    assert got[0] == "85e20fa15f500fa17c1b6975c6647445094c26d9" and got[1] != got[0] and got[2] is None


def test_draws_repeatable_and_weighted(spark):
    df = spark.range(0, 20000)
    u = uniform(3, "salt", F.col("id"))
    first = df.select(u.alias("u")).collect()
    again = df.repartition(7).select("id", u.alias("u")).orderBy("id").collect()
    assert [r["u"] for r in first] == [r["u"] for r in again]
    picks = df.select(weighted_choice(u, [("a", 0.5), ("b", 0.1), ("c", 0.3), (None, 0.01)]).alias("v"))
    share = {r["v"]: r["count"] / 20000 for r in picks.groupBy("v").count().collect()}
    assert abs(share["a"] - 0.5 / 0.91) < 0.015 and abs(share[None] - 0.01 / 0.91) < 0.005
