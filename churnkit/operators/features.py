"""Per-customer activity statistics and the churn feature table.

Orders and events are aggregated per user *before* they meet the users table:
joining first would multiply every order by every event of the same user.
All aggregates here have fixed-width buffers, so Spark plans them as hash
aggregates with a map-side partial step; a user holding a large share of the
rows is therefore reduced to one partial row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions import as_of_seconds, days_between, parse_time
from churnkit.schemas import CLEAN_USER_COLUMNS, FEATURE_COLUMNS, REFERENCE_TIME
from churnkit.session import work_root

ORDER_STAT_COLUMNS = ["order_count", "total_amount", "total_item", "last_transaction"]
EVENT_STAT_COLUMNS = ["platform", "event_count", "session_count", "last_event"]


def order_stats(orders: DataFrame) -> DataFrame:
    """Per ``user_id`` of the cleaned orders (null ids form one group): number of
    rows, summed amount and items (nulls skipped) and the latest order time."""
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("amount").cast("bigint").alias("total_amount"),
        F.sum("item_count").cast("bigint").alias("total_item"),
        F.max("creation_date").alias("last_transaction"),
    )


def user_platform(events: DataFrame) -> DataFrame:
    """One platform per ``user_id``: the greatest of the platforms seen for the user.

    This is the platform of one of the user's events (null only when all are
    null).  Events are first reduced to one row per (user, platform) pair by a
    hash aggregate with a map-side partial step; only those few rows per user
    reach the string comparison, which Spark runs as a sort-based aggregate.
    The pair counts are referenced by the outer aggregate on purpose: without
    that reference the optimizer folds the pair reduction into the ``max`` and
    sorts every event row instead.
    """
    pairs = events.groupBy("user_id", "platform").agg(F.count(F.lit(1)).alias("_events"))
    chosen = F.max(F.when(F.col("_events") > 0, F.col("platform")))
    return pairs.groupBy("user_id").agg(chosen.alias("platform"))


def event_stats(events: DataFrame, null_group: bool = True) -> DataFrame:
    """Per ``user_id`` of the cleaned events: a platform, the number of events, the
    number of distinct non-null sessions and the latest event time.  Text times
    are parsed before they are compared.

    With ``null_group`` the rows without a user id form one more group; without
    it they are dropped first, and the two per-user aggregates are joined on
    ``user_id`` alone, so the join reuses their hash partitioning and needs no
    further shuffle.
    """
    if not null_group:
        events = events.where(F.col("user_id").isNotNull())
    counts = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_distinct("session_id").alias("session_count"),
        F.max(parse_time("date")).alias("last_event"),
    )
    platform = user_platform(events)
    if not null_group:
        return counts.join(platform, "user_id", "left").select("user_id", *EVENT_STAT_COLUMNS)
    platform = platform.withColumnRenamed("user_id", "_pid")
    joined = counts.join(platform, counts["user_id"].eqNullSafe(platform["_pid"]), "left")
    return joined.select("user_id", *EVENT_STAT_COLUMNS)


def churn_features(users: DataFrame, orders: DataFrame, events: DataFrame,
                   as_of=REFERENCE_TIME) -> DataFrame:
    """One row per cleaned user row that has both orders and events.

    ``users``, ``orders`` and ``events`` are the cleaned tables.  Users with a
    null id or without orders or events are left out; a user row present n times
    gives n rows.  Three day counts to ``as_of`` (UTC text, datetime, or None for
    the current time) are added; ``as_of`` changes nothing else.
    """
    # Rows without a user id can never join; dropping them before aggregating
    # keeps that (often large) group out of every shuffle.
    known = F.col("user_id").isNotNull()
    return features_from_stats(users, order_stats(orders.where(known)), event_stats(events, null_group=False), as_of)


def features_from_stats(users: DataFrame, orders_by_user: DataFrame, events_by_user: DataFrame,
                        as_of=REFERENCE_TIME) -> DataFrame:
    """Join cleaned users to precomputed order and event statistics."""
    ref = as_of_seconds(as_of)
    known = users.where(F.col("user_id").isNotNull())
    joined = (
        known.join(orders_by_user.where(F.col("user_id").isNotNull()), "user_id", "inner")
        .join(events_by_user.where(F.col("user_id").isNotNull()), "user_id", "inner")
    )
    return joined.select(
        *CLEAN_USER_COLUMNS,
        *ORDER_STAT_COLUMNS,
        *EVENT_STAT_COLUMNS,
        days_between(ref, F.col("creation_date")).alias("days_since_creation"),
        days_between(ref, F.col("last_activity_date")).alias("days_since_last_activity"),
        days_between(ref, F.col("last_event")).alias("days_last_event"),
    ).select(*FEATURE_COLUMNS)


def unscored_users(users: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct user ids of the cleaned users that get no feature row, with flags
    telling whether any order and any event carry that exact id.

    A null id is reported with both flags false.  Activity is reduced to its
    distinct user ids first, so every join is between one-row-per-key sides.
    """
    ids = users.select("user_id").distinct()
    buyers = (orders.where(F.col("user_id").isNotNull()).select("user_id").distinct()
              .withColumn("has_orders", F.lit(True)))
    active = (events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
              .withColumn("has_events", F.lit(True)))
    flagged = ids.join(buyers, "user_id", "left").join(active, "user_id", "left").select(
        "user_id",
        F.coalesce("has_orders", F.lit(False)).alias("has_orders"),
        F.coalesce("has_events", F.lit(False)).alias("has_events"),
    )
    return flagged.where(~(F.col("has_orders") & F.col("has_events")))


def count_histogram(values: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Count whole-number values in ``bins`` equal-width bins between their min and max.

    Bin i holds lo + (i-1)w <= v < lo + iw with w = (hi - lo) / bins, the maximum
    going to the last bin; when lo = hi every value is in bin 1.  Bin membership
    is decided in exact integer arithmetic.  Only the two bounds reach the driver;
    the values are reduced to one row each first, and empty bins are filled from a ``bins``-row
    range.
    """
    spark = values.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))
    # One row per distinct value, stored, so that the values are read once for both the bounds and the bins.
    v = F.col(column).cast("long")
    counts = values.where(v.isNotNull()).groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("users")).checkpoint()
    lo, hi = counts.agg(F.min("value"), F.max("value")).first()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("users"))
    span = hi - lo
    if span == 0:
        bin_of = F.lit(1)
    else:
        bin_of = F.least(F.lit(bins).cast("long"),
                         F.expr(f"(value - {lo}) * {bins} div {span}") + 1)
    counted = counts.groupBy(bin_of.cast("int").alias("bin")).agg(F.sum("users").alias("users"))
    width = span / bins
    return (
        grid.join(F.broadcast(counted), "bin", "left")
        .select(
            "bin",
            (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        )
        .orderBy("bin")
    )


def order_count_histogram(orders_by_user: DataFrame, bins: int = 30) -> DataFrame:
    """Users by number of orders in equal-width bins, the null-user group left out."""
    values = orders_by_user.where(F.col("user_id").isNotNull()).select("order_count")
    return count_histogram(values, "order_count", bins)


def session_count_approx(events: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per user, an estimate of the distinct non-null sessions and the exact event count.

    The estimate is a DataSketches HLL sketch per user (``2**lg_config_k``
    buckets; about 1.6% relative standard error at the default).  Small groups
    are held as exact hash coupons until they grow, so a user with a handful of
    sessions is counted exactly, and every sketch stays bounded in size.  The
    sketches merge map-side and need one shuffle, where the exact distinct count
    needs a second shuffle of every (user, session) pair.
    """
    return events.groupBy("user_id").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_config_k))).cast("bigint")
        .alias("sessions_approx"),
        F.count(F.lit(1)).alias("event_count"),
    )
