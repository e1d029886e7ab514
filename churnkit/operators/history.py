"""Activity as it stood at a moment in the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions import days_between, parse_time
from churnkit.functions.columns import as_of_epoch

TOUCH_COLUMNS = ["event_time", "platform", "session_id", "url"]


def attribute_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Every cleaned order with its buyer's last event up to the order's time.

    The event's columns are null for an order without a user, a time or an
    earlier event.  Of several events at the same time the greatest by platform,
    session and page is taken.

    Orders meet events hour by hour, so that one user's activity spreads over
    many tasks.  Each hour opens with the last event of the hours before it.
    """
    hour = F.floor(F.unix_seconds("at") / 3600)
    order = F.struct("order_id", "user_id", "creation_date", "amount")
    touches = (
        events.where(F.col("user_id").isNotNull()).withColumn("event_time", parse_time("date"))
        .where(F.col("event_time").isNotNull())
        .select("user_id", F.col("event_time").alias("at"), F.struct(*TOUCH_COLUMNS).alias("touch"))
        .withColumn("hour", hour)
    )
    sold = orders.select("user_id", F.col("creation_date").alias("at"), order.alias("order")).withColumn("hour", hour)

    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    known = sold.where(F.col("user_id").isNotNull() & F.col("at").isNotNull())
    hours = touches.select("user_id", "hour", "touch").unionByName(
        known.select("user_id", "hour"), allowMissingColumns=True).groupBy("user_id", "hour").agg(F.max("touch").alias("touch"))
    openers = (hours.withColumn("touch", F.last("touch", ignorenulls=True).over(earlier))
               .where(F.col("touch").isNotNull()).withColumn("at", F.col("touch.event_time")))

    so_far = (Window.partitionBy("user_id", "hour").orderBy("at", F.col("order").isNotNull(), "touch")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = sold.unionByName(touches, allowMissingColumns=True).unionByName(openers, allowMissingColumns=True)
    return (rows.withColumn("touch", F.last("touch", ignorenulls=True).over(so_far))
            .where(F.col("order").isNotNull()).select("order.*", "touch.*"))


def feature_history(orders: DataFrame, events: DataFrame, cutoffs: list[str]) -> DataFrame:
    """Order and event statistics per user as they stood at each of ``cutoffs`` (UTC text).

    Only rows before a cutoff count for it; a user needs an order and an event
    before it to get a row.  Rows are first reduced per user and period between
    cutoffs, so each is read and shuffled once however many cutoffs there are.
    """
    moments = sorted({as_of_epoch(cutoff) for cutoff in cutoffs})

    def period(time: Column) -> Column:
        """Number, from 1, of the first cutoff after ``time``; null past the last one."""
        return F.coalesce(*[F.when(F.unix_seconds(time) < moment, F.lit(k)) for k, moment in enumerate(moments, 1)])

    def at_cutoffs(periods: DataFrame, *totals: Column) -> DataFrame:
        """Totals over all periods up to each cutoff."""
        later = F.slice(F.array(*map(F.lit, moments)), F.col("period"), F.lit(len(moments)))
        return periods.withColumn("moment", F.explode(later)).groupBy("user_id", "moment").agg(*totals)

    def dated(rows: DataFrame, time: Column) -> DataFrame:
        return (rows.where(F.col("user_id").isNotNull()).withColumn("at", time)
                .withColumn("period", period(F.col("at"))).where(F.col("period").isNotNull()))

    bought = dated(orders, F.col("creation_date")).groupBy("user_id", "period").agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"), F.sum("item_count").alias("items"), F.max("at").alias("at"))
    bought = at_cutoffs(bought, F.sum("n").alias("order_count"), F.sum("amount").alias("total_amount"),
                        F.sum("items").alias("total_item"), F.max("at").alias("last_transaction"))

    seen = dated(events, parse_time("date"))
    # A session counts from the period in which it first appears.
    sessions = (seen.where(F.col("session_id").isNotNull()).groupBy("user_id", "session_id")
                .agg(F.min("period").alias("period")).groupBy("user_id", "period").agg(F.count("*").alias("sessions")))
    active = seen.groupBy("user_id", "period").agg(F.count("*").alias("n"), F.max("at").alias("at"))
    active = at_cutoffs(active.unionByName(sessions, allowMissingColumns=True), F.sum("n").alias("event_count"),
                        F.coalesce(F.sum("sessions"), F.lit(0)).alias("session_count"), F.max("at").alias("last_event"))

    return bought.join(active, ["user_id", "moment"]).select(
        F.timestamp_seconds("moment").alias("cutoff"), "user_id", "order_count", "total_amount", "total_item",
        "last_transaction", "event_count", "session_count", "last_event",
        days_between(F.col("moment"), "last_event").alias("days_last_event"))


def profile_history(snapshots: list[tuple[str, DataFrame]], orders: DataFrame, events: DataFrame) -> DataFrame:
    """Each user's versions of ``canal``, ``country`` and ``churn``, with the orders and events that fell under each.

    ``snapshots`` are full user tables and when each was taken, as UTC text; of a user's
    rows in one the greatest value of each column counts.  A version lasts from the snapshot that first shows
    it until the next one that differs; missing from a snapshot changes nothing.  A user's first
    version also takes in all earlier orders and events.

    Orders and events are first counted per user and time between snapshots, so
    that a busy user is reduced to a few rows before anything is joined.
    """
    times = [taken for taken, _ in snapshots]
    taken = F.array(*[_utc(time) for time in times])
    profile = ["canal", "country", "churn"]
    seen = None
    for number, (_, users) in enumerate(snapshots):
        part = users.where("user_id IS NOT NULL").groupBy("user_id").agg(*[F.max(F.col(c).cast("int") if c == "churn" else F.col(c)).alias(c) for c in profile])
        part = part.withColumn("number", F.lit(number))
        seen = part if seen is None else seen.unionByName(part)
    by_time = Window.partitionBy("user_id").orderBy("number")
    values = F.struct(*profile)
    changed = F.lag("number").over(by_time).isNull() | ~F.lag(values).over(by_time).eqNullSafe(values)
    versions = (seen.withColumn("changed", changed).where("changed").withColumn("until", F.lead("number").over(by_time))
                .withColumn("begin", F.when(F.lag("number").over(by_time).isNotNull(), F.col("number")).otherwise(-1)))

    def between(at: Column) -> Column:
        """Which snapshot was the last up to a time; -1 before the first, null without a time."""
        return F.when(at.isNotNull(), F.size(F.filter(taken, lambda t: t <= at)) - 1)

    bought = orders.groupBy("user_id", between(F.col("creation_date")).alias("period")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast("bigint").alias("total_amount"))
    visited = events.groupBy("user_id", between(parse_time("date")).alias("period")).agg(F.count(F.lit(1)).alias("event_count"))
    activity = bought.unionByName(visited, allowMissingColumns=True).withColumnRenamed("user_id", "active_id")
    falls = (F.col("user_id") == F.col("active_id")) & (F.col("period") >= F.col("begin")) & (F.col("until").isNull() | (F.col("period") < F.col("until")))
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("order_count", "total_amount", "event_count")]
    return (versions.join(activity, falls, "left").groupBy("user_id", "number", "until", *profile).agg(*totals)
            .select("user_id", taken[F.col("number")].alias("valid_from"), F.get(taken, F.col("until")).alias("valid_to"), *profile,
                    "order_count", "total_amount", "event_count"))


def _utc(time: str) -> Column:
    """A UTC text ``yyyy-MM-dd HH:mm:ss`` as a timestamp, whatever the session's time zone."""
    return F.to_timestamp(F.lit(f"{time}+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
