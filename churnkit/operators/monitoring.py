"""Watching stored churn predictions: how they and their inputs move, and what came of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.functions import parse_time

NUMERIC_INPUTS = ["gender", "age_group", "order_count", "total_amount", "total_item", "event_count", "session_count",
                  "days_since_creation", "days_since_last_activity", "days_last_event"]
TEXT_INPUTS = ["canal", "country", "platform"]
# Width of the value ranges whose running totals are kept apart.
RANGE_WIDTH = 4096


def _any(condition: Column) -> Column:
    """Whether the condition holds for any row; unknown counts as no."""
    return F.max(F.coalesce(condition, F.lit(False)))


def user_predictions(run: DataFrame) -> DataFrame:
    """One row per user of a stored run: predicted to churn, and already churned, by any of the user's rows."""
    return run.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        _any(F.col("churn_prediction") == 1).alias("leaves"), _any(F.col("churn") == 1).alias("gone"))


def prediction_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per channel and country of the later run, the users in both runs whose prediction changed."""
    before = user_predictions(earlier).select("user_id", F.col("leaves").alias("left_before"))
    compared = user_predictions(later).join(before, "user_id").select(
        "user_id", (F.col("leaves") != F.col("left_before")).alias("changed"))
    groups = later.select("user_id", "canal", "country").distinct()
    return (groups.join(compared, "user_id").groupBy("canal", "country")
            .agg(F.count("*").alias("users"), F.count_if("changed").alias("changed"))
            .withColumn("changed_share", F.col("changed") / F.col("users")))


def input_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """How far each model input's distribution moved between two runs, from 0 to 1.

    For a number it is the largest difference between the two cumulative shares
    (Kolmogorov-Smirnov), for a text half the summed differences of the values'
    shares (total variation).  It is null when a run has no value.
    """
    inputs = NUMERIC_INPUTS + TEXT_INPUTS

    def sizes(run: DataFrame, name: str) -> DataFrame:
        counted = run.agg(*[F.struct(F.count_if(F.col(c).isNull()).alias(f"{name}_nulls"), F.count(c).alias(f"{name}_rows"))
                            .alias(c) for c in inputs])
        return counted.unpivot([], inputs, "input", "size").select("input", "size.*")

    def values(columns: list[str], kind: str) -> DataFrame:
        """Each value's share of the non-null rows of both runs."""
        listed = [run.select(*[F.col(c).cast(kind) for c in columns]).unpivot([], columns, "input", "value")
                  .where(F.col("value").isNotNull()).withColumn("is_later", F.lit(is_later))
                  for run, is_later in ((earlier, False), (later, True))]
        counted = listed[0].unionByName(listed[1]).groupBy("input", "value").agg(
            F.count_if(~F.col("is_later")).alias("before"), F.count_if("is_later").alias("after"))
        return counted.join(totals, "input").select(
            "input", "value", (F.try_divide("before", "earlier_rows") - F.try_divide("after", "later_rows")).alias("moved"))

    totals = sizes(earlier, "earlier").join(sizes(later, "later"), "input")
    texts = values(TEXT_INPUTS, "string").groupBy("input").agg((F.sum(F.abs("moved")) / 2).alias("drift"))

    # Running totals go by ranges of values first, so that no task orders all values of an input.
    numbers = values(NUMERIC_INPUTS, "double").withColumn("range", F.floor(F.col("value") / RANGE_WIDTH))
    below = Window.partitionBy("input").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (numbers.groupBy("input", "range").agg(F.sum("moved").alias("moved"))
              .select("input", "range", F.coalesce(F.sum("moved").over(below), F.lit(0.0)).alias("below")))
    inside = Window.partitionBy("input", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbers = (numbers.withColumn("moved", F.sum("moved").over(inside)).join(ranges, ["input", "range"])
               .groupBy("input").agg(F.max(F.abs(F.col("moved") + F.col("below"))).alias("drift")))
    return totals.join(numbers.unionByName(texts), "input", "left").select("input", "earlier_nulls", "later_nulls", "drift")


def prediction_outcomes(runs: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Per run and prediction, how many users not yet churned at the run have churned since.

    ``users`` are the current raw profiles.  Each run gives two rows, also when nobody was predicted so.
    """
    now = users.groupBy(F.col("id").alias("user_id")).agg(_any(F.col("churn")).alias("churned"))

    def outcome(name: str, run: DataFrame) -> DataFrame:
        known = user_predictions(run).where(~F.col("gone")).join(now, "user_id")
        sides = {0.0: ~F.col("leaves"), 1.0: F.col("leaves")}
        rows = known.agg(F.array(*[
            F.struct(F.lit(value).alias("churn_prediction"), F.count_if(side).alias("users"),
                     F.count_if(side & F.col("churned")).alias("churned"))
            for value, side in sides.items()]).alias("rows"))
        return rows.select(F.lit(name).alias("run"), F.inline("rows"))

    first, *others = [outcome(name, run) for name, run in runs.items()]
    for other in others:
        first = first.unionByName(other)
    return first.withColumn("churn_rate", F.try_divide("churned", "users"))


def campaign_emails(run: DataFrame, users: DataFrame) -> DataFrame:
    """The newest address of every user predicted to churn, each address once with its users.

    Addresses are compared without outer spaces and case.  All addresses that
    share a user's latest activity time count.
    """
    targets = run.where("churn_prediction = 1").select("user_id").distinct()
    addresses = (users.select(F.col("id").alias("user_id"), F.lower(F.trim("email")).alias("email"),
                              parse_time("last_activity_date").alias("at"))
                 .where("email != ''").groupBy("user_id", "email").agg(F.max("at").alias("at")))
    newest = Window.partitionBy("user_id").orderBy(F.col("at").desc_nulls_last())
    return (addresses.join(targets, "user_id").withColumn("place", F.rank().over(newest)).where("place = 1")
            .groupBy("email").agg(F.sort_array(F.collect_set("user_id")).alias("user_ids")))
