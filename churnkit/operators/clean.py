"""Cleaning of the raw exports into typed tables.

Cleaning never drops, deduplicates or trims rows: it renames, types and
pseudonymises, so every defect stays visible to the data checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions import parse_time, sha1_hex, title_case, to_int


def clean_users(raw: DataFrame) -> DataFrame:
    """Typed users: ``id`` becomes ``user_id``, email is replaced by its SHA-1, both
    times are parsed (UTC), names are title-cased and gender, age group and the
    churn label become ints.  Address, channel and country pass through."""
    return raw.select(
        F.col("id").alias("user_id"),
        sha1_hex("email").alias("email"),
        parse_time("creation_date").alias("creation_date"),
        parse_time("last_activity_date").alias("last_activity_date"),
        title_case("firstname").alias("firstname"),
        title_case("lastname").alias("lastname"),
        F.col("address"),
        F.col("canal"),
        F.col("country"),
        to_int("gender").alias("gender"),
        to_int("age_group").alias("age_group"),
        to_int("churn").alias("churn"),
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Typed orders: amount and item count as ints cut toward zero, ``id`` renamed
    ``order_id`` and the transaction time parsed as the order's ``creation_date``."""
    return raw.select(
        to_int("amount").alias("amount"),
        F.col("id").alias("order_id"),
        F.col("user_id"),
        to_int("item_count").alias("item_count"),
        parse_time("transaction_date").alias("creation_date"),
    )


EVENT_COLUMNS = ["user_id", "session_id", "event_id", "date", "platform", "action", "url"]


def clean_events(raw: DataFrame) -> DataFrame:
    """The seven event columns in a fixed order, every value left as raw text."""
    return raw.select(*EVENT_COLUMNS)
