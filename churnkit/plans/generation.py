"""Jobs that generate the demo's raw data and write its landing folders."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators import synth
from churnkit.plans.inputs import read_source
from churnkit.session import new_run_dir
from churnkit.sources.files import folder_report, write_raw_folders

USER_COLUMNS = ["id", "firstname", "lastname", "email", "address", "canal", "country",
                "creation_date", "last_activity_date", "gender", "age_group"]


def _typed_like(df: DataFrame, template: DataFrame, columns: list[str]) -> DataFrame:
    types = dict(template.dtypes)
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])


def generate_users(spark: SparkSession, data_dir: str, seed: int = 0, as_of=None) -> DataFrame:
    """The demo's users (101,333 rows), typed like the raw users table."""
    users = synth.synth_users(spark, seed, as_of)
    return _typed_like(users, read_source(spark, data_dir, "shop_users"), USER_COLUMNS)


def generate_orders(spark: SparkSession, data_dir: str, seed: int = 0, as_of=None) -> DataFrame:
    """Raw orders generated for every row of ``shop_users``."""
    orders = synth.synth_orders(read_source(spark, data_dir, "shop_users"), seed, as_of)
    return orders.drop("_key")


def generate_events(spark: SparkSession, data_dir: str, seed: int = 0, as_of=None) -> DataFrame:
    """Four raw app events generated for every row of ``shop_orders``."""
    return synth.synth_events(read_source(spark, data_dir, "shop_orders"), seed, as_of)


def label_churn(spark: SparkSession, data_dir: str, seed: int = 0, as_of="2026-04-01 00:00:00") -> DataFrame:
    """Randomly label the active users of the source tables by the ten churn rules."""
    users = read_source(spark, data_dir, "shop_users")
    labelled = synth.synth_churn_labels(users, read_source(spark, data_dir, "shop_orders"),
                                        read_source(spark, data_dir, "app_events"), seed, as_of)
    return labelled.select(*USER_COLUMNS, "churn")


def generate_raw_data(spark: SparkSession, data_dir: str, seed: int = 0, as_of=None) -> DataFrame:
    """Generate users, orders and events, label churn, and write the three landing folders.

    The users are labelled before their folder is written, so no folder is ever
    rewritten in place.  Without ``as_of`` the run's start is the reference time
    of all three.  Returns files and rows per folder.
    """
    as_of = as_of or datetime.now(timezone.utc)
    users = synth.synth_users(spark, seed, as_of)
    orders = synth.synth_orders(users, seed, as_of, key_col="_key")
    events = synth.synth_events(orders, seed, as_of, key_col="_key")
    labelled = synth.synth_churn_labels(users, orders, events, seed, as_of, key_col="_key")
    template = read_source(spark, data_dir, "shop_users")
    tables = {
        "users": _typed_like(labelled, template, USER_COLUMNS + ["churn"]),
        "orders": orders.drop("_key"),
        "events": events,
    }
    root = new_run_dir(spark, "generated")
    return folder_report(spark, write_raw_folders(tables, f"{root}/raw_data"))
