"""Reading the shop's source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators.clean import clean_events, clean_orders, clean_users


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cleaned_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cleaned users, orders and events computed from the source tables."""
    return (
        clean_users(read_source(spark, data_dir, "shop_users")),
        clean_orders(read_source(spark, data_dir, "shop_orders")),
        clean_events(read_source(spark, data_dir, "app_events")),
    )
