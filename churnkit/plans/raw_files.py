"""Jobs that write the raw landing folders and inspect them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.plans.inputs import read_source
from churnkit.session import new_run_dir
from churnkit.sources.files import folder_report, inferred_schema_rows, write_raw_folders

SOURCE_TABLES = {"users": "shop_users", "orders": "shop_orders", "events": "app_events"}


def write_shop_folders(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """Write the three source tables as raw landing folders under ``root``."""
    tables = {entity: read_source(spark, data_dir, name) for entity, name in SOURCE_TABLES.items()}
    return write_raw_folders(tables, root)


def write_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw folders with their fixed file counts and report files and rows read back."""
    root = new_run_dir(spark, "raw-data")
    return folder_report(spark, write_shop_folders(spark, data_dir, root))


def infer_raw_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The schema each raw folder yields without a given schema, one row per column."""
    root = new_run_dir(spark, "raw-data")
    return inferred_schema_rows(spark, write_shop_folders(spark, data_dir, root))
