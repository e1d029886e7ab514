"""The whole refresh: bronze ingestion, cleaned tables, features, checks and predictions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.operators.clean import clean_events, clean_orders, clean_users
from churnkit.operators.features import churn_features
from churnkit.operators.scoring import score_fixed
from churnkit.plans.checks import QUARANTINE_TABLE, run_all_checks
from churnkit.schemas import REFERENCE_TIME
from churnkit.sources.tables import replace_table
from churnkit.streaming.ingest import BronzeTable, run_together

SILVER_TABLES = {"users": "silver_users", "orders": "silver_orders", "events": "silver_events"}
CHECK_REPORT_TABLE = "data_check_report"
CLEANERS = {"users": clean_users, "orders": clean_orders, "events": clean_events}


def rebuild_silver(spark: SparkSession, bronze_tables: dict[str, str]) -> dict[str, DataFrame]:
    """Replace the cleaned tables from the current bronze tables (three concurrent jobs)."""
    entities = ("users", "orders", "events")
    with ThreadPoolExecutor(max_workers=len(entities)) as pool:
        futures = {
            entity: pool.submit(replace_table, CLEANERS[entity](spark.table(bronze_tables[entity])),
                                SILVER_TABLES[entity])
            for entity in entities
        }
        return {entity: future.result() for entity, future in futures.items()}


def rebuild_features(spark: SparkSession, silver: dict[str, DataFrame], as_of=REFERENCE_TIME) -> DataFrame:
    """Replace ``churn_features`` from the cleaned tables."""
    return replace_table(churn_features(silver["users"], silver["orders"], silver["events"], as_of), "churn_features")


def refresh_features(spark: SparkSession, bronze: dict[str, BronzeTable], as_of=REFERENCE_TIME) -> DataFrame:
    """Ingest what has landed, then rebuild the cleaned tables and the feature table."""
    run_together(list(bronze.values()))
    silver = rebuild_silver(spark, {e: b.table for e, b in bronze.items()})
    return rebuild_features(spark, silver, as_of)


def refresh_all(spark: SparkSession, bronze: dict[str, BronzeTable], weights: DataFrame,
                as_of=REFERENCE_TIME) -> DataFrame:
    """Ingest, clean, build features, run the checks with quarantine, and store predictions.

    Returns one row per stored table with its row count.  A failing check is
    reported in table ``data_check_report`` and never stops the refresh.
    """
    features = refresh_features(spark, bronze, as_of)
    silver = {e: spark.table(t) for e, t in SILVER_TABLES.items()}
    replace_table(run_all_checks(silver["users"], silver["orders"]), CHECK_REPORT_TABLE)
    replace_table(score_fixed(features, weights), "churn_predictions")
    names = [b.table for b in bronze.values()] + list(SILVER_TABLES.values()) + [
        "churn_features", QUARANTINE_TABLE, "churn_predictions"]
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", F.col("rows").cast("bigint"))
