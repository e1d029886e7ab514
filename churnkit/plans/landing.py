"""Jobs that parse the raw landing lines and store their rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.plans.inputs import read_source
from churnkit.sources.landing import landing_records, landing_rejects, redelivered_files
from churnkit.sources.tables import replace_table

LANDING_QUARANTINE_TABLE = "landing_quarantine"


def parse_landing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid user records of the landing lines, with their file and line."""
    return landing_records(read_source(spark, data_dir, "landing_lines"), "users")


def parse_landing_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order records of the landing lines, with their file and line."""
    return landing_records(read_source(spark, data_dir, "landing_lines"), "orders")


def parse_landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid event records of the landing lines, with their file and line."""
    return landing_records(read_source(spark, data_dir, "landing_lines"), "events")


def store_landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every malformed landing line as table ``landing_quarantine``."""
    return replace_table(landing_rejects(read_source(spark, data_dir, "landing_lines")), LANDING_QUARANTINE_TABLE)


REDELIVERED_FILES_SQL = """
WITH f AS (SELECT entity, src_file, min(arrived_at) AS arrived_at, count(*) AS line_count,
                  list({'n': line_no, 'l': line} ORDER BY line_no, line) AS content FROM landing_lines GROUP BY entity, src_file)
SELECT entity, src_file, arrived_at, first_value(src_file) OVER w AS original_file, line_count
FROM f WINDOW w AS (PARTITION BY entity, content ORDER BY arrived_at, src_file) QUALIFY row_number() OVER w > 1
"""


def list_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that an ingest can leave out, since an earlier file holds the same lines."""
    return redelivered_files(read_source(spark, data_dir, "landing_lines"))
