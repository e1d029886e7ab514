"""Jobs over the raw event rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions import rewrite_url_host
from churnkit.plans.inputs import read_source

SHOP_BASE_URL = "https://shop.example.com/"

URL_HOST_REWRITE_SQL = f"""
SELECT event_id, url, regexp_replace(url, 'https?://.*?/', '{SHOP_BASE_URL}', 'g') AS rewritten FROM app_events
"""


def rewrite_event_hosts(spark: SparkSession, data_dir: str, base: str = SHOP_BASE_URL) -> DataFrame:
    """Every event's page address with its scheme and host replaced by ``base``."""
    events = read_source(spark, data_dir, "app_events")
    return events.select("event_id", "url", rewrite_url_host(F.col("url"), base).alias("rewritten"))
