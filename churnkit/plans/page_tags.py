"""Jobs that apply callers' own row functions to the shop tables."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from churnkit.operators.udf import apply_row_function
from churnkit.plans.inputs import read_source


def page_section(url: str | None) -> str | None:
    """The first path segment of a page address ('product' in https://host/product/x)."""
    if url is None:
        return None
    parts = [p for p in urlsplit(url).path.split("/") if p]
    return parts[0] if parts else ""


def tag_page_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's page section, computed by a plain Python function applied per row."""
    events = read_source(spark, data_dir, "app_events").select("event_id", "url")
    return apply_row_function(events, "url", page_section, output="value")
