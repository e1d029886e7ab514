"""A ledger of results by content, so that no text is worked on twice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.session import path_exists


def content_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; a missing text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def results_by_content(texts: DataFrame, ledger_path: str, version: str,
                       work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The stored results of ``version`` for all contents, after working on those not yet stored.

    ``texts`` has ``digest`` and ``text``; ``work`` takes one row per unseen
    content and returns ``digest`` with its results.  These are appended to the
    Parquet table at ``ledger_path``, which later runs and other corpora share.
    A run that fails appends nothing; two runs at once may store a content twice,
    which readers don't notice.
    """
    spark = texts.sparkSession
    if path_exists(spark, ledger_path):
        seen = spark.read.parquet(ledger_path).where(F.col("version") == version).select("digest")
        texts = texts.join(seen, "digest", "left_anti")
    new = texts.groupBy("digest").agg(F.first("text").alias("text"))
    work(new).withColumn("version", F.lit(version)).write.mode("append").parquet(ledger_path)
    stored = spark.read.parquet(ledger_path).where(F.col("version") == version)
    return stored.drop("version").dropDuplicates(["digest"])
