"""Catalog tables and views."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnkit.session import delete_path


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create the schema of ``schema.table`` if it is missing."""
    parts = name.split(".")
    if len(parts) == 2:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{parts[0]}`")


def quoted(name: str) -> str:
    """A table name for SQL text, each part of ``schema.table`` quoted by itself."""
    return ".".join(f"`{part}`" for part in name.split("."))


def table_kind(spark: SparkSession, name: str) -> str | None:
    """'MANAGED', 'EXTERNAL' (or another catalog type), or None when the table does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    return (spark.catalog.getTable(name).tableType or "").upper() or None


def detach_table(spark: SparkSession, name: str, owner: str) -> None:
    """Free the catalog name ``name`` for a new external table; no data is removed.

    An external table or a view, as :func:`replace_table` leaves one, loses its entry
    only.  A managed table belongs to someone else and is left alone.
    """
    kind = table_kind(spark, name)
    if kind == "MANAGED":
        raise ValueError(f"table {name} is a managed table not owned by this {owner}")
    if kind is not None:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {quoted(name)}")


#: Version folders written by this process, by table, oldest first.
_written: dict[str, list[str]] = {}


def replace_table(df: DataFrame, name: str, keep_versions: int = 10) -> DataFrame:
    """Create or fully replace table ``name`` with the rows of ``df``; return the stored table.

    Every version is a Parquet folder of its own, and the catalog's entry ``name`` is a
    view that points to the current one.  The new version is complete before
    the entry is changed, in one step, so a reader never meets a missing or half-written table, whatever
    columns change, and sessions already open see the new rows at their next read.  A query may
    replace a table that it reads.  Of the versions that this process wrote, the
    last ``keep_versions`` stay readable and older ones are deleted; those of
    other processes are left to the warehouse's retention.

    A managed table of that name is replaced in place, the catalog's own way.
    """
    spark = df.sparkSession
    ensure_database(spark, name)
    kind = table_kind(spark, name)
    if kind == "MANAGED":
        df.write.mode("overwrite").format("parquet").saveAsTable(name)
        return spark.table(name)
    path = fresh_table_path(spark, name)
    df.write.parquet(path)
    if kind is not None and kind != "VIEW":
        spark.sql(f"DROP TABLE {quoted(name)}")
        kind = None
    spark.sql(f"{'ALTER' if kind else 'CREATE'} VIEW {quoted(name)} AS SELECT * FROM parquet.`{path}`")
    written = _written.setdefault(f"{spark.sparkContext.applicationId} {name}", [])
    written.append(path)
    while len(written) > max(1, keep_versions):
        delete_path(spark, written.pop(0))
    return spark.table(name)


def fresh_table_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the warehouse for table ``name``."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{name.replace('.', '_')}__{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored table by name."""
    return spark.table(name)


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Publish a SQL query as a session view, resolved again at every read.

    Because the view keeps its SQL text rather than a resolved plan, readers
    always see the current contents of the tables it names.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {sql}")
    return spark.table(name)


def publish_shared_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Publish a SQL query over stored tables as view ``schema.name`` for all sessions of the catalog."""
    ensure_database(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS {sql}")
    return spark.table(name)


def load_seed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load a lookup CSV with a header as table ``name``, typing columns from their text."""
    seed = spark.read.csv(path, header=True, inferSchema=True)
    return replace_table(seed, name)
