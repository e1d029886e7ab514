"""Raw landing folders: JSON-lines and CSV readers and writers.

Writers set the number of files exactly and never leave an empty file, and
they keep text byte for byte (padding spaces included), so a folder read back
under the raw schema equals the table that was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.schemas import RAW_SCHEMAS
from churnkit.session import list_data_files

# CSV options that keep values exactly as they are.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A field may hold line breaks, so a file is read as a whole; many files keep the reading parallel.
CSV_READ_OPTIONS = {"header": "true", "enforceSchema": "false", "multiLine": "true"}

RAW_FILE_COUNTS = {"users": 100, "orders": 10, "events": 20}
RAW_FORMATS = {"users": "json", "orders": "json", "events": "csv"}


def spread_over(df: DataFrame, files: int) -> DataFrame:
    """Partition ``df`` into exactly ``files`` non-empty partitions (given at least that many rows).

    Rows are range-partitioned on a hash of their values with a unique
    tie-breaker, so partitions are of near-equal size and no range is empty.
    This costs a sampling pass over the input.
    """
    keyed = df.withColumn("_spread", F.struct(F.xxhash64(*df.columns).alias("h"),
                                              F.monotonically_increasing_id().alias("i")))
    return keyed.repartitionByRange(files, "_spread").drop("_spread")


def _write_exact(df: DataFrame, path: str, files: int | None, write) -> None:
    """Write with exactly ``files`` non-empty files."""
    write(spread_over(df, files) if files else df, path)


def _json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def _csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_json_folder(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write JSON lines (null fields left out), replacing the folder's content."""
    _write_exact(df, path, files, _json)


def write_csv_folder(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write CSV with a header line in every file, replacing the folder's content."""
    _write_exact(df, path, files, _csv)


def read_json_folder(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a JSON-lines folder under ``schema``, or infer the types when none is given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder with headers; without a schema every column is a string."""
    if schema is None:
        return spark.read.option("header", "true").csv(path)
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def read_raw_folder(spark: SparkSession, entity: str, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one raw folder in the format its entity lands in."""
    if RAW_FORMATS[entity] == "json":
        return read_json_folder(spark, path, schema)
    return read_csv_folder(spark, path, schema)


def write_raw_folders(tables: dict[str, DataFrame], root: str,
                      file_counts: dict[str, int] = RAW_FILE_COUNTS) -> dict[str, str]:
    """Write users and orders as JSON lines and events as CSV under ``root/<entity>``.

    The folders are written by concurrent jobs.  Returns the folder of each
    entity.  Each folder's earlier content is replaced.
    """
    folders = {entity: f"{root.rstrip('/')}/{entity}" for entity in tables}

    def write(entity: str) -> None:
        writer = write_json_folder if RAW_FORMATS[entity] == "json" else write_csv_folder
        writer(tables[entity], folders[entity], file_counts.get(entity))

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        for future in [pool.submit(write, entity) for entity in tables]:
            future.result()
    return folders


def folder_report(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Per folder: the number of data files and the rows read back under the raw schema."""
    parts = []
    for entity, folder in folders.items():
        files = len(list_data_files(spark, folder))
        back = read_raw_folder(spark, entity, folder, RAW_SCHEMAS[entity])
        parts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(entity).alias("entity"), F.lit(files).cast("bigint").alias("files"), F.col("rows").cast("bigint")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def inferred_schema_rows(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """One row per column of the schema each folder yields when read without one."""
    rows = []
    for entity, folder in folders.items():
        schema = read_raw_folder(spark, entity, folder).schema
        for position, field in enumerate(schema.fields, start=1):
            rows.append((entity, position, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "entity string, position int, column string, type string")
