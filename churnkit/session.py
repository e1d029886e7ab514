"""Session setup and the shared work folder for checkpoints, landing files and models."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "churnkit",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC times, adaptive execution and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Sketches per user stay hash-aggregated with thousands of users in a task.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "10000",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job files.

    It is the cluster's ``spark.checkpoint.dir``, or the folder given to
    ``SparkContext.setCheckpointDir``.  Only when the session names neither is a
    folder under the table warehouse (which every executor can reach, since
    tables are written there) chosen and made the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # The context keeps its checkpoints in a per-application subfolder.
            root = current.rstrip("/").rsplit("/", 1)[0]
        else:
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_churnkit_work"
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a folder, leaving out markers and hidden files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, none where it doesn't exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())
