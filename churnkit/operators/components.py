"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.session import work_root

#: A task joins up so many nodes at most before it passes them on.
NODES_AT_ONCE = 1 << 17


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished rounds.

    It does so once their plans are collected as garbage, which Spark's driver may not do for many rounds.
    """
    spark.sparkContext._jvm.System.gc()


def join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (``a``, ``b``) that connect the same nodes as those given, each node directly with the least one found near it."""
    above: dict = {}

    def top(node):
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    def stars(schema: pa.Schema) -> pa.RecordBatch:
        rows = [(node, top(node)) for node in above]
        rows = [row for row in rows if row[0] != row[1]]
        above.clear()
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], schema.field(k).type) for k in (0, 1)], names=["a", "b"])

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted((top(a), top(b)))
            above[high] = low
        if len(above) > NODES_AT_ONCE:
            yield stars(schema)
    if above:
        yield stars(schema)


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least reachable node, for every node of ``edges`` (``a``, ``b``).

    Every task first joins up the edges it holds, which leaves few rounds for a small graph.
    Each round then hangs every node's larger neighbours on its least one, then the
    smaller ones, until the edges are stars around the least nodes; the number
    of rounds grows with the logarithm of the graph.  No node's neighbours are
    gathered, so a node may have any number of them.  Loops are ignored.
    """
    spark = edges.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def hang(pairs: DataFrame) -> DataFrame:
        """Join ``b`` of all pairs, and ``a`` itself, to the least ``b`` of that ``a``."""
        least = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        return pairs.join(least, "a")

    def mark(pairs: DataFrame) -> tuple:
        return pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = ordered(edges)
    edges = ordered(edges.mapInArrow(join_locally, edges.schema)).checkpoint()
    state = mark(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = ordered(hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        small = hang(large)
        small = small.select("b", "least").union(small.select("a", "least")).toDF("a", "b")
        edges = ordered(small).checkpoint()
        free_shuffles(spark)
        new = mark(edges)
        if new == state:
            break
        state = new
    return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")
