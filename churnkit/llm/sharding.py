"""Uniform shuffling of a corpus into shards of exact size.

The rows are dealt into blocks, and one matrix says how many rows of each block
go to each shard.  Drawing that matrix from the multivariate hypergeometric
distribution makes the outcome the same as one global shuffle cut into shards,
while every block and every shard is permuted on its own.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.plans.inputs import read_source


def draw_hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement are good ones.

    Inverts the distribution outward from its mode, so the cost grows with its
    spread and not with the population.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    left = right = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    below = above = math.exp(choose(good, left) + choose(bad, draws - left) - choose(good + bad, draws))
    rest = rng.random() - below
    while rest > 0 and (left > low or right < high):
        if right < high:
            above *= (good - right) * (draws - right) / ((right + 1) * (bad - draws + right + 1))
            right += 1
            rest -= above
            if rest <= 0:
                return right
        if left > low:
            below *= left * (bad - draws + left) / ((good - left + 1) * (draws - left + 1))
            left -= 1
            rest -= below
            if rest <= 0:
                return left
    return right if right < high else left


def draw_transfer_matrix(block_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows to send from each block to each shard; all row and column sums are exact."""
    rng, free, matrix = random.Random(seed), list(shard_rows), []
    for rows in block_rows:
        others, line = sum(free), []
        for shard, room in enumerate(free):
            others -= room
            taken = draw_hypergeometric(rng, room, others, rows)
            line.append(taken)
            free[shard] -= taken
            rows -= taken
        matrix.append(line)
    return matrix


def shuffle_into_shards(docs: DataFrame, n_shards: int, key: str = "doc_id", seed: int = 17) -> DataFrame:
    """Deal all rows into ``n_shards`` uniformly shuffled shards whose sizes differ by one at most.

    Returns ``doc`` (the whole input row as a struct, so no column name can
    clash), ``shard`` from 0 and ``slot``, the row's gapless place in its shard.
    ``key`` should tell rows apart: rows that share a key, a null one included,
    stay whole and correct but are permuted within one task.  An empty table
    gives an empty result.  The same rows, key and seed always give the same
    shards under the same number of shuffle partitions.
    """
    spark = docs.sparkSession
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = docs.select(F.struct(*docs.columns).alias("doc"))
    place = lambda salt, parts: F.pmod(F.xxhash64(F.col("doc")[key], F.lit(seed + salt)), F.lit(parts)).cast("int")

    counts = dict(row.groupBy(place(0, blocks).alias("block")).count().collect())
    total, held = sum(counts.values()), sorted(counts)
    sizes = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    matrix = draw_transfer_matrix([counts[block] for block in held], sizes, seed)
    ends = [(block, [sum(line[: shard + 1]) for shard in range(n_shards)]) for block, line in zip(held, matrix)]
    transfers = spark.createDataFrame(ends, "block int, ends array<bigint>")

    def send(rows: DataFrame) -> DataFrame:
        """Permute each block and cut it into the shards' parts."""
        mixed = Window.partitionBy("block").orderBy(F.xxhash64(F.col("doc")[key], F.lit(seed + 1)), F.xxhash64("doc"))
        ranked = rows.withColumn("block", place(0, blocks)).withColumn("rank", F.row_number().over(mixed))
        return (ranked.join(transfers, "block")
                .select("doc", F.size(F.filter("ends", lambda end: end < F.col("rank"))).alias("shard"),
                        place(2, blocks).alias("part")))

    # Where each part of a shard begins needs the keys alone, so this pass reads no texts.
    keys = docs.select(F.struct(key).alias("doc"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (send(keys).groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))

    inside = Window.partitionBy("shard", "part").orderBy(F.xxhash64(F.col("doc")[key], F.lit(seed + 3)), F.xxhash64("doc"))
    return (send(row).withColumn("rank", F.row_number().over(inside))
            .join(starts, ["shard", "part"])
            .select("doc", "shard", (F.col("start") + F.col("rank") - 1).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Shuffle every document into equal shards and report each one's place, size and checksum.

    A missing text counts as empty: 16 bytes of framing and checksum 0.
    """
    docs = read_source(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return shuffle_into_shards(docs, n_shards).select(
        "doc.doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
