"""Packing documents into training sequences of fixed length."""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.contents import content_digest
from churnkit.llm.mixing import WORD
from churnkit.plans.inputs import read_source
from churnkit.session import new_run_dir

BLOCK_PIECES = 2000
SPACE = r"[\x20\x09-\x0D]"


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[int]:
    """The bin of each piece, by best fit over pieces of decreasing size.

    A bin takes no second piece of a duplicate cluster and at most ``per_source``
    pieces of a source.  Both are bitmaps: one bit per cluster, and one per source
    in each of ``per_source`` layers.  Bins are kept in order of free space; from
    the tightest that has room, the search goes on until one agrees.
    """
    bit = lambda values: {value: 1 << k for k, value in enumerate(dict.fromkeys(values))}
    source_bit, cluster_bit = bit(sources), bit(clusters)
    held_clusters: list[int] = []
    held_sources: list[list[int]] = []
    free: list[tuple[int, int]] = []
    placed = [0] * len(sizes)
    for piece in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        source, cluster = source_bit[sources[piece]], cluster_bit[clusters[piece]]
        at = bisect_left(free, (sizes[piece], -1))
        while at < len(free) and (held_clusters[free[at][1]] & cluster or held_sources[free[at][1]][-1] & source):
            at += 1
        if at < len(free):
            room, bin_no = free.pop(at)
        else:
            room, bin_no = capacity, len(held_clusters)
            held_clusters.append(0)
            held_sources.append([0] * per_source)
        held_clusters[bin_no] |= cluster
        layer = next(k for k, layer in enumerate(held_sources[bin_no]) if not layer & source)
        held_sources[bin_no][layer] |= source
        if room > sizes[piece]:
            insort(free, (room - sizes[piece], bin_no))
        placed[piece] = bin_no
    return placed


def pack_documents(docs: DataFrame, size: Column, cluster: Column, work_dir: str, capacity: int = 2048,
                   per_source: int = 2, seed: int = 41) -> DataFrame:
    """Place every word of every document into sequences of at most ``capacity``.

    ``docs`` needs ``doc_id`` and ``source``.  A document takes its ``size`` plus
    one for the end mark; a longer one is cut into full sequences and a rest.
    Returns one row per piece: ``sequence_id``, ``doc_id``, ``piece``,
    ``first_word``, ``source``, ``cluster`` and ``length`` (words, with the end mark in
    the last piece).  Pieces of a duplicate cluster
    never share a sequence, nor do repeated rows.  Ids may be missing.  Null sources are one source, a
    document without words still has its end mark, and an empty table gives an empty result.

    Pieces are spread over blocks by hash, each packed by itself, so the number
    of blocks grows with the corpus and a large source or cluster is in all of them.
    """
    spark = docs.sparkSession
    docs.select("doc_id", "source", (size + 1).cast("long").alias("size"), cluster.alias("cluster")).write.parquet(work_dir)
    sized = spark.read.parquet(work_dir)
    blocks = max(1, -(-sized.count() // BLOCK_PIECES))
    pieces = (sized.withColumn("piece", F.explode(F.sequence(F.lit(0), ((F.col("size") - 1) / capacity).cast("int"))))
              .withColumn("first_word", F.col("piece") * F.lit(capacity).cast("long"))
              .withColumn("length", F.least(F.lit(capacity), F.col("size") - F.col("first_word")).cast("long")))
    full = pieces.where(F.col("length") == capacity)
    rests = pieces.where(F.col("length") < capacity)
    schema = ("block int, bin int, doc_id bigint, piece int, first_word bigint, length bigint, source string, cluster string")

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        columns = table.select(["length", "source", "cluster"]).to_pydict()
        bins = best_fit(columns["length"], columns["source"], columns["cluster"], capacity, per_source)
        table = table.append_column("bin", pa.array(bins, pa.int32()))
        return table.select([column.split()[0] for column in schema.split(", ")])

    block = F.pmod(F.xxhash64("doc_id", "cluster", F.lit(seed)), F.lit(blocks)).cast("int")
    packed = (rests.withColumn("block", block).select("block", "doc_id", "piece", "first_word", "length", "source", "cluster")
              .groupBy("block").applyInArrow(pack, schema)
              .withColumn("sequence_id", F.concat_ws("-", F.lit("p"), "block", "bin")))
    alone = full.withColumn("sequence_id", F.concat_ws("-", F.lit("f"), "doc_id", "piece", F.monotonically_increasing_id()))
    names = ["sequence_id", "doc_id", "piece", "first_word", "source", "cluster", "length"]
    return packed.select(*names).unionByName(alone.select(*names))


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus; documents with the same text are one duplicate cluster."""
    return pack_words(spark, read_source(spark, data_dir, "documents"))


def cut_texts(docs: DataFrame, capacity: int) -> DataFrame:
    """The text of each piece of ``capacity`` words, once per id and text; all pieces together are the whole text."""
    text = F.coalesce("text", F.lit(""))
    parts = F.regexp_extract_all(text, F.lit(rf"(?:\A{SPACE}+)?{WORD}{SPACE}*"), F.lit(0))
    # The end mark may stand alone in a last piece.
    several = F.transform(F.sequence(F.lit(0), F.floor(F.size("parts") / capacity).cast("int")),
                          lambda k: F.array_join(F.slice("parts", k * capacity + 1, capacity), ""))
    long = F.regexp_count(text, F.lit(WORD)) >= capacity
    return (docs.select("doc_id", content_digest(F.col("text")).alias("cluster"), text.alias("text"), F.when(long, parts).alias("parts"))
            .select("doc_id", "cluster", F.posexplode(F.when(F.col("parts").isNull(), F.array("text")).otherwise(several)).alias("piece", "text"))
            .dropDuplicates(["doc_id", "cluster", "piece"]))


def pack_words(spark: SparkSession, docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack ``docs`` by their number of words, equal texts apart; each piece has its own ``text``.

    The texts join after the sequences are chosen, so that none is gathered for packing.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    packed = pack_documents(docs, words, content_digest(F.col("text")), new_run_dir(spark, "packing"), capacity).alias("packed")
    texts = cut_texts(docs, capacity).alias("cut")
    same = [F.col(f"packed.{name}").eqNullSafe(F.col(f"cut.{name}")) for name in ("doc_id", "cluster", "piece")]
    return packed.join(texts, same[0] & same[1] & same[2]).select("packed.*", "cut.text")
