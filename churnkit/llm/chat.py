"""Rendering logged chats for training, each conversation once and at its full length.

Chat logs often store a snapshot after every turn, so most stored conversations
are beginnings of longer ones.  These are found by fingerprint and left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.plans.inputs import read_source

#: A marker's beginning within a text, with the backslashes that it already has.
MARKER = r"<(\\*)\|"


def keep_longest_snapshots(turns: DataFrame, segment_turns: int = 512) -> DataFrame:
    """The turns of conversations that no longer conversation begins with, equal ones once.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; the order within
    a conversation is that of ``turn``, then role and text where numbers repeat.
    A repeated row counts once.  Nulls are values like others, so a null
    conversation id is one conversation, and turns without a number come first.
    Of equal conversations the smallest id stays.  Adds ``place``, the turn's
    place from 0.  An empty table gives an empty result.

    The fingerprint of the first turns is the XOR of their hashes, each taken
    over place and content.  It is summed within segments of ``segment_turns`` turns, then over the
    segments, so that a very long conversation is spread over many tasks.
    """
    content = ["turn", "role", "text"]
    turns = turns.select("conv_id", *content).distinct()
    turns = turns.withColumn("segment", F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(-1)))
    whole = Window.partitionBy("conv_id").orderBy("segment")
    inside = Window.partitionBy("conv_id", "segment").orderBy(*content)

    sizes = turns.groupBy("conv_id", "segment").agg(F.count("*").alias("n"))
    sizes = sizes.select("conv_id", "segment", (F.sum("n").over(whole) - F.col("n")).alias("start"))
    placed = (turns.withColumn("rank", F.row_number().over(inside)).join(_same(sizes), _on_segment())
              .select("conv_id", "segment", *content, (F.col("start") + F.col("rank") - 1).alias("place")))

    marks = [F.xxhash64("place", F.lit(salt), F.coalesce("role", F.lit("\u0000")), F.coalesce("text", F.lit("\u0000")))
             for salt in (1, 2)]
    marked = placed.select("conv_id", "segment", "place", marks[0].alias("a"), marks[1].alias("b"))
    parts = marked.groupBy("conv_id", "segment").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = whole.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("conv_id", "segment", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(f"{c}0") for c in "ab"])
    upto = Window.partitionBy("conv_id", "segment").orderBy("place")
    prefixes = (marked.withColumn("a", F.bit_xor("a").over(upto)).withColumn("b", F.bit_xor("b").over(upto))
                .join(_same(carried), _on_segment())
                .select("conv_id", "place", F.col("a").bitwiseXOR(F.col("a0")).alias("a"), F.col("b").bitwiseXOR(F.col("b0")).alias("b")))

    # The last prefix of a conversation is the whole of it; the others are its proper beginnings.
    lasts = marked.groupBy("conv_id").agg(F.max("place").alias("last"))
    ends = prefixes.join(lasts.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    beginnings = ends.where("place < last").select("a", "b", "place").distinct()
    whole_ones = ends.where("place = last").groupBy("a", "b", "place").agg(F.min("conv_id").alias("kept_id"))
    longest = whole_ones.join(beginnings, ["a", "b", "place"], "left_anti").select("kept_id")
    return placed.join(longest, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi")


def _same(table: DataFrame) -> DataFrame:
    return table.withColumnsRenamed({"conv_id": "same_id", "segment": "same_segment"})


def _on_segment() -> Column:
    return F.col("conv_id").eqNullSafe(F.col("same_id")) & (F.col("segment") == F.col("same_segment"))


def escape_markers(text: Column) -> Column:
    """The text with a backslash put into every ``<|``, so that no text can pass for a turn of its own.

    Taking one backslash out of every ``<\\|``, ``<\\\\|`` and so on gives the text back.
    """
    return F.regexp_replace(text, MARKER, r"<\\$1|")


def render_chats(turns: DataFrame, segment_turns: int = 512) -> DataFrame:
    """The longest snapshots as text: ``conv_id``, ``segment``, ``n_turns`` and ``chat``.

    Every turn is written as ``<|role|>``, its text and ``<|end|>`` on lines of
    their own.  A missing role is written as ``unknown``, a missing text as an
    empty one.  Markers within a role or a text are escaped.  Conversations of more than
    ``segment_turns`` turns continue in further segments.
    """
    line = F.concat(F.lit("<|"), escape_markers(F.coalesce("role", F.lit("unknown"))), F.lit("|>\n"),
                    escape_markers(F.coalesce("text", F.lit(""))), F.lit("\n<|end|>\n"))
    placed = keep_longest_snapshots(turns, segment_turns).select("conv_id", "segment", F.struct("place", line.alias("line")).alias("part"))
    return (placed.groupBy("conv_id", "segment").agg(F.array_sort(F.collect_list("part")).alias("parts"))
            .select("conv_id", "segment", F.size("parts").cast("long").alias("n_turns"),
                    F.array_join(F.col("parts.line"), "").alias("chat")))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every logged conversation that isn't the beginning of another."""
    return render_chats(read_source(spark, data_dir, "conversations"))
