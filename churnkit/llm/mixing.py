"""Mixing corpus sources to target token weights by entropy balancing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.plans.inputs import read_source
from churnkit.session import work_root

WORD = r"[^\x20\x09-\x0D]+"
HASH_PARTS = 64


def water_fill(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` by weight, no source above ``most`` times its size; the excess is shared again."""
    targets, open_ = {}, {source for source, size in sizes.items() if size}
    while open_:
        level = (total - sum(targets.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level >= most * sizes[s]}
        targets |= {s: most * sizes[s] for s in full} if full else {s: weights[s] * level for s in open_}
        open_ = open_ - full if full else set()
    return {source: float(targets.get(source, 0)) for source in sizes}


def solve_tilts(cells: DataFrame, targets: list[float], most: float, tolerance: float = 1e-6) -> list[float]:
    """The dual variable of each source's token constraint, by distributed Newton steps.

    A document of ``size`` words is taken ``min(most, exp(tilt * size))`` times,
    the rates closest in entropy to taking each document once that meet the
    source's target.  Each step is one aggregation over ``cells`` (source
    number, size, documents); only one row per source comes back.  A bracket
    around each root keeps the steps from overshooting.
    """
    ends = {r["source_no"]: r for r in cells.where("size > 0").groupBy("source_no")
            .agg(F.min("size").alias("least"), F.max("size").alias("longest")).collect()}
    tilts = [0.0] * len(targets)
    low = [-50.0 / ends[s]["least"] if s in ends else 0.0 for s in range(len(targets))]
    high = [math.log(most) / ends[s]["least"] if s in ends else 0.0 for s in range(len(targets))]
    for _ in range(60):
        tilt = F.element_at(F.array(*map(F.lit, tilts)), F.col("source_no") + 1)
        rate = F.least(F.lit(float(most)), F.exp(tilt * F.col("size")))
        tokens = F.col("docs") * F.col("size") * rate
        sums = (cells.where("size > 0").groupBy("source_no")
                .agg(F.sum(tokens).alias("taken"),
                     F.sum(F.when(rate < most, tokens * F.col("size")).otherwise(0.0)).alias("slope")).collect())
        worst = 0.0
        for source, taken, slope in sums:
            miss = targets[source] - taken
            worst = max(worst, abs(miss) / max(targets[source], 1.0))
            if miss > 0:
                low[source] = tilts[source]
            else:
                high[source] = tilts[source]
            step = tilts[source] + miss / slope if slope else high[source]
            inside = low[source] < step < high[source]
            tilts[source] = step if inside else (low[source] + high[source]) / 2
        if worst <= tolerance:
            break
    return tilts


def mix_to_targets(docs: DataFrame, size: Column, cycle: tuple = (5, 2, 1), share: float = 1.5,
                   most: int = 2, seed: int = 29) -> DataFrame:
    """Take each document 0 to ``most`` times so that its source meets its token target.

    ``docs`` needs ``doc_id`` and ``source``.  Sources in code point order, null
    last, weigh ``cycle`` in turn and share ``share`` times all tokens, none above
    ``most`` times its own.  Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``copies``, one row per input row.  Empty
    documents, whose copies cost nothing, are taken once.  Repeated rows are
    drawn one by one.  Reruns over the same rows give the same copies.
    """
    spark = docs.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))
    sized = docs.select("doc_id", "source", size.cast("long").alias("size"),
                        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(HASH_PARTS)).alias("part")).checkpoint()
    cell_parts = sized.groupBy("source", "size", "part").agg(F.count("*").alias("docs")).checkpoint()

    # One row per source: its name, its size and its target.
    found = cell_parts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("total")).collect()
    sizes = {r["source"]: r["total"] for r in sorted(found, key=lambda r: (r["source"] is None, r["source"] or ""))}
    weights = {source: cycle[k % len(cycle)] for k, source in enumerate(sizes)}
    targets = water_fill(sizes, weights, share * sum(sizes.values()), most)
    table = spark.createDataFrame([(k, s, sizes[s], targets[s]) for k, s in enumerate(sizes)],
                                  "source_no int, name string, source_size bigint, target double")

    same_source = F.col("source").eqNullSafe(F.col("name"))
    numbered = cell_parts.join(F.broadcast(table), same_source).drop("source", "name")
    cells = (numbered.groupBy("source_no", "size", "source_size", "target")
             .agg(F.sum("docs").alias("docs")).checkpoint())
    tilts = solve_tilts(cells, list(targets.values()), most) or [0.0]

    # Systematic rounding: longest documents first, the running sum of fractions decides how many of
    # a cell's documents get one copy more, so that errors cancel instead of adding up.
    tilt = F.element_at(F.array(*map(F.lit, tilts)), F.col("source_no") + 1)
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.least(F.lit(float(most)), F.exp(tilt * F.col("size"))))
    down = Window.partitionBy("source_no").orderBy(F.desc("size"))
    sum_to = F.sum((F.col("rate") - F.col("base")) * F.col("docs"))
    rounded = (cells.withColumn("rate", rate).withColumn("base", F.floor("rate"))
               .withColumn("upto", F.floor(sum_to.over(down) + 0.5))
               .withColumn("extra", F.col("upto") - F.coalesce(F.lag("upto").over(down), F.lit(0))))

    # What is left of a source's error is offset by one document of about that size.
    room = F.col("base") * F.col("docs") + F.col("extra")
    gap = rounded.groupBy("source_no", "target").agg((F.col("target") - F.sum(F.col("size") * room)).alias("gap"))
    fits = F.when(F.col("gap") > 0, F.col("extra") < F.col("docs") * (most - F.col("base"))).otherwise(F.col("extra") > 0)
    mend = (rounded.join(gap.drop("target"), "source_no").where(fits & (F.col("size") < 2 * F.abs("gap")))
            .groupBy("source_no").agg(F.min_by("size", F.struct(F.abs(F.col("size") - F.abs("gap")), "size")).alias("mended"),
                                      F.first(F.signum("gap")).cast("long").alias("change")))
    plan = (rounded.join(mend, "source_no", "left")
            .withColumn("extra", F.col("extra") + F.when(F.col("size") == F.col("mended"), F.col("change")).otherwise(0))
            .select("source_no", "size", "base", "extra"))

    # Documents of a cell are ranked by hash; parts keep a cell of many equal documents out of one task.
    before = Window.partitionBy("source_no", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.withColumn("start", F.coalesce(F.sum("docs").over(before), F.lit(0))).drop("docs")
    inside = Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    names = table.select("source_no", "name")
    return (sized.withColumn("rank", F.row_number().over(inside)).join(F.broadcast(names), same_source)
            .join(starts.join(plan, ["source_no", "size"]), ["source_no", "size", "part"])
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("base") + (F.col("start") + F.col("rank") <= F.col("extra")).cast("int")).cast("int").alias("copies")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the whole corpus to its source targets and report the words taken from each document."""
    docs = read_source(spark, data_dir, "documents")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    return mix_to_targets(docs, words).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
