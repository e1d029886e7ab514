"""Near-duplicate embeddings through a neighbour graph refined by NN-descent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.operators.components import connect
from churnkit.plans.inputs import read_source
from churnkit.session import new_run_dir

EDGES = "a bigint, b bigint, cosine double"
GROUP_VECTORS = 256
BLOCK_VECTORS = 128
#: An audit asks this many vectors, then more until it has seen enough links or asked the most.
AUDITED = 1000
MOST_AUDITED = 16000
ENOUGH_LINKS = 100


def _edges(a, b, cosine) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "cosine": pa.array(cosine, pa.float64())})


def _stack(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def to_units(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``space`` and the unit vector in double precision, where there is one.

    Only vectors of one label and one length share a space.  Null and zero
    vectors, those with a null or non-finite component, and those without a label or an id are left out.
    """
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for values in batch["embedding"]:
                values = values.values.to_numpy(zero_copy_only=False).astype(np.float64) if values.is_valid else np.zeros(0)
                most = np.abs(values).max(initial=0.0)
                # Scaling by the largest component first keeps the squares within range.
                values = values / most if 0 < most < np.inf else np.zeros(0)
                found.append((values / np.sqrt(values @ values)).tobytes() if len(values) else None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["space"], pa.array(found, pa.binary())], names=["vec_id", "space", "unit"])

    space = F.concat_ws(":", F.col("label").cast("string"), F.size("embedding"))
    return (vectors.where("label is not null and vec_id is not null").select("vec_id", space.alias("space"), "embedding").dropDuplicates(["vec_id"])
            .mapInArrow(scale, "vec_id bigint, space string, unit binary").where("unit is not null"))


def guess_neighbours(units: DataFrame, size: int, keep: int, seed: int) -> DataFrame:
    """First edges: each vector's nearest ones among those on the same side of random planes."""
    bits = max(0, round(np.log2(max(1, size) / GROUP_VECTORS)) - 2)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for unit in batch["unit"].to_pylist():
                unit = np.frombuffer(unit, np.float64)
                planes = np.random.default_rng([seed, len(unit)]).standard_normal((max(1, bits), len(unit)))
                keys.append(int((planes @ unit > 0)[:bits] @ (1 << np.arange(bits))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.int64())], names=["vec_id", "space", "unit", "side"])

    def nearest(group: pa.Table) -> pa.Table:
        ids, unit = group["vec_id"].to_numpy(), _stack(group["unit"].to_pylist())
        cosine = unit @ unit.T
        np.fill_diagonal(cosine, -2)
        best = np.argsort(-cosine, axis=1, kind="stable")[:, : min(keep, len(ids) - 1)]
        a = np.repeat(np.arange(len(ids)), best.shape[1])
        return _edges(ids[a], ids[best.ravel()], cosine[a, best.ravel()])

    sided = units.mapInArrow(sign, "vec_id bigint, space string, unit binary, side bigint")
    counts = sided.groupBy("space", "side").agg(F.ceil(F.count("*") / GROUP_VECTORS).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.col("parts"))
    return (sided.join(counts, ["space", "side"]).withColumn("part", part)
            .groupBy("space", "side", "part").applyInArrow(nearest, EDGES))


def best_edges(edges: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest neighbours of each vector."""
    nearest = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return edges.dropDuplicates(["a", "b"]).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= keep).drop("rank")


def ask_neighbours(graph: DataFrame, units: DataFrame, keep: int) -> DataFrame:
    """Better edges between vectors that have a neighbour in common, in either direction.

    Only a vector's ``keep`` nearest followers are asked along with its own
    neighbours, so no list grows beyond twice that.
    """
    followers = Window.partitionBy("b").orderBy(F.desc("cosine"), "a")
    back = graph.withColumn("rank", F.row_number().over(followers)).where(F.col("rank") <= keep)
    around = graph.select("a", "b").union(back.select("b", "a")).distinct()
    worst = graph.groupBy("a").agg(F.min("cosine").alias("bar"), F.count("*").alias("held"))
    member = units.join(worst, F.col("vec_id") == F.col("a")).select(
        F.col("vec_id").alias("b"), "unit", F.when(F.col("held") < keep, -1.0).otherwise(F.col("bar")).alias("bar"))
    lists = around.join(member, "b").groupBy("a").agg(F.collect_list(F.struct("b", "unit", "bar")).alias("list"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            values, cuts = batch["list"].flatten(), np.cumsum([0, *map(len, batch["list"])])
            ids, bars = values.field("b").to_numpy(), values.field("bar").to_numpy()
            unit = _stack(values.field("unit").to_pylist()) if len(ids) and len({len(u.as_py()) for u in values.field("unit")}) == 1 else None
            for i, j in zip(cuts, cuts[1:]):
                own = unit[i:j] if unit is not None else _stack(values.field("unit").slice(i, j - i).to_pylist())
                cosine = own @ own.T
                np.fill_diagonal(cosine, -2)
                x, y = np.nonzero(cosine > bars[i:j, None])
                found.append((ids[i:j][x], ids[i:j][y], cosine[x, y]))
            yield from _edges(*map(np.concatenate, zip(*found))).to_batches()

    return lists.select("list").mapInArrow(compare, EDGES)


def count_links(units: DataFrame, components: DataFrame, least: float) -> DataFrame:
    """Every vector's exact number of links within its component, compared block by block."""
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    rows = (units.join(components.join(sizes, "component"), F.col("vec_id") == F.col("node"))
            .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def count(group: pa.Table) -> pa.Table:
        ids, block = group["vec_id"].to_numpy(), group["block"].to_numpy()
        unit, low, high = _stack(group["unit"].to_pylist()), group["low"][0].as_py(), group["high"][0].as_py()
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= block[:, None] != block
        return pa.table({"vec_id": ids, "links": linked.sum(axis=1).astype(np.int64)})

    return (rows.select("component", "low", "high", "vec_id", "block", "unit").groupBy("component", "low", "high")
            .applyInArrow(count, "vec_id bigint, links bigint").groupBy("vec_id").agg(F.sum("links").alias("n_links")))


def audit_links(units: DataFrame, counted: DataFrame, least: float, n_asked: int) -> tuple[int, int]:
    """How many links ``n_asked`` vectors truly have, compared with all others, and how many of these were found."""
    asked = units.orderBy(F.xxhash64("vec_id", F.lit(5)), "vec_id").limit(n_asked).collect()
    spaces: dict = {}
    for row in asked:
        parts = spaces.setdefault(row["space"], [[]])
        if len(parts[-1]) == AUDITED:
            parts.append([])
        parts[-1].append((row["vec_id"], bytes(row["unit"])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            space, ids = np.array(batch["space"].to_pylist(), object), batch["vec_id"].to_numpy()
            for name, parts in spaces.items():
                rows = np.flatnonzero(space == name)
                if not len(rows):
                    continue
                others = _stack(batch["unit"].take(pa.array(rows)).to_pylist()).T
                for queries in parts:
                    query_ids = np.array([q for q, _ in queries])
                    linked = _stack([u for _, u in queries]) @ others >= least
                    linked &= query_ids[:, None] != ids[rows]
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(linked.sum(axis=1).astype(np.int64))], names=["vec_id", "links"])

    true = units.mapInArrow(compare, "vec_id bigint, links bigint").groupBy("vec_id").agg(F.sum("links").alias("links"))
    total, found = true.join(counted, "vec_id", "left").agg(F.sum("links"), F.sum(F.least("links", F.coalesce("n_links", F.lit(0))))).first()
    return total or 0, found or 0


def link_near_vectors(vectors: DataFrame, work_dir: str, least: float = 0.98, keep: int = 8, recall: float = 0.99) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors`` (``vec_id``, ``label``, ``embedding``).

    Vectors of equal label link at a cosine of ``least`` or more.  A neighbour
    graph of ``keep`` neighbours each is guessed, then refined by comparing
    neighbours of neighbours until it hardly changes.  Each guess cuts the vectors
    in two different ways, so that neighbours of neighbours lead out of a group.  A list full of links is
    enlarged to the vector's whole component, so no link there is missed.  The
    result is audited against an exhaustive search for a sample; below
    ``recall``, longer lists and a fresh guess are added.  Where the sample has too few
    links to tell, this goes on until a fresh guess brings no new link.  Vectors that can't be compared link with nothing;
    rows that repeat a ``vec_id`` count as one vector and are all returned.
    """
    spark = vectors.sparkSession
    to_units(vectors).write.parquet(f"{work_dir}/units")
    units = spark.read.parquet(f"{work_dir}/units")
    size, graph, turn, links_before = units.count(), None, 0, None

    def store(edges: DataFrame) -> DataFrame:
        nonlocal turn
        turn += 1
        edges.write.parquet(f"{work_dir}/graph-{turn}")
        return spark.read.parquet(f"{work_dir}/graph-{turn}")

    while True:
        guess = guess_neighbours(units, size, keep, 2 * turn).unionByName(guess_neighbours(units, size, keep, 2 * turn + 1))
        graph = store(best_edges(guess if graph is None else graph.unionByName(guess), keep))
        while True:
            better = store(best_edges(graph.unionByName(ask_neighbours(graph, units, keep)), keep))
            changed = better.join(graph, ["a", "b"], "left_anti").count()
            graph = better
            if changed <= 0.05 * size * keep:
                break
        components = connect(graph.where(F.col("cosine") >= least).select("a", "b"))
        counted = count_links(units, components, least)
        counted.write.parquet(f"{work_dir}/links-{turn}")
        counted = spark.read.parquet(f"{work_dir}/links-{turn}")
        n_asked = AUDITED
        true, seen = audit_links(units, counted, least, n_asked)
        while true < ENOUGH_LINKS and n_asked < min(size, MOST_AUDITED):
            n_asked = min(4 * n_asked, MOST_AUDITED)
            true, seen = audit_links(units, counted, least, n_asked)
        links = counted.agg(F.sum("n_links")).first()[0] or 0
        told = true >= ENOUGH_LINKS or n_asked >= size or links == links_before
        if (told and seen >= recall * true) or keep >= size:
            break
        links_before = links
        keep *= 2
    found = counted.join(components, F.col("vec_id") == F.col("node"))
    return (vectors.select("vec_id").join(found.drop("node"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings; the smallest id of each is kept."""
    linked = link_near_vectors(read_source(spark, data_dir, "embeddings"), new_run_dir(spark, "near-vectors"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
