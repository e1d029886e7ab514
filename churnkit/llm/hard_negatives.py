"""Hard negatives for training embedding models: rows of other labels that an anchor takes for nearly as close as its own.

Anchors of one label are strung into a tree of short edges.  A row's product with an
anchor differs from that with the anchor's parent by at most the length of the edge between them times the
row's norm, so most rows are ruled out for an anchor by what is known of its parent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchors in a tree, bytes of anchors sent out in one pass over all rows, and rows scored at a time.
TREE_ANCHORS = 512
PASS_BYTES = 32 << 20
BLOCK_ROWS = 4096
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53
#: Larger scores are returned as this one.
MOST = 2**63 - 1
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"


def to_levels(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label``, ``dims`` and ``levels``, every component times ``scale`` rounded down, as packed doubles.

    Rows without an id or a label, and those whose vector is null or has a null or
    non-finite component, are left out.  Of rows that share an id the least one stays.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            cuts = np.cumsum([0, *(len(v) for v in batch["embedding"])]).tolist()
            levels = [np.floor(scale * flat[i:j]).tobytes() for i, j in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "label", "dims"]).columns, pa.array(levels, pa.binary())],
                                             names=["vec_id", "label", "dims", "levels"])

    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    one = F.min(F.struct(F.col("label").cast("string").alias("label"), "embedding")).alias("v")
    return (vectors.where("vec_id is not null and label is not null").where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(one)
            .select("vec_id", "v.label", F.size("v.embedding").alias("dims"), "v.embedding")
            .mapInArrow(pack, "vec_id bigint, label string, dims int, levels binary"))


def _stack(levels: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(levels), np.float64).reshape(len(levels), len(levels[0]) // 8)


def string_trees(anchors: DataFrame) -> DataFrame:
    """A minimum spanning tree over the anchors of each part of a label.

    One row per anchor with its ``tree``, ``place`` (parents come first), ``parent`` (the place of its parent, -1 for the
    first) and ``edge``, the distance between both.
    """
    def grow(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        points = _stack(group["levels"].to_pylist())
        best, parent = np.full(len(points), np.inf), np.full(len(points), -1)
        order, left, at = [], np.ones(len(points), bool), 0
        edges = [0.0]
        while True:
            order.append(at)
            left[at] = False
            if not left.any():
                break
            away = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
            closer = left & (away < best)
            best[closer], parent[closer] = away[closer], at
            at = int(np.where(left, best, np.inf).argmin())
            edges.append(best[at])
        place = np.argsort(order)
        parents = [-1 if parent[k] < 0 else int(place[parent[k]]) for k in order]
        columns = group.select(["tree", "vec_id", "label", "dims", "levels"]).take(pa.array(order)).columns
        return pa.table([*columns, pa.array(range(len(order)), pa.int32()), pa.array(parents, pa.int32()), pa.array(edges)],
                        names=["tree", "vec_id", "label", "dims", "levels", "place", "parent", "edge"])

    parts = anchors.groupBy("label", "dims").agg(F.ceil(F.count("*") / TREE_ANCHORS).alias("parts"))
    tree = F.xxhash64("label", "dims", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    return (anchors.join(parts, ["label", "dims"]).withColumn("tree", tree).groupBy("tree", "label", "dims")
            .applyInArrow(grow, "tree bigint, vec_id bigint, label string, dims int, levels binary, place int, parent int, edge double"))


class Tree:
    """The anchors of one tree, each with the windows of scores it looks for and the best rows found so far."""

    def __init__(self, rows: list, wanted: dict[int, list[tuple[int, int, int, int]]], keep: int):
        self.label, self.dims, self.keep = rows[0]["label"], rows[0]["dims"], keep
        self.ids, self.parents, self.edges = ([row[name] for row in rows] for name in ("vec_id", "parent", "edge"))
        self.levels = _stack([bytes(row["levels"]) for row in rows])
        self.most = np.abs(self.levels).max(initial=0)
        #: For each anchor: positive id, its score, least and greatest score wanted.
        self.windows = [wanted.get(k, []) for k in self.ids]
        self.found = [[(np.zeros(0, np.int64), np.zeros(0))] * len(windows) for windows in self.windows]
        self.rescored = 0

    def score(self, points: np.ndarray, most: float, k: int) -> np.ndarray:
        """Exact products with anchor ``k``."""
        if most * self.most * self.dims < EXACT:
            return points @ self.levels[k]
        whole = np.frompyfunc(int, 1, 1)
        return whole(points) @ whole(self.levels[k])

    def bar(self, k: int) -> tuple[float, float]:
        """No score of anchor ``k`` outside this range can still count."""
        lows = [ids_scores[1][-1] if len(ids_scores[0]) == self.keep else low
                for ids_scores, (_, _, low, _) in zip(self.found[k], self.windows[k])]
        return min(lows, default=np.inf), max((high for *_, high in self.windows[k]), default=-np.inf)

    def ask(self, ids: np.ndarray, points: np.ndarray) -> None:
        """Score a block of rows, each anchor only those that its parent's scores leave possible."""
        most = np.abs(points).max(initial=0)
        # Rounding must not rule out a row, so norms count a little more than they are.
        norms = np.sqrt((points**2).sum(axis=1)) * (1 + 1e-9)
        lowest, highest = np.zeros((2, len(self.ids), len(ids)))
        for k, parent in enumerate(self.parents):
            if parent < 0:
                possible = np.arange(len(ids))
            else:
                reach = norms * self.edges[k] * (1 + 1e-9) + 1e-6
                lowest[k], highest[k] = lowest[parent] - reach, highest[parent] + reach
                least, greatest = self.bar(k)
                possible = np.flatnonzero((highest[k] >= least) & (lowest[k] <= greatest))
            if not len(possible):
                continue
            scores = self.score(points if len(possible) == len(ids) else points[possible], most, k)
            lowest[k][possible] = highest[k][possible] = scores
            self.rescored += len(possible)
            self.sift(k, ids[possible], scores)

    def sift(self, k: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep the best rows in each of an anchor's windows: higher scores first, then smaller ids."""
        for w, (_, _, low, high) in enumerate(self.windows[k]):
            held_ids, held = self.found[k][w]
            bar = held[-1] if len(held) == self.keep else low
            fit = np.flatnonzero((scores >= bar) & (scores <= high) & (ids != self.ids[k]))
            if len(fit):
                new_ids, new = np.concatenate([held_ids, ids[fit]]), np.concatenate([held, scores[fit]])
                best = np.lexsort((new_ids, -new))[: self.keep]
                self.found[k][w] = new_ids[best], new[best]

    def report(self) -> Iterator[tuple]:
        for anchor, windows, found in zip(self.ids, self.windows, self.found):
            for (positive, score, _, _), (ids, scores) in zip(windows, found):
                for other, value in zip(ids.tolist(), scores.tolist()):
                    yield anchor, positive, score, other, max(-MOST, min(MOST, int(value)))


def search(rows: DataFrame, trees: DataFrame, windows: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """The ``keep`` best rows of each anchor and window, among those of its label or among all others.

    ``trees`` and ``windows`` hold one pass's anchors and are sent to every task;
    the rows are read where they lie.  Each task reports its own best ones.
    """
    grown: dict[int, list] = {}
    for row in trees.orderBy("tree", "place").collect():
        grown.setdefault(row["tree"], []).append(row.asDict())
    wanted: dict[int, list] = {}
    for row in windows.collect():
        wanted.setdefault(row["anchor_id"], []).append((row["positive_id"], row["positive_score"], row["low"], row["high"]))
    sent = rows.sparkSession.sparkContext.broadcast((list(grown.values()), wanted))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planted, wanted = sent.value
        asked = [Tree(tree, wanted, keep) for tree in planted]
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                ids, dims, labels = (part[name].to_numpy(zero_copy_only=False) for name in ("vec_id", "dims", "label"))
                levels = np.array(part["levels"].to_pylist(), object)
                for tree in asked:
                    fit = np.flatnonzero((dims == tree.dims) & ((labels == tree.label) == same_label))
                    if len(fit):
                        tree.ask(ids[fit], _stack(levels[fit].tolist()))
        found = [row for tree in asked for row in tree.report()]
        names = [field.split()[0] for field in FOUND.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 5, names=names)

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return rows.mapInArrow(ask, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, work_dir: str, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """Negatives of every anchor among the rows of ``vectors`` (``vec_id``, ``label``, ``embedding``), one row each.

    A score is the product of two vectors whose components, times ``scale``, are rounded down
    to whole numbers.  For each of an anchor's best ``positives`` other rows of its label, the best ``negatives`` rows of
    other labels are returned whose score lies between ``least`` and ``most`` percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.  Equal
    scores are ranked by id.  Rows without an id, a label or a finite vector take no
    part, rows that share an id count once, and vectors of different lengths are not compared.
    """
    spark = vectors.sparkSession
    to_levels(vectors, scale).write.parquet(f"{work_dir}/levels")
    rows = spark.read.parquet(f"{work_dir}/levels")
    string_trees(rows.where(is_anchor)).write.parquet(f"{work_dir}/trees")
    trees = spark.read.parquet(f"{work_dir}/trees")

    n_bytes = trees.agg(F.sum(F.octet_length("levels").cast("long"))).first()[0] or 0
    passes = 1 + n_bytes // PASS_BYTES
    for number in range(passes):
        asked = trees.where(F.pmod("tree", F.lit(passes)) == number)
        everything = asked.select(F.col("vec_id").alias("anchor_id"), F.lit(0).alias("positive_id"), F.lit(0).alias("positive_score"),
                                  F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
        near = search(rows, asked, everything, True, positives)
        near.select("anchor_id", "found_id", "score").write.parquet(f"{work_dir}/positives/pass={number}")
        near = spark.read.parquet(f"{work_dir}/positives/pass={number}")
        # Whole scores between two shares of a percentage: rounded up and down.
        share = lambda percent: F.col("score") * percent / 100
        windows = near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
                              F.ceil(share(least)).alias("low"), F.floor(share(most)).alias("high")).where("low <= high")
        search(rows, asked, windows, False, negatives).write.parquet(f"{work_dir}/negatives/pass={number}")
    found = spark.read.schema(f"{FOUND}, rank int").parquet(*[f"{work_dir}/negatives/pass={number}" for number in range(passes)])
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))

