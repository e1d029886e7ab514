"""Exact similarity join of documents as sets of word shingles.

Two documents link when their sets' Jaccard similarity is at least 0.8.  Such
sets agree in one of the first positions when all shingles are ordered from rare
to frequent, so only documents whose first positions hold shared shingles are
compared at all.  Comparing uses an index with the first positions ahead, and
takes over the answers of a similar document where there is one.  Equal sets are
compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.operators.components import connect
from churnkit.llm.words import BASE, SPACED_WORD, mix, read_texts, windows
from churnkit.plans.inputs import read_source
from churnkit.session import delete_path, new_run_dir

SHINGLE_WORDS = 5
#: A block holds about so many sets at most, and about so many shingles.
BLOCK_SETS = 1024
BLOCK_TOKENS = 1 << 19
NO_ID = -(1 << 63)
ROWS = "range int, chunk bigint, kind int, a binary, b binary, c binary"
SETS = "chunk bigint, place int, n bigint, d1 bigint, d2 bigint, prefix int, tokens binary, keys binary, begins binary"
KEYS = "chunk bigint, place int, node bigint, copies bigint, n bigint, key bigint, begin int, end int"
LINKS = "a bigint, b bigint, links bigint"
#: Share of a block that a set of ``n`` shingles takes.
WEIGHT = "greatest(1D / {sets}, n / {tokens}D)"
#: Linked sets lie in the same size class or in neighbouring ones.
SIZE_CLASS = f"cast(floor(ln(n) / {math.log(1.26)}D) as int)"


def _table(schema: str, *columns) -> pa.Table:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [column.split() for column in schema.split(", ")]
    return pa.table({name: pa.array(values, kinds[kind]) for (name, kind), values in zip(fields, columns, strict=True)})


def shingle(texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct shingle, by text; a shorter text is one shingle."""
    starts, ends = texts.word_ranges(SPACED_WORD[texts.data])
    owner = np.searchsorted(texts.offsets, starts, "right") - 1
    words = texts.hash_ranges(starts, ends)
    n_words = np.bincount(owner, minlength=len(texts.offsets) - 1)
    place = np.arange(len(owner)) - (np.cumsum(n_words) - n_words)[owner]
    # Past a short text's end the next text's words must not count.
    hashes = np.zeros(len(words), np.uint64)
    long = place + SHINGLE_WORDS <= n_words[owner]
    hashes[long] = windows(words, SHINGLE_WORDS)[long]
    for at in np.flatnonzero((place == 0) & ~long):
        hashes[at] = windows(np.append(words[at : at + n_words[owner[at]]], np.zeros(SHINGLE_WORDS, np.uint64)), SHINGLE_WORDS)[0]
    used = long | (place == 0)
    owner, hashes = owner[used], hashes[used]
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[first], hashes[first]


def deal_shingles(docs: DataFrame, n_ranges: int) -> DataFrame:
    """Rows of packed shingles by hash range, and one row per chunk of texts that lists its documents.

    Of equal sets in a chunk only the first sends its shingles.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for batch in batches:
            for texts in read_texts(batch["text"], lower=True):
                ids = batch["doc_id"].slice(texts.first, len(texts.offsets) - 1).fill_null(NO_ID).to_numpy()
                owner, hashes = shingle(texts)
                n = np.bincount(owner, minlength=len(ids))
                ends = np.cumsum(n)
                digests = []
                for values in (hashes, mix(hashes ^ np.uint64(0xA5A5A5A5))):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
                    digests.append(total[ends] - total[ends - n])
                digest = np.stack(digests, axis=1)
                named = np.flatnonzero(ids != NO_ID)
                _, firsts = np.unique(digest[named], axis=0, return_index=True)
                sends = np.zeros(len(ids), bool)
                sends[named[firsts]] = True
                chunk = int(mix(np.array([task, len(ids), *ids.view(np.uint64)], np.uint64)).sum(dtype=np.uint64).view(np.int64))
                yield from _table(ROWS, [-1 - chunk % n_ranges], [chunk], [0], [ids.tobytes()], [n.astype(np.int64).tobytes()],
                                  [digest.tobytes()]).to_batches()
                hashes, owner = hashes[sends[owner]], owner[sends[owner]].astype(np.uint16)
                part = ((hashes >> np.uint64(48)) * np.uint64(n_ranges) >> np.uint64(16)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                part, hashes, owner = part[order], hashes[order], owner[order]
                low = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :6])
                held, begin = np.unique(part, return_index=True)
                cuts = [*begin.tolist(), len(part)]
                spans = list(zip(cuts, cuts[1:]))
                yield from _table(ROWS, held, [chunk] * len(held), [1] * len(held), [low[i:j].tobytes() for i, j in spans],
                                  [owner[i:j].tobytes() for i, j in spans], [None] * len(held)).to_batches()

    return docs.select("doc_id", "text").mapInArrow(deal, ROWS)


def keep_shared(key: tuple, rows: pa.Table) -> pa.Table:
    """The shingles of a range that stand in two sets or more, with their rank, by chunk.

    The rank's first byte grows with the number of sets; the rest is a fingerprint
    of which sets these are, so that shingles of one shared passage rank equal.
    """
    hash_range = key[0].as_py()
    if hash_range < 0:
        return rows
    columns = rows.select(["chunk", "a", "b"]).to_pydict()
    low = np.frombuffer(b"".join(columns["a"]), np.uint8).reshape(-1, 6)
    tokens = np.zeros((len(low), 8), np.uint8)
    tokens[:, :6] = low
    tokens = tokens.view(np.uint64).ravel() | np.uint64(hash_range << 48)
    owner = np.frombuffer(b"".join(columns["b"]), np.uint16)
    row = np.repeat(np.arange(rows.num_rows), [len(b) // 2 for b in columns["b"]])
    _, which, times = np.unique(tokens, return_inverse=True, return_counts=True)
    marks = mix(mix(np.array(columns["chunk"], np.int64).view(np.uint64))[row] + owner)
    halves = [np.bincount(which, (marks >> np.uint64(cut)) & np.uint64((1 << 30) - 1)).astype(np.uint64) for cut in (0, 30)]
    ranks = mix(halves[0] * BASE + halves[1]) >> np.uint64(8) | np.minimum(6 * np.log2(times), 255).astype(np.uint64) << np.uint64(56)
    shared = times[which] > 1
    tokens, owner, row, ranks = tokens[shared], owner[shared], row[shared], ranks[which][shared]
    held, begin = np.unique(row, return_index=True)
    cuts = [*begin.tolist(), len(row)]
    spans = list(zip(cuts, cuts[1:]))
    return _table(ROWS, [hash_range] * len(held), [columns["chunk"][k] for k in held], [1] * len(held),
                  [tokens[i:j].tobytes() for i, j in spans], [owner[i:j].tobytes() for i, j in spans],
                  [ranks[i:j].tobytes() for i, j in spans])


def order_sets(rows: pa.Table) -> pa.Table:
    """Of one chunk, the sets that may link: shared shingles from rare to frequent, and how many lie in first positions.

    ``keys`` are the different ranks among these, ``begins`` where each begins.
    """
    columns = rows.select(["kind", "a", "b", "c"]).to_pydict()
    listed = columns["kind"].index(0)
    n, digest = np.frombuffer(columns["b"][listed], np.int64), np.frombuffer(columns["c"][listed], np.int64).reshape(-1, 2)
    joined = [b"".join(v for kind, v in zip(columns["kind"], columns[c]) if kind) for c in "abc"]
    tokens, owner, ranks = (np.frombuffer(v, kind) for v, kind in zip(joined, (np.uint64, np.uint16, np.uint64)))
    order = np.lexsort((tokens, ranks, owner))
    tokens, owner, ranks = tokens[order], owner[order], ranks[order]
    shared = np.bincount(owner, minlength=len(n))
    # Sets of similarity 0.8 agree within the first n - ceil(0.8 n) + 1 positions; unshared shingles come first.
    prefix = n - (4 * n + 4) // 5 + 1 - (n - shared)
    begin = np.cumsum(shared) - shared
    able = np.flatnonzero((prefix > 0) & (shared > 0))
    first = [ranks[begin[k] : begin[k] + prefix[k]] for k in able]
    begins = [np.flatnonzero(np.concatenate([[True], r[1:] != r[:-1]])) for r in first]
    return _table(SETS, np.full(len(able), rows["chunk"][0].as_py()), able, n[able], digest[able, 0], digest[able, 1], prefix[able],
                  [tokens[begin[k] : begin[k] + shared[k]].tobytes() for k in able],
                  [r[at].tobytes() for r, at in zip(first, begins)], [at.astype(np.int32).tobytes() for at in begins])


def link_sets(group: dict[str, np.ndarray], sets: list[np.ndarray]) -> pa.Table:
    """Links between the sets of two blocks, or within one.

    Returns the pairs that connect all sets which links connect, and for each set
    (``a`` equal to ``b``) the number of documents it links with.

    The index lists, for each token, the sets that hold it, those with the token
    among their first positions ahead, so that the search for candidates skips
    the rest of every list.  A set's overlaps with all others follow from those
    of the most similar earlier set by adding and taking away the lists of the tokens in
    which the two differ; without such a set they are counted from all its lists.

    Two sets may meet in several groups.  They are compared only where their first
    common token lies between ``begin`` and ``end``.
    """
    node, copies, n, prefix = (group[name] for name in ("node", "copies", "n", "prefix"))
    asks = group["block"] == group["low"]
    within = bool(group["low"][0] == group["high"][0])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = np.concatenate([np.arange(len(s)) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    behind = place >= prefix[owner]
    order = np.lexsort((owner, behind, tokens))
    lists, n_tokens = owner[order], int(tokens.max()) + 1
    ends = np.cumsum(np.bincount(tokens, minlength=n_tokens))
    begins = ends - np.bincount(tokens, minlength=n_tokens)
    ahead = begins + np.bincount(tokens[~behind], minlength=n_tokens)
    cuts = np.cumsum([0, *map(len, sets)])
    own = [tokens[i:j] for i, j in zip(cuts, cuts[1:])]

    def count(chosen: np.ndarray, until: np.ndarray) -> np.ndarray:
        parts = [lists[begins[t] : until[t]] for t in chosen.tolist()]
        return np.bincount(np.concatenate(parts), minlength=len(sets)) if parts else np.zeros(len(sets), np.int64)

    overlaps: dict[int, np.ndarray] = {}
    part, links, pairs = np.arange(len(sets)), np.zeros(len(sets), np.int64), []
    for x in np.flatnonzero(asks).tolist():
        near = count(own[x][group["begin"][x] : group["end"][x]], ahead)
        able = (near > 0) & (node != node[x])
        if within:
            able[x:] = False
        else:
            able &= ~asks
        if group["begin"][x]:
            able &= count(own[x][: group["begin"][x]], ahead) == 0
        if not able.any():
            continue
        like = int((near[:x] * asks[:x]).argmax()) if x else 0
        more = less = None
        if like in overlaps:
            more = np.setdiff1d(own[x], own[like], assume_unique=True)
            less = np.setdiff1d(own[like], own[x], assume_unique=True)
        if more is not None and len(more) + len(less) < len(own[x]):
            overlap = overlaps[like] + count(more, ends) - count(less, ends)
        else:
            overlap = count(own[x], ends)
        overlaps[x] = overlap
        linked = np.flatnonzero(able & (100 * overlap >= 80 * (n[x] + n - overlap)))
        links[x] += copies[linked].sum()
        links[linked] += copies[x]
        parts, first = np.unique(part[linked], return_index=True)
        for other, z in zip(parts.tolist(), linked[first].tolist()):
            if other != part[x]:
                part[part == other] = part[x]
                pairs.append((x, z))
    held = np.flatnonzero(links)
    a, b = np.array(pairs, np.int64).reshape(-1, 2).T
    return _table(LINKS, node[np.concatenate([a, held])], node[np.concatenate([b, held])], np.concatenate([np.zeros(len(a), np.int64), links[held]]))


def list_keys(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """One set of each class (``node``, with ``copies`` documents), a row for each key among its first positions."""
    same = ["n", "d1", "d2"]
    chosen = (sets.groupBy(*same).agg(F.min(F.struct("chunk", "place")).alias("at")).join(classes, same)
              .select("at.chunk", "at.place", F.col("class_id").alias("node"), "copies"))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins = [np.frombuffer(v, np.int32) for v in batch["begins"].to_pylist()]
            if not begins:
                continue
            times = [len(b) for b in begins]
            ends = [np.append(b[1:], p) for b, p in zip(begins, batch["prefix"].to_pylist())]
            columns = [np.repeat(batch[name].to_numpy(), times) for name in ("chunk", "place", "node", "copies", "n")]
            yield from _table(KEYS, *columns, np.frombuffer(b"".join(batch["keys"].to_pylist()), np.int64),
                              np.concatenate(begins), np.concatenate(ends)).to_batches()

    return sets.select("chunk", "place", "n", "prefix", "keys", "begins").join(chosen, ["chunk", "place"]).mapInArrow(spread, KEYS)


def find_families(keyed: DataFrame) -> DataFrame:
    """``node`` and ``component``: sets that share a key at like size, directly or through others."""
    keyed = keyed.select("node", "key", F.expr(SIZE_CLASS).alias("size_class"))
    least = keyed.groupBy("key", "size_class").agg(F.min("node").alias("least"))
    above = least.select("key", (F.col("size_class") - 1).alias("size_class"), F.col("least").alias("b"))
    return connect(keyed.join(least, ["key", "size_class"]).select(F.col("node").alias("a"), F.col("least").alias("b"))
                   .union(least.join(above, ["key", "size_class"]).select("least", "b")))


def plan_comparisons(keyed: DataFrame) -> DataFrame:
    """Which sets to compare: a row for each set and pair of blocks (``low``, ``high``) that it takes part in.

    A family is compared as a whole, or in groups of one common key each, whichever
    copies fewer sets: near copies have many keys in common, pages built from the same passages
    have few.  A group is cut into blocks by size, and only blocks are paired
    whose sizes allow a link.
    """
    weight = F.expr(WEIGHT.format(sets=BLOCK_SETS, tokens=BLOCK_TOKENS))
    cost = F.count("*") * F.ceil(F.sum(weight))
    keyed = keyed.join(find_families(keyed), "node")
    whole = keyed.where("begin = 0").groupBy("component").agg(cost.alias("whole"))
    by_key = keyed.groupBy("component", "key").agg(F.count("*").alias("sets"), cost.alias("cost")).where("sets > 1")
    by_key = by_key.groupBy("component").agg(F.sum("cost").alias("by_key"))
    split = whole.join(by_key, "component").where("by_key < whole").select("component", F.lit(True).alias("split"))
    last = keyed.groupBy("node").agg(F.max("end").alias("last"))

    keyed = keyed.join(split, "component", "left")
    whole = keyed.where("split is null and begin = 0").join(last, "node").withColumn("end", F.col("last")).withColumn("key", F.lit(0).cast("long"))
    rows = keyed.where("split").unionByName(whole.drop("last")).drop("split")

    group = ["component", "key"]
    in_group = Window.partitionBy(*group)
    sizes = (rows.groupBy(*group, "n").agg(F.count("*").alias("sets"), F.sum(weight).alias("width"))
             .withColumn("start", F.sum("width").over(in_group.orderBy("n")) - F.col("width"))
             .withColumn("all", F.sum("sets").over(in_group)).where("all > 1").drop("sets", "all"))
    share = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (1 << 20)
    rows = rows.join(sizes, [*group, "n"]).withColumn("block", F.floor(F.col("start") + share * F.col("width")).cast("int")).drop("start", "width")
    blocks = rows.groupBy(*group, "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    high = blocks.select(*group, F.col("block").alias("high"), F.col("least").alias("high_least"))
    pairs = blocks.withColumnRenamed("block", "low").join(high, group).where("low <= high and 4 * high_least <= 5 * most")
    sides = pairs.select(*group, "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    return rows.join(sides, [*group, "block"])


def link_candidates(sets: DataFrame, classes: DataFrame, work_dir: str) -> DataFrame:
    """Connecting pairs and numbers of links, as ``link_sets`` returns them, over all sets."""
    spark = sets.sparkSession
    list_keys(sets, classes).write.parquet(f"{work_dir}/keys")
    plan_comparisons(spark.read.parquet(f"{work_dir}/keys")).write.parquet(f"{work_dir}/plan")
    plan = spark.read.parquet(f"{work_dir}/plan")
    # Small groups share a task's call; one holds about a quarter of a block, or a single pair of blocks.
    blocks = plan.agg(F.sum(F.expr(WEIGHT.format(sets=BLOCK_SETS, tokens=BLOCK_TOKENS)))).first()[0] or 0
    group = ["component", "key", "low", "high"]
    numbers = [*group, "block", "node", "copies", "n", "prefix", "begin", "end"]

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in [*group, "n", "node"]])
        columns = {name: table[name].to_numpy() for name in numbers}
        tokens = table["tokens"].to_pylist()
        new = np.any([np.diff(columns[name]) != 0 for name in group], axis=0)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), len(tokens)]
        return pa.concat_tables([link_sets({name: values[i:j] for name, values in columns.items()}, [np.frombuffer(t, np.uint64) for t in tokens[i:j]])
                                 for i, j in zip(cuts, cuts[1:])])

    return (plan.join(sets.select("chunk", "place", "prefix", "tokens"), ["chunk", "place"])
            .select(*numbers, "tokens", F.pmod(F.xxhash64(*group), F.lit(math.ceil(4 * blocks) or 1)).alias("piece"))
            .groupBy("piece").applyInArrow(link, LINKS))


def join_similar(docs: DataFrame, work_dir: str) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that similar pairs connect the document
    with, ``n_links`` the number of other rows that are similar to it.  Upper and lower case A to Z are equal.  A text without words, or a
    missing one, is linked with nothing; repeated rows are linked with each other.
    Rows that share an id count as one document with several texts.  A row without
    an id links nothing: its ``component_id`` is that of documents with the
    same set, or null.
    """
    spark = docs.sparkSession
    n_ranges = min(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 16)
    deal_shingles(docs, n_ranges).groupBy("range").applyInArrow(keep_shared, ROWS).write.parquet(f"{work_dir}/shared")
    shared = spark.read.parquet(f"{work_dir}/shared")

    def list_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, n, digest in zip(*(batch[c].to_pylist() for c in "abc")):
                digest = np.frombuffer(digest, np.int64).reshape(-1, 2)
                yield from _table("doc_id bigint, n bigint, d1 bigint, d2 bigint", np.frombuffer(ids, np.int64), np.frombuffer(n, np.int64),
                                  digest[:, 0], digest[:, 1]).to_batches()

    same = ["n", "d1", "d2"]
    listed = shared.where("kind = 0").mapInArrow(list_docs, "doc_id bigint, n bigint, d1 bigint, d2 bigint")
    listed.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))).write.parquet(f"{work_dir}/listed")
    listed = spark.read.parquet(f"{work_dir}/listed")
    # Documents with equal sets are one class, named by its smallest id.
    classes = listed.where("n > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
    classes.write.parquet(f"{work_dir}/classes")
    classes = spark.read.parquet(f"{work_dir}/classes")

    shared.groupBy("chunk").applyInArrow(order_sets, SETS).write.parquet(f"{work_dir}/sets")
    link_candidates(spark.read.parquet(f"{work_dir}/sets"), classes, work_dir).write.parquet(f"{work_dir}/links")
    links = spark.read.parquet(f"{work_dir}/links")
    # An id with several texts connects their classes.
    text = F.struct(*same)
    several = listed.where("n > 0").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low != high")
    several = listed.join(several.select("doc_id"), "doc_id").join(classes, same).select("class_id", "doc_id")
    joined = connect(links.where("a != b").select("a", "b").union(several))
    counts = links.where("a = b").groupBy("a").agg(F.sum("links").alias("links"))
    classes = (classes.join(joined, F.col("class_id") == F.col("node"), "left").join(counts, F.col("class_id") == F.col("a"), "left")
               .select(*same, F.coalesce("component", "class_id").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    (listed.join(classes, same, "left")
     .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"),
             F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0))).alias("n_links")).write.parquet(f"{work_dir}/answers"))
    # The sets take as much room as the texts; only the answers are still needed.
    for made in ("shared", "listed", "classes", "sets", "keys", "plan", "links"):
        delete_path(spark, f"{work_dir}/{made}")
    return spark.read.parquet(f"{work_dir}/answers")


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of similar documents over the whole corpus."""
    return join_similar(read_source(spark, data_dir, "documents"), new_run_dir(spark, "set-join"))
