"""Aligning the tokens of two vocabularies over a whole corpus.

Both encodings of a text cover the same bytes, so wherever tokens of both end at one byte,
the text falls into groups of tokens that say the same.  How often two ids share a group
tells which tokens of one vocabulary stand for which of the other.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.vocabularies import ByteLevelVocabulary, read_vocabulary
from churnkit.llm.words import BASE, INVERSE, mix, powers
from churnkit.plans.inputs import read_source
from churnkit.session import new_run_dir

#: Texts are aligned in chunks of about so many characters, a longer text alone.
CHUNK_CHARS = 2 << 20
#: A chunk is a row of several MB.  Parquet files are written and read many rows at once, so each holds only a few.
CHUNKS_PER_FILE = 4
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
CHUNKS = ("chunk bigint, pairs array<bigint>, held array<int>, doc_id {0}, "
          + ", ".join(f"{name} array<bigint>" for name in COUNTS)
          + ", groups_sha256 array<string>, pair_cuts array<int>, pair_places array<int>, pair_times array<int>")


def to_arrow_schema(schema: str) -> pa.Schema:
    """The Arrow schema of a DDL string of whole numbers, texts and flat arrays of these."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "smallint": pa.int16(), "tinyint": pa.int8()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.schema([(name, pa.list_(kinds[kind[6:-1]]) if kind.startswith("array<") else kinds[kind]) for name, kind in fields])


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts`` and hold ``counts`` each."""
    return np.arange(counts.sum()) + np.repeat(starts - _starts(counts), counts)


def find_equal(ids: list[np.ndarray], starts: list[np.ndarray], n_ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first of each kind of equal windows, and every window's kind; windows are equal if both their id tuples are."""
    mark = np.zeros(len(starts[0]), np.uint64)
    for x, at, n in zip(ids, starts, n_ids):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((x.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(x)))])
        mark = mix(mark + (total[at + n] - total[at]) * powers(INVERSE, len(x) + 1)[at])
    _, first, found = np.unique(mark, return_index=True, return_inverse=True)
    same = all((n == n[first][found]).all() and (x == x[_ranges(at[first][found], n)]).all() for x, at, n in zip(ids, starts, n_ids))
    # Different windows that share a mark are hardly ever met; then each stands for itself.
    return (first, found) if same else (np.arange(len(mark)), np.arange(len(mark)))


@dataclass
class Alignments:
    """Windows' numbers of groups and links, their groups as text, and their linked pairs (a * 2**32 + b) with how often each occurs."""

    n_groups: np.ndarray
    n_links: np.ndarray
    texts: list[str]
    n_pairs: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class Aligner:
    """Two vocabularies: a byte-level one (a) and one of SentencePiece (b)."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        import sentencepiece

        self.a = ByteLevelVocabulary(byte_level, plain_specials=True)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        a_bytes = {k: token for token, k in self.a.ranks.items()}
        self.b_bytes = [self.piece_bytes(k) for k in range(len(self.b))]
        tokens = ([a_bytes.get(k, b"") for k in range(max(a_bytes) + 1)], self.b_bytes)
        self.lengths = [np.array([len(t) for t in side]) for side in tokens]
        self.spaced = [np.array([t[:1] == b" " for t in side]) for side in tokens]
        # Each id as text behind what separates it from the token before: one of its own side, or else of the other.
        self.names = [np.array([[f"{mark}{k}" for k in range(len(side))] for mark in marks], object)
                      for side, marks in zip(tokens, ((",", ";"), (",", "|")))]

    def piece_bytes(self, k: int) -> bytes:
        if self.b.is_control(k) or self.b.is_unknown(k):
            return b""
        name = self.b.id_to_piece(k)
        return bytes([int(name[1:-1], 16)]) if self.b.is_byte(k) else name.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of all texts on either side, and how many each text has; none where b's pieces don't give the text back."""
        found = [], []
        for text in texts:
            lossless = text and self.b.normalize(text).replace("▁", " ") == " " + text
            found[0].append(np.array(self.a.encode(" " + text) if lossless else [], np.int32))
            found[1].append(np.array(self.b.encode(text) if lossless else [], np.int32))
        return [np.concatenate(ids) for ids in found], [np.array([len(x) for x in ids]) for ids in found]

    def align(self, ids: list[np.ndarray], sizes: list[np.ndarray]) -> Alignments:
        """Align windows, given one after another: the ids of either side, which cover the same bytes, and how many each window has."""
        ends = [np.cumsum(length[x]) for length, x in zip(self.lengths, ids)]
        shared = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(shared, end) for end in ends]
        n_a, n_b = (np.bincount(group, minlength=len(shared)) for group in groups)
        last = np.searchsorted(shared, ends[0][np.cumsum(sizes[0]) - 1])
        n_groups = np.diff(last, prepend=-1)
        owner = np.repeat(np.arange(len(sizes[0])), n_groups)

        # Equal ids of a group count once with their number, so a long group costs no more than its different ids.
        distinct = []
        for x, group in zip(ids, groups):
            held, times = np.unique((group << 32) + x, return_counts=True)
            distinct.append((held >> 32, held & 0xFFFFFFFF, times))
        (group, a, a_times), (b_group, b, b_times) = distinct
        each = np.bincount(b_group, minlength=len(shared))
        partner = _ranges(_starts(each)[group], each[group])
        pairs = (np.repeat(a, each[group]) << 32) + b[partner]
        times = np.repeat(a_times, each[group]) * b_times[partner]
        n_pairs = np.bincount(owner[group], each[group], len(sizes[0])).astype(np.int64)

        # A window's text: of each group the ids of one side, then those of the other.
        names = np.empty(len(ids[0]) + len(ids[1]), object)
        for side, before in ((0, _starts(n_b)), (1, np.cumsum(n_a))):
            first = np.diff(groups[side], prepend=-1) > 0
            names[np.arange(len(ids[side])) + before[groups[side]]] = self.names[side][first.astype(np.int8), ids[side]]
        names, cuts = names.tolist(), [0, *np.cumsum(sizes[0] + sizes[1]).tolist()]
        texts = ["".join(names[i:j]) for i, j in zip(cuts, cuts[1:])]
        return Alignments(n_groups, np.bincount(owner, n_a * n_b, len(sizes[0])).astype(np.int64), texts, n_pairs, pairs, times)

    def align_texts(self, texts: list[str]) -> dict[str, list]:
        """The columns of one chunk: numbers and checksum per text, and its linked pairs as places in the chunk's list of pairs.

        Texts are cut into windows where tokens marked with a space begin at the
        same byte on both sides.  Equal windows, known by their ids, are aligned once.
        """
        ids, sizes = self.encode(texts)
        firsts = [_starts(n)[n > 0] for n in sizes]
        marks = [spaced[x] for spaced, x in zip(self.spaced, ids)]
        for mark, first in zip(marks, firsts):
            mark[first] = True
        places = [np.flatnonzero(mark) for mark in marks]
        starts = [_starts(length[x])[at] for length, x, at in zip(self.lengths, ids, places)]
        _, *chosen = np.intersect1d(*starts, assume_unique=True, return_indices=True)
        places = [at[x] for at, x in zip(places, chosen)]
        cuts = np.searchsorted(places[0], np.cumsum([0, *sizes[0]]))
        n_ids = [np.diff(at, append=len(x)) for at, x in zip(places, ids)]
        first, found = find_equal(ids, places, n_ids)
        n_first = [n[first] for n in n_ids]
        windows = self.align([x[_ranges(at[first], n)] for x, at, n in zip(ids, places, n_first)], n_first)

        spans, names = list(zip(cuts.tolist(), cuts[1:].tolist())), [windows.texts[k] for k in found.tolist()]
        digests = [hashlib.sha256("".join(names[i:j])[1:].encode()).hexdigest() if j > i else "" for i, j in spans]
        total = lambda counts: np.diff(np.concatenate([[0], np.cumsum(counts[found])])[cuts])

        # A text's different windows with their numbers, then its different pairs with theirs.
        held, often = np.unique(np.repeat(np.arange(len(texts)), np.diff(cuts)) * max(1, len(first)) + found, return_counts=True)
        owner, window = np.divmod(held, max(1, len(first)))
        n = windows.n_pairs[window]
        places = _ranges(_starts(windows.n_pairs)[window], n)
        pairs, named = np.unique(windows.pairs, return_inverse=True)
        held, at = np.unique(np.repeat(owner, n) * max(1, len(pairs)) + named[places], return_inverse=True)
        owner, place = np.divmod(held, max(1, len(pairs)))
        return {"pairs": pairs, "held": np.bincount(place, minlength=len(pairs)), "n_a": sizes[0], "n_b": sizes[1],
                "n_groups": total(windows.n_groups), "n_links": total(windows.n_links), "groups_sha256": digests,
                "pair_cuts": np.searchsorted(owner, np.arange(len(texts) + 1)), "pair_places": place,
                "pair_times": np.bincount(at, np.repeat(often, n) * windows.times[places], len(held)).astype(np.int64)}


@functools.lru_cache(maxsize=1)
def load_aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """One aligner per worker process."""
    return Aligner(byte_level, pieces)


def align_chunks(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """One row per chunk of texts: its linked id pairs with their number of documents, and its documents as arrays."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = CHUNKS.format(f"array<{kind}>")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, columns = load_aligner(byte_level, pieces), to_arrow_schema(schema)
        for batch in batches:
            sizes = np.cumsum([len(text) for text in batch["text"].to_pylist()])
            first = 0
            while first < len(sizes):
                before = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, before + CHUNK_CHARS, "right")))
                part = batch.slice(first, last - first)
                row = aligner.align_texts(part["text"].to_pylist()) | {"chunk": uuid.uuid4().int >> 65, "doc_id": part["doc_id"].to_pylist()}
                yield pa.RecordBatch.from_pydict({name: [row[name]] for name in columns.names}, columns)
                first = last

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(align, schema)


def align_corpus(docs: DataFrame, byte_level_path: str, pieces_path: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per row of ``docs`` (``doc_id``, ``text``) how its two encodings line up, and the corpus's table of linked ids.

    The first has ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups
    and of links, the checksum of the groups, ``n_best`` links between an id of a and a partner that
    no other one exceeds in documents, and ``count_sum``, the documents of each link's pair added up.
    The second has ``a``, ``b``, ``n_docs`` and ``best``, whether ``b`` is such a partner.

    A begins with a space, as b adds one.  A missing or empty text, and one that b's pieces don't give
    back unchanged, has no tokens.  Every row counts as a document, repeated ones too.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    aligned = align_chunks(docs, read_vocabulary(byte_level_path), read_vocabulary(pieces_path))
    aligned.write.option("maxRecordsPerFile", CHUNKS_PER_FILE).parquet(f"{work_dir}/chunks")
    chunks = spark.read.parquet(f"{work_dir}/chunks")

    held = chunks.select(F.explode(F.arrays_zip("pairs", "held")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.held").alias("n_docs"))
    most = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    held.withColumn("best", F.col("n_docs") == most).write.parquet(f"{work_dir}/pairs")
    pairs = spark.read.parquet(f"{work_dir}/pairs")

    def add_up(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        places = totals["place"].to_numpy()
        n_docs, best = np.zeros((2, len(places)), np.int64)
        n_docs[places], best[places] = totals["n_docs"].to_numpy(), totals["best"].to_numpy()
        columns = {name: chunk[name][0].values for name in chunk.column_names if name != "chunk"}
        cuts, at, times = (columns[f"pair_{name}"].to_numpy() for name in ("cuts", "places", "times"))
        sums = [np.diff(np.concatenate([[0], np.cumsum(times * values[at])])[cuts]) for values in (best, n_docs)]
        return pa.table([columns["doc_id"], *(columns[name] for name in COUNTS), *sums, columns["groups_sha256"]], schema=to_arrow_schema(result))

    result = f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    wanted = chunks.select(F.col("chunk").alias("of"), F.posexplode("pairs").alias("place", "pair")).join(pairs, "pair").drop("pair")
    texts = chunks.drop("pairs", "held").groupBy("chunk").cogroup(wanted.groupBy("of")).applyInArrow(add_up, result)
    return texts, pairs.select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "n_docs", "best")


def align_documents(spark: SparkSession, data_dir: str, byte_level_path: str = "byte_bpe_50k.json",
                    pieces_path: str = "piece_bpe_32k.model") -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    docs = read_source(spark, data_dir, "documents")
    return align_corpus(docs, byte_level_path, pieces_path, new_run_dir(spark, "token-alignment"))[0]
