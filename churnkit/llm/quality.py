"""Quality rules for a text corpus: repetition, length, and how well a public vocabulary fits the text."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.words import SPACED_WORD, Texts, byte_table, read_texts, windows
from churnkit.plans.inputs import read_source
from churnkit.session import new_run_dir

SYMBOLS = byte_table(b"#*$%&|<>")
#: Quartiles of fewer texts say too little about how much their like varies.
FEW_PEERS = 20
#: Peers whose quartile range is a smaller share of their median hardly vary.
LEAST_SPREAD = 0.005
MEASURES = ("doc_id bigint, lang string, text_hash bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
            "n_dup_lines bigint, n_repeat_words bigint, n_tokens bigint, n_byte_tokens bigint, entropy double")


@functools.lru_cache(maxsize=2)
def load_pieces(content: bytes):
    """The vocabulary, and which of its tokens stand for single bytes."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
    return pieces, np.array([pieces.is_byte(k) for k in range(pieces.vocab_size())])


def repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by owner and hash, and which of the ordered entries equal the one before."""
    order = np.lexsort((hashes, owner))
    same = np.zeros(len(order), bool)
    same[1:] = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return order, same


def measure_texts(texts: Texts, vocabulary: bytes) -> list[np.ndarray]:
    """The eight measures of each text, from ``n_words`` on."""
    n, data = len(texts.offsets) - 1, texts.data
    is_word = SPACED_WORD[data]
    starts, ends = texts.word_ranges(is_word)
    owner = np.searchsorted(texts.offsets, starts, "right") - 1
    hashes = texts.hash_ranges(starts, ends)
    count = lambda who, weights=None: np.bincount(who, weights, minlength=n)

    inner = np.flatnonzero(owner[2:] == owner[:-2])
    order, same = repeats(owner[inner], windows(hashes, 3)[inner])
    same[:-1] |= same[1:]
    repeated = np.zeros(len(starts) + 2, bool)
    for k in range(3):
        repeated[inner[order[same]] + k] = True

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(texts.offsets[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_owner = np.searchsorted(texts.offsets, line_starts, "right") - 1
    line_ends = np.minimum(np.concatenate([breaks, [len(data)]])[np.searchsorted(breaks, line_starts)], texts.offsets[line_owner + 1])
    word_bytes = np.concatenate([[0], np.cumsum(is_word)])
    full = word_bytes[line_ends] > word_bytes[line_starts]
    line_order, again = repeats(line_owner[full], texts.hash_ranges(line_starts[full], line_ends[full]))

    # Each distinct word is encoded once; its tokens then count for every place where it stands.
    pieces, is_byte = load_pieces(vocabulary)
    _, where, which = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    ids = pieces.encode([raw[starts[k] : ends[k]].decode("utf-8", "replace") for k in where], num_threads=1) if len(where) else []
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), np.int64, lengths.sum())
    begins, each = np.cumsum(lengths) - lengths, lengths[which]
    position = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    tokens, token_owner = flat[np.repeat(begins[which], each) + position], np.repeat(owner, each)
    n_tokens = count(token_owner)
    pairs, times = np.unique(token_owner * len(is_byte) + tokens, return_counts=True)
    share = times / n_tokens[pairs // len(is_byte)]
    return [count(owner), texts.per_text(is_word & ((data & 0xC0) != 0x80)), texts.per_text(SYMBOLS[data]),
            count(line_owner[full][line_order[again]]), count(owner, repeated[: len(starts)]), n_tokens,
            count(token_owner, is_byte[tokens]), count(pairs // len(is_byte), -share * np.log2(share))]


def measure_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Base and vocabulary measures of every whole text; a missing text has no words."""
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in read_texts(batch["text"]):
                rows = batch.slice(texts.first, len(texts.offsets) - 1)
                measures = measure_texts(texts, vocabulary)
                kinds = [pa.int64()] * 7 + [pa.float64()]
                columns = [pa.array(m.astype(k.to_pandas_dtype())) for m, k in zip(measures, kinds)]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["lang"], rows["text_hash"], *columns],
                                                 names=[c.split()[0] for c in MEASURES.split(", ")])

    return docs.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(measure, MEASURES)


def judge_documents(docs: DataFrame, vocabulary_path: str, work_dir: str, slack: float = 4.0) -> DataFrame:
    """All measures of each document, with ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id``, ``lang`` and ``text``.  Too few words or too much
    repetition fails a document at once, and one whose words are more than a
    quarter symbols is not kept.  The others are held against their
    peers, texts of the same language and similar length: characters per token,
    byte-fallback share and entropy may lie ``slack`` quartile ranges beyond the
    quartiles.  Only where peers hardly vary, as copies of one text do, or are fewer
    than ``FEW_PEERS``, a fixed room counts instead.  Null is a language of its own.  A missing text fails,
    repeated rows are judged alike, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    measure_documents(docs, vocabulary_path).write.parquet(work_dir)
    measured = spark.read.parquet(work_dir)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    tokens = F.greatest(F.col("n_tokens"), F.lit(1))
    measured = (measured.withColumn("base_failed", failed)
                .withColumn("chars_per_token", F.col("word_chars") / tokens)
                .withColumn("byte_share", F.col("n_byte_tokens") / tokens)
                .withColumn("length_step", F.floor(4 * F.log2(tokens))))

    names = ["chars_per_token", "byte_share", "entropy"]
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"{name}_quartiles") for name in names]
    peers = (measured.where(~F.col("base_failed")).groupBy(F.col("lang").alias("peer_lang"), F.col("length_step").alias("peer_step"))
             .agg(F.count("*").alias("n_peers"), *quartiles))

    def strays(name: str, fixed: float, below: bool, above: bool):
        low, middle, high = (F.col(f"{name}_quartiles")[k] for k in range(3))
        fixed_room = F.lit(fixed) if name == "byte_share" else fixed * middle
        varied = (high - low > LEAST_SPREAD * middle) & (F.col("n_peers") >= FEW_PEERS)
        room = F.when(varied, slack * (high - low)).otherwise(F.greatest(slack * (high - low), fixed_room))
        value, no = F.col(name), F.lit(False)
        return F.coalesce((value < low - room if below else no) | (value > high + room if above else no), no)

    return (measured.join(peers, F.col("lang").eqNullSafe(F.col("peer_lang")) & (F.col("length_step") == F.col("peer_step")), "left")
            .withColumn("kept", ~(F.col("base_failed") | (4 * F.col("n_symbols") > F.col("word_chars")) | strays("chars_per_token", 0.4, True, True)
                                  | strays("byte_share", 0.1, False, True) | strays("entropy", 0.3, True, False)))
            .drop("peer_lang", "peer_step", "n_peers", *[f"{name}_quartiles" for name in names]))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def report_quality(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    judged = judge_documents(read_source(spark, data_dir, "documents"), vocabulary_path or default_vocabulary(),
                             new_run_dir(spark, "quality"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "lang", "chars_per_token", "byte_share", "entropy")
