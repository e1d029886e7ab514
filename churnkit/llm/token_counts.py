"""Token counts of a corpus, with a cache by content and tokenizer."""

from __future__ import annotations

import functools
import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.contents import content_digest, results_by_content
from churnkit.llm.vocabularies import ByteLevelVocabulary, load_tokenizer
from churnkit.plans.inputs import read_source
from churnkit.session import new_run_dir


@functools.lru_cache(maxsize=4)
def load_counter(name: str, content: bytes):
    """A function from a list of texts to their token counts, for a vocabulary file's name and content.

    Plain byte-level vocabularies are run by tiktoken, which gives the same
    tokens several times as fast; others by the library they are made for.
    """
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    if ByteLevelVocabulary.reads(content):
        vocabulary = ByteLevelVocabulary(content)
        return lambda texts: [len(vocabulary.encode(text)) for text in texts]
    tokenizer = load_tokenizer(content)
    return lambda texts: [len(e) for text in texts for e in tokenizer.encode_batch([text], add_special_tokens=False)]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``digest``, ``n_bytes`` and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    Counts are stored by content digest and tokenizer digest (the file's kind and
    content); only contents missing there are encoded, each once.
    A missing text counts as empty and has no tokens.  Repeated rows are all
    returned.  The vocabulary file is read once and sent along with the work.
    """
    name = os.path.basename(tokenizer_path)
    with open(tokenizer_path, "rb") as file:
        content = file.read()
    version = hashlib.sha256(os.path.splitext(name)[1].encode() + content).hexdigest()

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(load_counter(name, content)(texts.tolist()), dtype="int64")

    texts = docs.select(content_digest(F.col("text")).alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    counts = results_by_content(texts, cache_path, version,
                                lambda new: new.select("digest", n_tokens("text").alias("n_tokens")))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select("doc_id", content_digest(F.col("text")).alias("digest"), n_bytes.alias("n_bytes"))
    return rows.join(counts, "digest").select("doc_id", "digest", "n_bytes", "n_tokens")


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None,
                          cache_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    The vocabulary defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``; without
    a ``cache_path`` the run keeps a cache of its own.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_source(spark, data_dir, "documents")
    counts = count_tokens(docs, path, cache_path or new_run_dir(spark, "token-cache"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
