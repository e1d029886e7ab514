"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept, as a stored table, and
all but the last return the columns of ``documents``.  Missing texts, empty tables
and extra columns of any name are allowed.  A row is known by its id and text
together, so a missing or repeated id doesn't mix up different texts, except where a
stage says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.contents import content_digest
from churnkit.llm.mixing import WORD, mix_to_targets
from churnkit.llm.packing import pack_words
from churnkit.llm.quality import default_vocabulary, judge_documents
from churnkit.llm.secret_scan import redact, scan_secrets
from churnkit.llm.set_join import join_similar
from churnkit.session import new_run_dir


def _same_row(text_mark: Column) -> Column:
    """Whether a row ``doc`` has the id ``found_id`` and the text mark ``found_mark``."""
    return F.col("doc.doc_id").eqNullSafe(F.col("found_id")) & (text_mark == F.col("found_mark"))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the quality rules reject; a missing text is one of them."""
    judged = judge_documents(docs, default_vocabulary(), new_run_dir(spark, "quality"))
    poor = judged.where(~F.col("kept")).select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_mark"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    return rows.join(poor, _same_row(F.xxhash64("doc.text")), "left_anti").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and one of repeated rows.

    Documents without an id belong to no group, so all different ones stay.
    Texts that share an id are versions of one document and stay or go together.
    """
    joined = join_similar(docs, new_run_dir(spark, "set-join"))
    copies = joined.where("doc_id != component_id").select(F.col("doc_id").alias("found_id"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("mark"))
    return (rows.join(copies, F.col("row_id") == F.col("found_id"), "left_anti")
            .dropDuplicates(["row_id", "mark"]).select("doc.*"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; the other text stays as it is."""
    found = scan_secrets(docs, new_run_dir(spark, "secret-ledger")).where(F.size("spans") > 0)
    found = (found.dropDuplicates(["doc_id", "digest"])
             .select(F.col("doc_id").alias("found_id"), F.col("digest").alias("found_mark"), "spans"))
    rows = docs.select(F.struct(*docs.columns).alias("doc")).join(found, _same_row(content_digest(F.col("doc.text"))), "left")
    text = F.coalesce(redact(F.col("doc.text"), F.col("spans")), "doc.text")
    new = {"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}
    return rows.select(*[new.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its share of the words.

    Repeated rows are each taken equally often, the rounded mean of what the mix gives them.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "source", "text")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    copies = (mix_to_targets(keyed, words).groupBy(F.col("doc_id").alias("key"), F.col("source").alias("of"))
              .agg(F.round(F.avg("copies")).cast("int").alias("copies")).where("copies > 0"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    same = (F.col("row_key") == F.col("key")) & F.col("doc.source").eqNullSafe(F.col("of"))
    return rows.join(copies, same).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all words into training sequences of fixed length."""
    return pack_words(spark, docs)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs, folder = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
