"""Secret scanning over every stored version of every document, each content scanned once per rule set."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.contents import content_digest, results_by_content
from churnkit.plans.inputs import read_source
from churnkit.session import new_run_dir

#: A private key is secret from its first line to its last; where that is missing, to the end of its
#: base64 lines.  Line breaks may be written as escapes.  Possessive repetition keeps the search linear.
KEY_EDGE = "-----{} [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
KEY_TO_END = f"[^-]*+(?:-(?!----)[^-]*+)*+{KEY_EDGE.format('END')}"
KEY_BREAK = r"(?:[\s>]|\\[nrt])"
KEY_LINES = (rf"(?:{KEY_BREAK}++[A-Za-z-]++:\x20[^\n\\]*+)*+(?:{KEY_BREAK}*+[A-Za-z0-9+/]{{16,}}+=*+)*+"
             rf"(?:(?<=[A-Za-z0-9+/]{{16}}){KEY_BREAK}++[A-Za-z0-9+/]++=*+(?=\s*+(?:[\n\\\"']|\z)))?+")

#: Kind, pattern with two groups (context, secret), least length of the secret, and a quick test for likely texts.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 6,
     r"(?i:password|passwd|secret|token|api_?key)"),
    ("access", r"()(AKIA[A-Z0-9]{16,})", 20, "AKIA"),
    ("hex", r"()([0-9a-f]{24,})", 24, "[0-9a-f]{24}"),
    ("private_key", f"()({KEY_EDGE.format('BEGIN')}(?:{KEY_TO_END}|{KEY_LINES}))", 1, "-----BEGIN"),
)
BASE_KINDS = ("assign", "access", "hex")
BLOCK_SPANS = 128
SPAN_TYPE = "array<struct<start:int,kind_no:int,end:int>>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it stands there."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column) -> Column:
    """The items in arrays of at most ``BLOCK_SPANS``, so that a text with very many secrets is never gathered item by item."""
    firsts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(items)), F.lit(BLOCK_SPANS))
    return F.transform(firsts, lambda first: F.slice(items, first, BLOCK_SPANS))


def find_spans(text: Column, kind_no: int, pattern: str, least: int, hint: str) -> Column:
    """Leftmost non-overlapping matches whose secret has ``least`` characters, as code point spans.

    The matches are wrapped in control characters, and the lengths of the pieces
    between these give the positions.  Control characters of the text itself are
    first replaced by another one that no pattern matches.
    """
    none = F.array().cast(SPAN_TYPE)

    def add(state: Column, piece: Column) -> Column:
        context = F.char_length(F.substring_index(piece, "\u0002", 1))
        match = F.char_length(F.substring_index(piece, "\u0003", 1)) - 1
        span = F.struct(state["at"].alias("start"), F.lit(kind_no).alias("kind_no"), (state["at"] + match).alias("end"))
        return F.struct((state["at"] + F.char_length(piece) - 2).alias("at"),
                        F.when(match - context >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    def locate(blocks: Column, first: Column) -> Column:
        """All spans, from those of each block counted from its own start."""
        def place(block: Column, number: Column) -> Column:
            before = F.aggregate(F.slice(blocks, 1, number), first, lambda at, earlier: at + earlier["at"])
            return bind(before, lambda at: F.transform(block["spans"], lambda span: F.struct(
                (span["start"] + at).alias("start"), span["kind_no"].alias("kind_no"), (span["end"] + at).alias("end"))))

        return F.flatten(F.transform(blocks, place))

    plain = F.translate(text, "\u0001\u0002\u0003", "\u0004\u0004\u0004")
    marked = F.split(F.regexp_replace(plain, F.lit(pattern), F.lit("\u0001$1\u0002$2\u0003")), "\u0001")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = bind(marked, lambda pieces: bind(
        F.transform(in_blocks(F.slice(pieces, 2, F.size(pieces))), lambda block: F.aggregate(block, start, add)),
        lambda blocks: locate(blocks, F.char_length(pieces[0]))))
    return F.when(F.rlike(text, F.lit(hint)), found).otherwise(none)


def scan_contents(contents: DataFrame) -> DataFrame:
    """``digest`` and the sorted ``spans`` of all rules, one row per content."""
    spans = [find_spans(F.col("text"), k, *rule[1:]) for k, rule in enumerate(RULES)]
    return contents.select("digest", F.array_sort(F.concat(*spans)).alias("spans"))


def scan_secrets(docs: DataFrame, ledger_path: str) -> DataFrame:
    """``doc_id``, ``digest`` and secret ``spans`` of every row of ``docs`` (``doc_id``, ``text``).

    Only contents that the ledger doesn't hold under the present rules are
    scanned; their findings then reach every row with that content.  A missing
    text counts as empty and has no spans.  Repeated rows are all returned.
    """
    version = hashlib.sha256(repr(RULES).encode()).hexdigest()
    rows = docs.select("doc_id", content_digest(F.col("text")).alias("digest"))
    texts = docs.select(content_digest(F.col("text")).alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    found = results_by_content(texts, ledger_path, version, scan_contents).where(F.size("spans") > 0)
    return rows.join(found, "digest", "left").select(
        "doc_id", "digest", F.coalesce("spans", F.array().cast(SPAN_TYPE)).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch covered by spans replaced by ``mark``."""
    def cut(block: Column) -> Column:
        """The text from the end of all earlier spans to that of the block's."""
        def add(state: Column, span: Column) -> Column:
            start, end = span["start"] - block["at"], span["end"] - block["at"]
            kept = F.concat(state["out"], F.substring(block["text"], state["at"] + 1, start - state["at"]), F.lit(mark))
            return F.struct(F.greatest(state["at"], end).alias("at"), F.when(start >= state["at"], kept).otherwise(state["out"]).alias("out"))

        return F.aggregate(block["spans"], F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add, lambda state: state["out"])

    def frame(block: Column, number: Column) -> Column:
        reach = lambda n: F.coalesce(F.array_max(F.transform(F.slice(spans, 1, n), lambda s: s["end"])), F.lit(0))
        return bind(F.struct(reach(number * BLOCK_SPANS).alias("at"), reach((number + 1) * BLOCK_SPANS).alias("to")), lambda part: F.struct(
            part["at"].alias("at"), F.substring(text, part["at"] + 1, part["to"] - part["at"]).alias("text"), block.alias("spans")))

    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    parts = F.transform(F.transform(in_blocks(spans), frame), cut)
    return F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), F.substring(text, last + 1, F.char_length(text)))).otherwise(text)


def join_spans(spans: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    kinds = F.array(*[F.lit(kind) for kind, *_ in RULES])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind_no"]], s["start"], s["end"])), ",")


def report_secrets(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a checksum of the basic kinds' spans.

    Without a ``ledger_path`` the run keeps a ledger of its own.
    """
    docs = read_source(spark, data_dir, "documents")
    found = scan_secrets(docs, ledger_path or new_run_dir(spark, "secret-ledger"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind_no"] == k)).cast("long")
    base = F.filter("spans", lambda s: s["kind_no"] < len(BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(BASE_KINDS)],
                        F.sha2(join_spans(base), 256).alias("base_sha256"), join_spans(F.col("spans")).alias("spans"))
