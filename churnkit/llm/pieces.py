"""Encoding texts with a SentencePiece BPE vocabulary, and decoding them again.

The token that ends the encoding of a text's first ``k`` characters is unique, and
dropping it leaves the encoding of a shorter beginning.  So a table of these last
tokens holds the whole encoding: it is filled from left to right, in time linear in the text,
and read backwards.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.vocabularies import read_vocabulary
from churnkit.plans.inputs import read_source

SPACE = "▁"
#: Encodings of words are kept until there are so many, then worked out anew; longer words are not kept.
KEPT_WORDS = 400_000
KEPT_LENGTH = 48
NO_PIECE = float("-inf")


class PieceEncoder(dict):
    """Token ids of texts as packed 32-bit integers; as a dictionary, those of each word met so far.

    Reads BPE models with byte pieces and without user-defined ones, as public models are.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        super().__init__()
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(library.is_byte, self.byte_ids)):
            raise ValueError("the model has no byte pieces")
        ids = [k for k in range(len(library)) if not (library.is_byte(k) or library.is_control(k) or library.is_unknown(k))]
        self.names = {k: library.id_to_piece(k) for k in ids}
        self.scores = {name: library.get_score(k) for k, name in self.names.items()}
        self.automaton = ahocorasick.Automaton()
        for k, name in self.names.items():
            self.automaton.add_word(name, (k, len(name)))
        self.automaton.make_automaton()
        # Where no piece has a space behind another character, no merge crosses into the next word.
        apart = not any(SPACE in name.lstrip(SPACE) for name in self.names.values())
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s).+").findall
        self.known: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """The encoding by definition: join the best-scored neighbours, leftmost first, while there are any."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) != NO_PIECE:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NO_PIECE)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NO_PIECE)
        return parts

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before`` (0: the start), which holds if both together encode to just these."""
        if len(self.known) >= 4 * KEPT_WORDS:
            self.known.clear()
        parts = [self.names[k] if k > 0 else chr(-k) for k in (before, token) if k]
        fits = self.known[(before << 32) + token] = self.merge("".join(parts)) == parts
        return fits

    def last_tokens(self, word: str) -> list[int]:
        """The last token of the encoding of each beginning of ``word``, the empty one first.

        A character that is no piece stands as its negative code point.
        """
        last, done, known = [0, *[-ord(c) for c in word]], -1, self.known.get
        for end, (token, length) in self.automaton.iter(word):
            if end != done:
                before = last[end + 1 - length]
                fits = known((before << 32) + token)
                if fits or fits is None and self.fits(before, token):
                    last[end + 1], done = token, end
        return last

    def __missing__(self, word: str) -> bytes:
        last, at, ids = self.last_tokens(word), len(word), []
        while at:
            token = last[at]
            if token > 0:
                ids.append(token)
                at -= len(self.names[token])
            else:
                ids.extend(self.byte_ids[b] for b in reversed(word[at - 1].encode()))
                at -= 1
        packed = np.array(ids[::-1], "<u4").tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's ids between those of begin and end."""
        edges = np.array([self.library.bos_id(), self.library.eos_id()], "<u4").tobytes()
        words = self.words(self.library.normalize(text)) if text else []
        return edges[:4] + b"".join([self[word] for word in words]) + edges[4:]

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@functools.lru_cache(maxsize=2)
def load_encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process, with the words it has met."""
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model_path: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (``doc_id``, ``text``), and the text ``decoded`` from them if asked.

    ``ids`` holds little-endian unsigned 32-bit integers, as token files do,
    from the begin id to the end id.  A missing text counts as empty and has these two only.
    Repeated rows are all returned.  Every text is encoded by itself, so nothing is shuffled.
    """
    model = read_vocabulary(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model)
        for batch in batches:
            ids = [encoder.encode(text.as_py() or "") for text in batch["text"]]
            columns = {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = pa.array([encoder.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary" + ", decoded string" * decoded)


def decode_texts(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``encoded`` (``doc_id``, ``ids`` as :func:`encode_texts` packs them)."""
    model = read_vocabulary(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model)
        for batch in batches:
            texts = [encoder.decode(ids.as_py() or b"") for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def digest_encodings(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with checksums of its ids and of the text decoded from them.

    The model defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.  Comparing the
    checksums between two runs or machines shows whether they tokenize alike.
    """
    docs = read_source(spark, data_dir, "documents")
    encoded = encode_texts(docs, model_path or "piece_bpe_32k.model", decoded=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
