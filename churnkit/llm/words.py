"""Words of whole Arrow batches as NumPy arrays, for operators that look at every word of a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
CHUNK_TEXTS = 1 << 16
WHITE_SPACE = b" \t\n\x0b\x0c\r"
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

_powers = {base: np.ones(1, np.uint64) for base in (BASE, INVERSE)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACED_WORD = ~byte_table(WHITE_SPACE)
LETTER_WORD = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Texts:
    """Texts ``first`` to ``first + len(offsets) - 1`` of a batch: their UTF-8 bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text ``mask`` marks."""
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def word_ranges(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and past-the-last byte of each word; no word spans two texts."""
        cut = np.zeros(len(self.data) + 1, bool)
        cut[self.offsets] = True
        starts = is_word & np.concatenate([[True], ~is_word[:-1]]) if len(is_word) else is_word
        starts |= is_word & cut[:-1]
        ends = is_word & np.concatenate([~is_word[1:], [True]]) if len(is_word) else is_word
        ends |= is_word & cut[1:]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range."""
        terms = (self.data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(self.data))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        return mix((total[ends] - total[starts]) * powers(INVERSE, len(self.data) + 1)[starts])


def read_texts(column: pa.Array, lower: bool = False) -> Iterator[Texts]:
    """The column's texts in chunks of about 1 MB, a longer text alone; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, first + CHUNK_TEXTS)
        part = data[offsets[first] : offsets[last]]
        yield Texts(first, LOWER[part] if lower else part, offsets[first : last + 1] - offsets[first])
        first = last


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` consecutive word hashes; those past the end count as nothing."""
    total = hashes.copy()
    for k in range(1, n):
        total[: len(hashes) - k] += hashes[k:] * powers(BASE, n)[k]
    return mix(total)
