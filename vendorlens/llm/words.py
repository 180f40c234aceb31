"""Splitting Arrow text columns into words, without a Python loop per word.

The jobs of this subpackage read texts in Arrow batches. A batch is cut into
pieces of bounded size, and the words of a piece are held as integer codes
into the list of its distinct words, so that later steps are array
operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a single longer text is still taken whole. The arrays
# made of a piece take up to 64 times its size.
PIECE_BYTES = 1 << 20


def _alphanumeric_table() -> np.ndarray:
    """A-Z become lower case; every other ASCII character but 0-9 and a-z becomes a space."""
    table = np.arange(256, dtype=np.uint8)
    for code in range(128):
        char = chr(code)
        table[code] = ord(char.lower()) if char.isalnum() else 32
    return table


ALPHANUMERIC = _alphanumeric_table()


@dataclass
class Words:
    """The words of several texts: ``codes[offsets[i]:offsets[i + 1]]`` are
    those of text ``i``, as positions in ``distinct``."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_of(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
        for lo, hi in zip(starts, starts[1:]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


def plain_texts(texts: pa.Array, table: np.ndarray | None = None) -> pa.Array:
    """The texts as one compact string array without nulls, each byte mapped
    through ``table`` if given (it must keep bytes from 128 up)."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    if table is None:
        return texts
    _, offsets, data = texts.buffers()
    mapped = table[np.frombuffer(data, np.uint8)] if data is not None and data.size else np.empty(0, np.uint8)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(mapped)],
                                 offset=texts.offset)


def split_words(texts: pa.Array, table: np.ndarray | None = None) -> Words:
    """Words between ASCII white space (space, tab to carriage return).

    A null text has none. With ``table=ALPHANUMERIC`` words are lower-case
    runs of letters, digits and non-ASCII characters.
    """
    lists = pc.ascii_split_whitespace(plain_texts(texts, table))
    offsets = lists.offsets.to_numpy().astype(np.int64)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = offsets - offsets[0]
    # White space at either end of a text gives an empty string, which is no word.
    empty = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if empty >= 0:
        real = codes != empty
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return Words(codes, offsets, encoded.dictionary)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    z = values.astype(np.uint64, copy=True)
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    import xxhash

    distinct = words.distinct.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[words.codes]


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``n`` words that lie in one text, with the
    position of each window's first word."""
    total = len(hashes) - n + 1
    if total <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = np.zeros(total, np.uint64)
    for i in range(n):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + total]
    inside = window_starts(offsets, n)
    return mix(out[inside]), inside


def window_starts(offsets: np.ndarray, n: int) -> np.ndarray:
    """Positions from which ``n`` words follow in the same text."""
    counts = np.diff(offsets)
    left = np.repeat(offsets[1:], counts) - np.arange(offsets[0], offsets[-1])
    return np.flatnonzero(left >= n)
