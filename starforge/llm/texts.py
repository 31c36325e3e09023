"""Words of many texts at once, as byte ranges and 64-bit hashes.

Spark hands a task its texts as Arrow batches. The helpers here look at the UTF-8 bytes of a
batch with numpy instead of looping over words, a bounded number of bytes at a time. All word
separators are ASCII characters, so no multi-byte character is ever split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text looked at in one go; a longer text forms a chunk of its own.
CHUNK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags with the given inclusive byte ranges set."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Space and the ASCII control characters from tab to carriage return.
WHITE_SPACE = separators((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII character but digits and lower-case letters.
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LINE_BREAK = separators((0x0A, 0x0A))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close values end far apart."""
    x = x.astype(np.uint64) + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random code for each byte value, and the powers of the rolling hash's base.

    Made anew for each batch: a cached function would reach the workers by name only, and they
    need not have this package.
    """
    powers = np.full(CHUNK_BYTES + 1, _BASE, np.uint64)
    powers[0] = 1
    return mix(np.arange(1, 257)), np.cumprod(powers, dtype=np.uint64)


@dataclass
class Words:
    """Words of several texts: ``data[start:end]`` are a word's bytes, ``text`` is the position
    of its text and ``bounds`` holds where each text starts and the last one ends."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word that depends on its bytes alone."""
        codes, powers = _tables()
        out = np.empty(len(self.start), np.uint64)
        i = 0
        while i < len(out):
            first = self.start[i]
            j = int(np.searchsorted(self.end, first + CHUNK_BYTES, "right"))
            if j == i:
                out[i] = _long_hash(self.data[first : self.end[i]], codes, powers)
                i += 1
                continue
            terms = codes[self.data[first : self.end[j - 1]]] * powers[: self.end[j - 1] - first]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
            start = self.start[i:j] - first
            out[i:j] = (sums[self.end[i:j] - first] - sums[start]) * powers[CHUNK_BYTES - start]
            i = j
        return mix(out)

    def per_text(self, of_word: np.ndarray | None = None) -> np.ndarray:
        """Number of words of each text, or the sum of a value over them."""
        count = np.bincount(self.text, of_word, len(self.bounds) - 1)
        return count.astype(np.int64)

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For each run of ``n`` words within a text: index of its first word, and its hash."""
        if len(hashes) < n:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        first = np.flatnonzero(self.text[: len(hashes) - n + 1] == self.text[n - 1 :])
        total = np.full(len(first), n, np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + hashes[first + k]
        return first, mix(total)


def _long_hash(word: np.ndarray, codes: np.ndarray, powers: np.ndarray) -> np.uint64:
    """Hash of one word longer than a chunk, from the hashes of its pieces."""
    total = np.uint64(len(word))
    with np.errstate(over="ignore"):
        for i in range(0, len(word), CHUNK_BYTES):
            piece = word[i : i + CHUNK_BYTES]
            total = mix(np.array([total + np.sum(codes[piece] * powers[: len(piece)], dtype=np.uint64)]))[0]
    return total


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, between: np.ndarray, lower: bool = False) -> Words:
    """Words of a string column: the longest runs of bytes not flagged in ``between``. With
    ``lower``, A-Z become a-z first."""
    data, bounds = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = ~between[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[filled] = inside[filled]
    closes[filled[1:] - 1] = inside[filled[1:] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, bounds, start, end, np.searchsorted(bounds, start, "right") - 1)


def chunks(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``CHUNK_BYTES`` at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        i = 0
        while i < len(ends):
            before = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
            yield batch.slice(i, j - i)
            i = j


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed ``long``."""
    return np.ascontiguousarray(hashes).view(np.int64)


def lists(values: pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Cut a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), values)


def hash_filter(hashes: DataFrame, column: str, bits: int = 24) -> np.ndarray:
    """A bitmap of ``2**bits`` flags of which those at the low bits of each hash are set.

    It lets tasks skip most hashes that occur nowhere in ``hashes`` before a shuffle. Its size
    is fixed (2 MB by default), so it can be sent to every task whatever the size of the table.
    """
    place = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    words = (
        hashes.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("flags"))
        .toArrow()
    )
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words["word"].to_numpy()] = words["flags"].to_numpy()
    return table


def maybe_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the table that ``hash_filter`` was built from."""
    place = hashes.view(np.uint64) & np.uint64(len(table) * 64 - 1)
    word = table.view(np.uint64)[(place >> np.uint64(6)).astype(np.int64)]
    return (word >> (place & np.uint64(63))) & np.uint64(1) == 1
