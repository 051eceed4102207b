"""Whole Arrow text columns as byte arrays, and word hashes computed on them.

Python steps of this subpackage never build one string per row: they look at
the UTF-8 bytes of a batch as one numpy array, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2_000_000

#: The six ASCII white-space bytes that separate words: tab to carriage return, and space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 2**64)


def identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just ``doc_id`` (long) and ``text`` of the rows that have an id."""
    return docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@lru_cache(maxsize=4)
def byte_codes(fold_case: bool = False) -> np.ndarray:
    """A fixed random 64-bit code per byte value; ``fold_case`` gives A-Z the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < n (kept for the next block)."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, BLOCK_BYTES + 2)
        found = []
        for base in (BASE, BASE_INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            found.append(np.multiply.accumulate(steps))
        _POWERS[:] = found
    return _POWERS[0], _POWERS[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its ``n + 1`` row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer row comes alone."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1
        hi = min(n, max(hi, lo + 1))
        yield lo, hi
        lo = hi


def _cuts(data: np.ndarray, separators: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut one very long text at separators into ranges of about ``limit`` bytes."""
    lo = 0
    while lo < len(data):
        hi = min(len(data), lo + limit)
        while hi < len(data):
            near = np.flatnonzero(separators[data[hi : hi + limit]])
            if len(near):
                hi += int(near[0])
                break
            hi = min(len(data), hi + limit)
        yield lo, hi
        lo = hi


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span: equal spans hash alike wherever they stand."""
    power, inverse = _powers(len(data) + 2)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * inverse[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * power[ends] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a row boundary always ends a word."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~separators[data]
    starts = word[1:-1] & ~word[:-2]
    ends = word[1:-1] & ~word[2:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    starts[inner] = word[inner + 1]
    ends[inner - 1] = word[inner]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hashed_words(
    data: np.ndarray,
    offsets: np.ndarray,
    separators: np.ndarray = SPACE,
    fold_case: bool = True,
    prefix_bytes: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in a block of rows, and the ``n + 1`` word offsets of the rows.

    With ``prefix_bytes`` only the first bytes of each word are hashed.  A row
    longer than a block is read in parts cut at separators, so memory stays
    near eight bytes a word however long it is.
    """
    codes = byte_codes(fold_case)

    def hashes(part: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = word_spans(part, rows, separators)
        last = ends if prefix_bytes is None else np.minimum(ends, starts + prefix_bytes)
        return span_hashes(part, starts, last, codes), starts

    if len(data) > 2 * BLOCK_BYTES and len(offsets) == 2:
        words = np.concatenate(
            [hashes(data[lo:hi], np.array([0, hi - lo]))[0] for lo, hi in _cuts(data, separators, BLOCK_BYTES)]
        )
        return words, np.array([0, len(words)])
    words, starts = hashes(data, offsets)
    return words, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word shingles and their row offsets.

    A row with fewer words (but at least one) has one shingle, its whole word
    sequence; a row without words has none.
    """
    counts = np.diff(offsets)
    per_row = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.zeros(len(offsets), np.int64)
    np.cumsum(per_row, out=out_offsets[1:])
    total = int(out_offsets[-1])
    row = np.repeat(np.arange(len(counts)), per_row)
    first = offsets[:-1][row] + np.arange(total) - out_offsets[:-1][row]
    last = offsets[1:][row]
    combined = np.zeros(total, np.uint64)
    for k in range(width):
        at = first + k
        inside = at < last
        word = words[np.minimum(at, max(len(words) - 1, 0))] if len(words) else np.zeros(total, np.uint64)
        combined = combined * np.uint64(BASE) + np.where(inside, word, np.uint64(k + 1))
    return mix(combined), out_offsets
