"""Hashes of the words of a whole column of texts, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Texts are worked through in blocks that fit the processor's cache,
so memory follows the number of words (eight bytes each), not the size of the arrays that
hashing needs. A NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17

_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection, so distinct values stay distinct)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]


def _powers(base: int, length: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < length:
        factors = np.full(max(length, BLOCK_BYTES + 4096), base, dtype=np.uint64)
        factors[0] = 1
        known = np.cumprod(factors, dtype=np.uint64)
        if len(known) <= 32 * BLOCK_BYTES:
            _POWERS[base] = known
    return known[:length]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one entry more than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if pa.types.is_null(texts.type):
        texts = texts.cast(pa.string())
    column = texts.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    begins = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or begins[-1] == begins[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8, int(begins[-1] - begins[0]), int(begins[0])), begins - begins[0]


def _cut(data: np.ndarray, begins: np.ndarray, at: int) -> int:
    """The first place from `at` on where no word goes across: a text's begin or a blank."""
    if at >= len(data):
        return len(data)
    text_end = int(begins[np.searchsorted(begins, at)])
    step = 4096
    while at < text_end:
        blanks = np.flatnonzero(~_WORD_BYTE[data[at : min(at + step, text_end)]])
        if len(blanks):
            return at + int(blanks[0])
        at, step = at + step, 2 * step
    return text_end


def word_spans(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each word in the bytes."""
    inside = _WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = begins[(begins > 0) & (begins < len(data))]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and each text's first word (one entry more than texts)."""
    hashes, begins, _ = hash_words_and_endings(texts)
    return hashes, begins


def hash_words_and_endings(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As `hash_words`, with each word's last two bytes as one number (a single byte counts twice)."""
    data, begins = text_bytes(texts)
    hashes, starts, endings, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint16)], 0
    while at < len(data):
        end = _cut(data, begins, at + BLOCK_BYTES)
        block = data[at:end]
        near = begins[np.searchsorted(begins, at, "right") : np.searchsorted(begins, end)] - at
        first, last = word_spans(block, near)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[block] * _powers(_BASE, len(block)), out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _powers(_INVERSE, len(block))[first]))
        starts.append(first + at)
        lower = _LOWER[block]
        endings.append(lower[np.maximum(last - 2, first)].astype(np.uint16) << np.uint16(8) | lower[last - 1])
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), begins), np.concatenate(endings)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of `size` words; none if there are fewer."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += words[k : k + count]
    return mix(total)


def text_slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about `most_bytes` of text (a longer text is a piece of its own), in order."""
    if batch.num_rows == 0:
        return
    _, begins = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(begins, begins[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end
