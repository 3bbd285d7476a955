"""Words and word shingles of Arrow text columns as 64-bit hashes, without a Python step per word.

Separators are ASCII, so words can be found on the UTF-8 bytes. A word's hash
is a polynomial over its bytes, taken from one running sum over the whole
column, and then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Bits of a shingle hash; the bits above number the texts of a chunk.
SHINGLE_BITS = 54
CHUNK_ROWS = 1 << (64 - SHINGLE_BITS)
CHUNK_BYTES = 1 << 20


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# Words between white space, punctuation included.
SPACE = _separators((0x20, 0x20), (0x09, 0x0D))
# Words of letters and digits: every ASCII character other than 0-9 and a-z separates.
PUNCTUATION = _separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most CHUNK_ROWS texts and about ``size`` bytes; a longer text comes alone."""
    _, ends = _bytes_of(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), start + CHUNK_ROWS, len(texts))
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array, separators: np.ndarray, prefixes: tuple[int, ...] = (), lower: bool = True) -> tuple[np.ndarray, ...]:
    """Hashes of all words (A-Z lower-cased if ``lower``), and the offsets of each text's words.

    ``prefixes`` adds one array for each of its lengths: the hashes of the
    words' first so many bytes (of the whole word if it is shorter).
    """
    data, ends = _bytes_of(texts)
    if not len(data):
        return (np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), *(np.zeros(0, np.uint64) for _ in prefixes))
    data = _LOWER[data] if lower else data
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[ends] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    first = np.flatnonzero(inside & ~before)
    last = np.flatnonzero(inside & ~after)
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, out=total[1:])
    powers[:] = _INVERSE
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    unit = powers[first]
    begins = [np.minimum(last + 1, first + length) for length in prefixes]
    hashes, *starts = (mix((total[end] - total[first]) * unit) for end in (last + 1, *begins))
    return hashes, np.searchsorted(first, ends), *starts


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of every text's shingles of ``size`` words, and the texts' offsets.

    A text of fewer words is one shingle; a text without words has none. At
    most CHUNK_ROWS texts per call.
    """
    hashes, ends = word_hashes(texts, SPACE)
    counts = np.diff(ends)
    text = np.repeat(np.arange(len(texts)), counts)
    position = np.arange(len(hashes))
    left = ends[1:][text] - position
    combined = np.zeros(len(hashes), np.uint64)
    factor = 1
    for step in range(size):
        factor = factor * _BASE % (1 << 64)
        part = hashes[step:] * np.uint64(factor)
        combined[:len(part)] += np.where(left[:len(part)] > step, part, np.uint64(0))
    whole = (left >= size) | (position == ends[:-1][text])
    keys = (text[whole].astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (mix(combined[whole]) >> np.uint64(64 - SHINGLE_BITS))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    bounds = np.searchsorted(keys >> np.uint64(SHINGLE_BITS), np.arange(len(texts) + 1).astype(np.uint64))
    return keys & np.uint64((1 << SHINGLE_BITS) - 1), bounds
