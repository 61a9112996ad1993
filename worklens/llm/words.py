"""Words and shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  All of those are single bytes in
UTF-8, so words are found and hashed on the raw bytes of an Arrow string
column, without creating a Python object for any of them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is handled alone.
CHUNK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class _Kept(dict):
    """A cache of one process; it travels empty when Spark ships this module's functions."""

    def __reduce__(self):
        return _Kept, ()


_powers = _Kept()


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the murmur3 finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    kept = _powers.get(int(base))
    if kept is None or len(kept) < n:
        size = max(n, 1 << 16)
        kept = np.full(size, base, dtype=np.uint64)
        kept[0] = 1
        kept = np.multiply.accumulate(kept)
        if size <= 8 * CHUNK_BYTES:
            _powers[int(base)] = kept
    return kept[:n]


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES):
    """Slices of a string column as (first row, bytes, offsets); nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def slices(batch: pa.RecordBatch, column: int):
    """A batch in parts of about ``CHUNK_BYTES`` of text in ``column``."""
    for first, _, offsets in chunks(batch.column(column)):
        yield batch.slice(first, len(offsets) - 1)


def word_bounds(data: np.ndarray, offsets: np.ndarray):
    """Start and end byte of every word, and the first word of every text
    (one entry more than texts)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False):
    """One 64-bit hash for each byte span; with ``lower``, A-Z count as a-z."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * powers(BASE, len(data)), out=sums[1:])
    found = (sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts]
    return mix(found + (ends - starts).astype(np.uint64))


#: Single bytes that are neither letters nor digits.
_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def plain(texts: pa.Array) -> pa.Array:
    """The texts in lower case, with a space for every byte of punctuation,
    symbols and white space other than line feeds; nulls are empty."""
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    size, offsets, data = texts.buffers()
    data = np.frombuffer(data, dtype=np.uint8).copy() if data else np.zeros(0, np.uint8)
    marks = _MARKS[data] & (data != 10)
    # Two-byte signs up to U+00BF but for letters, and the three-byte general punctuation.
    latin = np.flatnonzero((data[:-1] == 0xC2) & ~np.isin(data[1:], (0xAA, 0xB5, 0xBA)))
    general = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    for at, width in ((latin, 2), (general, 3)):
        for k in range(width):
            marks[at + k] = True
    data[marks] = 32
    return pa.LargeStringArray.from_buffers(len(texts), offsets, pa.py_buffer(data), None, 0, texts.offset)


def words(texts: pa.Array, lower: bool = False):
    """For each slice of a string column: (first row, word hashes, first word of
    every text and the end of the last)."""
    for first, data, offsets in chunks(texts):
        starts, ends, rows = word_bounds(data, offsets)
        yield first, hash_spans(data, starts, ends, lower), rows


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n neighbours; empty if there are fewer."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    for k in range(n):
        total = total * BASE + hashes[k:len(hashes) - n + 1 + k]
    return mix(total)


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct n-word shingles of one text; a text with fewer words
    is a single shingle, one without words has none."""
    if len(hashes) == 0:
        return hashes
    return np.unique(ngrams(hashes, min(n, len(hashes))) + np.uint64(min(n, len(hashes)) != n))


def shingle_sets(texts: pa.Array, n: int, lower: bool = False):
    """The shingle set of every row of a string column, in order."""
    for _, hashes, rows in words(texts, lower):
        for a, b in zip(rows[:-1], rows[1:]):
            yield shingle_set(hashes[a:b], n)
