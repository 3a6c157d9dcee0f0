"""Flat numpy views of Arrow string batches, shared by the vectorised text operators."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space and 0x09 to 0x0D.
SEPARATORS = b" \t\n\x0b\f\r"
#: Bytes handled at a time; work arrays stay a small multiple of it.
CHUNK = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a string column as one byte array, and the offsets of each row.

    NULL counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(column: pa.Array, most: int = 2 * CHUNK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`flat_bytes` of consecutive rows that hold ``most`` bytes together, or of one longer row."""
    data, offsets = flat_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def list_array(rows: list[np.ndarray]) -> pa.ListArray:
    """A column of 64-bit number lists."""
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *(x.view(np.int64) for x in rows)])))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor modulo 2^64 and their inverses."""
    factor = 0xD1342543DE82EF95
    out = []
    for f in (factor, pow(factor, -1, 1 << 64)):
        p = np.full(n, f, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@lru_cache(maxsize=2)
def _byte_codes(lower: bool) -> np.ndarray:
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if lower:
        codes[65:91] = codes[97:123]
    codes[list(SEPARATORS)] = 0
    return codes


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and the number of words before each row.

    Words are runs of bytes outside :data:`SEPARATORS`; ``lower`` folds A-Z.
    The second array has one entry more than there are rows.
    """
    separates = np.zeros(256, bool)
    separates[list(SEPARATORS)] = True
    codes = _byte_codes(lower)
    hashes, starts_at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    begin, n = 0, len(data)
    while begin < n:
        end = min(begin + CHUNK, n)
        while end < n:  # a chunk ends before a separator
            gap = np.flatnonzero(separates[data[end : end + CHUNK]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + CHUNK, n)
        part = data[begin:end]
        word = np.zeros(len(part) + 2, bool)
        np.logical_not(separates[part], out=word[1:-1])
        cut = np.zeros(len(part) + 1, bool)  # a row begins here
        rows = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)]
        cut[rows - begin] = True
        starts = np.flatnonzero(word[1:-1] & (~word[:-2] | cut[:-1]))
        ends = np.flatnonzero(word[1:-1] & (~word[2:] | cut[1:])) + 1
        if len(starts):
            size = 1 << max(20, (len(part) - 1).bit_length())
            power, inverse = _powers(size)
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(codes[part] * power[: len(part)], out=total[1:])
            h = (total[ends] - total[starts]) * inverse[starts]
            hashes.append(mixed(h + (ends - starts).astype(np.uint64) * _ODD))
            starts_at.append(starts + begin)
        begin = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), offsets)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes, in order, of all runs of ``width`` words of one text.

    A shorter text gives one shingle, its whole word sequence; no words give none.
    """
    if not len(words):
        return np.empty(0, np.uint64)
    width = min(width, len(words))
    n = len(words) - width + 1
    h = np.full(n, width, np.uint64)
    for k in range(width):
        h = (h + words[k : k + n]) * _ODD
        h ^= h >> np.uint64(32)
    h.sort()
    return h[np.concatenate(([True], h[1:] != h[:-1]))]
