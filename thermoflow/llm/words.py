"""Words and word shingles of many texts at once, as arrays of 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A text's shingles are its runs of ``size`` words; a text with fewer words has
one shingle, the whole sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the work arrays.
CHUNK = 1 << 20
#: Bytes of text taken from an Arrow batch at once, or one text if longer.
SLICE = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return out.cumprod(dtype=np.uint64)


#: An odd base and its inverse modulo 2**64: a word hashes alike wherever it stands.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTE = mix(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1))
_BYTE[_SPACE] = 0
_PLACES: list[np.ndarray] = []


def places(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for n places at least."""
    if not _PLACES or len(_PLACES[0]) < n:
        own = [powers(BASE, max(n, CHUNK + 1)), powers(INVERSE, max(n, CHUNK + 1))]
        if n > CHUNK + 1:
            return own[0], own[1]
        _PLACES[:] = own
    return _PLACES[0], _PLACES[1]


def sizes(column: pa.Array) -> np.ndarray:
    """Bytes of each text; null counts as empty."""
    ends = np.frombuffer(column.buffers()[1], np.int32 if column.type in (pa.string(), pa.binary()) else np.int64)
    out = np.diff(ends[column.offset:column.offset + len(column) + 1]).astype(np.int64)
    if column.null_count:
        out[column.is_null().to_numpy(zero_copy_only=False)] = 0
    return out


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold at most ``limit`` bytes of text, or one row."""
    if not batch.num_rows:
        return
    ends = sizes(batch.column(column)).cumsum()
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more at the end)."""
    size = sizes(column)
    bounds = np.concatenate([[0], size.cumsum()])
    if column.null_count or not column.buffers()[2]:
        data = np.frombuffer(b"".join(x.as_buffer() for x in column if x.is_valid), np.uint8)
    else:
        kind = np.int32 if column.type in (pa.string(), pa.binary()) else np.int64
        first = int(np.frombuffer(column.buffers()[1], kind)[column.offset])
        data = np.frombuffer(column.buffers()[2], np.uint8)[first:first + bounds[-1]]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][size > 0]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + CHUNK, "right")) - 1)
        end = starts[j] if j < len(starts) else len(data)
        if end - starts[i] > CHUNK and j - i > 1:
            j, end = j - 1, starts[j - 1]
        up, down = places(end - starts[i])
        value = _BYTE[data[starts[i]:end]]
        value *= up[:len(value)]
        at = starts[i:j] - starts[i]
        out[i:j] = np.add.reduceat(value, at) * down[at]
        i = j
    return mix(out), np.searchsorted(starts, bounds)


def shingle_hashes(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, repeats included, and where each text's begin."""
    words, first = word_hashes(column)
    count = np.diff(first)
    weight = mix(np.arange(1, size + 1, dtype=np.uint64))
    whole = np.zeros(len(words), np.uint64)
    if len(words) >= size:
        body = words[:len(words) - size + 1] * weight[0]
        for k in range(1, size):
            body += words[k:len(words) - size + 1 + k] * weight[k]
        whole[:len(body)] = body
    keep = np.ones(len(words), bool)
    for k in range(1, size):
        keep[first[1:][count >= k] - k] = False
    for k in range(1, size):
        at = first[:-1][count == k]
        whole[at] = sum((words[at + i] * weight[i] for i in range(k)), np.uint64(k))
        keep[at] = True
    per_text = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    return mix(whole[keep]), np.concatenate([[0], per_text.cumsum()])


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values of one text's shingles."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes
