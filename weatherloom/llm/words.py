"""Words of whole Arrow text columns as 64-bit hashes, computed with NumPy instead of a loop over words.

A word is a run of bytes other than space and tab to carriage return.  Its hash
depends on its bytes only, so equal words match across tasks and machines.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes hashed at a time; a longer word is hashed as one string.
CHUNK = 1 << 18
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}


def _byte_values(lower: bool) -> np.ndarray:
    """A fixed random value for each byte; A-Z take those of a-z if ``lower``."""
    key = f"lower={lower}"
    if key not in _powers:
        values = np.array([xxhash.xxh3_64_intdigest(bytes([b]), seed=1) for b in range(256)], dtype=np.uint64)
        if lower:
            values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
        _powers[key] = values
        _powers["up"] = np.cumprod(np.full(CHUNK, _BASE, dtype=np.uint64))
        _powers["down"] = np.cumprod(np.full(CHUNK, pow(_BASE, -1, 1 << 64), dtype=np.uint64))
    return _powers[key]


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with every bit depending on all others."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in a row, and where each text starts, with the end last. Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, starts: np.ndarray, lower: bool = False,
               between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first byte and size of every word of the texts that ``text_bytes`` gives, in order.

    ``between`` marks the bytes that separate words.
    """
    values = _byte_values(lower)
    border = np.zeros(len(data) + 1, dtype=bool)
    border[starts] = True
    none = np.zeros(0, dtype=np.int64)
    found, lo = [(none.astype(np.uint64), none, none)], 0
    while lo < len(data):
        hi = min(lo + CHUNK, len(data))
        space = between[data[lo:hi]]
        if hi < len(data) and not border[hi]:
            breaks = np.flatnonzero(space | border[lo:hi])
            cut = breaks[-1] + (1 if space[breaks[-1]] else 0) if len(breaks) else 0
            if cut == 0:  # one word fills the chunk
                hi = lo + 1
                while hi < len(data) and not border[hi] and not between[data[hi]]:
                    hi += 1
                word = data[lo:hi].tobytes()
                found.append((np.array([xxhash.xxh3_64_intdigest(word.lower() if lower else word)], dtype=np.uint64),
                              np.array([lo]), np.array([hi - lo])))
                lo = hi
                continue
            hi, space = lo + cut, space[:cut]
        inside = np.concatenate([[False], ~space, [False]])
        edge = border[lo:hi + 1]
        begin = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values[data[lo:hi]] * _powers["up"][:hi - lo])])
        found.append((mixed((sums[end] - sums[begin]) * _powers["down"][begin]), begin + lo, end - begin))
        lo = hi
    columns = [list(x) for x in zip(*found)]
    found.clear()
    return tuple(np.concatenate(columns.pop(0)) for _ in range(3))  # the parts of a column go before the next is put together


def word_hashes(texts: pa.Array, lower: bool = False, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts`` in order, and the number of words before each text, with the total last."""
    data, starts = text_bytes(texts)
    hashes, first, _ = find_words(data, starts, lower, between)
    return hashes, np.searchsorted(first, starts)


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs of ``sizes`` that begin at ``starts``, one run after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def distinct_words(texts: pa.Array, between: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of ``texts`` as they first appear, the position of each word of the texts among them, and the words in each text.

    Words of one call are told apart by 64-bit hash and size.
    """
    data, starts = text_bytes(texts)
    hashes, first, sizes = find_words(data, starts, False, between)
    counts = np.diff(np.searchsorted(first, starts))
    hashes ^= sizes.astype(np.uint64)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    del hashes
    one = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=np.int32(-1)))
    first, sizes = first[one], sizes[one]
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[first] = 1
    edges[first + sizes] -= 1  # where one text ends and the next begins, a word may follow at once
    chars = data[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
    words = pa.LargeStringArray.from_buffers(len(one), pa.py_buffer(ends), pa.py_buffer(chars))
    return words, codes, counts


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``size`` words that follow each other, by first word, and whether they lie in one text."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = mixed(out * np.uint64(_BASE) + hashes[k:k + n])
    whole = np.ones(n, dtype=bool)
    for k in range(1, size):  # no window may start in the last words of a text
        at = bounds[1:] - k
        whole[at[(at >= 0) & (at < n)]] = False
    return out, whole


def release_memory() -> None:
    """Give freed memory back to the system; else each idle Python worker keeps the room of its largest task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of about ``most`` bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = np.diff(text_bytes(batch.column(column))[1])
        part = np.cumsum(sizes) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)
            release_memory()
