"""Words of whole texts as flat hash arrays, for use inside Arrow tasks.

A task gets texts in Arrow batches. ``text_chunks`` cuts a batch into chunks of
a few megabytes, so that the arrays made from a chunk stay small whatever the
batch holds; a text is never cut. ``split_words`` finds the words of all texts
of a chunk at once and hashes each to 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

#: Bytes that part words: white space; or all ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)


class Chunk(NamedTuple):
    """Rows ``first`` to ``stop`` of a batch: their UTF-8 bytes and where each text starts."""

    first: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a chunk: hash, first byte and end byte of each; ``first[i]`` is the first word of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Chunks of whole texts of about ``chunk_bytes``; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        yield Chunk(first, stop, data[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first])
        first = stop


def split_words(chunk: Chunk, parting: np.ndarray, lower: bool) -> Words:
    """Words of each text between ``parting`` bytes; ``lower`` makes A-Z equal to a-z."""
    data, offsets = chunk.data, chunk.offsets
    inside = ~parting[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    values = _VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, starts) + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; runs over the end of a text are the caller's to leave out."""
    count = max(0, len(hashes) - size + 1)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def covered(starts: np.ndarray, stops: np.ndarray, length: int) -> int:
    """Positions of 0 to ``length`` that lie in any of the given ranges."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, stops, -1)
    return int(np.count_nonzero(np.cumsum(steps[:-1]) > 0))


def _digits(base: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` modulo 2**64 for the low and the high digits of exponents up to ``largest``."""
    low = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(4095, base, np.uint64)]))
    high = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(largest // 4096, pow(base, 4096, 1 << 64), np.uint64)]))
    return low, high


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``."""
    low, high = _digits(base, count)
    return np.multiply.outer(high, low).ravel()[:count]


def _powers_of(base: int, exponents: np.ndarray) -> np.ndarray:
    low, high = _digits(base, int(exponents.max(initial=0)))
    return high[exponents >> 12] * low[exponents & 4095]
