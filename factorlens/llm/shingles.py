"""Hashes of word shingles, for a whole Arrow column at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Factor of the polynomial hash; odd, so that it has an inverse modulo 2**64.
_FACTOR = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def row(factor: int) -> np.ndarray:
        out = np.full(size, factor, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return row(_FACTOR), row(pow(_FACTOR, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: pa.StringArray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and how many of them each text has.

    Texts have one space between words.  A shorter text has one shingle of all its words, an
    empty one has none.  A run that occurs twice in a text is there twice.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    begin, end = ends[:-1] - ends[0], ends[1:] - ends[0]
    power, inverse = _powers(1 << int(len(data) + 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[: len(data)], out=total[1:])

    spaces = np.flatnonzero(data == 32)
    full = end > begin
    starts = np.sort(np.concatenate([begin[full], spaces + 1]))
    stops = np.sort(np.concatenate([end[full], spaces]))
    first = np.searchsorted(starts, begin)
    count = np.where(full, np.searchsorted(starts, end) - first, 0)
    made = np.where(full, np.maximum(1, count - words + 1), 0)
    offset = np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
    head = np.repeat(first, made) + offset
    tail = np.minimum(head + words - 1, np.repeat(first + count - 1, made))
    at = starts[head]
    return _mixed((total[stops[tail]] - total[at]) * inverse[at]), made


def byte_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` bytes."""
    power, inverse = _powers(1 << int(len(data) + 1).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[: len(data)], out=total[1:])
    return _mixed((total[size:] - total[:-size]) * inverse[: len(data) - size + 1])
