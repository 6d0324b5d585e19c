"""Helpers shared by the corpus operators: table reading, and numpy views of Arrow text batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Bytes of text that a Python task turns into numpy arrays at a time; whole texts only,
# so one longer text makes a larger slice of its own.
SLICE_BYTES = 2_000_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

IS_BLANK = np.zeros(256, dtype=bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``location``."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and where each text starts (one more offset at the end).

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of whole texts holding about ``size`` bytes each."""
    first, last = 0, len(offsets) - 1
    while first < last:
        end = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        end = min(max(end, first + 1), last)
        yield first, end
        first = end


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of True; no run crosses from one text to the next."""
    starts, ends = member.copy(), member.copy()
    starts[1:] &= ~member[:-1]
    ends[:-1] &= ~member[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(member))]
    starts[cuts] = member[cuts]
    ends[cuts - 1] = member[cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _power(kind: str, size: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse, modulo 2^64."""
    have = _powers.get(kind)
    if have is None or len(have) < size:
        step = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        have = np.full(max(size, SLICE_BYTES + 1), step, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if size <= SLICE_BYTES + 1:
            _powers[kind] = have
    return have[:size]


class RollingHash:
    """64-bit hashes of any stretches of an array of bytes or of 64-bit hashes, from one pass over it."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = _BYTE_VALUES[data] if data.dtype == np.uint8 else data
        np.cumsum(values * _power("up", len(data)), out=self.sums[1:])
        self.down = _power("down", len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each stretch; equal bytes give equal hashes wherever they lie."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every stretch of ``width`` bytes, by its start."""
        n = max(len(self.sums) - width, 0)
        return mix((self.sums[width : width + n] - self.sums[:n]) * self.down[:n])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a one-to-one mapping)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def distinct_parts(data: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Cut valid UTF-8 at ``starts`` (the first is 0): the distinct parts, and which one each part is."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    parts = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    coded = parts.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()


def spread(values: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists laid end to end in ``values``: the lists named by ``which`` end to end, and their sizes."""
    firsts = np.cumsum(sizes) - sizes
    count = sizes[which]
    return values[np.repeat(firsts[which] - np.cumsum(count) + count, count) + np.arange(count.sum())], count


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    step, least = 1, values
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    rest = width - step
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
