"""Texts as flat numpy arrays of UTF-8 bytes and hashed words.

Arrow hands a batch of texts to Python as one buffer of bytes with offsets. The
helpers here keep that form, so a whole batch is split into words and hashed with
a few array operations and no Python loop over words. Long batches are taken in
slices of whole texts, which bounds the memory a task needs by the slice size or
by its single longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: True for the bytes that separate words: space and the controls tab to carriage return.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Texts:
    """Texts `first` to `first + len(offsets) - 1` of a batch; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in text order: byte positions, 64-bit hashes, and bounds[i]:bounds[i + 1] as the words of text i."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in order, some at a time. NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    out = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with `lower`, A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which `hash_spans` gets the hash of any span of 64-bit values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(1 << max(20, len(values).bit_length()))[0][: len(values)], out=sums[1:])
    return sums


def hash_spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end), equal for equal contents wherever they stand."""
    inverse = _powers(1 << max(20, (len(sums) - 1).bit_length()))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def span_draws(sums: np.ndarray, size: int) -> np.ndarray:
    """A 32-bit draw for every span of `size` values, equal for equal contents; cheaper than a full hash."""
    inverse = _powers(1 << max(20, (len(sums) - 1).bit_length()))[1]
    values = sums[size:] - sums[:-size]
    values *= inverse[: len(values)]
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x9FB21C651E98DF25)
    return (values >> np.uint64(32)).astype(np.uint32)


def byte_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """`span_sums` of bytes; with `lower`, A-Z count as a-z."""
    return span_sums(_byte_values(lower)[data])


def hash_words(texts: Texts, lower: bool = True, separator: np.ndarray = SEPARATOR) -> Words:
    """The words of every text, split at white space or other `separator` bytes; A-Z count as a-z with `lower`."""
    inside = np.zeros(len(texts.data) + 2, bool)
    np.logical_not(separator[texts.data], out=inside[1:-1])
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cuts = texts.offsets[1:-1]  # words also end where a text ends
    cuts = cuts[(cuts > 0) & (cuts < len(texts.data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    opens[joined] = closes[joined] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    return Words(starts, ends, hash_spans(byte_sums(texts.data, lower), starts, ends), np.searchsorted(starts, texts.offsets))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words inside one text, and bounds of each text's runs.

    A text with some words but fewer than `width` has one run, the whole sequence.
    """
    counts = np.diff(words.bounds)
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    last = np.repeat(words.bounds[1:], runs)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        total = mix(total + np.where(first + k < last, padded[first + k], np.uint64(k + 1)))
    return total, bounds
