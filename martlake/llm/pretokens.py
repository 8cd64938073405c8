"""Split texts into the pieces that byte-pair merges may not cross, and work on each distinct piece once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import regex

from martlake.llm.textarrays import Texts, byte_sums, hash_spans

#: The split pattern of the supported byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PRETOKEN = regex.compile(PATTERN)

#: Texts are taken in slices of about this many bytes.
STEP_BYTES = 4 << 20

#: Bytes that are white space or may begin a white-space character.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def pretokens(text: str) -> list[str]:
    """The matches of the split pattern, which together are the whole text."""
    return _PRETOKEN.findall(text)


def chunk_bounds(texts: Texts) -> np.ndarray:
    """Byte positions that cut every text into chunks of whole pretokens, the texts' own bounds included.

    The pattern always begins a match at a space that other than white space follows.
    """
    cuts = np.zeros(len(texts.data) + 1, bool)
    if len(texts.data):
        cuts[: len(texts.data) - 1] = (texts.data[:-1] == 0x20) & ~_MAYBE_SPACE[texts.data[1:]]
        ends = texts.offsets[1:]
        cuts[ends[ends > 0] - 1] = False
    cuts[texts.offsets] = True
    return np.flatnonzero(cuts)


class RaggedCache:
    """Rows of numbers for keys that repeat, each computed once.

    When it holds `entries` keys it starts anew, so its size never grows with the
    data, and no result depends on what it holds.
    """

    def __init__(self, compute: Callable[[list], list[np.ndarray]], kind: type, entries: int = 1_000_000):
        self.compute, self.kind, self.entries = compute, kind, entries
        self._clear()

    def _clear(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, self.kind)

    def _missing(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        return ~known

    def rows(self, hashes: np.ndarray, item: Callable[[int], object]) -> tuple[np.ndarray, np.ndarray]:
        """Where in `pool` the row of each hash starts, and its length; item(i) gives what the i-th hash stands for."""
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        missing = self._missing(keys)
        if len(self.keys) and len(self.keys) + missing.sum() > self.entries:
            self._clear()
            missing[:] = True
        if missing.any():
            flat, sizes = self.compute([item(i) for i in first[missing].tolist()])
            starts = len(self.pool) + np.cumsum(sizes) - sizes
            self.pool = np.concatenate([self.pool, flat.astype(self.kind)])
            merged = np.concatenate([self.keys, keys[missing]])
            order = np.argsort(merged, kind="stable")
            self.keys = merged[order]
            self.starts = np.concatenate([self.starts, starts])[order]
            self.sizes = np.concatenate([self.sizes, sizes])[order]
        at = np.searchsorted(self.keys, keys)
        return self.starts[at][inverse], self.sizes[at][inverse]

    def gather(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The rows at these places, one after the other."""
        ends = np.cumsum(sizes)
        return self.pool[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def chunk_rows(texts: Texts, cache: RaggedCache) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cache's rows for all chunks of the texts (starts, sizes), and the first chunk of each text."""
    bounds = chunk_bounds(texts)
    raw, ends = texts.data.tobytes(), bounds.tolist()
    hashes = hash_spans(byte_sums(texts.data), bounds[:-1], bounds[1:])
    starts, sizes = cache.rows(hashes, lambda i: raw[ends[i] : ends[i + 1]].decode("utf-8", "surrogatepass"))
    return starts, sizes, np.searchsorted(bounds, texts.offsets)


def distinct_pretokens(chunks: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct pretokens of all chunks, the number of each pretoken in order, and the bounds of each chunk."""
    split = [pretokens(chunk) for chunk in chunks]
    numbers: dict[str, int] = {}
    order = np.array([numbers.setdefault(piece, len(numbers)) for pieces in split for piece in pieces], np.int64)
    return list(numbers), order, np.cumsum([0, *map(len, split)])
