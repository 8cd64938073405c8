"""Suffix arrays of byte strings and their common prefixes in numpy."""

from __future__ import annotations

import numpy as np


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """Each position's next eight bytes as one number that sorts like them; zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(data)]
    return out


def suffix_array(data: np.ndarray) -> np.ndarray:
    """The order of all suffixes, after Larsson and Sadakane.

    Suffixes are first sorted by eight bytes. Then only groups of still equal ones are
    refined, by the ranks of what follows them, so each round doubles the sorted depth.
    """
    size = len(data)
    words = _eight_bytes(data)
    order = np.argsort(words)
    opens = np.append(True, words[order[1:]] != words[order[:-1]]) if size else np.zeros(0, bool)
    rank = np.zeros(size + 1, np.int64)  # the number of the first place of a suffix's group; 0 after the end
    place = np.arange(1, size + 1)
    rank[order] = np.maximum.accumulate(np.where(opens, place, 0))
    sorted_to = 8
    while True:
        single = opens & np.append(opens[1:], True)
        unsorted = np.flatnonzero(~single)
        if not len(unsorted):
            return order
        suffixes = order[unsorted]
        key = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + sorted_to, size)]
        by_key = np.argsort(key)
        order[unsorted] = suffixes[by_key]
        key = key[by_key]
        opens[unsorted[1:]] = key[1:] != key[:-1]  # groups are whole, so a change of key opens one
        opens[unsorted[0]] = True
        first = np.maximum.accumulate(np.where(opens, place, 0))
        rank[order[unsorted]] = first[unsorted]
        sorted_to *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, stretches: int = 8192) -> np.ndarray:
    """The bytes, `most` at most, that each suffix in `order` shares with the one before it, after Kasai.

    In text order a common prefix is at most one byte shorter than the one before, so
    each comparison goes on where the last one ended. Many stretches of the text advance together.
    """
    size = len(data)
    shared = np.zeros(size, np.int64)
    if size < 2:
        return shared
    before = np.empty(size, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    words = np.append(_eight_bytes(data), np.zeros(most + 8, np.uint64))
    stride = -(-size // min(stretches, size))
    at = np.arange(0, size, stride)
    length = np.zeros(len(at), np.int64)
    found = np.zeros(size, np.int64)
    for _ in range(stride):
        at, length = at[at < size], length[: (at < size).sum()]
        other = before[at]
        going = np.flatnonzero((other >= 0) & (length < most))
        length[other < 0] = 0
        while len(going):
            differ = words[at[going] + length[going]] ^ words[other[going] + length[going]]
            equal = np.full(len(going), 8)
            some = differ > 0
            # the highest set bit of the difference tells the first unequal byte; clearing the bit
            # below keeps the conversion from rounding up to the next one
            differ &= ~(differ >> np.uint64(1))
            equal[some] = 7 - (np.frexp(differ[some].astype(np.float64))[1] - 1).clip(0, 63) // 8
            length[going] += equal
            going = going[(equal == 8) & (length[going] < most)]
        end = size - np.maximum(at, other)
        length = np.minimum(length, np.minimum(end, most))
        found[at] = length
        length = np.maximum(length - 1, 0)
        at = at + 1
    shared[:] = found[order]
    return shared


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For the `length`-byte string at each of `starts`: whether an equal one starts at another of them, and
    whether it is the first of its group in suffix order."""
    order = suffix_array(data)
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    group = np.cumsum(common_prefixes(data, order, length) < length)  # neighbours that share less are apart
    chosen = wanted[order]
    order, group = order[chosen], group[chosen]
    first = np.append(True, group[1:] != group[:-1])[: len(group)]
    again = ~first | ~np.append(first[1:], True)[: len(group)]
    out = np.zeros((2, len(data)), bool)
    out[0, order], out[1, order] = again, first
    return out[0, starts], out[1, starts]
