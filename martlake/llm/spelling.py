"""Group the spelling variants of words: those that differ by one letter more, less or other.

Such words have letter counts at a squared distance of two at most, and lengths that
differ by one at most. Words are dealt to blocks by their length, split further by how many
letters of each class they have, which one edit moves to few other blocks. Inside a block,
products of letter-count matrices (Gram matrices) give all squared distances at once, and
only the pairs within two are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.workers import ship_package
from martlake.session import checkpoint_dir

_WORD = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes the counts on.
_COUNTED = 500_000
#: Letters from frequent to rare in European languages; neighbours go to different classes.
_COMMON = "etaoinsrhldcumfpgwybvkxjqz"
#: Classes of letters that split the blocks of one length.
CLASSES = 4
#: Columns of a letter-count matrix: one a letter, and the accented ones share the rest.
_LETTERS = 32
#: Pairs in one Gram matrix, and pairs compared at once.
_TILE = 1 << 22


def _classes() -> np.ndarray:
    table = np.arange(256) % CLASSES
    for i, letter in enumerate(_COMMON):
        turn, place = divmod(i, CLASSES)
        table[ord(letter)] = CLASSES - 1 - place if turn % 2 else place
    return table


def _columns() -> np.ndarray:
    table = 26 + np.arange(256) % (_LETTERS - 26)
    table[97:123] = np.arange(26)
    return table


def count_words(documents: DataFrame) -> DataFrame:
    """Each distinct word of all texts and its number of occurrences n.

    Words are runs of the letters A-Z, which count as a-z, and U+00C0 to U+00FF.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_WORD.findall(text.as_py().lower().decode("utf-8", "replace")))  # of bytes, lowers only A-Z
                if len(counts) >= _COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    texts = documents.where("text is not null").select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _matrix(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of each word, zeros after its end, and its length."""
    raw = [word.encode("latin-1") for word in words.to_pylist()]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    width = int(sizes.max(initial=1))
    return np.array(raw, f"S{width}").view(np.uint8).reshape(len(raw), width), sizes


def _counts(letters: np.ndarray, table: np.ndarray, kinds: int) -> np.ndarray:
    """How many letters of each kind every word has."""
    row, at = np.nonzero(letters)
    return np.bincount(row * kinds + table[letters[row, at]], minlength=len(letters) * kinds).reshape(-1, kinds)


def deal_words(words: DataFrame) -> DataFrame:
    """Each word in its own block (home), and as a guest in every lower block that one edit leads to.

    A block's number packs the counts of each class of letters, up to 1,023 of each.
    """
    unit = 1 << 10 * np.arange(CLASSES, dtype=np.int64)
    moves = np.array([*np.eye(CLASSES, dtype=int), *-np.eye(CLASSES, dtype=int)])
    moves = np.concatenate([moves, [np.eye(CLASSES, dtype=int)[a] - np.eye(CLASSES, dtype=int)[b] for a, b in permutations(range(CLASSES), 2)]])
    moves = moves[moves @ unit < 0]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.minimum(_counts(_matrix(batch.column(0))[0], _classes(), CLASSES), 1023)
            every = np.arange(len(counts))
            for move in (np.zeros(CLASSES, int), *moves):
                to = counts + move
                inside = every[((to >= 0) & (to <= 1023)).all(1)]
                home = pa.array(np.full(len(inside), not move.any()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to[inside] @ unit), home, batch.column(0).take(pa.array(inside)), batch.column(1).take(pa.array(inside))],
                    ["block", "home", "word", "n"],
                )

    return words.select("word", "n").mapInArrow(deal, "block long, home boolean, word string, n long")


def _one_edit(a: np.ndarray, a_size: np.ndarray, b: np.ndarray, b_size: np.ndarray) -> np.ndarray:
    """Whether each row of `a` becomes the row of `b` by one letter inserted, deleted or replaced."""
    swap = a_size > b_size
    a, b = np.where(swap[:, None], b, a), np.where(swap[:, None], a, b)
    differ = a != b
    same_size = a_size == b_size
    first = differ.argmax(1)
    after = np.arange(a.shape[1] - 1) >= first[:, None]
    shifted = ((a[:, :-1] != b[:, 1:]) & after).any(1)  # the rest of the longer one, moved up by one
    return np.where(same_size, differ.sum(1) == 1, (abs(a_size - b_size) == 1) & ~shifted)


def _near_pairs(letters: np.ndarray, sizes: np.ndarray, homes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of words one edit apart, where i is one of the first `homes` and j comes after it."""
    kind = np.float32 if letters.shape[1] < 2048 else np.float64  # whole numbers stay exact
    counts = _counts(letters, _columns(), _LETTERS).astype(kind)
    norms = (counts**2).sum(1)
    step, compared = max(1, _TILE // len(letters)), max(1, _TILE // letters.shape[1])
    for start in range(0, homes, step):
        end = min(start + step, homes)
        distance = counts[start:end] @ (-2 * counts[start:].T)
        distance += norms[start:end, None]
        distance += norms[None, start:]
        near = np.flatnonzero(distance.ravel() <= 2)
        i, j = near // (len(letters) - start) + start, near % (len(letters) - start) + start
        i, j = i[i < j], j[i < j]
        for at in range(0, len(i), compared):
            x, y = i[at : at + compared], j[at : at + compared]
            found = _one_edit(letters[x], sizes[x], letters[y], sizes[y])
            yield x[found], y[found]


def _block_neighbours(table: pa.Table) -> pa.Table:
    """For each word with a near one in this block: how many, and the most frequent of them."""
    home = table["home"].to_numpy()
    order = np.argsort(~home, kind="stable")
    homes = int(home.sum())
    empty = pa.table([pa.array([], pa.string()), pa.array([], pa.int64()), pa.array([], pa.string()), pa.array([], pa.int64())], _NEAR)
    if not homes or len(home) < 2:
        return empty
    words, n = table["word"].combine_chunks().take(pa.array(order)), table["n"].to_numpy()[order]
    letters, sizes = _matrix(words)
    preferred = np.lexsort([letters[:, k] for k in reversed(range(letters.shape[1]))] + [-n])
    rank = np.empty(len(n), np.int64)
    rank[preferred] = np.arange(len(n))
    number, best = np.zeros(len(n), np.int64), np.full(len(n), len(n))
    for i, j in _near_pairs(letters, sizes, homes):
        number += np.bincount(i, minlength=len(n)) + np.bincount(j, minlength=len(n))
        np.minimum.at(best, i, rank[j])
        np.minimum.at(best, j, rank[i])
    some = np.flatnonzero(number)
    if not len(some):
        return empty
    form = preferred[best[some]]
    return pa.table([words.take(pa.array(some)), pa.array(number[some]), words.take(pa.array(form)), pa.array(n[form])], _NEAR)


_NEAR = ["word", "n_near", "form", "form_n"]


def near_words(words: DataFrame) -> DataFrame:
    """For each word with others one edit apart: their number, and the most frequent one with its count.

    Of equally frequent ones the first in code-point order counts.
    """
    ship_package(words.sparkSession)
    found = deal_words(words).groupBy("block").applyInArrow(_block_neighbours, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, root) links to their ends; each turn doubles the length of the links."""
    links = forms.checkpoint()
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        longer = links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward")
        longer = longer.checkpoint()
        links = longer.select("word", "root")
        if longer.where("onward is not null").isEmpty():
            return links


def spelling_variants(documents: DataFrame, least_count: int = 3, least_length: int = 5, ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word with enough letters and occurrences.

    Near words differ by one letter inserted, deleted or replaced. A word's form is its
    most frequent near word (of equals the first in code-point order) if that is at least
    `ratio` times as frequent, else NULL; following forms to the end gives its root, the
    word itself if it has no form. n_near counts the near words, form_n is the form's count.

    NULL and empty texts have no words, repeated rows count as often as they are given, and
    without any frequent word the result is empty. Only the column text is read.
    """
    checkpoint_dir(documents.sparkSession)
    ship_package(documents.sparkSession)
    words = count_words(documents).where((F.col("n") >= least_count) & (F.char_length("word") >= least_length)).checkpoint()
    known = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    known = known.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = _roots(known.where("form is not null").select("word", F.col("form").alias("root")))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
