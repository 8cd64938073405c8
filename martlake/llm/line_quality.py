"""Quality of texts from a linear-chain conditional random field over their lines.

Every line is good or bad. What speaks for either are measures of the line and of the
lines before and after it; the chain adds how likely one kind follows the other. The
forward-backward marginals of all lines, weighted by the lines' lengths, give the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from martlake.llm.labelled import sample_ids
from martlake.llm.textarrays import Texts, hash_words, text_slices
from martlake.llm.workers import ship_package


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[[ord(c) for c in characters]] = 1
    return table


#: Kinds of bytes whose share of a line is a feature.
_KINDS = (
    _marks("#*$%&<>"),
    _marks("|"),
    _marks("!?"),
    _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _marks("0123456789"),
)
#: Measures of one line: the shares, word length, repeated words, short line, and one for an existing line.
MEASURES = len(_KINDS) + 4
SLICE_BYTES = 4 << 20


@dataclass
class Lines:
    """Measures and lengths of the lines of several texts; text i has the lines bounds[i]:bounds[i + 1]."""

    measures: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def inputs(self) -> np.ndarray:
        """Each line's measures with those of its neighbours, zeros where a text begins or ends."""
        before, after = np.roll(self.measures, 1, 0), np.roll(self.measures, -1, 0)
        filled = self.bounds[:-1] < self.bounds[1:]
        before[self.bounds[:-1][filled]] = 0
        after[self.bounds[1:][filled] - 1] = 0
        return np.concatenate([self.measures, before, after], 1)


def measure_lines(texts: Texts) -> Lines:
    """The lines with a word of every text."""
    words = hash_words(texts, lower=False)
    breaks = np.zeros(len(texts.data) + 1, np.int32)
    np.cumsum(texts.data == 0x0A, out=breaks[1:])
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    line = breaks[words.starts] + owner  # texts also end lines
    opens = np.append(True, line[1:] != line[:-1]) if len(line) else np.zeros(0, bool)
    first = np.flatnonzero(opens)
    if not len(first):
        return Lines(np.zeros((0, MEASURES), np.float32), np.zeros(0), np.zeros(len(texts) + 1, np.int64))
    count = np.diff(np.append(first, len(line)))
    starts, ends = words.starts[first], words.ends[first + count - 1]
    letters = np.add.reduceat(words.ends - words.starts, first)
    # reduceat over [start, next start) also takes the white space between lines, which is of no kind
    shares = [np.add.reduceat(kind[texts.data], starts, dtype=np.int64) / letters for kind in _KINDS]
    again = np.append(False, words.hashes[1:] == words.hashes[:-1]) & ~opens
    measures = [
        *shares,
        np.minimum(letters / count / 10, 3),
        np.add.reduceat(again.astype(np.int64), first) / count,
        1 / count,
        np.ones(len(first)),
    ]
    return Lines(np.stack(measures, 1).astype(np.float32), (ends - starts).astype(np.float64), np.searchsorted(owner[first], np.arange(len(texts) + 1)))


@dataclass
class Chain:
    """Weights of the inputs for "bad" against "good", and the log weights of good or bad after good or bad."""

    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Each line's chance to be bad, and the expected number of each step from kind to kind.

        All texts advance together, one line at a time; texts leave when they end.
        """
        potential = np.exp(np.clip(lines.inputs() @ self.weights, -30, 30))
        emit = np.stack([1 / (1 + potential), potential / (1 + potential)], 1)
        step = np.exp(self.steps)
        sizes = np.diff(lines.bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = lines.bounds[:-1][order], sizes[order]
        longest = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(longest), "left")  # texts with more than t lines
        forward, backward = np.zeros_like(emit), np.ones_like(emit)
        for t in range(longest):
            at = starts[: active[t]] + t
            state = emit[at] * (forward[at - 1] @ step if t else 1)
            forward[at] = state / state.sum(1, keepdims=True)
        counts = np.zeros((2, 2))
        for t in range(longest - 1, 0, -1):
            at = starts[: active[t]] + t
            ahead = emit[at] * backward[at]
            state = ahead @ step.T
            joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
            counts += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            backward[at - 1] = state / state.sum(1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(1), counts

    def scores(self, lines: Lines) -> np.ndarray:
        """Each text's share of good content; 0 without any words."""
        bad, _ = self.marginals(lines)
        total = lambda x: np.diff(np.append(0, np.cumsum(x))[lines.bounds])
        size = total(lines.sizes)
        return np.clip(total(lines.sizes * (1 - bad)) / np.maximum(size, 1), 0, 1) * (size > 0)


def _fit(lines: Lines, bad: np.ndarray, rounds: int, rate: float = 0.1, decay: float = 1e-4) -> Chain:
    """Maximum likelihood of the given kinds of all lines, by gradient steps."""
    inputs = lines.inputs()
    inside = np.ones(len(bad), bool)
    inside[lines.bounds[:-1][lines.bounds[:-1] < len(bad)]] = False
    after = np.flatnonzero(inside)
    seen = np.zeros((2, 2))
    np.add.at(seen, (bad[after - 1], bad[after]), 1)
    chain = Chain(np.zeros(inputs.shape[1]), np.zeros((2, 2)))
    values = np.zeros(inputs.shape[1] + 4)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        chance, expected = chain.marginals(lines)
        gradient = np.append(inputs.T @ (chance - bad), (expected - seen).ravel()) / len(bad) + decay * values
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        values -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        chain = Chain(values[:-4], values[-4:].reshape(2, 2))
    return chain


def train(lines: Lines, bad_text: np.ndarray, rounds: int = 80) -> Chain:
    """A chain from labels of whole texts.

    At first every line takes its text's label. Bad texts also have good lines, so the lines
    that the first chain finds good become so, except in texts that would keep no bad line.
    """
    if not len(lines.measures):
        return Chain(np.zeros(3 * MEASURES), np.zeros((2, 2)))
    owner = np.repeat(np.arange(len(bad_text)), np.diff(lines.bounds))
    bad = bad_text[owner].astype(np.int64)
    chain = _fit(lines, bad, rounds)
    found = (chain.marginals(lines)[0] >= 0.5) & (bad > 0)
    keeps = np.bincount(owner[found], minlength=len(bad_text)) > 0
    return _fit(lines, np.where(keeps[owner], found, bad).astype(np.int64), rounds)


def _pack(lines: Lines) -> list[bytes]:
    rows = np.concatenate([lines.measures, lines.sizes[:, None].astype(np.float32)], 1)
    return [x.tobytes() for x in np.split(rows, lines.bounds[1:-1])]


def score_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 6000, score: str = "score") -> DataFrame:
    """Add the share of good content of each text (0 to 1) as column `score`, replacing a column of that name.

    `labels` holds doc_id and quality (1 good, 0 bad), for training alone; at most `sample_rows`
    labelled documents are used, which bounds the driver's work. NULL and empty texts
    score 0. Without labels every line is as likely good as bad. Every row comes back once.
    """
    ship_package(documents.sparkSession)
    chosen = sample_ids(labels.where("quality is not null"), sample_rows, F.col("quality"))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label_0", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                quality = batch.column(0).slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([quality, pa.array(_pack(measure_lines(part)), pa.binary())], ["quality", "lines"])

    kind = texts.schema["label_0"].dataType.simpleString()
    rows = texts.mapInArrow(measure, f"quality {kind}, lines binary").collect()
    data = [np.frombuffer(row["lines"], np.float32).reshape(-1, MEASURES + 1) for row in rows]
    table = np.concatenate([np.zeros((0, MEASURES + 1), np.float32), *data])
    sample = Lines(table[:, :-1], table[:, -1].astype(np.float64), np.cumsum([0, *map(len, data)]))
    chain = train(sample, np.array([row["quality"] == 0 for row in rows]))

    kept = documents.drop(score)
    schema = StructType([*kept.schema, StructField(score, DoubleType(), False)])
    place = kept.columns.index("text")

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [chain.scores(measure_lines(part)) for part in text_slices(batch.column(place), SLICE_BYTES)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], names=schema.names)

    return kept.mapInArrow(add_scores, schema)
