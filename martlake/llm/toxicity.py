"""Score texts for toxicity by learning from confirmed toxic texts and unlabelled ones.

Most toxic texts carry no label, so what is unlabelled is not clean. Non-negative
positive-unlabelled learning corrects for that: from the risk of calling unlabelled
texts toxic it takes away the share that toxic ones among them (the class prior) cause,
and when the rest falls below zero, which only overfitting does, it steps back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from martlake.llm.labelled import sample_ids
from martlake.llm.textarrays import Texts, byte_sums, hash_spans, hash_words, text_slices
from martlake.llm.workers import ship_package

#: Hash buckets of the features: words, and their first 4 and 5 bytes.
BUCKETS = 1 << 20
_PREFIXES = (4, 5)

#: Words are runs of letters, digits and characters outside ASCII.
_NO_WORD = np.ones(256, bool)
_NO_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def features(texts: Texts, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct feature buckets of each text and each text's bounds; with `chosen`, only buckets true there."""
    words = hash_words(texts, separator=_NO_WORD)
    sums = byte_sums(texts.data, lower=True)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words.bounds))
    found = []
    for size in (None, *_PREFIXES):
        hashes = words.hashes if size is None else hash_spans(sums, words.starts, np.minimum(words.starts + size, words.ends))
        bucket = (hashes + np.uint64(size or 0)) % np.uint64(BUCKETS)
        keep = slice(None) if chosen is None else chosen[bucket.astype(np.int64)]
        found.append((owner[keep] << np.uint64(32)) | bucket[keep])
    keys = np.unique(np.concatenate(found))
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Risk:
    """The non-negative risk of a linear score with the logistic loss, over the features in `used`."""

    def __init__(self, toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, used: np.ndarray):
        number = np.cumsum(used) - 1
        rows = [number[row[used[row]]] for row in toxic + unlabelled]
        self.column = np.concatenate(rows)
        self.row = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
        self.toxic = np.arange(len(rows)) < len(toxic)
        self.sizes, self.prior, self.features = (len(toxic), len(unlabelled)), prior, int(used.sum())

    def gradient(self, weights: np.ndarray, intercept: float) -> tuple[np.ndarray, float]:
        value = np.bincount(self.row, weights[self.column], len(self.toxic)) + intercept
        chance = _sigmoid(value)
        cost = np.logaddexp(0, value)  # of calling a text toxic when it is clean
        clean_risk = cost[~self.toxic].mean() - self.prior * cost[self.toxic].mean()
        n_toxic, n_unlabelled = self.sizes
        of_clean = np.where(self.toxic, -self.prior * chance / n_toxic, chance / n_unlabelled)
        of_toxic = np.where(self.toxic, -self.prior * (1 - chance) / n_toxic, 0)
        slope = of_clean + of_toxic if clean_risk >= 0 else -of_clean
        return np.bincount(self.column, slope[self.row], self.features), float(slope.sum())


def train(
    toxic: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    least_texts: int = 3,
    sparsity: float = 0.5,
    decay: float = 3e-4,
) -> tuple[np.ndarray, float]:
    """Weights of all buckets and the intercept.

    Steps with soft thresholds first choose the features that speak for toxicity beyond chance,
    among those in at least `least_texts` toxic texts; only these are then fitted. Without
    toxic or unlabelled texts every text scores the prior.
    """
    weights = np.zeros(BUCKETS)
    odds = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return weights, odds
    used = np.bincount(np.concatenate(toxic), minlength=BUCKETS) >= least_texts
    risk = _Risk(toxic, unlabelled, prior, used)
    w, intercept, rate = np.zeros(risk.features), odds, 5.0
    threshold = rate * sparsity * prior / np.sqrt(len(toxic))
    for _ in range(60):
        gradient, slope = risk.gradient(w, intercept)
        w = w - rate * gradient
        w = np.sign(w) * np.maximum(np.abs(w) - threshold, 0)
        intercept -= rate * slope
    used[used] = w > 0

    risk = _Risk(toxic, unlabelled, prior, used)
    w = np.append(np.zeros(risk.features), odds)  # the last is the intercept
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, 301):
        gradient = np.append(*risk.gradient(w[:-1], w[-1]))
        gradient[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights[used] = w[:-1]
    return weights, float(w[-1])


def _sampled_features(documents: DataFrame, ids: DataFrame) -> list[np.ndarray]:
    """The features of the documents with these ids, a bounded number."""
    texts = documents.join(F.broadcast(ids.select("doc_id")), "doc_id").select("text")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                buckets, bounds = features(part)
                packed = [x.astype(np.int32).tobytes() for x in np.split(buckets, bounds[1:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], names=["buckets"])

    return [np.frombuffer(r[0], np.int32) for r in texts.mapInArrow(rows, "buckets binary").collect()]


def score_toxicity(
    documents: DataFrame, labels: DataFrame, toxic_rows: int = 4000, unlabelled_rows: int = 8000, score: str = "score"
) -> DataFrame:
    """Add the chance that each text is toxic (0 to 1) as column `score`, replacing a column of that name.

    `labels` holds doc_id and toxic, for training alone. At most `toxic_rows` documents
    labelled toxic and `unlabelled_rows` documents taken without their labels are used, which
    bounds the driver's work. The class prior is the share of toxic labels. NULL and
    empty texts have no features and score the intercept. Every row comes back once.
    """
    ship_package(documents.sparkSession)
    known = labels.where("toxic is not null and doc_id is not null")
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    prior = min(max(share if share is not None else 0.1, 0.001), 0.9)
    texts = documents.select("doc_id", "text")
    toxic = _sampled_features(texts, sample_ids(known.where("toxic = 1"), toxic_rows))
    others = _sampled_features(texts, sample_ids(known.select("doc_id"), unlabelled_rows))
    weights, intercept = train(toxic, others, prior)
    model = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # one number per bucket

    kept = documents.drop(score)
    schema = StructType([*kept.schema, StructField(score, DoubleType(), False)])
    place = kept.columns.index("text")

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value
        chosen = weights != 0
        for batch in batches:
            scores = [np.zeros(0)]
            for part in text_slices(batch.column(place)):
                buckets, bounds = features(part, chosen)
                total = np.append(0, np.cumsum(weights[buckets], dtype=np.float64))
                scores.append(_sigmoid(np.diff(total[bounds]) + intercept))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], names=schema.names)

    return kept.mapInArrow(add_scores, schema)
