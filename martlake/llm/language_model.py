"""Score texts with a word bigram model in the form of a weighted backoff automaton.

The states are the root and one per word seen in training. The arc of a seen word pair
leads from its first word's state to its second word's and weighs the pair's smoothed
probability. A word without an arc takes the state's failure arc to the root, at the
weight of backing off, and then the root's arc for the word. Reading a text once from
left to right, the weights add up to its log-probability.

The corpus's counts are never in one place: each block of documents receives the part
of the automaton that its texts can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.corpus_counts import deal_blocks, with_corpus_counts
from martlake.llm.textarrays import hash_words, mix, text_slices

#: Stands for the end of a text, and as a state for its beginning.
_END = np.uint64(0x2545F4914F6CDD1D)
#: Added to each word's count, and given to all unseen words together.
ADDED = 0.1
#: The weight of backing off from a known state to the root.
BACKOFF = 0.5


def _tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, each text followed by its end, and the bounds of each text."""
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for texts in text_slices(block["text"]):
        words = hash_words(texts)
        hashes.append(np.insert(words.hashes, words.bounds[1:], _END))
        sizes.append(np.diff(words.bounds) + 1)
    return np.concatenate(hashes), np.append(0, np.cumsum(np.concatenate(sizes)))


def _states(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The word read before each token; the end for the first of a text."""
    states = np.append(_END, tokens[:-1])
    states[bounds[:-1]] = _END
    return states


def _pairs(states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(states * np.uint64(3) + tokens)


def _keys(block: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    tokens, bounds = _tokens(block)
    learn = np.repeat(block["learn"].to_numpy(), np.diff(bounds)).astype(np.uint32)
    out = []
    for keys in (tokens, _pairs(_states(tokens, bounds), tokens)):
        distinct, inverse = np.unique(keys, return_inverse=True)
        out.append((distinct, np.bincount(inverse, learn, len(distinct))))
    return out


def _score(block: pa.Table, found: list) -> pa.Table:
    (words, counts, n_tokens, n_types), (pairs, pair_counts, *_) = found
    tokens, bounds = _tokens(block)
    states = _states(tokens, bounds)
    count = counts[np.searchsorted(words, tokens)]
    root = (count + ADDED) / (n_tokens + ADDED * (n_types + 1))  # the root's arcs
    at = np.minimum(np.searchsorted(words, states), len(words) - 1)
    seen = np.where(words[at] == states, counts[at], 0)  # the end of a text is in every block
    arc = pair_counts[np.searchsorted(pairs, _pairs(states, tokens))]
    weight = np.where(seen > 0, (1 - BACKOFF) * arc / np.maximum(seen, 1) + BACKOFF * root, root)
    total = lambda x: np.add.reduceat(x, bounds[:-1]) if len(x) else x
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": pa.array(~block["learn"].to_numpy()),
            "n_tokens": np.diff(bounds),
            "n_known": total((count > 0).astype(np.int64)),
            "train_tokens": np.full(len(bounds) - 1, n_tokens, np.int64),
            "base_score": total(np.log10(root)),
            "score": total(np.log10(weight)),
        }
    )


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """Log10-probabilities of every text under models of the texts where `learn` is true.

    Words are parted by white space, A-Z count as a-z, and each text ends with one end
    token. base_score is the word model's, score that of the whole automaton; both are
    proper distributions over known words and one unseen word. NULL and empty texts
    consist of the end alone. Returns one row per document: doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score.
    """
    given = documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double"
    )
    return with_corpus_counts(deal_blocks(given), _keys, _score, schema)
