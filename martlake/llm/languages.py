"""Find the languages of texts, several in one text too, as mixtures of learned ones.

Each language has a table of letter n-gram probabilities. A word's likelihood in a language
is the product over its n-grams. A text's words come from its languages in unknown
proportions, which expectation-maximisation estimates. Fewer languages are tried too, and
the set with the best likelihood after a penalty for each language is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from martlake.llm.labelled import sample_ids
from martlake.llm.textarrays import Texts, hash_words, text_slices
from martlake.llm.workers import ship_package

#: Places in a table of n-gram probabilities, by hash, and bytes of an n-gram.
_PLACES, _GRAM = 1 << 16, 4
#: Added to the count of every place.
_ADDED = 0.3
#: Log-likelihood that another language must gain, for each doubling of a text's words.
PENALTY = 4.0
_TURNS = 6


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of all n-grams of words with the space before them, each word's first n-gram, and each text's first word."""
    words = hash_words(texts)
    data = texts.data.copy()
    data[(data >= 65) & (data <= 90)] += 32
    lengths = words.ends - words.starts
    firsts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) + np.repeat(words.starts - firsts, lengths)
    end = np.repeat(words.ends, lengths)
    padded = np.append(data, np.zeros(_GRAM, np.uint8))
    value = np.where(at > np.repeat(words.starts, lengths), padded[at - 1], 32).astype(np.uint32)
    for k in range(_GRAM - 1):
        value = value << np.uint32(8) | np.where(at + k < end, padded[at + k], 32)
    return (value * np.uint32(2654435761)) >> np.uint32(16), firsts, words.bounds


@dataclass(frozen=True)
class Languages:
    """The names of the languages in order, and the logarithms of their n-gram probabilities by place."""

    names: tuple[str, ...]
    logs: np.ndarray


def learn_languages(documents: DataFrame, sample_rows: int = 20_000) -> Languages:
    """Tables of all languages in the column lang, from the whole texts of at most `sample_rows` documents.

    Rows without text or lang teach nothing. A document with several languages counts
    for the first by name. The driver receives one number for each language and place.
    """
    ship_package(documents.sparkSession)
    labelled = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    chosen = sample_ids(labelled, sample_rows, F.col("lang")).withColumnRenamed("label_0", "lang")
    texts = labelled.drop("lang").join(F.broadcast(chosen), "doc_id").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for name in set(names):
                own = batch.column(1).filter(pa.array(names == name))
                for part in text_slices(own):
                    tables[name] = tables.get(name, 0) + np.bincount(_grams(part)[0], minlength=_PLACES)
        for name, table in tables.items():
            seen = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(table[seen])], ["lang", "place", "n"])

    counts = texts.mapInArrow(count, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    names = tuple(sorted(set(counts["lang"].to_pylist())))
    table = np.full((_PLACES, len(names)), _ADDED)
    column = np.searchsorted(np.array(names, object), np.array(counts["lang"].to_pylist(), object)) if names else []
    np.add.at(table, (counts["place"].to_numpy(), column), counts["n"].to_numpy())
    return Languages(names, np.log(table / table.sum(0)).astype(np.float32))


def _mixture(likelihood: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions (text, language) after some turns of expectation-maximisation, and the logarithm of each text's likelihood."""
    shares = start
    for _ in range(_TURNS):
        each = likelihood * np.repeat(shares, sizes, 0)
        each /= np.maximum(each.sum(1, keepdims=True), 1e-30)
        shares = np.add.reduceat(each, firsts) / sizes[:, None]
    total = np.maximum((likelihood * np.repeat(shares, sizes, 0)).sum(1), 1e-30)
    return shares, np.add.reduceat(np.log(total), firsts)


def infer_shares(texts: Texts, languages: Languages, penalty: float = PENALTY) -> np.ndarray:
    """The proportion of each language in every text; zeros for texts without words."""
    places, firsts, bounds = _grams(texts)
    shares = np.zeros((len(texts), len(languages.names)), np.float32)
    sizes = np.diff(bounds)
    filled = np.flatnonzero(sizes)
    if not len(filled) or not languages.names:
        return shares
    sizes = sizes[filled]
    starts = np.cumsum(sizes) - sizes
    logs = np.add.reduceat(languages.logs[places], firsts)
    best = logs.max(1, keepdims=True)
    likelihood = np.exp(logs - best)
    found, _ = _mixture(likelihood, starts, sizes, np.full((len(filled), len(languages.names)), 1 / len(languages.names), np.float32))
    # try the most likely language alone, then the largest two, three and so on
    rank = np.argsort(np.argsort(-found, 1, "stable"), 1)
    alone = np.add.reduceat(logs - best, starts)
    chosen = np.eye(len(languages.names), dtype=np.float32)[alone.argmax(1)]
    value = alone.max(1)
    for number in range(2, len(languages.names) + 1):
        start = np.where(rank < number, np.maximum(found, 1e-3), 0)
        some, fit = _mixture(likelihood, starts, sizes, start / start.sum(1, keepdims=True))
        fit -= penalty * (number - 1) * np.log2(1 + sizes)
        better = fit > value
        if not better.any():
            break
        chosen[better], value[better] = some[better], fit[better]
    shares[filled] = chosen
    return shares


def add_languages(documents: DataFrame, languages: Languages, into: str = "languages") -> DataFrame:
    """Add a map from each language of the text to its proportion; a column named `into` is replaced.

    NULL texts and texts without a letter have no language and get an empty map. Every row comes back once.
    """
    kept = documents.drop(into)
    schema = StructType([*kept.schema, StructField(into, MapType(StringType(), DoubleType(), False), False)])
    given = documents.sparkSession.sparkContext.broadcast(languages)
    place = kept.columns.index("text")

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = given.value.names
        for batch in batches:
            shares = [infer_shares(texts, given.value) for texts in text_slices(batch.column(place))]
            shares = np.concatenate(shares or [np.zeros((0, len(names)))])
            letters = pc.fill_null(pc.match_substring_regex(batch.column(place), r"\p{L}"), False)
            shares[~letters.to_numpy(zero_copy_only=False)] = 0
            row, column = np.nonzero(shares > 0)
            bounds = pa.array(np.searchsorted(row, np.arange(len(shares) + 1)), pa.int32())
            keys = pa.array([names[i] for i in column], pa.string())
            found = pa.MapArray.from_arrays(bounds, keys, pa.array(shares[row, column].astype(np.float64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], schema.names)

    ship_package(documents.sparkSession)
    return kept.mapInArrow(infer, schema)


def main_language(languages: str = "languages") -> tuple[Column, Column]:
    """The language with the largest proportion (of equals the first by name) and that proportion; `und` and 0 without any."""
    ranked = F.array_min(F.transform(F.map_entries(languages), lambda x: F.struct((-x["value"]).alias("less"), x["key"].alias("name"))))
    return F.coalesce(ranked["name"], F.lit("und")), F.least(F.coalesce(-ranked["less"], F.lit(0.0)), F.lit(1.0))
