"""Count the tokens of texts without building them, by merging all pieces of a batch in step.

The distinct pieces of a batch lie in one ragged numpy array of symbols. Each round
finds every piece's lowest-ranked pair and merges all its places at once; pieces
without a pair drop out. The symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martlake.llm.pretokens import STEP_BYTES, RaggedCache, chunk_rows, distinct_pretokens
from martlake.llm.textarrays import Texts, text_slices
from martlake.llm.workers import held, ship_package

_NO_PAIR = np.iinfo(np.int32).max


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Merge ranks and special strings of a tokenizer file (JSON, byte-level byte pairs)."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        left, right = (np.array([vocabulary[m[side]] for m in merges], np.int64) for side in (0, 1))
        merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(left << 32 | right, kind="stable")
        self.pairs = (left << 32 | right)[order]
        self.ranks, self.merged = order.astype(np.int32), merged  # merged: by rank
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in byte_characters().items():
            self.byte_ids[byte] = vocabulary[character]
        special = sorted((t["content"].encode() for t in spec.get("added_tokens") or []), key=len, reverse=True)
        self.special = re.compile(b"|".join(map(re.escape, special))) if special else None
        self.chunks = RaggedCache(self._count_chunks, np.int64)

    def count_pieces(self, pieces: list[str]) -> np.ndarray:
        """The number of tokens of each piece, none of which a merge may leave."""
        raw = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        counts = np.array([len(x) for x in raw], np.int64)
        ids = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        owner = np.repeat(np.arange(len(raw)), counts)
        while len(ids) > 1:
            key = ids[:-1] << 32 | ids[1:]
            place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.append(np.where((self.pairs[place] == key) & (owner[:-1] == owner[1:]), self.ranks[place], _NO_PAIR), _NO_PAIR)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(ids)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = lowest != _NO_PAIR
            hit = live & (rank == lowest)
            at = np.arange(len(ids))  # in a run of one symbol every second pair merges, from the left
            hit &= (at - np.maximum.accumulate(np.where(hit, -1, at))) % 2 == 1
            ids[hit] = self.merged[rank[hit]]
            gone = np.append(False, hit[:-1])
            counts -= np.bincount(owner[gone], minlength=len(counts))
            keep = live & ~gone
            ids, owner = ids[keep], owner[keep]
        return counts

    def _count_chunks(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces, order, bounds = distinct_pretokens(parts)
        total = np.append(0, np.cumsum(self.count_pieces(pieces)[order]))
        return np.diff(total[bounds]), np.ones(len(parts), np.int64)

    def count(self, texts: Texts) -> np.ndarray:
        """The number of tokens of each text; a special string is one token and parts the text."""
        starts, sizes, first = chunk_rows(texts, self.chunks)
        counts = np.diff(np.append(0, np.cumsum(self.chunks.gather(starts, sizes)))[first])
        raw = texts.data.tobytes() if self.special else b""
        if self.special and self.special.search(raw):
            for i, (start, end) in enumerate(zip(texts.offsets, texts.offsets[1:], strict=False)):
                parts = self.special.split(raw[start:end])
                if len(parts) > 1:
                    parted = next(text_slices(pa.array([part.decode("utf-8", "surrogatepass") for part in parts]), end - start + 1))
                    counts[i] = len(parts) - 1 + self.count(parted).sum()
        return counts


def count_tokens(documents: DataFrame, tokenizer_path: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of `text` as column `count`, replacing a column of that name.

    NULL and empty texts have none. Nothing is truncated, padded or added; special
    strings inside a text count as their single token. Every row comes back once.
    """
    with open(tokenizer_path, "rb") as file:  # a vocabulary of fixed size
        spec = documents.sparkSession.sparkContext.broadcast(file.read())
    kept = documents.drop(count)
    schema = StructType([*kept.schema, StructField(count, LongType(), False)])
    place = kept.columns.index(text)

    def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = held(TokenCounter, spec.value)
        for batch in batches:
            counts = [counter.count(texts) for texts in text_slices(batch.column(place), STEP_BYTES)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(counts or [[]]), pa.int64())], names=schema.names)

    ship_package(documents.sparkSession)
    return kept.mapInArrow(add_counts, schema)


def length_report(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Per document its UTF-8 bytes, its tokens, and whether it has more than `limit` tokens."""
    sized = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(sized, tokenizer_path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
