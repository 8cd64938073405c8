"""Corpus-wide counts of keys for blocks of documents, without moving documents or broadcasting counts.

Documents are dealt to blocks. Each block sends the distinct keys it holds, with their
counts, to shards by key; a shard adds up all blocks' counts and answers each block in
the order of its keys. A key costs a few bytes per block, however often it occurs, so a
frequent key is no hot group, and no task ever holds the counts of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlake.llm.workers import make_room, ship_package

_REQUEST = "shard int, kind int, block int, keys binary, counts binary"
_ANSWER = "shard int, kind int, block int, totals binary, tokens long, types long"
#: A shard tells keys apart by their upper bits and is chosen by the lower ones.
_LOW_BITS = np.uint64(16)


def deal_blocks(documents: DataFrame, blocks: int | None = None) -> DataFrame:
    """Add column `_block`; equal rows go to the same block, so that any later run deals alike."""
    blocks = blocks or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return documents.withColumn("_block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(min(blocks, 1 << 16))).cast("int"))


def _pack(keys: np.ndarray) -> bytes:
    """The upper 48 bits of each key."""
    return (keys >> _LOW_BITS).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys by shard, and each shard's bounds in it."""
    shard = (keys & np.uint64((1 << 16) - 1)) % np.uint64(shards)
    order = np.argsort(shard.astype(np.uint16), kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """Add up the counts of one shard's keys over all blocks."""
    keys = [_unpack(packed) for packed in table["keys"].to_pylist()]
    distinct = np.unique(np.concatenate(keys))
    places = [np.searchsorted(distinct, own) for own in keys]  # merged by binary search: blocks send their keys in order
    totals = np.zeros(len(distinct))
    for place, counts in zip(places, table["counts"].to_pylist(), strict=True):
        totals += np.bincount(place, np.frombuffer(counts, np.uint32), len(distinct))
    each = [totals[place] for place in places]
    kind = np.float32 if key[1].as_py() > 1 else np.float64
    rows = table.num_rows
    return pa.table(
        {
            "shard": table["shard"],
            "kind": table["kind"],
            "block": table["block"],
            "totals": pa.array([x.astype(kind).tobytes() for x in each], pa.binary()),
            "tokens": pa.array([int(totals.sum())] * rows, pa.int64()),
            "types": pa.array([int((totals > 0).sum())] * rows, pa.int64()),
        }
    )


def with_corpus_counts(
    documents: DataFrame,
    keys_of: Callable[[pa.Table], list[tuple[np.ndarray, np.ndarray]]],
    use: Callable[[pa.Table, list[tuple[np.ndarray, np.ndarray, int, int]]], pa.Table],
    schema: str | StructType,
    same_keys: Callable[[pa.Table], list[np.ndarray]] | None = None,
) -> DataFrame:
    """Apply `use` to each block of documents with the corpus-wide counts of its keys.

    `documents` has a `_block` column. `keys_of(block)` gives, for each kind of key, the
    distinct 64-bit keys in ascending order and their counts in the block (32-bit).
    `use(block, found)` gets for each kind the keys, their totals over all blocks, the
    sum of all totals and the number of keys with a total above zero. Totals of the
    first kind are exact up to 2**53, those of others have seven digits. `same_keys` may
    give a block's keys again at less cost than `keys_of`.
    """
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = min(shards, 1 << 16)
    ship_package(documents.sparkSession)

    def ask(key: tuple, block: pa.Table) -> Iterator[pa.RecordBatch]:
        make_room()
        rows = []
        for kind, (keys, counts) in enumerate(keys_of(block), 1):
            order, bounds = _by_shard(keys, shards)
            for shard in range(shards):
                own = order[bounds[shard] : bounds[shard + 1]]
                rows.append((shard, kind, key[0].as_py(), _pack(keys[own]), counts[own].astype(np.uint32).tobytes()))
        names = ["shard", "kind", "block", "keys", "counts"]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def score(_: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        found = []
        asked = same_keys(block) if same_keys else [keys for keys, _ in keys_of(block)]
        for kind, keys in enumerate(asked, 1):
            own = sorted((r for r in answers.to_pylist() if r["kind"] == kind), key=lambda r: r["shard"])
            order, _bounds = _by_shard(keys, shards)
            totals = np.zeros(len(keys))
            totals[order] = np.frombuffer(b"".join(r["totals"] for r in own), np.float32 if kind > 1 else np.float64)
            found.append((keys, totals, sum(r["tokens"] for r in own), sum(r["types"] for r in own)))
        return use(block, found)

    answers = documents.groupBy("_block").applyInArrow(ask, _REQUEST).groupBy("shard", "kind").applyInArrow(_answer, _ANSWER)
    return documents.groupBy("_block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
