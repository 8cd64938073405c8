"""Byte-level byte-pair encoding and decoding inside each Spark task.

Encoding works on the distinct pieces of text. Each step looks at all pieces of a batch
at once and contracts every piece's leftmost pair of minimum rank, until no piece has a
pair left. Very long pieces do the same as a recursive DuckDB query. Decoding puts the
bytes of the vocabulary's tokens one after the other.
Spark distributes the texts; nothing is shuffled and no task sees more than its rows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from martlake.llm.pretokens import RaggedCache, chunk_rows, distinct_pretokens
from martlake.llm.textarrays import Texts, text_slices
from martlake.llm.workers import held, ship_package

#: Pieces with more bytes than this are contracted at all places of the lowest pair at
#: once, which gives the same tokens in far fewer steps.
LONG_PIECE = 256
#: Bytes of texts and of pieces taken at once, which bound a worker's memory.
STEP_BYTES, QUERY_BYTES = 1 << 20, 128 << 10
#: Distinct pieces whose tokens are remembered, and rows in each cache of longer parts.
KNOWN_PIECES, KNOWN_ROWS = 200_000, 600_000

_ENCODE_LONG_SQL = """
with recursive step as (
  select 0 as i, piece, pos, id from symbols
  union all
  (with pairs as materialized (
     select s.*, m.rank
     from (select *, lead(id) over place as next_id, row_number() over place as nth
           from step window place as (partition by piece order by pos)) s
     left join merges m on m.pair = s.id::bigint * 16777216 + s.next_id),
   lowest as (select piece, min(rank) as best from pairs where rank is not null group by piece),
   marked as (
     select *, rank is not null and rank = best as low,
            nth - row_number() over (partition by piece, (rank is not null and rank = best) order by pos) as run
     from pairs join lowest using (piece)),
   hits as (
     select *, low and row_number() over (partition by piece, low, run order by pos) % 2 = 1 as hit from marked),
   eaten as (select *, lag(hit, 1, false) over (partition by piece order by pos) as gone from hits)
   select i + 1, piece, pos, case when hit then rank else id end from eaten where not gone)
)
select piece, id
from (select *, max(i) over (partition by piece) as last from step)
where i = last order by piece, pos
"""

#: Greater than every rank and place of a pair.
_NO_PAIR = np.iinfo(np.int64).max


def read_ranks(path: str) -> bytes:
    """The content of a rank file (base64 token, space, rank); a fixed vocabulary of a few MB at most."""
    with open(path, "rb") as file:
        return file.read()


class BytePairCoder:
    """The vocabulary and its merge table, which an in-memory DuckDB of this process holds for long pieces."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = sorted(
            (ranks[token[:cut]] * 16777216 + ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        )
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        # a last pair that no tokens form ends the search for any other
        self.pairs, self.ranks = np.array([*merges, (_NO_PAIR, 0)], np.int64).T.copy()
        self.db = duckdb.connect()
        self.db.execute("set threads = 1; set memory_limit = '200MB'")
        self.db.execute("set allocator_flush_threshold = '4MB'; set allocator_bulk_deallocation_flush_threshold = '4MB'")
        self.db.register("given", pa.table({"pair": self.pairs[:-1], "rank": self.ranks[:-1].astype(np.int32)}))
        self.db.execute("create table merges as select * from given")
        # the bytes of token i are content[starts[i]:][:sizes[i]]; one more token without bytes stands for unknown ids
        self.content = np.frombuffer(b"".join(ranks), np.uint8)
        self.sizes = np.zeros(max(ranks.values()) + 2, np.int64)
        self.starts = np.zeros_like(self.sizes)
        places, lengths = list(ranks.values()), np.array([len(token) for token in ranks])
        self.sizes[places], self.starts[places] = lengths, np.cumsum(lengths) - lengths
        self.known: dict[str, bytes] = {}  # ids as bytes, which take less than half the memory of arrays
        self.chunks = RaggedCache(self._encode_chunks, np.int32, KNOWN_ROWS)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, none of which a merge may leave, as the bytes of int32 numbers."""
        raw = [piece.encode("utf-8", "surrogatepass") for piece in pieces]
        found, start, size = [], 0, 0
        for i, content in enumerate(raw):
            if size and size + len(content) > QUERY_BYTES:
                found += self._contract(raw[start:i])
                start, size = i, 0
            size += len(content)
        return found + self._contract(raw[start:])

    def _contract(self, raw: list[bytes]) -> list[bytes]:
        found = [b""] * len(raw)
        sizes = np.array([len(x) for x in raw], np.int64)
        for contract, chosen in ((self._contract_short, sizes <= LONG_PIECE), (self._contract_long, sizes > LONG_PIECE)):
            numbers = np.flatnonzero(chosen & (sizes > 0))
            if len(numbers):
                ids = self.byte_ids[np.frombuffer(b"".join([raw[i] for i in numbers]), np.uint8)]
                ids, sizes_left = contract(ids, sizes[numbers])
                content, ends = ids.astype(np.int32).tobytes(), (4 * np.cumsum(sizes_left)).tolist()
                for number, start, end in zip(numbers.tolist(), [0, *ends], ends):
                    found[number] = content[start:end]
        return found

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what each two tokens form together, or -1."""
        pair = left.astype(np.int64) * 16777216 + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], -1)

    def _contract_short(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids that are left of each piece (given by its size), and how many.

        Tokens keep the place of their first byte, so `after` and `before` lead to their neighbours.
        """
        ends = np.cumsum(sizes)
        first, places = ends - sizes, np.arange(len(ids))
        ids, alive = ids.astype(np.int64), np.ones(len(ids) + 1, bool)
        after, before = places + 1, places - 1
        after[ends - 1] = before[first] = len(ids)  # no neighbour
        ranks = np.full(len(ids) + 1, _NO_PAIR)

        def rank(at: np.ndarray) -> None:
            """Set rank and place of the pairs that begin at these tokens."""
            pair = np.full(len(at), -1)
            inner = after[at] < len(ids)
            pair[inner] = self._pair_ranks(ids[at[inner]], ids[after[at[inner]]])
            ranks[at] = np.where(pair < 0, _NO_PAIR, (pair << 32) | at)

        rank(places)
        # the tokens of the pieces still at work, and how many each piece has
        inside, length = places, sizes
        while len(inside):
            best = np.minimum.reduceat(ranks[inside], np.cumsum(length) - length)
            going = best < _NO_PAIR
            at = best[going] & 0xFFFFFFFF
            gone = after[at]
            ids[at] = best[going] >> 32
            alive[gone], ranks[gone] = False, _NO_PAIR
            after[at] = after[gone]
            follows = after[at] < len(ids)
            before[after[at[follows]]] = at[follows]
            rank(at)
            rank(before[at][before[at] < len(ids)])
            keep = np.repeat(going, length) & alive[inside]
            length = np.add.reduceat(keep, np.cumsum(length) - length, dtype=np.int64)
            inside, length = inside[keep], length[length > 0]
        alive = alive[:-1]
        return ids[alive], np.add.reduceat(alive, first, dtype=np.int64)

    def _contract_long(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for long pieces."""
        piece = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        pos = (np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        self.db.register("symbols", pa.table({"piece": piece, "pos": pos, "id": ids}))
        tokens = self.db.sql(_ENCODE_LONG_SQL).to_arrow_table()
        return tokens["id"].to_numpy(), np.bincount(tokens["piece"].to_numpy(), minlength=len(sizes))

    def _encode_chunks(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces, order, bounds = distinct_pretokens(parts)
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        new = [piece for piece in pieces if piece not in self.known]
        self.known.update(zip(new, self.encode_pieces(new), strict=True))
        rows = [self.known[piece] for piece in pieces]
        sizes = np.array([len(row) for row in rows], np.int64) // 4
        ids = np.frombuffer(b"".join(rows), np.int32)
        starts, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
        ends = np.cumsum(lengths)
        flat = ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        return flat, np.diff(np.append(0, ends)[bounds])

    def encode(self, texts: Texts) -> pa.Array:
        """The token ids of each text."""
        starts, sizes, first = chunk_rows(texts, self.chunks)
        bounds = np.append(0, np.cumsum(sizes))[first]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(self.chunks.gather(starts, sizes)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each row of token ids; an id outside the vocabulary stands for no bytes."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        flat = np.where((flat >= 0) & (flat < len(self.sizes)), flat, len(self.sizes) - 1)
        rows = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        sizes = self.sizes[flat]
        ends = np.append(0, np.cumsum(sizes))
        content = self.content[np.repeat(self.starts[flat] - ends[:-1], sizes) + np.arange(ends[-1])]
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, pa.py_buffer(ends[rows].astype(np.int32)), pa.py_buffer(content)]
        )


def encode(
    documents: DataFrame, rank_path: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None, keep_text: bool = True
) -> DataFrame:
    """Add the token ids of `text` as an array column `ids`, replacing a column of that name.

    Every match of the split pattern is encoded separately and special tokens are
    ordinary text. NULL and empty texts have no tokens; every row comes back once.
    `decoded` names a binary column for what the ids decode to, made in the same
    step; without `keep_text` the text itself is not returned.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    given = documents.drop(ids, *([decoded] if decoded else []))
    place = given.columns.index(text)
    kept = [i for i, name in enumerate(given.columns) if keep_text or name != text]
    added = [StructField(ids, ArrayType(IntegerType(), False), False)] + ([StructField(decoded, BinaryType(), False)] if decoded else [])
    schema = StructType([*(given.schema[i] for i in kept), *added])

    def add_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = held(BytePairCoder, ranks.value)
        for batch in batches:
            for texts in text_slices(batch.column(place), STEP_BYTES):
                rows = batch.slice(texts.first, len(texts))
                found = [coder.encode(texts)]
                if decoded:
                    found.append(coder.decode(found[0]))
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in kept), *found], names=schema.names)
                del rows, found
                pa.default_memory_pool().release_unused()

    ship_package(documents.sparkSession)
    return given.mapInArrow(add_ids, schema)


def decode(encoded: DataFrame, rank_path: str, ids: str = "token_ids", content: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for as a binary column `content`; NULL ids give no bytes.

    The bytes of whole texts are valid UTF-8; those of a part of the ids need not be.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    kept = encoded.drop(content)
    schema = StructType([*kept.schema, StructField(content, BinaryType(), False)])
    place = kept.columns.index(ids)

    def add_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = held(BytePairCoder, ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                rows = batch.slice(start, 1024)
                yield pa.RecordBatch.from_arrays([*rows.columns, coder.decode(rows.column(place))], names=schema.names)

    ship_package(encoded.sparkSession)
    return kept.mapInArrow(add_bytes, schema)


def token_digests(documents: DataFrame, rank_path: str) -> DataFrame:
    """Per document the number of tokens, the SHA-256 of the comma-joined ids and that of the decoded bytes."""
    coded = encode(documents.select("doc_id", "text"), rank_path, decoded="decoded", keep_text=False)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
