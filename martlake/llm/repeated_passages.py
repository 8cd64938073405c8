"""Remove passages that stand anywhere else in the corpus, judged byte by byte.

Anchors narrow the search: among any `length` bytes, the start of the short string with
the least hash is one, so equal passages have equal anchors at equal places. Where an
anchor's whole surroundings are the same at each of its occurrences, all of it repeats. The
surroundings that differ between occurrences go into suffix arrays, some documents at a
time. Neighbours there that share `length` bytes repeat. One string of each group of equal
ones is then looked up in all other parts of the corpus, by binary search in sorted keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, LongType, MapType, StringType, StructField, StructType

from martlake.llm.corpus_counts import with_corpus_counts
from martlake.llm.suffix_arrays import repeated_starts
from martlake.llm.textarrays import Texts, byte_sums, hash_spans, mix, span_draws, text_slices
from martlake.session import run_folder

#: Bytes of text in one suffix array, or those of one longer text.
PART_BYTES = 1 << 20
#: Bytes of text that a task holds at a time, or those of one longer text.
BLOCK_BYTES = 6 << 20


def _sliding(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """The least (or greatest) of each run of `width` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = least(values[:-step], values[step:])
        done += step
    return values


def _anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of anchors and of their surroundings, and the surroundings' bounds, where a text is long enough."""
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(texts.data) < length:
        return none
    sums = byte_sums(texts.data)
    gram = length * 3 // 5  # long ones seldom repeat by chance, short ones are fewer
    at = np.arange(len(texts.data) - gram + 1)
    width = length - gram + 1
    order = span_draws(sums, gram)
    least = _sliding(order, width, np.minimum)
    # only strings inside one text choose anchors, so the choice doesn't depend on the texts beside it
    ends = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[: len(least)]
    least[at[: len(least)] + length > ends] = 0
    edge = np.zeros(width - 1, np.uint32)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == order)
    text = np.searchsorted(texts.offsets, chosen, "right") - 1
    low = np.maximum(chosen + gram - length, texts.offsets[text])
    high = np.minimum(chosen + length, texts.offsets[text + 1])
    inside = (order[chosen] > 0) & (chosen + gram <= high) & (high - low >= length)
    chosen, low, high = chosen[inside], low[inside], high[inside]
    around = mix(hash_spans(sums, low, high) + (chosen - low).astype(np.uint64))
    return hash_spans(sums, chosen, chosen + gram), around, low, high


def _slices(block: pa.Table) -> list[Texts]:
    return list(text_slices(block["text"]))


def _counted(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)


def _pack(texts: Texts, low: np.ndarray, high: np.ndarray) -> list[bytes]:
    """For each text its joined ranges as 32-bit pairs, from ranges in ascending order that end inside one text."""
    if not len(low):
        return [b""] * len(texts)
    text = np.searchsorted(texts.offsets, low, "right") - 1
    opens = np.append(True, (low[1:] > np.maximum.accumulate(high)[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(opens)
    low, high, text = low[first], np.maximum.reduceat(high, first), text[first]
    pairs = np.stack([low - texts.offsets[text], high - texts.offsets[text]], 1).astype(np.int32)
    return [x.tobytes() for x in np.split(pairs, np.searchsorted(text, np.arange(1, len(texts))))]


def _ranges(packed: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int32).reshape(-1, 2) for x in packed.to_pylist()]


def _open_parts(block: pa.Table, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]]:
    """The open ranges some at a time: their bytes, the starts of all strings of `length` bytes inside one
    range, and the ranges as (row, start, strings)."""
    pieces, places, size = [], [], 0
    for row, (text, ranges) in enumerate(zip(block["text"], _ranges(block["open"]), strict=True)):
        raw = np.frombuffer(text.as_buffer(), np.uint8) if len(ranges) else None
        for low, high in ranges.tolist():
            pieces.append(raw[low:high])
            places.append((row, low, high - low - length + 1))
            size += high - low
        if size >= PART_BYTES:
            yield _part(pieces, places, length)
            pieces, places, size = [], [], 0
    if pieces:
        yield _part(pieces, places, length)


def _part(pieces: list[np.ndarray], places: list, length: int) -> tuple[np.ndarray, np.ndarray, list]:
    sizes = np.array([len(piece) for piece in pieces])
    counts = sizes - length + 1
    starts = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    return np.concatenate(pieces), starts, places


def _judged_parts(block: pa.Table, length: int) -> tuple[list[list[tuple[int, int]]], list[list[tuple[int, int]]]]:
    """What suffix arrays tell about the open ranges of each text: the bytes that repeat within a part, and the
    ranges whose strings must be looked up elsewhere, one of each group of equal strings."""
    covered: list[list] = [[] for _ in range(block.num_rows)]
    asked: list[list] = [[] for _ in range(block.num_rows)]
    for data, starts, places in _open_parts(block, length):
        again, first = repeated_starts(data, starts, length)
        for out, chosen in ((covered, again), (asked, first)):
            for row, low, high in _start_runs(chosen, places):
                out[row].append((low, high - 1 + length))
    return covered, asked


def _start_runs(chosen: np.ndarray, places: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Runs of chosen strings as (row, first start, last start + 1), cut where the ranges (row, start, strings) end."""
    ends = np.cumsum([count for *_, count in places])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], chosen.astype(np.int8), [0]]))).reshape(-1, 2)
    for start, end in edges.tolist():
        at = int(np.searchsorted(ends, start, "right"))
        while start < end:
            row, low, count = places[at]
            first = int(ends[at]) - count
            stop = min(end, first + count)
            yield row, low + start - first, low + stop - first
            start, at = stop, at + 1


def _string_keys(block: pa.Table, length: int) -> np.ndarray:
    """The key of every string in the open ranges, in order."""
    found = [hash_spans(byte_sums(data), starts, starts + length) for data, starts, _ in _open_parts(block, length)]
    return np.concatenate([np.zeros(0, np.uint64), *found])


def find_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """Rows (row, text, spans): the byte ranges of each text that repeated passages cover.

    A byte is covered when a string of `length` bytes around it also starts anywhere else,
    in the same text too, overlapping or not. spans holds [start, end) pairs in order, as
    structs; row holds all other columns, whatever their names. NULL counts as an empty
    text and comes back as one; texts shorter than `length` have no spans. Every row comes
    back once, and repeated rows repeat each other's passages.
    """

    def anchors(block: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        found = [_anchors(texts, length)[:2] for texts in _slices(block)]
        return [_counted([x[0] for x in found]), _counted([x[1] for x in found])]

    def judge(block: pa.Table, found: list) -> pa.Table:
        (grams, gram_totals, *_), (arounds, around_totals, *_) = found
        open_, settled = [], []
        for texts in _slices(block):
            gram, around, low, high = _anchors(texts, length)
            total = gram_totals[np.searchsorted(grams, gram)]
            alike = total == around_totals[np.searchsorted(arounds, around)]
            for out, chosen in ((open_, (total > 1) & ~alike), (settled, (total > 1) & alike)):
                out += _pack(texts, low[chosen], high[chosen])
        covered, asked = _judged_parts(block.append_column("open", pa.array(open_, pa.binary())), length)
        for own, packed in zip(covered, settled, strict=True):
            own += map(tuple, np.frombuffer(packed, np.int32).reshape(-1, 2).tolist())
        return with_places(block, covered).append_column("open", pa.array([np.array(x, np.int32).tobytes() for x in asked], pa.binary()))

    def with_places(block: pa.Table, covered: list[list]) -> pa.Table:
        rows = [[{"start": a, "end": b} for a, b in _joined(ranges)] for ranges in covered]
        return block.append_column("spans", pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))))

    def strings(block: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        return [np.unique(_string_keys(block, length), return_counts=True)]

    def same_strings(block: pa.Table) -> list[np.ndarray]:
        return [np.unique(_string_keys(block, length))]

    def look_up(block: pa.Table, found: list) -> pa.Table:
        [(distinct, totals, *_)] = found
        covered = [[(x["start"], x["end"]) for x in places] for places in block["spans"].to_pylist()]
        for data, starts, places in _open_parts(block, length):
            again = (totals > 1)[np.searchsorted(distinct, hash_spans(byte_sums(data), starts, starts + length))]
            for row, low, high in _start_runs(again, places):
                covered[row].append((low, high - 1 + length))
        return with_places(block.drop_columns(["_block", "open", "spans"]), covered)

    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).cast("int")
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    row = F.struct(*others)
    row = row.cast(_nullable(documents.select(row.alias("row")).schema["row"].dataType))  # as Arrow hands it back
    given = documents.select(block.alias("_block"), row.alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    place = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
    spans = StructField("spans", ArrayType(place))
    judged = with_corpus_counts(given, anchors, judge, StructType([*given.schema, spans, StructField("open", BinaryType())]))
    # written once, since both the questions to other blocks and the answers need it
    path = f"{run_folder(documents.sparkSession, 'repeats')}/judged"
    judged.write.option("compression", "zstd").parquet(path)
    judged = documents.sparkSession.read.schema(judged.schema).parquet(path)
    schema = StructType([*given.drop("_block").schema, spans])
    rest = with_corpus_counts(judged.where("octet_length(open) > 0"), strings, look_up, schema, same_strings)
    return judged.where("octet_length(open) = 0").select("row", "text", "spans").union(rest)


def _nullable(kind: DataType) -> DataType:
    """The type with NULLs allowed at every depth."""
    if isinstance(kind, StructType):
        return StructType([StructField(field.name, _nullable(field.dataType)) for field in kind])
    if isinstance(kind, ArrayType):
        return ArrayType(_nullable(kind.elementType))
    if isinstance(kind, MapType):
        return MapType(_nullable(kind.keyType), _nullable(kind.valueType))
    return kind


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_repeats(documents: DataFrame, length: int = 200, as_text: bool = False) -> DataFrame:
    """Add n_bytes, n_removed, n_spans and `kept`, the bytes outside all repeated passages.

    A cut can fall inside a character, so `kept` is binary; `as_text` makes it a string without
    what is left of such characters. Existing columns of these names are replaced, all others stay.
    """
    added = {"n_bytes": LongType(), "n_removed": LongType(), "n_spans": LongType(), "kept": StringType() if as_text else BinaryType()}
    given = documents.drop(*added)
    found = find_repeats(given, length)
    schema = StructType([*found.drop("spans").schema, *(StructField(name, kind) for name, kind in added.items())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, removed, number, kept = [], [], [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                raw = text.as_buffer().to_pybytes()
                starts = [0, *(span["end"] for span in spans)]
                ends = [*(span["start"] for span in spans), len(raw)]
                left = b"".join([raw[a:b] for a, b in zip(starts, ends, strict=True)])
                kept.append(left.decode("utf-8", "ignore") if as_text else left)
                size.append(len(raw))
                removed.append(len(raw) - len(left))
                number.append(len(spans))
            columns = [pa.array(x, pa.int64()) for x in (size, removed, number)] + [pa.array(kept, pa.string() if as_text else pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], schema.names)

    own = [F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in given.columns]
    return found.mapInArrow(cut, schema).select(*own, *added)
