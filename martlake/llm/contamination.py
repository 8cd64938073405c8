"""Find passages of benchmark items in documents with one Aho-Corasick automaton.

Every window of consecutive item words is a pattern. A document's text is normalised,
scanned once, and the words inside matches are mapped back to places in the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from martlake.llm.workers import ship_package

#: Words: digits, letters and everything outside ASCII, as UTF-8 bytes; A-Z count as a-z.
_WORD_BYTES = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
_NORMAL = bytearray(b" " * 256)
for _byte in _WORD_BYTES:
    _NORMAL[_byte] = _byte
_NORMAL[0x41:0x5B] = bytes(range(0x61, 0x7B))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Bytes of benchmark text in one automaton, which then takes up to about 200 MB.
AUTOMATON_BYTES = 256 << 10

_FOUND = StructType(
    [
        StructField("n_words", LongType(), False),
        StructField("n_hit", LongType(), False),
        StructField("item_ids", ArrayType(StringType(), False), False),
        StructField("spans", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]), False), False),
    ]
)


def normalise(text: str | None) -> str:
    """The words in lower case with one space before and after each; one character per UTF-8 byte."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()
    return (b" " + b" ".join(words) + b" ").decode("latin-1") if words else ""


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str | None, str | None], ...], width: int) -> ahocorasick.Automaton | None:
    """The windows of all items; each has its number of words and the ids of the items that hold it."""
    windows: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        words = normalise(text).strip(" ").split(" ") if normalise(text) else []
        for i in range(max(min(len(words), 1), len(words) - width + 1)):
            window = words[i : i + width]
            windows.setdefault(f" {' '.join(window)} ", (len(window), set()))[1].add(item_id)
    if not windows:
        return None
    automaton = ahocorasick.Automaton()
    for window, what in windows.items():
        automaton.add_word(window, what)
    automaton.make_automaton()
    return automaton


def scan_texts(texts: list[str | None], groups: list[tuple], width: int) -> list[tuple[int, int, list[str], list[dict]]]:
    """For each text its words, words inside matches, matching items and matched places.

    All texts pass one automaton before the next, so each is built once for a whole batch.
    """
    normals = [normalise(text) for text in texts]
    matches: list[list] = [[] for _ in texts]
    for group in groups:
        if automaton := _automaton(group, width):
            for normal, found in zip(normals, matches, strict=True):
                found.extend(automaton.iter(normal))
    return [_matched(*one) for one in zip(texts, normals, matches, strict=True)]


def _matched(text: str | None, normal: str, matches: list) -> tuple[int, int, list[str], list[dict]]:
    """What the matches in one normalised text cover, with places in the original."""
    n_words = max(normal.count(" ") - 1, 0)
    if not matches:
        return n_words, 0, [], []
    spaces = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 0x20)
    last = np.searchsorted(spaces, np.array([end for end, _ in matches]))
    depth = np.zeros(n_words + 1, np.int64)
    np.add.at(depth, last - np.array([size for _, (size, _) in matches]), 1)
    np.add.at(depth, last, -1)
    hit = np.append(np.cumsum(depth)[:-1] > 0, False)
    edges = np.flatnonzero(np.diff(np.append(False, hit)))
    places = [match.span() for match in _WORD.finditer(text)]
    spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]
    items = set().union(*(ids for _, (_, ids) in matches)) - {None}
    return n_words, int(hit.sum()), sorted(items), spans


def find_contamination(documents: DataFrame, benchmark: DataFrame, width: int = 10, into: str = "found") -> DataFrame:
    """Add a struct `into` to each document: n_words, n_hit, item_ids and spans.

    n_hit counts the words inside any occurrence of `width` consecutive words of an
    item, or of a whole item with fewer words. item_ids are sorted as strings; spans
    are the matched places as character offsets of the original text. NULL and empty
    texts have no words; an item without an id marks words but is not listed.

    The benchmark's text is sent to every executor in groups of bounded size, with one
    automaton for each. A common benchmark fits one group, and its automaton is kept;
    with more groups, each batch of documents passes one after the other. Repeated rows
    come back as often as they are given; a column named like `into` is replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    total = benchmark.agg(F.sum(size)).first()[0] or 0
    parts = -(-total // AUTOMATON_BYTES) or 1
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    context = documents.sparkSession.sparkContext
    groups = [
        context.broadcast(tuple(sorted({(r[0], r[1]) for r in items.where(part == i).collect()}, key=repr)))
        for i in range(parts)
    ]
    kept = documents.drop(into)
    schema = StructType([*kept.schema, StructField(into, _FOUND, False)])
    place = kept.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct(
            [
                pa.field("n_words", pa.int64(), False),
                pa.field("n_hit", pa.int64(), False),
                pa.field("item_ids", pa.list_(pa.field("element", pa.string(), False)), False),
                pa.field("spans", pa.list_(pa.field("element", pa.struct([("start", pa.int32()), ("end", pa.int32())]), False)), False),
            ]
        )
        for batch in batches:
            rows = scan_texts(batch.column(place).to_pylist(), [group.value for group in groups], width)
            found = pa.array([dict(zip(_FOUND.names, row, strict=True)) for row in rows], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=schema.names)

    ship_package(documents.sparkSession)
    return kept.mapInArrow(scan, schema)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document its words, the words that benchmark passages cover, and which items they come from."""
    found = find_contamination(documents.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
