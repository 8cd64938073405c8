"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets are one node. Each node is posted under every pair of
a signature coordinate and its value. Two nodes that agree in enough coordinates must meet
in the rarest ones, so only these prefixes are joined, and nodes whose values are
mostly their own are skipped. Sketches of one bit per coordinate drop most pairs that
are too far apart; the rest is confirmed on the full sets.

Groups are what is wanted, not all pairs within them. First every node meets one node per
posting list and is linked with the closest. Then only nodes of lists that still
hold several groups are compared, within tasks that return no more links than join the
groups, so a large group of copies never becomes all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.components import connected_components
from martlake.llm.key_filter import split_by_keys
from martlake.llm.textarrays import hash_words, mix, shingle_hashes, text_slices
from martlake.llm.workers import make_room, ship_package
from martlake.session import checkpoint_dir

#: Coordinates that documents are posted under, and coordinates of the one-bit sketch.
COORDINATES, SKETCH_BITS = 32, 1024
#: Standard deviations below the expected agreement at the threshold that still count.
_SLACK = 3.6
#: Nodes of a posting list, and shingles of similar sets, in one part; the last comparison takes two parts at a time.
TILE_SETS, TILE_SHINGLES = 2048, 1 << 18
_BITS = [f"bits_{i}" for i in range(SKETCH_BITS // 64)]
#: The part of the sketch that every posting carries.
_FIRST_BITS = _BITS[:4]


def _numbers(count: int, seed: int) -> np.ndarray:
    return (mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(seed)) >> np.uint64(32)).astype(np.uint32)


def _shingle_sets(column: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each text."""
    for texts in text_slices(column):
        hashes, bounds = shingle_hashes(hash_words(texts), width)
        yield [np.unique(part) for part in np.split(hashes, bounds[1:-1])]


def _set_id(shingles: np.ndarray) -> int:
    """One number for a set; equal sets have equal ones."""
    return int(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).astype(np.int64))


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The least values of COORDINATES hash functions, and one bit for each of SKETCH_BITS, of non-empty sets."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    lowest = np.empty((SKETCH_BITS, len(sets)), np.uint32)
    for i, (flip, factor) in enumerate(zip(_numbers(SKETCH_BITS, 3), _numbers(SKETCH_BITS, 5) | np.uint32(1), strict=True)):
        lowest[i] = np.minimum.reduceat((flat ^ flip) * factor, starts)
    bits = (mix(lowest.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
    return lowest[:COORDINATES].T, np.packbits(bits, axis=0).T.copy().view(np.int64)


def signatures(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_id, signature (array) and the sketch of every document; NULLs without shingles."""
    ship_package(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, set_id long, signature array<long>, " + ", ".join(f"{b} long" for b in _BITS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_room()
        for batch in batches:
            done = 0
            for sets in _shingle_sets(batch.column(1), width):
                sizes = np.array([len(s) for s in sets], np.int64)
                filled = np.flatnonzero(sizes)
                row = np.full(len(sets), -1)
                row[filled] = np.arange(len(filled))
                where = pa.array(row, mask=row < 0)
                lowest, bits = _signatures([sets[i] for i in filled]) if len(filled) else (np.zeros((0, COORDINATES)), np.zeros((0, len(_BITS)), np.int64))
                coordinates = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(lowest) + 1) * COORDINATES, pa.int32()), pa.array(lowest.astype(np.int64).ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(sets)),
                        pa.array(sizes),
                        pa.array([_set_id(sets[i]) for i in filled], pa.int64()).take(where),
                        coordinates.take(where),
                        *(pa.array(column).take(where) for column in bits.T.copy()),
                    ],
                    names=["doc_id", "n_shingles", "set_id", "signature", *_BITS],
                )
                done += len(sets)

    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def _full_sets(documents: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The shingles of the sets in `wanted` (doc_id, set_id), one row for each."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets in _shingle_sets(batch.column(1), width):
                ids = batch.column(0).slice(done, len(sets)).to_pylist()
                done += len(sets)
                rows = [(i, s.astype(np.int64)) for i, s in zip(ids, sets, strict=True) if len(s) and _set_id(s) == i]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.list_(pa.int64()))],
                    names=["set_id", "shingles"],
                )

    near, _ = split_by_keys(documents.select("doc_id", "text"), wanted, "doc_id")
    texts = near.join(wanted, "doc_id").select("set_id", "text")
    return texts.mapInArrow(expand, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def _apart(a: str, b: str, columns: list[str]) -> Column:
    """The number of sketch bits in which two rows differ."""
    return F.expr(" + ".join(f"bit_count({a}.{bits} ^ {b}.{bits})" for bits in columns))


def _most_apart(size: int, share: float) -> int:
    """In how many of `size` sketch bits two sets may differ that share this much of their union."""
    differ = (1 - share) / 2
    return int(np.ceil(size * differ + _SLACK * (size * differ * (1 - differ)) ** 0.5))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.size(F.array_intersect("left", "right")))
    return both.where(f"100 * shared >= {percent} * (size(left) + size(right) - shared)").select("a", "b")


def _dealt(rows: DataFrame, most: int) -> DataFrame:
    """Deal rows (set_id, block, weight, ...) to tiles so that any two rows of a block meet in one.

    Blocks of up to `most` in weight share tiles. A larger one is cut into parts, and each two parts make a tile.
    """
    rows = rows.checkpoint()
    tiles = 1 + (rows.agg(F.sum("weight")).first()[0] or 0) // most
    parts = rows.groupBy("block").agg(F.ceil(F.sum("weight") / most).alias("parts"))
    dealt = rows.join(parts, "block").withColumn("part", F.pmod("set_id", "parts"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tile = F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other"))
    dealt = dealt.withColumn("tile", F.when(F.col("parts") > 1, tile).otherwise(F.pmod("block", F.lit(tiles))))
    return dealt.where("parts = 1 or part <> other").drop("weight", "parts", "part", "other")


def _bridges(component: np.ndarray, labels: np.ndarray, similar: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Similar rows (i, j) of different components, as many as it takes to join the labels of all such pairs.

    One end of every such pair is outside the largest component, so only these rows are compared with the others.
    """
    for i in np.flatnonzero(component != np.bincount(component).argmax()).tolist():
        apart = (component != component[i]) & (labels != labels[i])
        if apart.any():
            near = np.flatnonzero(apart & similar(i))
            joined, first = np.unique(labels[near], return_index=True)
            labels[np.isin(labels, joined)] = labels[i]
            yield from ((i, j) for j in near[first].tolist())


def _joined_in_tiles(tiles: DataFrame, compare: Callable[[pa.Table, np.ndarray], Iterator[tuple[int, int]]]) -> DataFrame:
    """The pairs (a, b) of set ids that `compare` finds among the rows of each block, given their components."""

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block").combine_chunks()
        blocks, ids = rows["block"].to_numpy(), rows["set_id"].to_numpy()
        bounds = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
        found = []
        for start, end in zip(bounds, bounds[1:], strict=False):
            block = rows.slice(start, end - start)
            component = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
            found += [(start + i, start + j) for i, j in compare(block, component)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return tiles.groupBy("tile").applyInArrow(join, "a long, b long")


def _maybe_linked(lists: DataFrame, nodes: DataFrame, share: float) -> DataFrame:
    """Edges (a, b) that connect all nodes of different components that share a list (token) and have near sketches."""
    most = _most_apart(SKETCH_BITS, share)

    def compare(rows: pa.Table, component: np.ndarray) -> Iterator[tuple[int, int]]:
        bits = np.column_stack([rows[name].to_numpy() for name in _BITS]).view(np.uint64)
        return _bridges(component, np.arange(len(bits)), lambda i: np.bitwise_count(bits ^ bits[i]).sum(axis=1) <= most)

    rows = lists.select("set_id", "component", F.col("token").alias("block"), F.lit(1).alias("weight"))
    return _joined_in_tiles(_dealt(rows, TILE_SETS).join(nodes.select("set_id", *_BITS), "set_id"), compare)


def _linked_in_regions(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all components with similar sets in one region; `regions` has set_id, component and block."""

    def compare(rows: pa.Table, component: np.ndarray) -> Iterator[tuple[int, int]]:
        sizes = rows["shingles"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
        shingles = np.unique(rows["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True)[1]
        starts, own = np.cumsum(sizes) - sizes, np.zeros(len(shingles), np.int64)

        def similar(i: int) -> np.ndarray:
            mine = shingles[starts[i] : starts[i] + sizes[i]]
            own[mine] = 1
            shared = np.add.reduceat(own[shingles], starts)
            own[mine] = 0
            return 100 * shared >= percent * (sizes + sizes[i] - shared)

        return _bridges(component, component.copy(), similar)

    sized = regions.join(sets.select("set_id", F.size("shingles").alias("weight")), "set_id")
    return _joined_in_tiles(_dealt(sized, TILE_SHINGLES).join(sets, "set_id"), compare)


def _postings(nodes: DataFrame, least: int) -> DataFrame:
    """The rarest coordinate-value pairs of each node, by which any two with `least` agreements must meet."""
    posted = nodes.select("set_id", F.posexplode("signature")).select("set_id", F.xxhash64("pos", "col").alias("token"))
    common = posted.groupBy("token").agg(F.count("*").alias("nodes")).where("nodes > 1")
    shared = posted.join(common, "token").groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct("nodes", "token"))).alias("tokens"))
    # values that no other node has come first in the prefix and need no posting
    length = F.size("tokens") - (least - 1)
    prefixes = shared.where(length > 0).select("set_id", F.explode(F.slice("tokens", F.lit(1), length)).alias("at"))
    return prefixes.select("set_id", "at.token").join(nodes.select("set_id", *_FIRST_BITS), "set_id")


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80, rounds: int = 2) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents are linked when their sets of `width`-word shingles share at least `percent`
    of their union; a text with fewer words has its whole sequence as one shingle.
    component_id is the smallest doc_id that links reach, and the document with that id
    is kept. Words are parted by white space and A-Z count as a-z. Documents without words
    are linked with nothing, and a NULL doc_id is its own NULL component and kept. Every
    row comes back once; rows with the same doc_id share a component.
    """
    checkpoint_dir(documents.sparkSession)
    share = percent / 100
    least = int(COORDINATES * share - _SLACK * (COORDINATES * share * (1 - share)) ** 0.5)

    signed = signatures(documents, width).checkpoint()
    linkable = signed.where("doc_id is not null and set_id is not null")
    nodes = linkable.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), *(F.first(b).alias(b) for b in _BITS)
    )
    nodes = nodes.checkpoint()
    postings = _postings(nodes, max(least, 1)).checkpoint()
    wanted = nodes.select("doc_id", "set_id").join(postings.select("set_id").distinct(), "set_id").checkpoint()
    sets = _full_sets(documents, wanted, width).checkpoint()

    links = postings.select(F.col("set_id").alias("a"), F.col("set_id").alias("b")).limit(0)
    left = postings.withColumn("component", F.col("set_id"))
    for turn in range(rounds + 1):
        open_lists = left.groupBy("token").agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.min(F.struct(F.xxhash64("set_id", "token", F.lit(turn)).alias("draw"), "set_id", "component", *_FIRST_BITS)).alias("met"),
        )
        open_lists = open_lists.where("low < high")
        if turn < rounds:
            met = open_lists.select("token", "met.*").alias("y")
            distance = _apart("x", "y", _FIRST_BITS)
            near = left.alias("x").join(
                met, F.expr("x.token = y.token and x.component <> y.component") & (distance <= _most_apart(64 * len(_FIRST_BITS), share))
            )
            pairs = near.groupBy(F.col("x.set_id").alias("a")).agg(F.min_by("y.set_id", distance).alias("b"))
            found = _confirmed(pairs, sets, percent)
        else:
            # regions hold all nodes that near sketches connect; only there full sets of different groups are compared
            lists = left.select("set_id", "token", "component").join(open_lists.select("token"), "token")
            regions = connected_components(_maybe_linked(lists, nodes, share)).toDF("set_id", "block")
            found = _linked_in_regions(regions.join(lists.select("set_id", "component").distinct(), "set_id"), sets, percent)
        links = links.union(found).checkpoint()
        groups = connected_components(links)
        left = postings.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        left = left.withColumn("component", F.coalesce("component", "set_id"))

    grouped = linkable.select("doc_id", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.select("doc_id", F.coalesce("component", "set_id").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    members = grouped.join(lowest, "component").select("doc_id", "component_id").distinct()
    return _joined(signed, members)


def _joined(signed: DataFrame, members: DataFrame) -> DataFrame:
    """Every document with its component; a repeated doc_id takes the smallest of its components."""
    own = members.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return signed.join(own, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
    )
