"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are leaves of one tree per part of the table; the trees' roots are the leaves of a
last tree. Every inner node is stored as a row with its children's digests and a link to
its parent. To check a row, a recursive query climbs from its leaf: each step takes the
node's other children as siblings of the proof and folds the row's digest into the next.

Node rows are repeated for every `STRETCH` leaves below them, so that no join of the climb
brings all rows of a part together at its root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.operators.ranking import global_positions
from martlake.session import checkpoint_dir, run_folder

#: Children of a node.
FAN = 8
#: Leaves that meet in one join key of the climb.
STRETCH = 512
#: Numbers of the levels of one tree fit below this.
_LEVELS = 64

_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

_CLIMB = """
with recursive climb(place, step, next, slot, hash, siblings) as (
  select place, 0, parent, slot, hash, cast('' as binary) from {leaves}
  union all
  select c.place, c.step + 1, n.parent, n.slot,
         unhex(sha2(lower(hex(concat(left(n.children, 32 * c.slot), c.hash, substr(n.children, 32 * c.slot + 33)))), 256)),
         concat(left(n.children, 32 * c.slot), substr(n.children, 32 * c.slot + 33))
  from climb c join {nodes} n on n.id = c.next and n.stretch = c.place div {stretch}
)
select place, step, siblings, if(next is null, hash, null) as root from climb
"""


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values in order: `-` for NULL, else the length in UTF-8 bytes, a colon and the value."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _depth(size: int) -> int:
    """Levels above `size` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def _node_id(first: Column, at: Column, level: int) -> Column:
    return (first + at) * _LEVELS + level


def _linked(nodes: DataFrame, level: int, top: bool) -> DataFrame:
    """Add each node's number, its parent's and its slot there.

    Nodes of a part count from the part's first leaf; those of the last tree below zero.
    The root of a part hangs in the last tree, whose own root has no parent.
    """
    at, fan = F.col("at"), F.lit(FAN)
    up = F.floor(at / fan)
    if top:
        return nodes.withColumns(
            {
                "id": -_node_id(F.lit(1), at, level),
                "parent": F.when(F.col("size") > 1, -_node_id(F.lit(1), up, level + 1)),
                "slot": (at % fan).cast("int"),
            }
        )
    root = F.when(F.col("parts") > 1, -_node_id(F.lit(1), F.floor(F.col("part") / fan), 1))
    return nodes.withColumns(
        {
            "id": _node_id(F.col("first"), at, level),
            "parent": F.when(F.col("size") > 1, _node_id(F.col("first"), up, level + 1)).otherwise(root),
            "slot": F.when(F.col("size") > 1, at % fan).otherwise(F.col("part") % fan).cast("int"),
        }
    )


def _raised(nodes: DataFrame) -> DataFrame:
    """The parents of all nodes that aren't alone on their level."""
    children = F.sort_array(F.collect_list(F.struct("at", "hash")))
    grouped = nodes.where("size > 1").groupBy("first", "part", "parts", "size", F.floor(F.col("at") / FAN).alias("at"))
    return grouped.agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.array_join(F.transform(children, lambda x: x["hash"]), "").alias("children")
    ).withColumns({"size": F.ceil(F.col("size") / FAN), "hash": F.sha2("children", 256), "children": F.unhex("children")})


def _grow(leaves: DataFrame, size: int, folder: str, top: bool) -> tuple[list[DataFrame], DataFrame]:
    """All levels above `leaves`, written one by one, and the roots (part, low, high, hash)."""
    spark, level, levels = leaves.sparkSession, leaves, []
    roots = level.where("size = 1").select("part", "low", "high", "hash")
    for number in range(1, _depth(size) + 1):
        _linked(_raised(level), number, top).write.parquet(f"{folder}/level={number}")
        level = spark.read.parquet(f"{folder}/level={number}")
        levels.append(level)
        roots = roots.union(level.where("size = 1").select("part", "low", "high", "hash"))
    return levels, roots


def audit_rows(
    documents: DataFrame, part: str, key: str, columns: Sequence[str], received: dict[str, str] | None = None
) -> DataFrame:
    """Every row's key, leaf, subroot, root, proof_sha256, folded_root and whether it is `verified`.

    Rows with the same value of `part` form a tree, in order of `key` (NULL first, repeated
    keys by their digests); the trees follow each other by `part` (NULL first). A leaf is the
    digest of `columns`. proof_sha256 digests all siblings from the leaf to the root.
    `received` names, for some of `columns`, the columns with the values that a copy of
    the table holds: the row's digest is then taken from these and folded with the siblings
    of the original. verified tells whether that leads to the original root.

    NULL and empty values have digests of their own, repeated rows come back as often as
    they are given, and an empty table gives no rows. Other columns play no part.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    folder = run_folder(spark, "manifest")
    held = [(received or {}).get(name, name) for name in columns]
    rows = documents.select(
        F.col(key).alias("key"),
        F.col(part).alias("name"),
        row_digest(*(F.col(name) for name in columns)).alias("hash"),
        row_digest(*(F.col(name) for name in held)).alias("held"),
    )
    rows = global_positions(rows, [F.col(c).asc_nulls_first() for c in ("name", "key", "hash", "held")], "place").drop("_total")
    parts = rows.groupBy("name").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    parts = global_positions(parts, [F.col("first").asc()], "part").withColumnRenamed("_total", "parts")
    parts.withColumn("part", F.col("part") - 1).write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    largest, number = parts.agg(F.max("size"), F.count("*")).first()

    placed = rows.join(parts, rows["name"].eqNullSafe(parts["name"])).drop("name").withColumn("at", F.col("place") - F.col("first"))
    leaves = placed.withColumns({"low": F.col("place"), "high": F.col("place")})
    levels, subroots = _grow(leaves, largest or 0, f"{folder}/parts-levels", False)
    subroots.write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    last = subroots.select(
        none.alias("first"), none.alias("part"), one.alias("parts"), F.lit(number).cast("long").alias("size"),
        F.col("part").alias("at"), "low", "high", "hash",
    )
    last_levels, roots = _grow(last, number, f"{folder}/last-levels", True)
    root = roots.first()

    proofs = _climb(_linked(leaves, 0, False), levels + last_levels)
    return (
        placed.join(proofs, "place")
        .join(subroots.select("part", F.col("hash").alias("subroot")), "part")
        .select(
            F.col("key").alias(key),
            F.col("hash").alias("leaf"),
            "subroot",
            F.lit(root and root["hash"]).cast("string").alias("root"),
            "proof_sha256",
            "folded_root",
            (F.col("folded_root") == F.lit(root and root["hash"])).alias("verified"),
        )
    )


def _climb(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """For each leaf's place, the digest of its siblings up to the root and the root that its held digest folds into."""
    spark = leaves.sparkSession
    nodes = spark.createDataFrame([], "id long, parent long, slot int, children binary, stretch long")
    for level in levels:
        stretches = F.sequence(F.floor(F.col("low") / STRETCH), F.floor(F.col("high") / STRETCH))
        nodes = nodes.union(level.select("id", "parent", "slot", "children", F.explode(stretches).alias("stretch")))
    start = leaves.select("place", "parent", "slot", F.unhex("held").alias("hash"))
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")  # the climb has a row for each leaf and level, however many there are
    try:
        steps = spark.sql(_CLIMB.replace("{stretch}", str(STRETCH)), leaves=start, nodes=nodes)
        taken = F.sort_array(F.collect_list(F.struct("step", "siblings")))
        siblings = F.aggregate(taken, F.lit(b""), lambda done, x: F.concat(done, x["siblings"]))
        folded = steps.groupBy("place").agg(
            F.sha2(F.lower(F.hex(siblings)), 256).alias("proof_sha256"), F.lower(F.hex(F.max("root"))).alias("folded_root")
        )
        return folded.checkpoint()
    finally:
        spark.conf.set(_ROW_LIMIT, limit)
