"""Leave rows out of a shuffle whose key cannot be among the wanted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of one bitmap, bits for each wanted key, and the most bitmaps that are sent to all tasks (4 KB each).
BITMAP_BITS, KEY_BITS, MOST_BITMAPS = 32768, 16, 8192


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose `key` may be in `keys`, and those whose `key` is not there for certain.

    Every wanted key sets one bit at the place of its hash, and rows are parted by their
    bit, where they are. So long texts stay in place, and only the first part, which has a few
    rows too many, needs an exact join.
    """
    bitmaps = min(1 + keys.count() * KEY_BITS // BITMAP_BITS, MOST_BITMAPS)
    place = F.pmod(F.xxhash64(key), F.lit(bitmaps * BITMAP_BITS))
    block, bit = F.floor(place / BITMAP_BITS), place % BITMAP_BITS
    wanted = keys.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    marked = rows.join(F.broadcast(wanted), block == wanted["_block"], "left")
    byte = F.conv(F.hex(F.substring(wanted["_bits"], (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_set = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    own = [rows[c] for c in rows.columns]  # rows may have columns named like those of the bitmaps
    return marked.where(is_set).select(*own), marked.where(~is_set).select(*own)
