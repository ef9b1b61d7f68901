"""Look up rows by id while only those that may be found are shuffled.

The ids set bits of a map whose size is fixed. Every task gets the map and tells rows that
match no id from those that may. A join then settles the latter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the map (8 MB). More ids than that let more rows pass on to the join, which stays exact.
BITS = 1 << 26


def _marked(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``table`` with ``__possible``: false only where ``column`` is none of ``ids``, which has one column."""

    def bit(name: str):
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(BITS))

    bits = ids.select(bit(ids.columns[0]).alias("__bit"))
    bits = bits.groupBy(F.bitmap_bucket_number("__bit").alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("__bit")).alias("__bits"))
    at = F.bitmap_bit_position(bit(column))
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    possible = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    found = table.join(F.broadcast(bits), F.bitmap_bucket_number(bit(column)) == F.col("__bucket"), "left")
    return found.select(*(F.col(f"`{c}`") for c in table.columns), possible.alias("__possible"))


def possible_rows(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """All rows of ``table`` whose ``column`` is one of ``ids``, and few others."""
    return _marked(table, column, ids).where("__possible").drop("__possible")


def rows_without(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``column`` is none of ``ids``."""
    marked = _marked(table, column, ids)
    left = marked.where("__possible").join(ids.toDF(column), column, "left_anti").select(marked.columns)
    return marked.where("not __possible").unionAll(left).drop("__possible")
