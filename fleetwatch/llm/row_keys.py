"""Give every row an id of its own where a table repeats ids or lacks them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.shared_files import checkpointed


def distinct_ids(table: DataFrame, column: str, *content: str) -> tuple[DataFrame, DataFrame | None]:
    """``table`` with distinct whole numbers in ``column``, and the ids that were replaced (None if none were).

    Of rows that share an id, the one whose ``content`` has the smallest hash keeps it. The others, and
    rows without an id, get numbers above all ids: they come last, as copies do. A table whose ids are
    distinct stays as it is.
    """
    shared = checkpointed(table.groupBy(column).count().where(F.col(column).isNull() | (F.col("count") > 1)).select(column))
    if shared.isEmpty():
        return table, None
    highest = table.agg(F.max(column)).first()[0] or 0
    unnamed = table.where(F.col(column).isNull())
    odd = checkpointed(unnamed.unionAll(table.join(shared, column, "left_semi").select(table.columns)).withColumn("__at", F.monotonically_increasing_id()))
    firsts = odd.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(F.struct(F.xxhash64(*content), "__at"))["__at"].alias("__first"))
    key = F.when(F.col("__at") == F.col("__first"), F.col(column)).otherwise(F.col("__at") + highest + 1)
    numbered = odd.join(firsts, column, "left").withColumn("__key", key)
    named = table.where(F.col(column).isNotNull()).join(shared, column, "left_anti").select(table.columns)
    keyed = numbered.withColumn(column, F.col("__key")).select(table.columns)
    return named.unionAll(keyed), numbered.where("__first is null or __at != __first").select("__key", F.col(column).alias("__original"))


def original_ids(found: DataFrame, replaced: DataFrame | None, *columns: str) -> DataFrame:
    """``found`` with the ids that :func:`distinct_ids` replaced back in ``columns``."""
    if replaced is None:
        return found
    names = found.columns
    for column in columns:
        back = F.when(F.col("__key").isNull(), F.col(column)).otherwise(F.col("__original"))
        found = found.join(replaced, F.col(column) == F.col("__key"), "left").withColumn(column, back).select(names)
    return found
