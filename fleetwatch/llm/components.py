"""Connected components of any number of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.shared_files import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it is linked to over any path, for every id in ``links`` (a, b).

    Each round hangs all larger neighbours of an id, then all smaller ones, under
    its smallest neighbour, until every id hangs under its component's
    smallest. Rounds grow with the logarithm of the longest path. Nulls
    and links of an id with itself are ignored.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a != b").distinct())
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionAll(links.select("v", "v").distinct())
        before = mark
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        under = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(under, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        links = checkpointed(smaller.unionAll(under.select("u", F.col("least").alias("v"))).distinct())
