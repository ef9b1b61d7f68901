"""Mix sources to target weights that change over the course of training.

Each source follows a weight schedule over training time 0 to 1. The integral
of the schedule is the source's weight in the whole mix; its running integral,
inverted, turns a share of the source's words into the time at which the model
should read them. Only DataFrame operations are used, and a source of any size
is spread over ranges of a hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.row_keys import distinct_ids, original_ids
from fleetwatch.llm.shared_files import checkpointed

WORD = "[^\\x20\\x09-\\x0D]+"
_GAP = "[\\x20\\x09-\\x0D]*+"
#: A schedule is a source's weights at evenly spaced times, joined by straight lines.
Schedule = Sequence[float]
#: One schedule after another for the sources in the order of their names: 3, rising; 1, falling; 2, even.
CURRICULUM: tuple[Schedule, ...] = ((1.5, 4.5), (1.5, 0.5), (2.0, 2.0))


def integral(schedule: Schedule) -> float:
    return sum((a + b) / 2 for a, b in zip(schedule, schedule[1:])) / (len(schedule) - 1)


def reading_time(schedule: Schedule, share: Column) -> Column:
    """The time at which the schedule has used up ``share`` (0 to 1) of its integral."""
    steps, found, before = len(schedule) - 1, F.lit(1.0), integral(schedule)
    for i in reversed(range(steps)):
        a, b = schedule[i], schedule[i + 1]
        before -= (a + b) / 2 / steps
        left = F.greatest(share * integral(schedule) - before, F.lit(0.0)) * steps
        root = a + F.sqrt(F.greatest(a * a + 2 * (b - a) * left, F.lit(0.0)))
        inside = (i + F.coalesce(F.try_divide(2 * left, root), F.lit(0.0))) / steps
        found = inside if i == steps - 1 else F.when(share * integral(schedule) < before + (a + b) / 2 / steps, inside).otherwise(found)
    return F.least(found, F.lit(1.0))


def source_targets(sizes: DataFrame, amount: float, most: float, schedules: Sequence[Schedule]) -> DataFrame:
    """Words that the mix takes of each source: source, source_size, kind (of schedule), target.

    The sources share ``amount`` times all words by weight. A target stops at
    ``most`` times its source's size and the excess goes to the others by weight:
    with sources ordered by the level (words for each unit of weight) at which they
    are full, the level at which the rest is shared evenly is the first one that its
    own source can still take.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full", "kind", F.col("source").asc_nulls_last())
    weights = F.array(*(F.lit(float(integral(s))) for s in schedules))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("kind", (F.row_number().over(by_name) - 1) % len(schedules))
        .withColumn("weight", F.get(weights, "kind"))
        .withColumn("full", most * F.col("source_size") / F.col("weight"))
    )
    full_before = F.coalesce(F.sum(most * F.col("source_size")).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (amount * F.sum("source_size").over(everything) - full_before) / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", level).withColumn("place", F.row_number().over(by_level))
    shared = F.min(F.when(F.col("level") <= F.col("full"), F.struct("place", "level"))).over(everything)["level"]
    target = F.least(most * F.col("source_size"), F.coalesce(F.col("weight") * shared, most * F.col("source_size")))
    return sources.select("source", "source_size", "kind", target.alias("target"))


def plan_mix(documents: DataFrame, amount: float = 1.5, most: float = 2.0, schedules: Sequence[Schedule] = CURRICULUM, seed: int = 17) -> DataFrame:
    """How often and when the mix reads each row of ``documents`` (doc_id, text, source).

    Returns doc_id, source, size, source_size, target, taken (words read,
    repeats counted) and ``reads``: for each reading its ``words`` and its
    ``position`` in training (0 to 1). A source's documents are read in the order of a
    hash of doc_id, again from the start if the target is larger than the source;
    the reading that would pass the target is cut there. Null and empty texts
    have size 0 and no readings, and a null source counts as a source, the last. Rows
    that repeat a doc_id are separate documents.
    """
    sized = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = checkpointed(sized).withColumn("draw", F.xxhash64("doc_id", F.lit(seed))).withColumn("range", F.shiftright("draw", 52))
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # joins null sources too
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    ranges = ranges.select(key.alias("key"), "range", before.alias("before"))
    targets = source_targets(sized, amount, most, schedules).withColumn("key", key).drop("source")
    in_range = F.sum("size").over(Window.partitionBy("key", "range").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (
        sized.withColumn("key", key).withColumn("in_range", in_range)
        .join(ranges, ["key", "range"]).join(targets, "key")
        .withColumn("first", F.col("before") + F.col("in_range"))
    )
    passes = F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1))
    start = lambda n: F.col("first") + n * F.col("source_size")
    words = lambda n: F.greatest(F.lit(0), F.least(F.col("size"), F.round(F.col("target")).cast("long") - start(n)))
    moment = lambda n: F.try_divide(start(n) + words(n) / 2, F.col("target"))
    when = lambda n: F.coalesce(*(F.when(F.col("kind") == k, reading_time(s, moment(n))) for k, s in enumerate(schedules)))
    reads = F.filter(F.transform(passes, lambda n: F.struct(words(n).alias("words"), when(n).alias("position"))), lambda r: r["words"] > 0)
    placed = placed.withColumn("reads", reads)
    taken = F.aggregate("reads", F.lit(0).cast("long"), lambda total, r: total + r["words"])
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "reads")


def mix(documents: DataFrame, **options) -> DataFrame:
    """The documents in the order in which the mix reads them, each as often as it is read.

    Options are those of ``plan_mix``. Columns stay as they are, whatever their
    names; a reading cut at its source's target has the text up to that word. A
    document with no words is never read. Rows that repeat a doc_id, or have none, are separate documents.
    """
    keyed, replaced = distinct_ids(documents, "doc_id", "text", "source")
    plan = plan_mix(keyed, **options)
    reads = plan.select(F.col("doc_id").alias("__id"), F.col("size").alias("__size"), F.explode("reads").alias("__read"))
    cut = F.regexp_substr("text", F.concat(F.lit(f"^{_GAP}(?:{WORD}+{_GAP}){{"), F.col("__read.words"), F.lit("}+")))
    text = F.when(F.col("__read.words") < F.col("__size"), cut).otherwise(F.col("text"))
    others = [c for c in documents.columns if c not in ("doc_id", "text")]
    packed = keyed.select("doc_id", "text", F.struct(*others).alias("__others"))  # whatever their names
    joined = original_ids(packed.join(reads, F.col("doc_id") == F.col("__id")).withColumn("text", text), replaced, "doc_id")
    ordered = joined.repartitionByRange("__read.position", "__id").sortWithinPartitions("__read.position", "__id")
    return ordered.select(*((F.col("__others")[c] if c in others else F.col(c)).alias(c) for c in documents.columns))
