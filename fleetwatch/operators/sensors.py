"""Sensor files: name keys, reading extraction, per-file and per-day means.

A sensor file is one row (``path``, ``content``, ``arrived_at``). Everything
that concerns a single file -- its name keys, which lines are kept, whether it
is readable, its reading sum and count -- is computed inside that row with
array expressions, so validating and summarising files needs no shuffle at
all. Only the aircraft-day mean groups rows, and it does so from per-file
partial sums, which Spark combines map-side before the shuffle.

Reading rules
-------------
* name: the part of ``path`` after the last ``/``; stem: the 26 characters
  before the name's last 4 (the extension); its first 6 characters are the
  flight day as ``ddmmyy``, its last 6 the registration (case kept).
* default rule: split the text at LF, drop the first piece (the header) and
  the last two. A file ending in one newline thus loses its last reading, an
  unterminated file its last two.
* all-lines rule: every LF piece after the first that is not blank.
* a kept piece's value is its third ``;`` field, white space ignored.
* a file with an impossible day, or with any kept piece whose value does not
  read as a number, contributes nothing; copies of a file in other folders
  count again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.days import month_start, parse_ddmmyy
from fleetwatch.functions.text import (
    first_field_ts,
    is_plain_number_text,
    number_of_text,
    strip_ws,
    third_field_text,
)

DEFAULT_RULE = "default"
ALL_LINES_RULE = "all_lines"

# Reasons a file contributes nothing, in the order they are tested.
BAD_DAY = "bad_day"
NO_READINGS = "no_readings"
BAD_VALUE = "bad_value"


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def file_stem(name: Column) -> Column:
    """The 26 characters before the name's last 4."""
    return F.right(F.left(name, F.length(name) - 4), F.lit(26))


def with_file_keys(files: DataFrame) -> DataFrame:
    """Add ``file_name, stem, day_text, day, aircraft_id`` from the path."""
    name = file_name(F.col("path"))
    return (
        files.withColumn("file_name", name)
        .withColumn("stem", file_stem(F.col("file_name")))
        .withColumn("day_text", F.left("stem", F.lit(6)))
        .withColumn("day", parse_ddmmyy(F.col("day_text")))
        .withColumn("aircraft_id", F.right("stem", F.lit(6)))
    )


def sensor_file_keys(files: DataFrame) -> DataFrame:
    """Flight day and registration carried by each file's name.

    One row per file; ``valid`` tells whether the name's day is a real date.
    The timestamps inside the readings are never used for the key.
    """
    return with_file_keys(files).select(
        "path", "aircraft_id", "day", F.col("day").isNotNull().alias("valid")
    )


def load_sensor_files(files: DataFrame) -> DataFrame:
    """Landed files with their name keys, size in UTF-8 bytes and arrival time."""
    return with_file_keys(files).select(
        "path",
        "file_name",
        "day_text",
        "day",
        "aircraft_id",
        F.octet_length("content").cast("long").alias("n_bytes"),
        "arrived_at",
    )


def _kept_pieces(pieces: Column, rule: str) -> Column:
    """Array of ``struct(line_no, piece)`` for the LF pieces a rule keeps."""
    indexed = F.transform(pieces, lambda p, i: F.struct(i.alias("line_no"), p.alias("piece")))
    if rule == DEFAULT_RULE:
        # Python's lines[1:-2]: positions 1 .. size - 3.
        return F.slice(indexed, 2, F.greatest(F.size(pieces) - 3, F.lit(0)))
    if rule == ALL_LINES_RULE:
        return F.filter(indexed, lambda s: (s["line_no"] >= 1) & (strip_ws(s["piece"]) != ""))
    raise ValueError(f"unknown reading rule {rule!r}")


def parse_files(files: DataFrame, rule: str = DEFAULT_RULE, with_ts: bool = False) -> DataFrame:
    """One row per file with its keys, kept readings and readability.

    Output columns: ``path, arrived_at, aircraft_id, day, readings, n, total,
    reason, bad_line`` where ``readings`` is an array of ``struct(line_no,
    value[, ts])``, ``n`` and ``total`` the count and sum of the values, and
    ``reason`` null for a good file with readings. The work is per row: no
    shuffle, and the file text is dropped as soon as it is split.
    """
    def texts(s: Column) -> Column:
        parts = [s["line_no"].alias("line_no"), F.split_part(s["piece"], F.lit(";"), F.lit(3)).alias("field"),
                 s["piece"].alias("piece")]
        if with_ts:
            parts.append(first_field_ts(s["piece"]).alias("ts"))
        return F.struct(*parts)

    def reading(s: Column) -> Column:
        # plain decimal text is cast directly; anything else (inf, nan, digit
        # groups, garbage) goes through the full pattern
        value = F.when(is_plain_number_text(s["field"]), s["field"].try_cast("double")).otherwise(
            number_of_text(third_field_text(s["piece"]))
        )
        parts = [s["line_no"].alias("line_no"), value.alias("value")]
        if with_ts:
            parts.append(s["ts"].alias("ts"))
        return F.struct(*parts)

    # the text is split once, in its own projection, and dropped right after;
    # each reading's field is matched once, then converted from the captured text
    keyed = with_file_keys(files).select(
        "path", "arrived_at", "aircraft_id", "day", F.split("content", "\n").alias("pieces")
    )
    parsed = keyed.select(
        "path",
        "arrived_at",
        "aircraft_id",
        "day",
        F.transform(F.transform(_kept_pieces(F.col("pieces"), rule), texts), reading).alias("readings"),
    )
    # The summary is produced by a generator over the parsed column: filters on
    # it stay above the generator, so the per-reading parsing below runs once
    # per file instead of once more for every filter that mentions it.
    bad_line = F.get(F.filter("readings", lambda r: r["value"].isNull()), 0)["line_no"]
    summary = F.struct(
        F.col("readings").alias("readings"),
        F.size("readings").alias("n"),
        F.aggregate("readings", F.lit(0.0), lambda acc, r: acc + r["value"]).alias("total"),
        bad_line.alias("bad_line"),
    )
    summarised = parsed.select("path", "arrived_at", "aircraft_id", "day", F.inline(F.array(summary)))
    reason = (
        F.when(F.col("day").isNull(), F.lit(BAD_DAY))
        .when(F.col("n") == 0, F.lit(NO_READINGS))
        .when(F.col("bad_line").isNotNull(), F.lit(BAD_VALUE))
    )
    return summarised.withColumn("reason", reason)


def good_files(files: DataFrame, rule: str = DEFAULT_RULE, with_ts: bool = False,
               on_invalid: str = "drop") -> DataFrame:
    """Files that contribute readings under ``rule``.

    An impossible day or an unreadable reading sets the file aside
    (``on_invalid="drop"``, see :func:`sensor_file_quarantine`) or fails the
    job (``on_invalid="error"``). Files without kept readings contribute
    nothing either way.
    """
    parsed = parse_files(files, rule, with_ts)
    if on_invalid == "error":
        broken = F.col("reason").isin(BAD_DAY, BAD_VALUE)
        parsed = parsed.withColumn(
            "reason",
            F.when(broken, F.raise_error(F.concat(F.lit("unreadable sensor file ("), F.col("reason"),
                                                  F.lit("): "), F.col("path")))).otherwise(F.col("reason")),
        )
    elif on_invalid != "drop":
        raise ValueError(f"on_invalid must be 'drop' or 'error', not {on_invalid!r}")
    return parsed.where(F.col("reason").isNull())


def sensor_readings(files: DataFrame, rule: str = DEFAULT_RULE, with_ts: bool = False) -> DataFrame:
    """One row per kept reading of each good file: ``path, line_no, aircraft_id, day, value``.

    ``line_no`` counts LF pieces from 0 (the header). With ``with_ts`` the
    reading's own timestamp (first field) is added as ``ts``.
    """
    cols = ["path", "r.line_no", "aircraft_id", "day"]
    if with_ts:
        cols.append("r.ts")
    cols.append("r.value")
    return (
        good_files(files, rule, with_ts)
        .select("path", "aircraft_id", "day", F.explode("readings").alias("r"))
        .select(*cols)
    )


def sensor_file_quarantine(files: DataFrame) -> DataFrame:
    """Files that contribute no reading under the default rule, with the reason.

    ``reason`` is the first that applies of ``bad_day``, ``no_readings`` and
    ``bad_value``; ``bad_line`` is the position of the first unreadable piece
    for ``bad_value`` and null otherwise.
    """
    return quarantine_of_parsed(parse_files(files, DEFAULT_RULE))


def quarantine_of_parsed(parsed: DataFrame) -> DataFrame:
    """Quarantine rows from already parsed files (see :func:`parse_files`)."""
    return (
        parsed
        .where(F.col("reason").isNotNull())
        .select(
            "path",
            "reason",
            F.when(F.col("reason") == BAD_VALUE, F.col("bad_line")).cast("int").alias("bad_line"),
        )
    )


def file_sensor_mean(files: DataFrame, rule: str = DEFAULT_RULE) -> DataFrame:
    """Mean and count of each good file's kept readings (narrow, no shuffle)."""
    return good_files(files, rule).select(
        "path",
        "aircraft_id",
        "day",
        (F.col("total") / F.col("n")).alias("mean"),
        F.col("n").cast("long").alias("n"),
    )


def daily_sensor_mean(files: DataFrame, rule: str = DEFAULT_RULE, on_invalid: str = "drop") -> DataFrame:
    """Mean reading of each aircraft-day over all its good files.

    Files weigh by their reading counts: ``SensorAVG`` is the sum of all kept
    values over their number. The grouping works on per-file ``(total, n)``
    partials, so the shuffle moves one small row per file and Spark merges
    them map-side first. Readings dated on another day still count for the
    day in the file name.
    """
    return daily_mean_of_good(good_files(files, rule, on_invalid=on_invalid))


def daily_mean_of_good(good: DataFrame) -> DataFrame:
    """Aircraft-day means from already parsed good files (see :func:`parse_files`)."""
    return (
        good.groupBy("aircraft_id", "day")
        .agg(
            F.sum("total").alias("total"),
            F.sum("n").alias("n_readings"),
            F.count(F.lit(1)).alias("n_files"),
        )
        .select(
            "aircraft_id",
            "day",
            (F.col("total") / F.col("n_readings")).alias("SensorAVG"),
            F.col("n_readings").cast("long").alias("n_readings"),
            F.col("n_files").cast("int").alias("n_files"),
        )
    )


def off_day_readings(files: DataFrame) -> DataFrame:
    """Aircraft-days with kept readings whose own timestamp lies on another date.

    ``off_day`` counts such readings, ``total`` all kept readings of the
    aircraft-day, ``first_off_ts`` the earliest off-day timestamp. Readings
    with an unreadable timestamp are not off-day.
    """
    readings = good_files(files, DEFAULT_RULE, with_ts=True).select(
        "aircraft_id",
        "day",
        F.size(F.filter("readings", lambda r: F.to_date(r["ts"]) != F.col("day"))).alias("off"),
        F.array_min(
            F.transform(
                F.filter("readings", lambda r: F.to_date(r["ts"]) != F.col("day")), lambda r: r["ts"]
            )
        ).alias("first_off"),
        "n",
    )
    return (
        readings.groupBy("aircraft_id", "day")
        .agg(
            F.sum("off").alias("off_day"),
            F.sum("n").alias("total"),
            F.min("first_off").alias("first_off_ts"),
        )
        .where(F.col("off_day") > 0)
        .select(
            "aircraft_id",
            "day",
            F.col("off_day").cast("long").alias("off_day"),
            F.col("total").cast("long").alias("total"),
            F.col("first_off_ts").cast("timestamp_ntz").alias("first_off_ts"),
        )
    )


def late_sensor_files(files: DataFrame) -> DataFrame:
    """Files that landed at or after the midnight that starts flight day + 2.

    ``days_late`` is the whole number of days from the midnight that starts
    day + 1 to ``arrived_at``, rounded down. Files with an impossible day are
    left out.
    """
    keyed = with_file_keys(files).select("path", "aircraft_id", "day", "arrived_at")
    days_late = F.datediff(F.to_date("arrived_at"), F.date_add("day", 1))
    return (
        keyed.where(F.col("day").isNotNull())
        .withColumn("days_late", days_late.cast("int"))
        .where(F.col("days_late") >= 1)
    )


# Percentiles asked of each group's sketch; the one used is chosen from the
# group's exact count (see nearest_rank_quantiles).
QUANTILE_GRID = 400


def nearest_rank_quantiles(grouped, value: str, qs: list[float], names: list[str], accuracy: int = 10_000):
    """Aggregate ``n`` and, for each q, a reading whose rank is nearest to q*n.

    ``percentile_approx`` at percentage p returns the value of rank
    ceil(p*n), within n/accuracy. One sketch per group is asked for a grid of
    percentages; with the exact count known after the merge, each q takes
    the grid point at the middle of the ranks that round to q*n. Groups of
    up to 200 readings thus get the nearest rank, larger ones stay within
    n/800 of it. The sketch merges map-side, so a group holding a large share
    of the rows is never gathered in one task.
    """
    grid = [k / QUANTILE_GRID for k in range(1, QUANTILE_GRID + 1)]
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, grid, accuracy).alias("_grid")
    )
    picks = []
    for q, name in zip(qs, names):
        target = F.least(F.greatest(F.round(F.col("n") * q), F.lit(1)), F.col("n"))
        k = F.round((target - 0.5) / F.col("n") * QUANTILE_GRID).cast("int")
        index = F.least(F.greatest(k, F.lit(1)), F.lit(QUANTILE_GRID))
        picks.append(F.element_at("_grid", index).alias(name))
    return agg, picks


def approx_sensor_quantiles(files: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each aircraft's kept readings, with the exact count.

    Each quartile is a reading whose rank (readings below or equal) is the
    nearest to q*n that the sketch resolves; see :func:`nearest_rank_quantiles`.
    """
    agg, picks = nearest_rank_quantiles(
        sensor_readings(files).groupBy("aircraft_id"), "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], accuracy
    )
    return agg.select("aircraft_id", F.col("n").cast("long").alias("n"), *picks)


def approx_fleet_reading_quantiles(files: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of kept readings per month of the file day."""
    agg, picks = nearest_rank_quantiles(
        sensor_readings(files).groupBy(month_start("day").alias("month")), "value", [0.05, 0.5, 0.95],
        ["p05", "p50", "p95"], accuracy,
    )
    return agg.select("month", F.col("n").cast("long").alias("n"), *picks)


def approx_aircraft_days_per_month(files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct aircraft-days with kept readings per month, and the exact file count.

    HyperLogLog++ sketches merge map-side, so the estimate costs one small
    row per task and month regardless of how many files a month holds.
    """
    return (
        good_files(files)
        .groupBy(month_start("day").alias("month"))
        .agg(
            F.approx_count_distinct(F.struct("aircraft_id", "day"), rsd).alias("estimate"),
            F.count(F.lit(1)).alias("files"),
        )
        .select(
            "month",
            F.col("estimate").cast("long").alias("estimate"),
            F.col("files").cast("long").alias("files"),
        )
    )


def sensor_gaps(files: DataFrame, threshold_seconds: float = 300.0) -> DataFrame:
    """Per aircraft-day: how often consecutive kept readings lie further apart than a threshold.

    Readings are normally five minutes apart; a longer gap inside a file
    means lost data that lowers the trust in that day's mean. Gaps are taken
    between consecutive kept readings of each good file (default rule) whose
    timestamps both read; ``pairs`` counts those, ``long_gaps`` the pairs
    more than ``threshold_seconds`` apart, ``max_gap_s`` the longest gap.
    The gaps are computed inside each file's row; only the per-day totals
    group.
    """
    def gap(a: Column, b: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", a, b) / F.lit(1_000_000.0)

    per_file = good_files(files, DEFAULT_RULE, with_ts=True).select(
        "aircraft_id",
        "day",
        F.transform("readings", lambda r: r["ts"]).alias("ts"),
    )
    n = F.size("ts")
    gaps = F.filter(
        F.zip_with(
            F.slice("ts", 1, F.greatest(n - 1, F.lit(0))),
            F.slice("ts", 2, F.greatest(n - 1, F.lit(0))),
            gap,
        ),
        lambda g: g.isNotNull(),
    )
    summarised = per_file.select("aircraft_id", "day", gaps.alias("gaps")).select(
        "aircraft_id",
        "day",
        F.size("gaps").alias("pairs"),
        F.size(F.filter("gaps", lambda g: g > threshold_seconds)).alias("long"),
        F.array_max("gaps").alias("max_gap"),
    )
    return summarised.groupBy("aircraft_id", "day").agg(
        F.count(F.lit(1)).cast("int").alias("files"),
        F.sum("pairs").cast("long").alias("pairs"),
        F.sum("long").cast("long").alias("long_gaps"),
        F.max("max_gap").alias("max_gap_s"),
    )
