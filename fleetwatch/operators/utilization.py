"""Daily utilization facts: keyed KPIs, rejects, current versions and audits.

The warehouse table may hold exact repeats of a load and later correction
rows for the same aircraft-day; only ``loaded_at`` tells which is current.
All reductions here are hash aggregations with map-side partial aggregation,
so an aircraft-day (or an aircraft) with very many rows never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KPI_COLUMNS = ("flighthours", "flightcycles", "delayedminutes")
SOURCE_COLUMNS = ("aircraftid", "timeid", *KPI_COLUMNS, "loaded_at")


def _first_null_reason() -> F.Column:
    expr = None
    for c in KPI_COLUMNS:
        cond = F.col(c).isNull()
        expr = F.when(cond, F.lit(f"null_{c}")) if expr is None else expr.when(cond, F.lit(f"null_{c}"))
    return expr


def _all_kpis_present() -> F.Column:
    return F.col("flighthours").isNotNull() & F.col("flightcycles").isNotNull() & F.col("delayedminutes").isNotNull()


def keyed_kpis(util: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Rows with all three KPIs present as ``aircraft_id, day, FH, FC, DM, loaded_at``.

    FC and DM are integers; a fractional source value is truncated toward
    zero. Repeats and corrections are kept as they are. A row with a missing
    KPI is left out (``on_invalid="drop"``, see :func:`utilization_quarantine`)
    or fails the job (``on_invalid="error"``).
    """
    if on_invalid == "error":
        util = util.withColumn(
            "flighthours",
            F.when(_all_kpis_present(), F.col("flighthours")).otherwise(
                F.raise_error(F.concat(F.lit("utilization row with a null KPI: "), F.col("aircraftid"),
                                       F.lit(" "), F.col("timeid").cast("string")))
            ),
        )
    elif on_invalid != "drop":
        raise ValueError(f"on_invalid must be 'drop' or 'error', not {on_invalid!r}")
    return util.where(_all_kpis_present()).select(
        F.col("aircraftid").alias("aircraft_id"),
        F.col("timeid").alias("day"),
        F.col("flighthours").cast("double").alias("FH"),
        F.col("flightcycles").cast("int").alias("FC"),
        F.col("delayedminutes").cast("int").alias("DM"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
    )


def utilization_quarantine(util: DataFrame) -> DataFrame:
    """Rows that cannot feed features, with the first null KPI as ``reason``."""
    return util.where(~_all_kpis_present()).select(*SOURCE_COLUMNS, _first_null_reason().alias("reason"))


def _version_rank() -> F.Column:
    """Ordering of rows of one key: the greatest wins.

    Latest ``loaded_at`` first; among rows loaded together, the one with the
    most KPIs present, then the greatest flighthours, flightcycles and
    delayedminutes (Spark orders nulls lowest inside a struct).
    """
    present = sum(F.col(c).isNotNull().cast("int") for c in KPI_COLUMNS)
    return F.struct(
        F.col("loaded_at").alias("loaded_at"),
        present.alias("present"),
        *(F.col(c).alias(c) for c in KPI_COLUMNS),
    )


def current_utilization(util: DataFrame) -> DataFrame:
    """The current version of each aircraft-day, with the number of distinct versions.

    Exact repeats are collapsed first (a partial aggregation on all columns),
    then each key keeps its greatest version by :func:`_version_rank`. The
    result depends only on the set of rows, never on their order or batching,
    so merging the same load twice changes nothing.
    """
    distinct_rows = util.select(*SOURCE_COLUMNS).groupBy(*SOURCE_COLUMNS).agg(F.lit(1).alias("_one"))
    best = distinct_rows.groupBy("aircraftid", "timeid").agg(
        F.max(_version_rank()).alias("best"),
        F.count(F.lit(1)).alias("versions"),
    )
    return best.select(
        "aircraftid",
        "timeid",
        *(F.col(f"best.{c}").alias(c) for c in KPI_COLUMNS),
        F.col("best.loaded_at").alias("loaded_at"),
        F.col("versions").cast("int").alias("versions"),
    )


def utilization_versions(util: DataFrame) -> DataFrame:
    """Aircraft-days loaded more than once, and how their values changed.

    ``rows`` counts all rows, ``distinct_rows`` the distinct ones; ``changed``
    is true when distinct rows differ in some KPI. ``fh_first`` and
    ``fh_last`` are the flighthours of the earliest and latest loaded row,
    ties between different rows going to the greater value (nulls lowest).
    """
    distinct_rows = util.select(*SOURCE_COLUMNS).groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    fh = F.col("flighthours")
    kpis = F.struct(*(F.col(c) for c in KPI_COLUMNS))
    # min picks the earliest load; within it, present values first, then the greatest.
    earliest = F.struct(F.col("loaded_at"), fh.isNull().alias("missing"), (-fh).alias("neg"), fh.alias("fh"))
    latest = F.struct(F.col("loaded_at"), fh.isNotNull().alias("present"), fh.alias("fh"))
    agg = distinct_rows.groupBy("aircraftid", "timeid").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.min(kpis).alias("kpi_lo"),
        F.max(kpis).alias("kpi_hi"),
        F.min(earliest).alias("first"),
        F.max(latest).alias("last"),
    )
    return agg.where(F.col("rows") > 1).select(
        "aircraftid",
        "timeid",
        F.col("rows").cast("long").alias("rows"),
        F.col("distinct_rows").cast("long").alias("distinct_rows"),
        "first_loaded",
        "last_loaded",
        (~F.col("kpi_lo").eqNullSafe(F.col("kpi_hi"))).alias("changed"),
        F.col("first.fh").alias("fh_first"),
        F.col("last.fh").alias("fh_last"),
    )
