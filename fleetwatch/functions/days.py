"""Day parsing for the ``ddmmyy`` texts carried by file names and requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch.settings import CENTURY_PIVOT


def parse_ddmmyy(text: Column | str) -> Column:
    """Read exactly six ASCII digits ``ddmmyy`` as a date, else null.

    Two-digit years 00-68 are 20yy and 69-99 are 19yy. Anything that is not
    six digits (padding, other formats, empty text, null) or that names no
    calendar day (``310217``) gives null. The century is prefixed before
    parsing because Spark's ``yy`` pattern would read 69-99 as 20yy.
    """
    t = F.col(text) if isinstance(text, str) else text
    yy = F.substring(t, 5, 2)
    century = F.when(yy.cast("int") <= CENTURY_PIVOT, F.lit("20")).otherwise(F.lit("19"))
    full = F.concat(F.substring(t, 1, 4), century, yy)
    return F.when(t.rlike(r"\A[0-9]{6}\z"), F.try_to_date(full, "ddMMyyyy"))


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of ``day``."""
    d = F.col(day) if isinstance(day, str) else day
    return F.trunc(d, "month")
