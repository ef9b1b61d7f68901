"""Small hand-made inputs for the rule tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from fleetwatch import schemas

T0 = dt.datetime(2020, 1, 5, 8, 0, 0)


def sensor_file(name: str, values, day: str = "2020-01-02", terminated: bool = True, crlf: bool = False,
                folder: str = "landing/sensors") -> tuple:
    eol = "\r\n" if crlf else "\n"
    lines = ["date;series;value"] + [f"{day} 10:{i:02d}:00.000;eventData;{v}" for i, v in enumerate(values)]
    text = eol.join(lines) + (eol if terminated else "")
    return (f"{folder}/{name}", text, T0)


def files(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.SENSOR_FILES)


def utilization(spark, *rows):
    """Rows ``(aircraftid, 'yyyy-mm-dd', fh, fc, dm[, loaded_at])``."""
    full = []
    for r in rows:
        loaded = r[5] if len(r) > 5 else T0
        full.append((r[0], dt.date.fromisoformat(r[1]), r[2], r[3], r[4], loaded))
    return spark.createDataFrame(full, schemas.UTILIZATION)


def interruptions(spark, *rows):
    """Rows ``(id, registration, starttime, subsystem, kind[, reported_at])``."""
    full = []
    for r in rows:
        start = dt.datetime.fromisoformat(r[2]) if r[2] else None
        reported = r[5] if len(r) > 5 else T0
        full.append((r[0], r[1], start, r[3], r[4], 30, "ABC", None, reported))
    return spark.createDataFrame(full, schemas.INTERRUPTIONS)


def requests(spark, *rows):
    """Rows ``(id, aircraft, day_text)``."""
    return spark.createDataFrame([(r[0], r[1], r[2], T0) for r in rows], schemas.REQUESTS)
