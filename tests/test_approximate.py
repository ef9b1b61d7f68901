"""Approximate jobs against exact answers computed the slow way."""

from __future__ import annotations

from fleetwatch.plans import sensors
from tests.conftest import data_dir, duck


def assert_rank_close(rank: int, q: float, n: int, vals: list) -> None:
    """The rank lies within 1% of n of q*n, or is the nearest achievable rank when none does."""
    if abs(rank - q * n) <= 0.01 * n:
        return
    achievable = sorted({sum(1 for x in vals if x <= v) for v in vals})
    best = min(abs(r - q * n) for r in achievable)
    assert not any(abs(r - q * n) <= 0.01 * n for r in achievable)
    assert abs(rank - q * n) == best


def test_aircraft_days_per_month_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.month: (r.estimate, r.files) for r in sensors.approx_aircraft_days_per_month(spark, folder).collect()}
    exact = duck(folder).sql(
        sensors.SENSOR_READINGS_SQL.replace(
            "SELECT path, CAST(line_no AS INT) AS line_no, aircraft_id, day, value FROM sf_readings",
            "SELECT date_trunc('month', day)::DATE AS month, count(DISTINCT (aircraft_id, day)) AS days, "
            "count(DISTINCT path) AS files FROM sf_readings GROUP BY 1",
        )
    ).fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, days, files in exact:
        estimate, n_files = got[month]
        assert abs(estimate - days) <= 0.05 * days
        assert n_files == files


def test_fleet_percentiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    values = {}
    for r in sensors.sensor_readings(spark, folder).select("day", "value").collect():
        values.setdefault(r.day.replace(day=1), []).append(r.value)
    for row in sensors.approx_fleet_reading_quantiles(spark, folder).collect():
        vals = values[row.month]
        n = len(vals)
        assert row.n == n
        assert row.p05 <= row.p50 <= row.p95
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            rank = sum(1 for x in vals if x <= v)
            assert_rank_close(rank, q, n, vals)


def test_aircraft_quartiles_on_real_tables(spark):
    folder = data_dir("odd")
    values = {}
    for r in sensors.sensor_readings(spark, folder).select("aircraft_id", "value").collect():
        values.setdefault(r.aircraft_id, []).append(r.value)
    rows = sensors.approx_sensor_quantiles(spark, folder).collect()
    assert {r.aircraft_id for r in rows} == set(values)
    for row in rows:
        vals = values[row.aircraft_id]
        n = len(vals)
        assert row.n == n and row.q25 <= row.q50 <= row.q75
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            rank = sum(1 for x in vals if x <= v)
            assert_rank_close(rank, q, n, vals)
