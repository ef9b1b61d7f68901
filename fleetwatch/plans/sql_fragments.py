"""Shared DuckDB SQL fragments for the jobs' ``*_SQL`` constants.

Each constant states in plain SQL what its job returns, over views named
after the source tables. Tests run them in DuckDB and compare the results
with the Spark jobs. They restate the rules independently: numbers are read
with DuckDB's own ``TRY_CAST`` and days with ``strptime``.
"""

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def parse_ddmmyy_sql(text: str) -> str:
    """DuckDB expression reading six digits ``ddmmyy`` as a date (00-68 -> 20yy)."""
    return (
        f"CASE WHEN regexp_full_match(coalesce({text}, ''), '[0-9]{{6}}') THEN "
        f"try_strptime(substr({text}, 1, 4) || CASE WHEN CAST(substr({text}, 5, 2) AS INT) <= 68 "
        f"THEN '20' ELSE '19' END || substr({text}, 5, 2), '%d%m%Y')::DATE END"
    )


# One row per sensor file with its name keys and its LF pieces.
SENSOR_FILES_CTE = f"""
sf_named AS (
  SELECT path, content, arrived_at,
         regexp_extract(path, '[^/]*$') AS file_name
  FROM sensor_files
),
sf_keyed AS (
  SELECT *, right(left(file_name, greatest(length(file_name) - 4, 0)), 26) AS stem
  FROM sf_named
),
sf_files AS (
  SELECT path, content, arrived_at, file_name, stem,
         left(stem, 6) AS day_text,
         {parse_ddmmyy_sql('left(stem, 6)')} AS day,
         right(stem, 6) AS aircraft_id,
         string_split(content, chr(10)) AS pieces
  FROM sf_keyed
)"""


def kept_readings_cte(all_lines: bool = False) -> str:
    """CTEs ``sf_pieces`` (every kept piece with its value) and ``sf_good`` (readable files).

    Default rule: pieces 1 .. n-3 of the LF split (header, last piece and the
    one before dropped). All-lines rule: every non-blank piece after the first.
    """
    if all_lines:
        pieces = f"""
sf_idx AS (
  SELECT path, aircraft_id, day, arrived_at, pieces, unnest(range(1, len(pieces))) AS line_no FROM sf_files
),
sf_pieces AS (
  SELECT path, aircraft_id, day, arrived_at, line_no, pieces[line_no + 1] AS piece,
         TRY_CAST(trim(split_part(pieces[line_no + 1], ';', 3), {WS}) AS DOUBLE) AS value
  FROM sf_idx WHERE trim(pieces[line_no + 1], {WS}) <> ''
)"""
    else:
        pieces = f"""
sf_idx AS (
  SELECT path, aircraft_id, day, arrived_at, pieces, unnest(range(1, len(pieces) - 2)) AS line_no FROM sf_files
),
sf_pieces AS (
  SELECT path, aircraft_id, day, arrived_at, line_no, pieces[line_no + 1] AS piece,
         TRY_CAST(trim(split_part(pieces[line_no + 1], ';', 3), {WS}) AS DOUBLE) AS value
  FROM sf_idx
)"""
    return SENSOR_FILES_CTE + "," + pieces + """,
sf_good AS (
  SELECT path FROM sf_pieces WHERE day IS NOT NULL GROUP BY path HAVING count(*) = count(value)
),
sf_readings AS (
  SELECT p.path, p.line_no, p.aircraft_id, p.day, p.piece, p.value
  FROM sf_pieces p JOIN sf_good g USING (path)
),
sf_daily AS (
  SELECT aircraft_id, day, sum(value) / count(*) AS SensorAVG,
         count(*) AS n_readings, count(DISTINCT path) AS n_files
  FROM sf_readings GROUP BY aircraft_id, day
)"""


QUALIFYING_CTE = """
qualifying AS (
  SELECT interruption_id, aircraftregistration AS aircraft_id, CAST(starttime AS DATE) AS event_day, reported_at
  FROM operation_interruption
  WHERE subsystem = '3453' AND kind IN ('Delay', 'Safety', 'AircraftOnGround') AND starttime IS NOT NULL
),
marks AS (
  SELECT aircraft_id, CAST(event_day - CAST(o AS INTEGER) AS DATE) AS day, CAST(o AS INTEGER) AS "offset"
  FROM qualifying, range(0, 7) t(o)
),
mark_counts AS (
  SELECT aircraft_id, day, count(*) AS n_marks FROM marks GROUP BY aircraft_id, day
)"""

KPIS_CTE = """
kpis AS (
  SELECT aircraftid AS aircraft_id, timeid AS day, CAST(flighthours AS DOUBLE) AS FH,
         CAST(trunc(flightcycles) AS INT) AS FC, CAST(trunc(delayedminutes) AS INT) AS DM, loaded_at
  FROM aircraft_utilization
  WHERE flighthours IS NOT NULL AND flightcycles IS NOT NULL AND delayedminutes IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


FEATS_CTE = """
feats AS (
  SELECT k.aircraft_id, k.day, k.FH, k.FC, k.DM, s.SensorAVG
  FROM kpis k JOIN sf_daily s ON k.aircraft_id = s.aircraft_id AND k.day = s.day
)"""


def matrix_ctes(all_lines: bool = False, one_row_per_key: bool = False) -> str:
    """``WITH`` clause ending in ``tm``, the labelled matrix (features joined to horizon marks)."""
    if one_row_per_key:
        body = """
tm AS (
  SELECT f.aircraft_id, f.day, f.FH, f.FC, f.DM, f.SensorAVG,
         CASE WHEN m.n_marks IS NOT NULL THEN 'Maintenance' ELSE 'NoMaintenance' END AS Label
  FROM feats f LEFT JOIN mark_counts m ON f.aircraft_id = m.aircraft_id AND f.day = m.day
)"""
    else:
        body = """
tm AS (
  SELECT f.aircraft_id, f.day, f.FH, f.FC, f.DM, f.SensorAVG,
         CASE WHEN m.aircraft_id IS NOT NULL THEN 'Maintenance' ELSE 'NoMaintenance' END AS Label
  FROM feats f LEFT JOIN marks m ON f.aircraft_id = m.aircraft_id AND f.day = m.day
)"""
    return with_ctes(kept_readings_cte(all_lines), QUALIFYING_CTE, KPIS_CTE, FEATS_CTE, body)


def matrix_sql(all_lines: bool = False, one_row_per_key: bool = False) -> str:
    """The labelled matrix with its keys."""
    return matrix_ctes(all_lines, one_row_per_key) + "SELECT * FROM tm\n"
