"""Typed-day parsing agrees with an independent SQL reading over many generated texts."""

from __future__ import annotations

import random

import duckdb

from fleetwatch.functions.days import parse_ddmmyy
from fleetwatch.plans.sql_fragments import parse_ddmmyy_sql


def test_ddmmyy_parsing_matches_sql(spark):
    rng = random.Random(11)
    digits = "0123456789"
    texts = ["290200", "290268", "290269", "310217", "010168", "010169", "000000", "311299", "1a0216",
             " 10216", "10216", "0102160", "", "01/02/16"]
    for _ in range(3000):
        d, m = rng.randint(0, 35), rng.randint(0, 14)
        texts.append(f"{d:02d}{m:02d}{rng.choice(digits)}{rng.choice(digits)}")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", parse_ddmmyy("t").alias("d")).collect()}
    con = duckdb.connect()
    con.register("texts", df.toPandas())
    want = dict(con.sql(f"SELECT t, {parse_ddmmyy_sql('t')} FROM texts").fetchall())
    assert got == want


def test_line_breaks_and_padding_are_no_days(spark):
    texts = ["010117", "010117\n", "010117\r", " 010117", "310217", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_ddmmyy("t").alias("d")).collect()
    assert [str(r.d) for r in rows] == ["2017-01-01"] + ["None"] * 6
