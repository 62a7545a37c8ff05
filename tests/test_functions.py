"""Column functions on small hand-made rows: time rule, geohash centres, codes, rule score."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cellcast.functions import geohash as gh
from cellcast.functions.codes import code_of
from cellcast.functions.rules import clamp01, contribution_shares, demand_tier, rule_score
from cellcast.functions.timeslot import slot_columns

SLOTS = [
    ("0:0", 0, 0, 0.0, 1.0, 0),
    ("8:0", 8, 0, 0.866025, -0.5, 1),
    ("08:00", 8, 0, 0.866025, -0.5, 1),
    ("8:0:30", 8, 0, 0.866025, -0.5, 1),
    ("11:45", 11, 45, 0.065403, -0.997859, 1),
    ("13:45", 13, 45, -0.442289, -0.896873, 0),
    ("20:45", 20, 45, -0.751840, 0.659346, 1),
    ("21:0", 21, 0, -0.707107, 0.707107, 0),
    (None, 12, 0, 0.0, -1.0, 0),
    ("", 12, 0, 0.0, -1.0, 0),
    ("bad", 12, 0, 0.0, -1.0, 0),
    ("13", 12, 0, 0.0, -1.0, 0),
    ("13:xx", 12, 0, 0.0, -1.0, 0),
    (" 8 : 15 ", 8, 15, None, None, 1),
    ("25:99", 25, 99, None, None, 0),
]


def test_time_rule(spark):
    df = spark.createDataFrame([(s[0],) for s in SLOTS], "ts string")
    cols = slot_columns("ts")
    rows = df.select("ts", *[c.alias(n) for n, c in cols.items()]).collect()
    got = {r["ts"]: r for r in rows}
    for ts, hour, minute, sin, cos, rush in SLOTS:
        r = got[ts]
        assert (r["hour"], r["minute"], r["is_rush_hour"]) == (hour, minute, rush), ts
        assert r["time_of_day_fraction"] == pytest.approx(hour + minute / 60)
        if sin is not None:
            assert r["sin_time"] == pytest.approx(sin, abs=1e-6)
            assert r["cos_time"] == pytest.approx(cos, abs=1e-6)


CELLS = [
    ("qp02z1", -5.48492431640625, 90.6646728515625),
    ("QP02Z1", -5.48492431640625, 90.6646728515625),
    ("ezs42", 42.60498046875, -5.60302734375),
    ("s", 22.5, 22.5),
    ("000000", -89.99725341796875, -179.9945068359375),
    ("zzzzzz", 89.99725341796875, 179.9945068359375),
    (None, 12.9716, 77.5946),
    ("", 12.9716, 77.5946),
    ("qp0ail", 12.9716, 77.5946),
    ("qp02z1\n", 12.9716, 77.5946),
    ("qp02z1 ", 12.9716, 77.5946),
]


def _brute_centre(g: str):
    bits = "".join(format(gh.ALPHABET.index(c), "05b") for c in g.lower())
    lon, lat = bits[0::2], bits[1::2]

    def axis(b, low, span):
        v = int(b, 2) if b else 0
        return low + (v + 0.5) * span / 2 ** len(b)

    return axis(lat, -90.0, 180.0), axis(lon, -180.0, 360.0)


def test_geohash_centres(spark):
    df = spark.createDataFrame([(c[0],) for c in CELLS], "geohash string")
    got = {r["geohash"]: (r["latitude"], r["longitude"]) for r in gh.with_coordinates(df).collect()}
    for g, lat, lon in CELLS:
        assert got[g] == (lat, lon), g


def test_geohash_any_length_matches_bit_arithmetic(spark):
    texts = ["b", "bc", "zzzzzzzzzzzz", "0123456789bcdefghjkmnpqrstuvwxyz", "tdr1gk" * 20]
    df = spark.createDataFrame([(t,) for t in texts], "geohash string")
    got = {r["geohash"]: (r["latitude"], r["longitude"]) for r in gh.with_coordinates(df).collect()}
    for t in texts:
        lat, lon = _brute_centre(t)
        assert got[t][0] == pytest.approx(lat, abs=1e-12)
        assert got[t][1] == pytest.approx(lon, abs=1e-12)
    # the expression form agrees with the staged form
    lat, lon = gh.centre("geohash")
    for r in df.select("geohash", lat.alias("a"), lon.alias("b")).collect():
        assert (r["a"], r["b"]) == got[r["geohash"]]


def test_category_codes(spark):
    df = spark.createDataFrame([("Allowed", "Yes", "Foggy", "Street"), ("allowed", "yes", "Rainy", "Highway"),
                                (None, None, "Hail", " Street"), ("Not Allowed", "No", None, None)],
                               "lv string, lm string, w string, r string")
    rows = df.select(code_of("LargeVehicles", F.col("lv")).alias("lv"), code_of("Landmarks", F.col("lm")).alias("lm"),
                     code_of("Weather", F.col("w")).alias("w"), code_of("RoadType", F.col("r")).alias("r")).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1, 1), (0, 0, 2, 2), (0, 0, 4, 3), (0, 0, 4, 3)]


def test_rule_score_and_tier(spark):
    df = spark.createDataFrame([
        ("Residential", 1, "Sunny", "3:0", "No"), ("Residential", 2, "Sunny", "3:0", "No"),
        ("Highway", 5, "Rainy", "18:0", "Yes"), ("Highway", None, "Rainy", "18:0", "Yes"),
        ("Street", 60, "Foggy", "9:0", "Yes")],
        "RoadType string, NumberofLanes int, Weather string, timestamp string, Landmarks string")
    rows = df.select(rule_score().alias("d")).withColumn("t", demand_tier("d")).collect()
    assert [(r["d"], r["t"]) for r in rows] == [(0.045, "Low"), (0.06, "Moderate"), (0.285, "High"),
                                                (None, None), (1.0, "High")]


def test_tier_bands_and_clamp(spark):
    df = spark.createDataFrame([(0.05,), (0.15,), (0.0499,), (None,), (float("nan"),), (-0.2,), (1.5,)], "x double")
    rows = df.select(demand_tier("x").alias("t"), clamp01("x").alias("c")).collect()
    assert [r["t"] for r in rows[:4]] == ["Moderate", "High", "Low", None]
    assert [r["c"] for r in rows[3:]] == [None, None, 0.0, 1.0]


def test_contribution_shares(spark):
    df = spark.createDataFrame([("18:0", "Highway", "Rainy"), ("3:0", None, None)],
                               "timestamp string, RoadType string, Weather string")
    rows = df.select(*[c.alias(n) for n, c in contribution_shares().items()]).collect()
    assert [round(v, 6) for v in rows[0]] == [0.318182, 0.227273, 0.363636, 0.090909]
    assert math.isclose(sum(rows[1]), 1.0)
