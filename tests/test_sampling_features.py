"""Splits, samples, positions, folds and fitted feature state on small built rows and the
smallest table folder."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellcast.operators import features as fe
from cellcast.operators import sampling as sm
from cellcast.operators.models import fold_of
from cellcast.operators.positions import global_positions, positions_within
from cellcast.plans.features import cv_folds
from cellcast.sources.tables import observations


def test_random_split_stable_and_balanced(spark, sf001):
    obs = observations(spark, sf001, False)
    a = sm.random_split(obs)
    b = sm.random_split(obs.repartition(7))
    assert a.count() == obs.count()
    key = ["Index", "demand", "split"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    n = obs.count()
    share = a.filter("split = 'validation'").count() / n
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / n)
    for r in a.groupBy("day").agg(F.avg((F.col("split") == "validation").cast("double")).alias("s"),
                                  F.count(F.lit(1)).alias("n")).collect():
        assert abs(r["s"] - 0.2) <= 4 * math.sqrt(0.16 / r["n"])


def test_temporal_split_falls_back(spark):
    rows = [(i, 48, float(i) / 100) for i in range(200)]
    df = spark.createDataFrame(rows, "Index long, day int, demand double")
    out = sm.temporal_split(df)
    assert out.count() == 200 and out.filter("split = 'validation'").count() > 0


def _k(row):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in row)


def test_sample_n_is_exact_subset_and_stable(spark, sf0001):
    obs = observations(spark, sf0001, False)
    s1 = sm.sample_n(obs, 500).collect()
    s2 = sm.sample_n(obs.repartition(3), 500).collect()
    assert len(s1) == 500
    assert Counter(map(_k, s1)) == Counter(map(_k, s2))
    full = Counter(map(_k, obs.collect()))
    assert all(full[k] >= v for k, v in Counter(map(_k, s1)).items())
    assert sm.sample_n(obs, 10 ** 6).count() == obs.count()


def test_sample_n_large_path(spark, sf0001):
    obs = observations(spark, sf0001, False)
    got = sm.sample_n(obs, 2000).collect()
    assert len(got) == 2000
    assert Counter(map(_k, got)) == Counter(map(_k, sm.sample_n(obs, 2000).collect()))


def test_positions_within_groups(spark):
    rows = [("a", i) for i in range(1, 3000, 2)] + [("b", i) for i in (5, 9, 2000, 7000)]
    df = spark.createDataFrame(rows, "g string, k int")
    got = {(r["g"], r["k"]): r["position"] for r in positions_within(df, ["g"], "k", block=64).collect()}
    for g in ("a", "b"):
        keys = sorted(k for gg, k in rows if gg == g)
        assert [got[(g, k)] for k in keys] == list(range(len(keys)))


def test_global_positions_dense(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(1000)], "a int, b int").repartition(6)
    got = global_positions(df, ["a", "b"]).collect()
    assert sorted(r["position"] for r in got) == list(range(1000))
    ordered = sorted(got, key=lambda r: r["position"])
    assert [(r["a"], r["b"]) for r in ordered] == sorted((r["a"], r["b"]) for r in got)


@pytest.mark.parametrize("n,k", [(10, 3), (9, 3), (2, 3), (7, 2)])
def test_fold_layout(spark, n, k):
    df = spark.range(n).withColumn("fold", fold_of(F.col("id"), n, k))
    folds = [r["fold"] for r in df.orderBy("id").collect()]
    sizes = Counter(folds)
    q, r = divmod(n, k)
    assert folds == sorted(folds)
    assert [sizes.get(f, 0) for f in range(k)] == [q + 1] * r + [q] * (k - r)


def test_cv_folds_on_table(spark, sf0001):
    train = observations(spark, sf0001).filter("day = 48")
    out = cv_folds(train, 3).collect()
    assert sorted(r["position"] for r in out) == list(range(len(out)))


def test_fitted_state_small(spark):
    df = spark.createDataFrame([("A", 0.2, 1.0), ("A", 0.4, 2.0), ("B", 0.8, 3.0), (None, 1.0, 10.0), ("C", 0.5, None)],
                               "geohash string, demand double, Temperature double")
    df = df.filter("geohash IS NULL OR geohash != 'C'")
    enc = {r["geohash"]: r["geohash_encoded"] for r in fe.fit_target_encoding(df).collect()}
    assert enc["A"] == pytest.approx(0.55) and enc["B"] == pytest.approx(0.618182, abs=1e-6)
    assert None not in enc
    assert fe.global_mean(df) == pytest.approx(0.6)
    med = fe.fit_median_temperature(df).first()
    assert med["median_temperature"] == 2.5
    none = spark.createDataFrame([(None,), (None,)], "Temperature double")
    assert fe.fit_median_temperature(none).first()["median_temperature"] == 16.4


def test_category_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("c", None), (None, None), (None, None)],
                               "RoadType string, Weather string")
    r = fe.fit_category_modes(df).first()
    assert (r["road_mode"], r["weather_mode"]) == ("a", "Sunny")


def test_feature_table_shape(spark, sf0001):
    obs = observations(spark, sf0001)
    state = fe.fit_features(obs.filter("day = 48"))
    out = state.transform(obs.filter("day = 49"), keep=("Index",))
    assert out.columns == ["Index", *fe.FEATURE_COLUMNS]
    assert out.count() == obs.filter("day = 49").count()
    assert out.filter(" OR ".join(f"{c} IS NULL" for c in fe.FEATURE_COLUMNS)).count() == 0


def test_calendar_features(spark):
    df = spark.createDataFrame([(47,), (48,), (49,), (-1,)], "day int")
    rows = df.select(F.pmod("day", F.lit(7)).alias("w")).collect()
    assert [r["w"] for r in rows] == [5, 6, 0, 6]
