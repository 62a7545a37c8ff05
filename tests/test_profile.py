"""Profiles and analytics against brute-force NumPy and pandas versions on small built rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellcast.operators import analytics as an
from cellcast.operators import profile as pr


def test_describe_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "v double")
    r = pr.describe(df, ["v"]).first()
    assert r["count"] == 4 and r["mean"] == 4.0
    assert r["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (r["q25"], r["q50"], r["q75"], r["min"], r["max"]) == (1.75, 2.5, 4.75, 1.0, 10.0)


def test_duplicate_count_nulls_match(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    r = pr.duplicate_count(df).first()
    assert (r["rows"], r["duplicate_rows"]) == (3, 1)


def _np_hist(values, bins=50):
    v = np.asarray(values, dtype=float)
    mn, mx = v.min(), v.max()
    if mn == mx:
        mn, mx = mn - 0.5, mx + 0.5
    edges = np.array([mn + i * (mx - mn) / bins for i in range(bins)] + [mx])
    counts = [int(((v >= edges[i]) & (v < edges[i + 1])).sum()) for i in range(bins)]
    counts[-1] += int((v == edges[-1]).sum())
    return edges, counts


@pytest.mark.parametrize("values", [[0.0, 0.5, 1.0], [0.3] * 5, list(np.linspace(0, 1, 97)) + [0.02, 0.98]])
def test_histogram_matches_brute_force(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "demand double")
    rows = {(r["series"], r["bin"]): r for r in pr.histogram(df, "demand", 50).collect()}
    for series, vals in (("demand", values), ("log1p_demand", np.log1p(values))):
        edges, counts = _np_hist(vals)
        assert [rows[(series, i)]["count"] for i in range(50)] == counts
        assert rows[(series, 0)]["lower"] == pytest.approx(edges[0])
        assert rows[(series, 49)]["upper"] == pytest.approx(edges[-1])


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "demand double")
    rows = pr.histogram(df, "demand", 2).filter("series = 'demand'").orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 2]


def test_density_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.random(300), 3)
    df = spark.createDataFrame([(float(v),) for v in values], "demand double")
    got = {(r["series"], r["point"]): r for r in pr.density_curve(df, "demand", 200, 50).collect()}
    for series, v in (("demand", values), ("log1p_demand", np.log1p(values))):
        n = len(v)
        h = v.std(ddof=1) * n ** (-0.2)
        xs = v.min() + np.arange(200) * (v.max() - v.min()) / 199
        dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        w = (v.max() - v.min()) / 50
        for j in (0, 57, 199):
            assert got[(series, j)]["x"] == pytest.approx(xs[j])
            assert got[(series, j)]["density"] == pytest.approx(dens[j], rel=1e-9)
            assert got[(series, j)]["scaled"] == pytest.approx(dens[j] * n * w, rel=1e-9)


def test_density_is_whole_where_values_are_far_apart(spark):
    values = np.concatenate([np.arange(40_000) % 50 / 5_000, [0.5, 1.0]])
    df = spark.createDataFrame(pd.DataFrame({"demand": values}))
    got = sorted((r["point"], r["x"], r["density"]) for r in pr.density_curve(df).where("series = 'demand'").collect())
    h = values.std(ddof=1) * len(values) ** -0.2
    assert len(got) == 200 and got[60][2] == 0
    for _, x, density in got:
        full = np.exp(-0.5 * ((x - values) / h) ** 2).sum() / (len(values) * h * np.sqrt(2 * np.pi))
        assert density == pytest.approx(full, rel=1e-9, abs=1e-12)


def test_density_constant_gives_no_rows(spark):
    df = spark.createDataFrame([(0.2,), (0.2,)], "demand double")
    assert pr.density_curve(df).count() == 0


def test_correlation_pairwise_nulls_and_constants(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (None, 9.0, 5.0)],
                               "a double, b double, c double")
    got = {(r["var_a"], r["var_b"]): r["corr"] for r in an.correlation_matrix(df, ("a", "b", "c")).collect()}
    assert got[("a", "b")] == pytest.approx(0.5) and got[("b", "a")] == pytest.approx(0.5)
    assert got[("a", "a")] == 1.0
    assert got[("a", "c")] is None and got[("c", "c")] is None
    pdf = pd.DataFrame({"a": [1, 2, 3, None], "b": [1, 3, 2, 9]})
    assert got[("a", "b")] == pytest.approx(pdf.corr().loc["a", "b"])


def test_box_stats_against_pandas(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.random(200) ** 3) + [5.0, -2.0]
    cats = ["x" if i % 3 else "y" for i in range(len(vals))]
    df = spark.createDataFrame([(c, float(v), "s") for c, v in zip(cats, vals)], "RoadType string, demand double, Weather string")
    rows = {r["value"]: r for r in an.box_stats(df, ("RoadType",)).collect()}
    for cat in ("x", "y"):
        v = pd.Series([x for c, x in zip(cats, vals) if c == cat])
        q1, med, q3 = v.quantile([0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = v[(v >= lo) & (v <= hi)]
        r = rows[cat]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert (r["lower_whisker"], r["upper_whisker"]) == (inside.min(), inside.max())
        assert r["outliers"] == int(((v < lo) | (v > hi)).sum())


def test_bootstrap_interval_tolerance(spark, sf0001):
    from cellcast.sources.tables import observations
    obs = observations(spark, sf0001)
    boot = {r["NumberofLanes"]: r for r in an.bootstrap_interval(obs).collect()}
    normal = {r["NumberofLanes"]: r for r in an.mean_interval(obs).collect()}
    sd = {r["NumberofLanes"]: r for r in obs.groupBy("NumberofLanes").agg({"demand": "stddev_samp"}).collect()}
    for lanes, r in boot.items():
        n = normal[lanes]
        assert r["rows"] == n["rows"] and r["mean_demand"] == pytest.approx(n["mean_demand"])
        h = 1.96 * sd[lanes][1] / math.sqrt(r["rows"])
        assert r["lower"] <= r["mean_demand"] <= r["upper"]
        assert abs(r["lower"] - (r["mean_demand"] - h)) <= 0.25 * h
        assert abs(r["upper"] - (r["mean_demand"] + h)) <= 0.25 * h
    again = {r["NumberofLanes"]: (r["lower"], r["upper"]) for r in an.bootstrap_interval(obs.repartition(5)).collect()}
    for k, v in boot.items():
        assert again[k] == pytest.approx((v["lower"], v["upper"]), rel=1e-12)


def test_approx_quantiles_rank_bound(spark, sf0001):
    from cellcast.sources.tables import observations
    obs = observations(spark, sf0001)
    pdf = obs.select("demand", "Temperature").toPandas()
    for r in pr.approx_quantiles(obs, ["demand", "Temperature"]).collect():
        v = np.sort(pdf[r["column_name"]].dropna().to_numpy())
        n = len(v)
        assert r["count"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert q in set(v)
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_distinct_cells_within_tolerance(spark, sf001):
    from cellcast.sources.tables import observations, scoring_rows
    a, b = observations(spark, sf001), scoring_rows(spark, sf001)
    from pyspark.sql import functions as F
    exact = {r["day"]: r["n"] for r in a.select("day", "geohash").unionByName(b.select("day", "geohash"))
             .groupBy("day").agg(F.count_distinct("geohash").alias("n")).collect()}
    for r in an.approx_distinct_cells(a, b).collect():
        assert abs(r["cells"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_distinct_counts_keep_columns_apart(spark, capsys):
    df = spark.createDataFrame([(1, 0.5, "a"), (1, float("nan"), "A"), (2, None, None)], "i int, x double, t string")
    counts = pr.distinct_counts(df)
    assert {tuple(r) for r in counts.collect()} == {("i", 2), ("x", 1), ("t", 2)}
    counts.explain()
    assert "Expand" not in capsys.readouterr().out


def test_duplicates_are_sought_among_few_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(pr, "DUPLICATE_TASK_ROWS", 100)
    rows = spark.range(0, 900, 1, 1).select((F.col("id") % 600).alias("a"), F.when(F.col("id") % 2 == 0, 1).alias("b"))
    dealt, repartition = [], type(rows).repartition
    monkeypatch.setattr(type(rows), "repartition", lambda df, *args: dealt.append(args) or repartition(df, *args))
    assert pr.duplicate_count(rows).first().asDict() == {"rows": 900, "duplicate_rows": 300}
    assert dealt == [(9, "a", "b")]
