"""Exact quantiles: the sort and bracket methods agree with the in-memory aggregate and with pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import cellcast.operators.quantiles as quantiles
from cellcast.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _rows():
    rng = np.random.default_rng(11)
    rows = [("hot" if i % 3 else None, float(rng.random()) if i % 17 else None) for i in range(3000)]
    # Heavy ties: most of the group is one value, plus a spread tail.
    rows += [("tied", 7.0)] * 1500 + [("tied", float(x)) for x in rng.integers(0, 20, 300)]
    rows += [("one", 0.5), ("ties", 1.0), ("ties", 1.0), ("ties", 2.0), ("neg", -0.0), ("neg", 0.0), ("neg", -3.5)]
    return rows


def _check(spark, method):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: tuple(r)[1:] for r in exact_quantiles(df, ["g"], "v", PROBS, method=method).collect()}
    by_mem = {r["g"]: tuple(r)[1:] for r in exact_quantiles(df, ["g"], "v", PROBS, method="memory").collect()}
    assert got.keys() == by_mem.keys()
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna(subset=["v"])
    for g, qs in got.items():
        assert qs == pytest.approx(by_mem[g])
        vals = pdf[pdf["g"].isna()]["v"] if g is None else pdf[pdf["g"] == g]["v"]
        assert qs == pytest.approx(tuple(vals.quantile(PROBS)))


def test_sort_matches_memory_and_pandas(spark):
    _check(spark, "sort")


def _record_full_sorts(monkeypatch) -> set:
    """Records the groups whose quantiles come from the full sort."""
    groups = set()
    full_sort = quantiles._sorted

    def recorded(pairs, probs):
        groups.update(r["g"]["g"] for r in pairs.select(F.col("__g").alias("g")).distinct().collect())
        return full_sort(pairs, probs)
    monkeypatch.setattr(quantiles, "_sorted", recorded)
    return groups


def test_bracket_matches_memory_and_pandas(spark, monkeypatch):
    # A coarse summary makes the brackets hold only part of each group, so the bracketed pick
    # (not the fallback) is what runs.
    monkeypatch.setattr(quantiles, "BRACKET_ACCURACY", 100)
    sorted_groups = _record_full_sorts(monkeypatch)
    _check(spark, "bracket")
    # Only groups too small for the margin to span a rank are sorted whole.
    assert sorted_groups <= {"one", "ties", "neg"}


def test_bracket_falls_back_when_ranks_miss(spark, monkeypatch):
    # Zero-width brackets around approximate values cannot hold every wanted rank, so some
    # groups take the full sort while the others keep their bracketed pick.
    monkeypatch.setattr(quantiles, "BRACKET_ACCURACY", 20)
    monkeypatch.setattr(quantiles, "BRACKET_MARGIN", 0.0)
    sorted_groups = _record_full_sorts(monkeypatch)
    _check(spark, "bracket")
    assert sorted_groups


@pytest.mark.parametrize("method", ["sort", "bracket", "auto"])
def test_no_groups_and_empty(spark, method):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    r = exact_quantiles(df, [], "v", [0.25, 0.5, 0.75], method=method).first()
    assert tuple(r) == (1.75, 2.5, 4.75)
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(empty, [], "v", [0.5], method=method).count() == 0


@pytest.mark.parametrize("method", ["memory", "sort", "bracket", "auto"])
def test_moments_match_pandas(spark, method):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    out = exact_quantiles(df, ["g"], "v", [0.5], ["median"], method=method, moments=True).collect()
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna(subset=["v"])
    assert len(out) == pdf["g"].fillna("<null>").nunique()
    for r in out:
        vals = pdf[pdf["g"].isna()]["v"] if r["g"] is None else pdf[pdf["g"] == r["g"]]["v"]
        assert r["count"] == len(vals) and r["median"] == pytest.approx(vals.median())
        assert r["mean"] == pytest.approx(vals.mean()) and r["min"] == vals.min() and r["max"] == vals.max()
        if len(vals) >= 2:
            assert r["std"] == pytest.approx(vals.std())
