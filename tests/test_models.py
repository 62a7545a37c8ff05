"""Model families, metrics, training, bundles and scoring on the smallest table folder."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellcast.operators import features as fe
from cellcast.operators import models as md
from cellcast.plans import modeling
from cellcast.sources.tables import observations


def test_metrics_example(spark):
    df = spark.createDataFrame([(0.0, -0.1), (0.2, 0.3), (0.4, 0.4), (1.0, 1.2)], "demand double, p double")
    r = md.regression_metrics(df.withColumn("prediction", F.least(F.greatest("p", F.lit(0.0)), F.lit(1.0)))).first()
    assert r["RMSE"] == pytest.approx(0.05) and r["MAE"] == pytest.approx(0.025)
    assert r["R2"] == pytest.approx(0.982143, abs=1e-6)
    const = spark.createDataFrame([(0.3, 0.3), (0.3, 0.3)], "demand double, prediction double")
    assert md.regression_metrics(const).first()["R2"] == 1.0
    off = spark.createDataFrame([(0.3, 0.2), (0.3, 0.3)], "demand double, prediction double")
    assert md.regression_metrics(off).first()["R2"] == 0.0


def test_linear_matches_min_norm_least_squares(spark, sf0001):
    got = modeling.linear_regression_job(spark, sf0001).orderBy("Index").toPandas()
    obs = observations(spark, sf0001)
    state = fe.fit_features(obs.filter("day = 48"))
    tr = state.transform(obs.filter("day = 48"), keep=("Index", "demand")).toPandas()
    va = state.transform(obs.filter("day = 49"), keep=("Index", "demand")).toPandas().sort_values("Index", kind="stable")
    cols = list(fe.FEATURE_COLUMNS)
    x, y = tr[cols].to_numpy(float), tr["demand"].to_numpy(float)
    mu, ybar = x.mean(axis=0), y.mean()
    coef, *_ = np.linalg.lstsq(x - mu, y - ybar, rcond=None)
    pred = np.clip((va[cols].to_numpy(float) - mu) @ coef + ybar, 0, 1)
    ours = got.sort_values("Index", kind="stable")["prediction"].to_numpy()
    assert len(ours) == len(pred)
    assert np.allclose(np.sort(ours), np.sort(pred), atol=1e-6)
    baseline = np.sqrt(np.mean((va["demand"].to_numpy() - ybar) ** 2))
    assert np.sqrt(np.mean((ours - got.sort_values("Index", kind="stable")["demand"].to_numpy()) ** 2)) < baseline


def test_tree_importance_sums_to_one(spark, sf0001):
    obs = observations(spark, sf0001)
    state = fe.fit_features(obs.filter("day = 48"))
    data = md.assemble(state.transform(obs.filter("day = 48"), keep=("demand",)))
    model = md.make_estimator("forest", {"trees": 5, "depth": 4}).fit(data)
    imp = modeling.importance_table(spark, model).collect()
    assert sum(r["Importance"] for r in imp) == pytest.approx(1.0)
    assert all(r["Importance"] >= 0 for r in imp)


def test_memory_settings_parse():
    assert md._memory_mb("1g") == 1024 and md._memory_mb("512m") == 512
    assert md._memory_mb("2048") == 2048 and md._memory_mb("16G") == 16384 and md._memory_mb("1gb") == 1024


def test_tree_budget_and_spread(spark):
    budget = md.tree_task_memory_mb(spark)
    assert md.TREE_TASK_MEMORY_MIN_MB <= budget <= md.TREE_TASK_MEMORY_MAX_MB
    one = spark.range(100).coalesce(1)
    spread = md.spread(one)
    assert spread.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread.collect()) == list(range(100))
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism + 3)
    assert md.spread(wide).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism + 3
    assert md.make_estimator("forest", {}, task_memory_mb=40).getMaxMemoryInMB() == 40


def test_one_boosted_fit_serves_shorter_ones(spark, sf0001):
    obs = observations(spark, sf0001).filter("day = 48")
    state = fe.fit_features(obs)
    folded = state.transform(obs, keep=("Index", "demand")).withColumn("fold", F.pmod(F.xxhash64("Index"), F.lit(2)).cast("int"))
    data = md.assemble(folded).coalesce(2).cache()
    grid = {"rounds": [3, 6], "depth": [2], "rate": [0.1, 0.5], "rows": [0.8]}
    assert len(md.shared_fits("boosted_depth", md.grid_candidates(grid))) == 2
    found = md.cross_validate("boosted_depth", data, grid, 2)
    for candidate, error in zip(found.candidates, found.cv_mse, strict=True):
        own = []
        for fold in (0, 1):
            model = md.make_estimator("boosted_depth", candidate).fit(data.where(f"fold != {fold}"))
            assert model.treeWeights == [1.0] + [candidate["rate"] / 2] * candidate["rounds"]
            own.append(model.transform(data.where(f"fold = {fold}")).agg(F.avg((F.col("prediction") - F.col("demand")) ** 2)).first()[0])
        assert error == pytest.approx(sum(own) / 2, rel=1e-9)
    assert found.model.getNumTrees == found.candidates[found.best_index]["rounds"] + 1


def test_full_grids_need_far_fewer_fits(spark):
    candidates = {family: md.grid_candidates(grid) for family, grid in md.FULL_GRIDS.items()}
    assert sum(map(len, candidates.values())) == 194
    fits = {family: len(md.shared_fits(family, found)) for family, found in candidates.items()}
    assert fits == {"linear": 2, "forest": 12, "boosted_depth": 36, "boosted_leaves": 18}
