"""Trees grown on binned features."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from cellcast.operators import models as md
from cellcast.operators import trees


@pytest.fixture(scope="module")
def rows(spark):
    numbers = spark.range(3000).select(F.pmod(F.xxhash64("id"), F.lit(30)).alias("a"), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(7)).alias("b"),
                                       F.lit(48).alias("day"), (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1000)) / 5000).alias("noise"))
    labelled = numbers.withColumn("demand", F.col("noise") + F.when(F.col("a") > 11, F.col("b") / 10).otherwise(0.4))
    return md.assemble(labelled, ("day", "a", "b")).coalesce(1).cache()


def test_first_tree_is_the_greedy_one(spark, rows):
    tree = trees.BoostedTrees(labelCol="demand", maxIter=1, maxDepth=4, maxBins=64, minInstancesPerNode=20, seed=1).fit(rows)
    other = DecisionTreeRegressor(labelCol="demand", maxDepth=4, maxBins=64, minInstancesPerNode=20).fit(rows)
    both = other.transform(tree.transform(rows).withColumnRenamed("prediction", "ours"))
    assert both.where(F.abs(F.col("ours") - F.col("prediction")) > 1e-9).count() == 0
    assert tree.trees[0].featureImportances.toArray() == pytest.approx(other.featureImportances.toArray())
    assert tree.trees[0].numNodes == other.numNodes


def test_rounds_and_trees_lower_the_error(spark, rows):
    common = {"labelCol": "demand", "maxDepth": 3, "maxBins": 64, "seed": 1}
    boosted = trees.BoostedTrees(maxIter=trees.ROUNDS_KEPT + 5, stepSize=0.05, **common).fit(rows)
    errors = boosted.evaluateEachIteration(rows, "squared")
    assert all(b <= a + 1e-12 for a, b in zip(errors, errors[1:])) and errors[-1] < errors[0]
    forest = trees.Forest(numTrees=7, **common)
    first, again = (forest.fit(rows).transform(rows).agg(F.avg((F.col("prediction") - F.col("demand")) ** 2)).first()[0] for _ in range(2))
    assert first == again < rows.agg(F.var_pop("demand")).first()[0] / 2


def test_rows_of_one_partition_reach_all_slots_as_bytes(spark, rows):
    many = rows.crossJoin(spark.range(60)).coalesce(1)
    cuts, features, blocks = trees.binned(many, "features", "demand", 64, 1)
    sizes = blocks.map(lambda block: (block[1].nbytes, len(block[2]))).glom().collect()
    assert features == 3 and list(cuts) == [1, 2] and len(sizes) == spark.sparkContext.defaultParallelism
    assert sum(map(bool, sizes)) > 1 and sum(n for part in sizes for _, n in part) == 180_000
    assert all(size == 2 * n for part in sizes for size, n in part)
    blocks.unpersist()


def test_missing_numbers_are_refused(spark, rows):
    with pytest.raises(Exception, match="must be numbers"):
        trees.Forest(labelCol="demand", numTrees=1).fit(rows.withColumn("demand", F.lit(float("nan"))))


def test_cuts():
    assert trees.bin_cuts(np.array([3.0, 1.0, 1.0, 2.0]), 64).tolist() == [1.5, 2.5]
    assert trees.bin_cuts(np.ones(5), 64).tolist() == []
    assert 1 <= len(trees.bin_cuts(np.arange(1000.0), 64)) <= 63


def test_features_are_counted_together_as_far_as_bins_fit():
    groups = trees.together([64, 2, 63, 3, 5], 400)
    assert sorted(i for group in groups for i in group) == [0, 1, 2, 3, 4] and len(groups) == 2
    assert trees.together([64, 63], 10) == [[0], [1]]


def test_sums_of_a_level_and_places_of_rows():
    random = np.random.default_rng(3)
    sizes, rows = [40, 3, 7, 60], 5000
    bins = np.stack([random.integers(0, size, rows) for size in sizes]).astype(np.uint8)
    label, depth = random.random(rows), trees.TOP_LEVELS + 2
    inner, nodes = 2 ** depth - 1, 2 ** (depth + 1) - 1
    feature = random.integers(0, 4, nodes)
    cut = np.array([sizes[f] // 2 for f in feature])
    child = np.array([2 * i + 1 if i < inner else i for i in range(nodes)])
    expected = []
    for row in bins.T:
        node = 0
        while child[node] != node:
            node = child[node] + int(row[feature[node]] > cut[node])
        expected.append(node)
    path, still_open = (feature, cut, child, depth), np.arange(inner, nodes)
    assert trees.places(path, bins).tolist() == expected
    found = dict(trees._level_sums([(0, path, still_open)], sizes, lambda *_: None, 1.0, iter([((0, 0), bins, label)])))
    sums = np.concatenate([found[key][0] for key in sorted(found)], axis=2)
    for i, size in enumerate(sizes):
        for what, weights in enumerate((None, label)):
            cells = np.bincount((np.array(expected) - inner) * size + bins[i], weights, len(still_open) * size)
            assert np.allclose(sums[what, i, :, :size], cells.reshape(-1, size))


def test_smaller_forests_are_parts_of_the_largest(spark, rows):
    common = {"labelCol": "demand", "maxBins": 64, "seed": 1}
    sizes = [(2, 1), (3, 4), (5, 2)]
    for (n, depth), part in zip(sizes, trees.Forest(**common).fit_sizes(rows, sizes), strict=True):
        own = trees.Forest(numTrees=n, maxDepth=depth, **common).fit(rows)
        assert part.getNumTrees == n and part.totalNumNodes == own.totalNumNodes
        both = own.transform(part.transform(rows).withColumnRenamed("prediction", "part"))
        assert both.where(F.abs(F.col("part") - F.col("prediction")) > 1e-9).isEmpty()


def test_boosted_fits_share_the_trees_they_have_in_common(spark, rows, monkeypatch):
    common = {"labelCol": "demand", "maxDepth": 2, "maxBins": 64, "stepSize": 0.05, "seed": 1}
    grown, grow = [], trees.grow
    monkeypatch.setattr(trees, "grow", lambda *args: grown.append(1) or grow(*args))
    shared = md.BinnedRows()

    def fit(least: int, share: bool = True):
        estimator = trees.BoostedTrees(maxIter=3, minInstancesPerNode=least, **common)
        if share:
            shared.give(estimator, "all", rows)
        grown.clear()
        return estimator.fit(rows), len(grown)

    assert fit(1)[1] == 3
    assert fit(2)[1] == 0
    model, anew = fit(1400)  # the first trees have smaller nodes
    alone, _ = fit(1400, share=False)
    assert anew == 3 and model.toDebugString.split("\n")[1:] == alone.toDebugString.split("\n")[1:]
    shared.unpersist()


def test_boosted_fits_on_the_same_rows_grow_together(spark, rows, monkeypatch):
    def fits():
        common = {"labelCol": "demand", "maxBins": 64, "stepSize": 0.05, "seed": 1}
        return [trees.BoostedTrees(maxIter=3, maxDepth=4, subsamplingRate=0.7, **common),
                trees.BoostedTrees(maxIter=2, maxDepth=2, minInstancesPerNode=200, **common)]

    passes, sums, shared = [], trees._level_sums, md.BinnedRows()
    monkeypatch.setattr(trees, "partial", lambda f, *args: (passes.append(1) if f is sums else None) or partial(f, *args))
    shared.expect("all", fits())
    for fit, alone in zip(fits(), fits()):
        shared.give(fit, "all", rows)
        assert len(passes) == 3 * 4  # one for each level of the deepest trees
        assert fit.fit(rows).toDebugString.split("\n")[1:] == alone.fit(rows).toDebugString.split("\n")[1:]
        passes[12:] = []
    shared.unpersist()


def test_larger_siblings_have_the_rest_of_their_parents_sums():
    tree = trees.Tree(0, 0)
    tree.split(0, 0, 1, 1.0, (7, 3.0), (2, 1.0))
    tree.open, whole = [1, 2], np.array([[[[4.0, 3.0], [1.0, 1.0]]], [[[2.0, 1.0], [0.5, 0.5]]]])
    tree.parents = whole.sum(2, keepdims=True), np.array([5.0])
    assert tree.smaller().tolist() == [False, True]
    sums, squares = tree.with_siblings(whole[:, :, 1:], np.array([2.0]))
    assert sums.tolist() == whole.tolist() and squares.tolist() == [3.0, 2.0]
