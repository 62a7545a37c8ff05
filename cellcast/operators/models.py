"""Regression model families, their tuning grids, cross-validation and metrics. All models are MLlib's;
trees are grown by ``cellcast.operators.trees``.

Families, in selection order:

- ``linear``: unregularised least squares (``LinearRegression``, no penalty);
- ``forest``: bagged regression trees that may use every feature at each split;
- ``boosted_depth``: gradient-boosted trees under a depth limit, with row and feature sampling;
- ``boosted_leaves``: gradient-boosted trees under a leaf budget (depth ``floor(log2(leaves))``
  at most) with at least 20 rows per leaf.

MLlib's boosting fits each tree to the negative gradient of the squared error, which is twice
the residual, so the step size is half the learning rate: every round then adds a tree fitted
to the current residuals, scaled by the learning rate.
"""

from __future__ import annotations

import itertools
import json
import math
import time
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool
from threading import Lock

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, LinearRegression, LinearRegressionModel, RandomForestRegressionModel
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions.rules import clamp01
from cellcast.operators.features import FEATURE_COLUMNS
from cellcast.operators.trees import BoostedTrees, Forest, OnBinnedRows

FAMILIES = ("linear", "forest", "boosted_depth", "boosted_leaves")
BOOSTED = ("boosted_depth", "boosted_leaves")
SEED = 42

# Tuning grids per family; parameters listed in grid order (the first varies slowest).
FULL_GRIDS = {
    "linear": {"intercept": [True, False]},
    "forest": {"trees": [100, 200], "depth": [10, 15, 20], "min_split": [2, 5]},
    "boosted_depth": {"rounds": [100, 300], "depth": [6, 8, 10], "rate": [0.01, 0.05, 0.1],
                      "rows": [0.8, 1.0], "features": [0.8, 1.0]},
    "boosted_leaves": {"rounds": [100, 300], "depth": [6, 8, 10], "leaves": [31, 63, 127],
                       "rate": [0.01, 0.05, 0.1], "rows": [0.8, 1.0]},
}
FAST_GRIDS = {
    "linear": {"intercept": [True]},
    "forest": {"trees": [10, 20], "depth": [5, 8]},
    "boosted_depth": {"rounds": [20, 50], "depth": [3, 5], "rate": [0.1]},
    "boosted_leaves": {"rounds": [20, 50], "depth": [3, 5], "rate": [0.1]},
}
# Single-fit defaults per family.
DEFAULT_PARAMS = {
    "linear": {"intercept": True},
    "forest": {"trees": 100, "depth": 10, "min_split": 2},
    "boosted_depth": {"rounds": 100, "depth": 6, "rate": 0.1, "rows": 1.0, "features": 1.0},
    "boosted_leaves": {"rounds": 100, "depth": 6, "leaves": 31, "rate": 0.1, "min_leaf": 20},
}
FULL_FOLDS = 3
FAST_FOLDS = 2
MAX_BINS = 64

# Bounds of the memory one tree-training task may use for split statistics (MLlib's
# ``maxMemoryInMB``; 256 is MLlib's default and the upper bound here).
TREE_TASK_MEMORY_MIN_MB = 16
TREE_TASK_MEMORY_MAX_MB = 256


def _memory_mb(text: str) -> int:
    """Megabytes of a JVM memory setting such as ``512m``, ``16g`` or ``1024`` (megabytes)."""
    t = text.strip().lower().rstrip("b")
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    if t and t[-1] in units:
        return int(float(t[:-1]) * units[t[-1]])
    return int(float(t))


def tree_task_memory_mb(spark: SparkSession) -> int:
    """Split-statistics memory for one tree-training task: a quarter of one task slot's share
    of the heap (executor memory over executor cores; in local mode the driver heap over its
    threads), kept within the bounds above. Trees then train on all slots at once without
    the slots together outgrowing the heap."""
    conf = spark.sparkContext.getConf()
    if spark.sparkContext.master.startswith("local"):
        heap, slots = conf.get("spark.driver.memory", "1g"), spark.sparkContext.defaultParallelism
    else:
        heap, slots = conf.get("spark.executor.memory", "1g"), int(conf.get("spark.executor.cores", "1"))
    share = _memory_mb(heap) // max(1, slots) // 4
    return max(TREE_TASK_MEMORY_MIN_MB, min(TREE_TASK_MEMORY_MAX_MB, share))


def spread(df: DataFrame) -> DataFrame:
    """Spreads a training set over at least one partition per task slot before it is cached.

    Iterative learners read the cached set once per round, and each cached partition is one
    task, so a set read from few files would train on few cores. Large inputs already have
    more partitions than slots and pass through unchanged."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


MODEL_CLASSES = {"linear": LinearRegressionModel, "forest": RandomForestRegressionModel,
                 "boosted_depth": GBTRegressionModel, "boosted_leaves": GBTRegressionModel}


def grid_candidates(grid: dict) -> list[dict]:
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]


def params_json(params: dict) -> str:
    return json.dumps(params, separators=(",", ":"))


def _feature_share(share: float) -> str:
    return "all" if share >= 1.0 else str(share)


def make_estimator(family: str, params: dict, label_col: str = "demand", seed: int = SEED,
                   task_memory_mb: int | None = None):
    """An estimator for one family and one candidate. Tree families get
    ``task_memory_mb`` (by default sized from the active session) as their split-statistics
    budget."""
    p = {**DEFAULT_PARAMS[family], **params}
    common = dict(featuresCol="features", labelCol=label_col, predictionCol="prediction")
    if family != "linear":
        if task_memory_mb is None:
            task_memory_mb = tree_task_memory_mb(SparkSession.getActiveSession())
        common["maxMemoryInMB"] = int(task_memory_mb)
    if family == "linear":
        return LinearRegression(fitIntercept=bool(p["intercept"]), regParam=0.0, elasticNetParam=0.0,
                                standardization=True, maxIter=1000, tol=1e-12, **common)
    if family == "forest":
        return Forest(numTrees=int(p["trees"]), maxDepth=int(p["depth"]),
                      minInstancesPerNode=max(1, math.ceil(int(p["min_split"]) / 2)),
                      featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0,
                      maxBins=MAX_BINS, seed=seed, **common)
    # MLlib takes its first tree whole, as a starting model; the scaled rounds come on top of it.
    if family == "boosted_depth":
        return BoostedTrees(maxIter=int(p["rounds"]) + 1, maxDepth=int(p["depth"]), stepSize=float(p["rate"]) / 2.0,
                            subsamplingRate=float(p.get("rows", 1.0)),
                            featureSubsetStrategy=_feature_share(float(p.get("features", 1.0))),
                            lossType="squared", maxBins=MAX_BINS, seed=seed, **common)
    if family == "boosted_leaves":
        depth = min(int(p["depth"]), math.floor(math.log2(int(p.get("leaves", 31)))))
        return BoostedTrees(maxIter=int(p["rounds"]) + 1, maxDepth=depth, stepSize=float(p["rate"]) / 2.0,
                            subsamplingRate=float(p.get("rows", 1.0)), minInstancesPerNode=int(p.get("min_leaf", 20)),
                            featureSubsetStrategy="all", lossType="squared", maxBins=MAX_BINS, seed=seed, **common)
    raise ValueError(f"unknown model family: {family}")


def assemble(df: DataFrame, features=FEATURE_COLUMNS) -> DataFrame:
    """Adds the ``features`` vector; null inputs become NaN so that no row is dropped."""
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep").transform(df)


def predict(model, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Clamped predictions; null when day or lane count is missing."""
    scored = model.transform(df)
    missing = F.col("day").isNull() | F.col("NumberofLanes").isNull()
    return scored.withColumn(out, F.when(missing, F.lit(None).cast("double")).otherwise(clamp01("prediction")))


def regression_metrics(df: DataFrame, label_col: str = "demand", pred_col: str = "prediction") -> DataFrame:
    """rows, RMSE, MAE and R2 in one aggregate; R2 is 1 for a perfect fit on constant labels, else 0."""
    err = F.col(pred_col) - F.col(label_col)
    g = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("__sse"),
               F.sum(F.abs(err)).alias("__sae"), F.var_pop(label_col).alias("__vp"))
    sst = F.col("__vp") * F.col("rows")
    r2 = (F.when(F.col("rows") == 0, F.lit(None).cast("double"))
          .when(sst > 0, F.lit(1.0) - F.col("__sse") / sst)
          .when(F.col("__sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return g.select(F.col("rows").cast("long"), F.sqrt(F.col("__sse") / F.col("rows")).alias("RMSE"),
                    (F.col("__sae") / F.col("rows")).alias("MAE"), r2.alias("R2"))


def fold_of(position, n: int, k: int) -> F.Column:
    """Contiguous folds: the first ``n mod k`` folds hold one row more than the rest."""
    q, r = divmod(n, k)
    p = F.col(position) if isinstance(position, str) else position
    boundary = r * (q + 1)
    big = (p / F.lit(q + 1)).cast("long") if q + 1 > 0 else F.lit(0)
    small = F.lit(r) + ((p - F.lit(boundary)) / F.lit(max(q, 1))).cast("long")
    return F.when(p < F.lit(boundary), big).otherwise(small).cast("int")


@dataclass
class CvResult:
    family: str
    candidates: list
    cv_mse: list
    best_index: int
    model: object
    seconds: float


def shared_fits(family: str, candidates: list[dict], label_col: str = "demand", seed: int = SEED) -> list[list[int]]:
    """Places of the candidates that one fit serves. Boosting adds one tree after the other, so the
    first trees of a longer fit are those of a shorter one with the same settings; and some settings,
    such as depths above what a leaf budget allows, come to the same."""
    groups: dict[tuple, list[int]] = {}
    for i, candidate in enumerate(candidates):
        settings = make_estimator(family, candidate, label_col, seed).extractParamMap()
        key = tuple(sorted((p.name, str(v)) for p, v in settings.items() if p.name != "maxIter"))
        groups.setdefault(key, []).append(i)
    return list(groups.values())


def grid_fits(family: str, candidates: list[dict], label_col: str = "demand", seed: int = SEED) -> list[tuple[list[int], list[dict], object]]:
    """The fits that cover a grid: places of the candidates that each one serves, their parameters, and the estimator."""
    groups = shared_fits(family, candidates, label_col, seed)
    if family == "forest":  # those that differ only in the number and depth of trees grow together
        by_leaf: dict[int, list[int]] = {}
        for i, candidate in enumerate(candidates):
            by_leaf.setdefault(make_estimator(family, candidate, label_col, seed).getMinInstancesPerNode(), []).append(i)
        groups = list(by_leaf.values())
    fits = []
    for group in groups:
        served = [{**DEFAULT_PARAMS[family], **candidates[i]} for i in group]
        longest = max(served, key=lambda candidate: candidate.get("rounds", 0))
        fits.append((group, served, make_estimator(family, longest, label_col, seed)))
    return fits


# Boosted fits that grow together. Each keeps eight bytes per row.
FITS_TOGETHER = 4


class BinnedRows:
    """The binned rows of each training set, made for the first tree fit on it and used by all others. Their
    bins depend on the set alone, as all families have the same seed and number of bins. Boosted fits on a set
    also share the trees that they have in common, and those that are expected grow together."""

    def __init__(self):
        self.made, self.grown, self.expected, self.locks = {}, {}, {}, {}

    def expect(self, name, estimators: list) -> None:
        """Announces fits on the rows called ``name``. The first boosted one grows the trees of all of them."""
        self.expected[name] = [e for e in estimators if isinstance(e, BoostedTrees)]

    def expect_grids(self, grids: dict, folds: int, label_col: str = "demand", seed: int = SEED) -> None:
        """Announces the boosted fits that these grids need on the training rows of each fold."""
        for fold in range(folds):
            self.expect(fold, [estimator for family, grid in grids.items() if family in BOOSTED
                               for _, _, estimator in grid_fits(family, grid_candidates(grid), label_col, seed)])

    def give(self, estimator, name, train: DataFrame) -> None:
        """Lets a tree estimator fit on the rows called ``name``."""
        if isinstance(estimator, OnBinnedRows):
            with self.locks.setdefault(name, Lock()):
                if name not in self.made:
                    self.made[name] = estimator.bin_rows(train)
                self._lend(estimator, name)
                ahead = self.expected.pop(name, []) if isinstance(estimator, BoostedTrees) else []
                for first in range(0, len(ahead), FITS_TOGETHER):
                    together = ahead[first:first + FITS_TOGETHER]
                    for other in together:
                        self._lend(other, name)
                    BoostedTrees.grow_ahead(together)

    def _lend(self, estimator, name) -> None:
        estimator.rows, estimator.grown = self.made[name], self.grown.setdefault(name, {})

    def unpersist(self) -> None:
        for _, _, blocks in self.made.values():
            blocks.unpersist()
        self.made.clear()
        self.grown.clear()


def held_out_errors(estimator, served: list[dict], train: DataFrame, held_out: DataFrame, label_col: str) -> list[float]:
    """Mean squared error of each candidate that a fit serves: boosted ones with fewer rounds, forests with
    fewer or lower trees."""
    if isinstance(estimator, BoostedTrees):
        errors = estimator.fit(train).evaluateEachIteration(held_out, "squared")
        return [errors[candidate["rounds"]] for candidate in served]  # the starting tree comes first
    if isinstance(estimator, Forest):
        models = estimator.fit_sizes(train, [(candidate["trees"], candidate["depth"]) for candidate in served])
    else:
        models = [estimator.fit(train)] * len(served)
    evaluator = RegressionEvaluator(metricName="mse", labelCol=label_col, predictionCol="prediction")
    return [evaluator.evaluate(model.transform(held_out)) for model in models]


def cross_validate(family: str, data: DataFrame, grid: dict, folds: int, fold_col: str = "fold",
                   label_col: str = "demand", parallelism: int = 4, seed: int = SEED) -> CvResult:
    """``tune`` and ``refit`` for one family."""
    rows = BinnedRows()
    try:
        rows.expect_grids({family: grid}, folds, label_col, seed)
        found = tune(family, data, grid, folds, rows, fold_col, label_col, parallelism, seed)
        refit(found, data, rows, label_col, seed)
    finally:
        rows.unpersist()
    return found


def tune(family: str, data: DataFrame, grid: dict, folds: int, rows: BinnedRows, fold_col: str = "fold",
         label_col: str = "demand", parallelism: int = 4, seed: int = SEED) -> CvResult:
    """Mean held-out MSE (unclamped) of every candidate over the given folds, and the best candidate, not yet
    refitted. ``data`` must carry ``features`` and ``fold_col``. Calls for several families on the same data
    share ``rows``, which the caller then unpersists."""
    cands, started = grid_candidates(grid), time.time()
    # Estimators size their memory from the session, which only this thread knows.
    tasks = [(fold, group, served, estimator.copy()) for group, served, estimator in grid_fits(family, cands, label_col, seed)
             for fold in range(folds)]

    def errors(task: tuple) -> list[float]:
        fold, _, served, estimator = task
        train, held_out = data.where(F.col(fold_col) != fold), data.where(F.col(fold_col) == fold)
        rows.give(estimator, fold, train)
        return held_out_errors(estimator, served, train, held_out, label_col)

    with ThreadPool(min(parallelism, len(tasks))) as pool:
        found = pool.map(inheritable_thread_target(data.sparkSession)(errors), tasks, chunksize=1)
    metrics = [0.0] * len(cands)
    for (_, group, _, _), values in zip(tasks, found):
        for i, value in zip(group, values, strict=True):
            metrics[i] += value / folds
    best = min(range(len(metrics)), key=lambda i: (metrics[i], i))
    return CvResult(family, cands, metrics, best, None, time.time() - started)


def best_estimator(result: CvResult, label_col: str = "demand", seed: int = SEED):
    return make_estimator(result.family, result.candidates[result.best_index], label_col, seed)


def refit(result: CvResult, data: DataFrame, rows: BinnedRows, label_col: str = "demand", seed: int = SEED) -> None:
    """Fits the best candidate on all rows."""
    started, estimator = time.time(), best_estimator(result, label_col, seed)
    rows.give(estimator, "all", data)
    result.model = estimator.fit(data)
    result.seconds += time.time() - started


def feature_importance(model, features=FEATURE_COLUMNS) -> list[tuple[str, float]] | None:
    """(feature, importance): tree importance (sums to 1) or the absolute coefficient; None
    when the model has neither."""
    if hasattr(model, "featureImportances"):
        values = model.featureImportances.toArray().tolist()
    elif hasattr(model, "coefficients"):
        values = [abs(v) for v in model.coefficients.toArray().tolist()]
    else:
        return None
    return list(zip(features, [float(v) for v in values]))
