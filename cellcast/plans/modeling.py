"""Model jobs: single-family fits, the cross-validated grid search, the training job and its
saved bundle, and feature importance.

A bundle is a folder holding the fitted feature state, the MLlib model, a one-row metadata table
(family, parameters, metrics, feature names, training time, mode) and the importance of the features.
Every save writes a new version beside the earlier ones and then adds one row that names it. Readers
take the version of the latest row, so a save that stops halfway leaves the last bundle in use. Every
read and write goes through Spark, so the folder can live on any shared file system.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import logging
import time
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.operators import features as fe
from cellcast.operators import models as md
from cellcast.operators import sampling as sm
from cellcast.plans.features import cv_folds
from cellcast.session import work_dir
from cellcast.sources.tables import OBSERVATION_COLUMNS, observations

log = logging.getLogger(__name__)


@dataclass
class Bundle:
    state: fe.FeatureState
    model: object
    family: str
    meta: dict


def _split_rows(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = sm.temporal_split(obs)
    return (split.filter(F.col("split") == "train").drop("split"),
            split.filter(F.col("split") == "validation").drop("split"))


def _prepared(state: fe.FeatureState, rows: DataFrame, keep=("Index", "demand")) -> DataFrame:
    return md.assemble(state.transform(rows, keep=keep))


def fit_and_predict(spark: SparkSession, base_dir: str, family: str, params: dict | None = None) -> DataFrame:
    """Fits one family on the training day's features and predicts the validation day:
    (Index, demand, prediction) with the prediction clamped to [0, 1]."""
    obs = observations(spark, base_dir)
    train, valid = _split_rows(obs)
    state = fe.fit_features(train)
    data = _prepared(state, train)
    if family == "linear":  # reads its rows once per iteration; trees keep their own, smaller copy
        data = md.spread(data).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = md.make_estimator(family, params or {}).fit(data)
    finally:
        data.unpersist()
    scored = md.predict(model, _prepared(state, valid))
    return scored.select("Index", "demand", "prediction")


def linear_regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_and_predict(spark, base_dir, "linear")


def random_forest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_and_predict(spark, base_dir, "forest")


def boosted_trees_depth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_and_predict(spark, base_dir, "boosted_depth")


def boosted_trees_leaves_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_and_predict(spark, base_dir, "boosted_leaves")


def _cv_data(state: fe.FeatureState, train: DataFrame, k: int) -> DataFrame:
    folded = cv_folds(train.select(*OBSERVATION_COLUMNS), k)
    rows = _prepared(state, folded, keep=("demand", "fold")).select("features", "demand", "fold")
    return md.spread(rows).persist(StorageLevel.MEMORY_AND_DISK)


GRID_SCHEMA = T.StructType([T.StructField("family", T.StringType()), T.StructField("params", T.StringType()),
                            T.StructField("cv_mse", T.DoubleType()), T.StructField("rank", T.IntegerType())])


def grid_search(spark: SparkSession, base_dir: str, fast: bool = False, families=md.FAMILIES,
                parallelism: int = 4) -> DataFrame:
    """Cross-validated MSE of every candidate of every family, ranked within the family."""
    obs = observations(spark, base_dir)
    train, _ = _split_rows(obs)
    state = fe.fit_features(train)
    grids = md.FAST_GRIDS if fast else md.FULL_GRIDS
    k = md.FAST_FOLDS if fast else md.FULL_FOLDS
    data, binned = _cv_data(state, train, k), md.BinnedRows()
    rows = []
    try:
        binned.expect_grids({family: grids[family] for family in families}, k)
        found = [md.tune(family, data, grids[family], k, binned, parallelism=parallelism) for family in families]
        binned.expect("all", [md.best_estimator(res) for res in found])
        for family, res in zip(families, found):
            md.refit(res, data, binned)
            order = sorted(range(len(res.cv_mse)), key=lambda i: (res.cv_mse[i], i))
            ranks = {i: r + 1 for r, i in enumerate(order)}
            rows += [(family, md.params_json(c), float(m), ranks[i])
                     for i, (c, m) in enumerate(zip(res.candidates, res.cv_mse))]
    finally:
        binned.unpersist()
        data.unpersist()
    return spark.createDataFrame(rows, GRID_SCHEMA)


def grid_search_cv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid search in fast mode (the smaller grids, 2 folds)."""
    return grid_search(spark, base_dir, fast=True)


LEADERBOARD_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()), T.StructField("candidates", T.IntegerType()),
    T.StructField("best_params", T.StringType()), T.StructField("cv_mse", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("mae", T.DoubleType()), T.StructField("r2", T.DoubleType()),
    T.StructField("fit_seconds", T.DoubleType()), T.StructField("is_best", T.BooleanType())])

IMPORTANCE_SCHEMA = T.StructType([T.StructField("Feature", T.StringType()),
                                  T.StructField("Importance", T.DoubleType()), T.StructField("rank", T.IntegerType())])


def importance_table(spark: SparkSession, model) -> DataFrame:
    """Features ranked by importance (rank 1 largest, ties by feature order); no rows when the
    model has no importance."""
    pairs = md.feature_importance(model)
    if pairs is None:
        return spark.createDataFrame([], IMPORTANCE_SCHEMA)
    order = sorted(range(len(pairs)), key=lambda i: (-pairs[i][1], i))
    return spark.createDataFrame([(pairs[i][0], pairs[i][1], r + 1) for r, i in enumerate(order)], IMPORTANCE_SCHEMA)


COMMIT_SCHEMA = "version string, saved_at double"


def save_bundle(bundle: Bundle, path: str) -> None:
    """Adds a version to the bundle folder and puts it in use once it is complete."""
    spark = bundle.state.lookup.sparkSession
    version = uuid.uuid4().hex
    folder = f"{path}/versions/{version}"
    bundle.state.save(f"{folder}/features")
    bundle.model.write().save(f"{folder}/model")
    importance_table(spark, bundle.model).write.parquet(f"{folder}/importance")
    spark.createDataFrame([{"meta": json.dumps(bundle.meta)}]).coalesce(1).write.json(f"{folder}/meta")
    spark.createDataFrame([(version, time.time())], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{path}/commits")


def bundle_folder(spark: SparkSession, path: str) -> str:
    """The folder of the version in use. Only a missing one raises ``FileNotFoundError``: other
    errors say nothing about whether there is a bundle."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).json(f"{path}/commits")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no model bundle at {path}") from exc
    latest = commits.orderBy(F.desc("saved_at"), "version").first()
    if latest is None:
        raise FileNotFoundError(f"no model bundle at {path}")
    return f"{path}/versions/{latest['version']}"


def saved_importance(spark: SparkSession, path: str) -> DataFrame:
    """The importance table of the saved winner."""
    return spark.read.schema(IMPORTANCE_SCHEMA).parquet(f"{bundle_folder(spark, path)}/importance")


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Loads a bundle; fails when the folder holds none."""
    path = bundle_folder(spark, path)
    meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    state = fe.FeatureState.load(spark, f"{path}/features")
    model = md.MODEL_CLASSES[meta["family"]].load(f"{path}/model")
    return Bundle(state=state, model=model, family=meta["family"], meta=meta)


def bundle_exists(spark: SparkSession, path: str) -> bool:
    try:
        bundle_folder(spark, path)
        return True
    except FileNotFoundError:
        return False


def train(spark: SparkSession, base_dir: str, bundle_path: str, fast: bool = True, families=md.FAMILIES,
          parallelism: int = 4) -> DataFrame:
    """``train_on`` for the labelled observations of a table folder."""
    return train_on(observations(spark, base_dir), bundle_path, fast, families, parallelism)


def train_on(obs: DataFrame, bundle_path: str, fast: bool = True, families=md.FAMILIES, parallelism: int = 4) -> DataFrame:
    """Trains every family over its grid, keeps the lowest validation RMSE (the earlier family
    on ties), saves the bundle and the winner's importance table, and returns the leaderboard.

    The best candidate of each family is refitted on all training rows; the winner is not
    refitted on validation rows. A family that fails is logged and left out; if all fail, this raises.
    """
    spark = obs.sparkSession
    train_rows, valid_rows = _split_rows(obs)
    started = time.time()
    state = fe.fit_features(train_rows)
    grids = md.FAST_GRIDS if fast else md.FULL_GRIDS
    k = md.FAST_FOLDS if fast else md.FULL_FOLDS
    data, binned = _cv_data(state, train_rows, k), md.BinnedRows()
    valid = _prepared(state, valid_rows).persist(StorageLevel.MEMORY_AND_DISK)
    tuned, results = [], []
    try:
        binned.expect_grids({family: grids[family] for family in families if family in grids}, k)
        for family in families:
            try:
                tuned.append(md.tune(family, data, grids[family], k, binned, parallelism=parallelism))
            except Exception:
                log.exception("model family %s failed to train and is left out", family)
        binned.expect("all", [md.best_estimator(res) for res in tuned])
        for res in tuned:
            try:
                md.refit(res, data, binned)
                m = md.regression_metrics(md.predict(res.model, valid)).first()
                results.append((res.family, res, m))
            except Exception:
                log.exception("model family %s failed to train and is left out", res.family)
    finally:
        binned.unpersist()
        data.unpersist()
        valid.unpersist()
    if not results:
        raise RuntimeError("every model family failed to train")
    best = min(range(len(results)), key=lambda i: (results[i][2]["RMSE"], i))
    rows = []
    for i, (family, res, m) in enumerate(results):
        rows.append((family, len(res.candidates), md.params_json(res.candidates[res.best_index]),
                     float(res.cv_mse[res.best_index]), float(m["RMSE"]), float(m["MAE"]),
                     None if m["R2"] is None else float(m["R2"]), float(res.seconds), i == best))
    family, res, m = results[best]
    meta = {"family": family, "params": res.candidates[res.best_index],
            "metrics": {"RMSE": m["RMSE"], "MAE": m["MAE"], "R2": m["R2"]},
            "feature_names": list(fe.FEATURE_COLUMNS),
            "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "training_seconds": time.time() - started, "fast_mode": fast}
    save_bundle(Bundle(state=state, model=res.model, family=family, meta=meta), bundle_path)
    return spark.createDataFrame(rows, LEADERBOARD_SCHEMA)


def default_bundle_path(spark: SparkSession, base_dir: str, fast: bool = True) -> str:
    """Where jobs keep the bundle trained on the tables of ``base_dir``: a folder below the
    shared work folder, named after the table folder and mode."""
    tag = hashlib.sha1(f"{base_dir.rstrip('/')}|{fast}".encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/bundles/{tag}"


def ensure_bundle(spark: SparkSession, base_dir: str, fast: bool = True) -> str:
    """The default bundle of ``base_dir``, trained first when it does not exist yet."""
    path = default_bundle_path(spark, base_dir, fast)
    if not bundle_exists(spark, path):
        train(spark, base_dir, path, fast=fast)
    return path


def train_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trains in fast mode and saves the bundle to the default bundle folder; returns the
    leaderboard."""
    path = default_bundle_path(spark, base_dir, True)
    board = train(spark, base_dir, path, fast=True)
    return spark.createDataFrame(board.collect(), LEADERBOARD_SCHEMA)


def feature_importance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features ranked by their weight in the trained winner."""
    path = ensure_bundle(spark, base_dir)
    return saved_importance(spark, path)


def model_save_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Round trip of the saved bundle: it is written again to a new folder and reloaded, and
    the validation day is scored with both the saved and the reloaded model, on features from
    the reloaded feature state. One row per validation row: Index, demand, and both
    predictions, which must agree."""
    path = ensure_bundle(spark, base_dir)
    bundle = load_bundle(spark, path)
    copy_path = f"{work_dir(spark)}/bundle-copies/{int(time.time() * 1000)}"
    save_bundle(bundle, copy_path)
    again = load_bundle(spark, copy_path)
    _, valid = _split_rows(observations(spark, base_dir))
    feats = _prepared(again.state, valid, keep=("Index", "demand"))
    first = md.predict(bundle.model, feats, out="saved_prediction").drop("prediction")
    both = md.predict(again.model, first, out="reloaded_prediction")
    return both.select("Index", "demand", "saved_prediction", "reloaded_prediction")
