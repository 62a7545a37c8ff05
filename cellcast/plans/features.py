"""Feature jobs: fitted feature state, per-value feature lookups, feature tables, splits,
samples and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions import geohash as gh
from cellcast.functions.codes import CATEGORY_COLUMNS, code_of
from cellcast.functions.timeslot import with_slot_features
from cellcast.operators import features as fe
from cellcast.operators import sampling as sm
from cellcast.operators.models import fold_of, FULL_FOLDS
from cellcast.operators.positions import global_positions
from cellcast.plans import sqltext as q
from cellcast.sources.tables import OBSERVATION_COLUMNS, SCORING_COLUMNS, observations, scoring_rows

TRAIN_DAY = sm.TRAIN_DAY
VALIDATION_DAY = sm.VALIDATION_DAY


def _training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return observations(spark, base_dir).filter(F.col("day") == TRAIN_DAY)


def impute_median_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact median temperature of the training day (the fill value)."""
    return fe.fit_median_temperature(_training_rows(spark, base_dir))


IMPUTE_MEDIAN_SQL = """
SELECT coalesce(median(t), 16.4) AS median_temperature, count(t) AS present, count(*) - count(t) AS missing
FROM (SELECT CASE WHEN NOT isnan(Temperature) THEN Temperature END AS t FROM demand_obs WHERE day = 48)
"""


def category_mode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.fit_category_modes(_training_rows(spark, base_dir))


CATEGORY_MODE_SQL = """
SELECT coalesce((SELECT RoadType FROM demand_obs WHERE day = 48 AND RoadType IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, RoadType LIMIT 1), 'Residential') AS road_mode,
       coalesce((SELECT Weather FROM demand_obs WHERE day = 48 AND Weather IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, Weather LIMIT 1), 'Sunny') AS weather_mode
"""


def _both_tables(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    return (observations(spark, base_dir).select(*cols)
            .unionByName(scoring_rows(spark, base_dir).select(*cols)))


def timestamp_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot features of every distinct slot text of both observation tables. The features are
    computed once per distinct text, after the grouping."""
    counts = _both_tables(spark, base_dir, ["timestamp"]).groupBy("timestamp").agg(F.count(F.lit(1)).alias("rows"))
    out = with_slot_features(counts, "timestamp")
    return out.select("timestamp", "hour", "minute", "time_of_day_fraction", "sin_time", "cos_time",
                      "is_rush_hour", "rows")


TIMESTAMP_FEATURES_SQL = f"""
SELECT timestamp, {q.hour()} AS hour, {q.minute()} AS minute,
       {q.hour()} + {q.minute()} / 60.0 AS time_of_day_fraction,
       sin(2 * pi() * ({q.hour()} + {q.minute()} / 60.0) / 24) AS sin_time,
       cos(2 * pi() * ({q.hour()} + {q.minute()} / 60.0) / 24) AS cos_time,
       {q.rush()} AS is_rush_hour, count(*) AS rows
FROM (SELECT timestamp FROM demand_obs UNION ALL SELECT timestamp FROM score_rows) GROUP BY 1
"""


def geohash_coordinates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell centre of every distinct cell text of both observation tables, decoded once per
    distinct text."""
    counts = _both_tables(spark, base_dir, ["geohash"]).groupBy("geohash").agg(F.count(F.lit(1)).alias("rows"))
    out = gh.with_coordinates(counts, "geohash").withColumn("is_valid", gh.is_valid("geohash"))
    return out.select("geohash", "is_valid", "latitude", "longitude", "rows")


GEOHASH_COORDINATES_SQL = f"""
SELECT geohash, {q.geohash_valid()} AS is_valid, {q.geohash_lat()} AS latitude, {q.geohash_lon()} AS longitude,
       count(*) AS rows
FROM (SELECT geohash FROM demand_obs UNION ALL SELECT geohash FROM score_rows) GROUP BY 1
"""


def category_codes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code of every distinct value (null included) of the four categorical attributes."""
    cols = list(CATEGORY_COLUMNS)
    long = _both_tables(spark, base_dir, cols).unpivot([], cols, "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    code = (F.when(F.col("column_name") == "LargeVehicles", code_of("LargeVehicles", F.col("value")))
            .when(F.col("column_name") == "Landmarks", code_of("Landmarks", F.col("value")))
            .when(F.col("column_name") == "RoadType", code_of("RoadType", F.col("value")))
            .otherwise(code_of("Weather", F.col("value"))))
    return counts.select("column_name", "value", code.cast("int").alias("code"), "rows")


CATEGORY_CODES_SQL = """
WITH b AS (SELECT LargeVehicles, Landmarks, RoadType, Weather FROM demand_obs
           UNION ALL SELECT LargeVehicles, Landmarks, RoadType, Weather FROM score_rows)
SELECT 'LargeVehicles' AS column_name, LargeVehicles AS value,
       CASE WHEN LargeVehicles = 'Allowed' THEN 1 ELSE 0 END AS code, count(*) AS rows FROM b GROUP BY 2
UNION ALL SELECT 'Landmarks', Landmarks, CASE WHEN Landmarks = 'Yes' THEN 1 ELSE 0 END, count(*) FROM b GROUP BY 2
UNION ALL SELECT 'RoadType', RoadType, CASE WHEN RoadType = 'Residential' THEN 0 WHEN RoadType = 'Street' THEN 1
       WHEN RoadType = 'Highway' THEN 2 ELSE 3 END, count(*) FROM b GROUP BY 2
UNION ALL SELECT 'Weather', Weather, CASE WHEN Weather = 'Sunny' THEN 0 WHEN Weather = 'Foggy' THEN 1
       WHEN Weather = 'Rainy' THEN 2 WHEN Weather = 'Snowy' THEN 3 ELSE 4 END, count(*) FROM b GROUP BY 2
"""


def target_encode_fit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smoothed per-cell mean demand learned on the training day."""
    return fe.fit_target_encoding(_training_rows(spark, base_dir))


TARGET_ENCODE_FIT_SQL = """
WITH g AS (SELECT coalesce(avg(demand), 0.0939) AS g FROM demand_obs WHERE day = 48)
SELECT geohash, count(*) AS n, avg(demand) AS mean_demand,
       (count(*) * avg(demand) + 10 * (SELECT g FROM g)) / (count(*) + 10) AS geohash_encoded,
       (SELECT g FROM g) AS global_mean
FROM demand_obs WHERE day = 48 AND geohash IS NOT NULL GROUP BY 1
"""


def feature_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty features of every row to score, with state fitted on the training day."""
    state = fe.fit_features(_training_rows(spark, base_dir))
    return state.transform(scoring_rows(spark, base_dir), keep=("Index",))


def training_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty features, label and split of the training and validation days."""
    obs = observations(spark, base_dir)
    state = fe.fit_features(obs.filter(F.col("day") == TRAIN_DAY))
    rows = obs.filter(F.col("day").isin(TRAIN_DAY, VALIDATION_DAY)).withColumn(
        "split", F.when(F.col("day") == TRAIN_DAY, F.lit("train")).otherwise(F.lit("validation")))
    return state.transform(rows, keep=("Index", "split", "demand"))


def _feature_sql(table: str, keep: str, where: str) -> str:
    return f"""
WITH tr AS (SELECT * FROM demand_obs WHERE day = 48),
g AS (SELECT coalesce(avg(demand), 0.0939) AS g FROM tr),
med AS (SELECT coalesce(median(CASE WHEN NOT isnan(Temperature) THEN Temperature END), 16.4) AS m FROM tr),
enc AS (SELECT geohash, (count(*) * avg(demand) + 10 * (SELECT g FROM g)) / (count(*) + 10) AS e
        FROM tr WHERE geohash IS NOT NULL GROUP BY 1),
x AS (SELECT s.*, coalesce(CASE WHEN NOT isnan(s.Temperature) THEN s.Temperature END, (SELECT m FROM med)) AS t,
             {q.hour('s.timestamp')} AS h, {q.minute('s.timestamp')} AS mi,
             CASE WHEN s.LargeVehicles = 'Allowed' THEN 1 ELSE 0 END AS lv,
             coalesce(enc.e, (SELECT g FROM g)) AS ge
      FROM {table} s LEFT JOIN enc ON s.geohash = enc.geohash {where})
SELECT {keep} day, NumberofLanes, t AS Temperature, h AS hour, mi AS minute,
       h + mi / 60.0 AS time_of_day_fraction, sin(2 * pi() * (h + mi / 60.0) / 24) AS sin_time,
       cos(2 * pi() * (h + mi / 60.0) / 24) AS cos_time,
       CASE WHEN h BETWEEN 8 AND 11 OR h BETWEEN 17 AND 20 THEN 1 ELSE 0 END AS is_rush_hour,
       CAST(((day % 7) + 7) % 7 AS INTEGER) AS day_of_week,
       CASE WHEN ((day % 7) + 7) % 7 IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
       {q.geohash_lat()} AS latitude, {q.geohash_lon()} AS longitude,
       lv AS LargeVehicles_encoded, CASE WHEN Landmarks = 'Yes' THEN 1 ELSE 0 END AS Landmarks_encoded,
       CASE WHEN RoadType = 'Residential' THEN 0 WHEN RoadType = 'Street' THEN 1 WHEN RoadType = 'Highway' THEN 2 ELSE 3 END AS RoadType_encoded,
       CASE WHEN Weather = 'Sunny' THEN 0 WHEN Weather = 'Foggy' THEN 1 WHEN Weather = 'Rainy' THEN 2 WHEN Weather = 'Snowy' THEN 3 ELSE 4 END AS Weather_encoded,
       ge AS geohash_encoded, CAST(NumberofLanes * (1 + lv) AS INTEGER) AS traffic_intensity, t - 16.4 AS temp_deviation
FROM x
"""


FEATURE_TABLE_SQL = _feature_sql("score_rows", "Index,", "")
TRAINING_FEATURES_SQL = _feature_sql(
    "demand_obs", "Index, CASE WHEN day = 48 THEN 'train' ELSE 'validation' END AS split, demand,",
    "WHERE s.day IN (48, 49)")


def temporal_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training (day 48) and validation (day 49) rows; a random split if either is empty."""
    return sm.temporal_split(observations(spark, base_dir, False))


TEMPORAL_SPLIT_SQL = """
SELECT *, CASE WHEN day = 48 THEN 'train' ELSE 'validation' END AS split FROM demand_obs WHERE day IN (48, 49)
"""


def random_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """About 80% training and 20% validation rows, the same on every run."""
    return sm.random_split(observations(spark, base_dir, False))


def sample_n_job(spark: SparkSession, base_dir: str, n: int = 10_000) -> DataFrame:
    """A fixed-size sample without replacement (10,000 rows, the training sample size)."""
    return sm.sample_n(observations(spark, base_dir, False), n)


def head_job(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The five observations with the smallest Index."""
    return sm.head(observations(spark, base_dir, False), n).select(*OBSERVATION_COLUMNS)


def cv_folds(train: DataFrame, k: int = FULL_FOLDS) -> DataFrame:
    """Adds ``position`` (order of Index, demand, then the other columns) and contiguous ``fold``."""
    order = [F.col(c).asc_nulls_last() for c in ["Index", "demand"] + [c for c in train.columns if c not in ("Index", "demand")]]
    positioned = global_positions(train, order, "position")
    n = positioned.count()
    return positioned.withColumn("fold", fold_of("position", n, k))


def cv_folds_job(spark: SparkSession, base_dir: str, k: int = FULL_FOLDS) -> DataFrame:
    """Contiguous cross-validation folds of the training day (k = 3)."""
    return cv_folds(_training_rows(spark, base_dir).select(*OBSERVATION_COLUMNS), k).select("position", "Index", "fold")


CV_FOLDS_SQL = """
WITH p AS (SELECT row_number() OVER (ORDER BY Index, demand, geohash, day, timestamp, RoadType, NumberofLanes,
                                      LargeVehicles, Landmarks, Temperature, Weather) - 1 AS position, Index
           FROM demand_obs WHERE day = 48),
n AS (SELECT count(*) AS n FROM p),
b AS (SELECT n, n // 3 AS q, n % 3 AS r FROM n)
SELECT position, Index,
       CAST(CASE WHEN position < r * (q + 1) THEN position // (q + 1) ELSE r + (position - r * (q + 1)) // q END AS INTEGER) AS fold
FROM p, b
"""
