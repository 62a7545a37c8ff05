"""The twenty model features and the state fitted on training rows.

Fitted state: the exact median temperature (fill value), the commonest road type and weather
(reported, not used to fill), the global mean demand ``g`` and a per-cell lookup
``(n * mean + m * g) / (n + m)`` with smoothing ``m = 10``. Everything else is a per-row
expression. The cell lookup is joined by exact text; it is broadcast only when its row count,
known from fitting, is under the broadcast limit.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions import geohash as gh
from cellcast.functions.codes import encoded_columns
from cellcast.functions.timeslot import with_slot_features
from cellcast.operators.quantiles import IN_MEMORY_DISTINCT_MAX, exact_quantiles
from cellcast.operators.sizing import join_small
from cellcast.session import work_dir

# Model features, in the order models see them.
FEATURE_COLUMNS = ("day", "NumberofLanes", "Temperature", "hour", "minute", "time_of_day_fraction",
                   "sin_time", "cos_time", "is_rush_hour", "day_of_week", "is_weekend", "latitude",
                   "longitude", "LargeVehicles_encoded", "Landmarks_encoded", "RoadType_encoded",
                   "Weather_encoded", "geohash_encoded", "traffic_intensity", "temp_deviation")

# Fill temperature when training has none; also the reference point of temp_deviation.
DEFAULT_TEMPERATURE = 16.4
# Modes reported when training has no value.
DEFAULT_ROAD_MODE = "Residential"
DEFAULT_WEATHER_MODE = "Sunny"
# Global mean demand used when training has no labels.
DEFAULT_GLOBAL_MEAN = 0.0939
# Pseudo-count pulling a cell's mean towards the global mean.
SMOOTHING = 10.0
# Days whose weekday (day mod 7) counts as a weekend.
WEEKEND_DAYS = (5, 6)


def fit_median_temperature(train: DataFrame, method: str = "auto") -> DataFrame:
    """One row: exact median of non-missing temperatures (16.4 if none), present and missing counts."""
    t = F.when(~F.isnan("Temperature"), F.col("Temperature"))
    values = train.select(t.alias("__t"))
    med = exact_quantiles(values, [], "__t", [0.5], ["__m"], method=method).first()
    median = DEFAULT_TEMPERATURE if med is None or med["__m"] is None else float(med["__m"])
    return values.agg(F.lit(median).alias("median_temperature"),
                      F.count("__t").cast("long").alias("present"),
                      (F.count(F.lit(1)) - F.count("__t")).cast("long").alias("missing"))


def fit_category_modes(train: DataFrame) -> DataFrame:
    """One row: commonest RoadType and Weather (ties to the smallest text)."""
    return train.agg(
        F.coalesce(F.mode("RoadType", deterministic=True), F.lit(DEFAULT_ROAD_MODE)).alias("road_mode"),
        F.coalesce(F.mode("Weather", deterministic=True), F.lit(DEFAULT_WEATHER_MODE)).alias("weather_mode"))


def global_mean(train: DataFrame) -> float:
    """Mean demand of all training rows; the default when there are no labels."""
    if "demand" not in train.columns:
        return DEFAULT_GLOBAL_MEAN
    g = train.agg(F.avg("demand")).first()[0]
    return DEFAULT_GLOBAL_MEAN if g is None else float(g)


def fit_target_encoding(train: DataFrame, smoothing: float = SMOOTHING, g: float | None = None) -> DataFrame:
    """Per non-null cell: n, mean demand and the smoothed value, with the global mean g.
    Without labels g is the default and there are no rows."""
    if "demand" not in train.columns:
        spark = train.sparkSession
        return spark.createDataFrame([], "geohash string, n bigint, mean_demand double, "
                                         "geohash_encoded double, global_mean double")
    g = global_mean(train) if g is None else g
    cells = (train.filter(F.col("geohash").isNotNull())
             .groupBy("geohash").agg(F.count(F.lit(1)).alias("n"), F.avg("demand").alias("mean_demand")))
    gm = F.lit(g)
    return (cells
            .filter(F.col("mean_demand").isNotNull())
            .select("geohash", F.col("n").cast("long"), "mean_demand",
                    ((F.col("n") * F.col("mean_demand") + F.lit(smoothing) * gm) / (F.col("n") + F.lit(smoothing)))
                    .alias("geohash_encoded"), gm.alias("global_mean")))


@dataclass
class FeatureState:
    """Fitted feature state; ``lookup`` holds (geohash, geohash_encoded)."""
    median_temperature: float
    road_mode: str
    weather_mode: str
    global_mean: float
    lookup: DataFrame
    lookup_rows: int
    smoothing: float = SMOOTHING
    default_point: tuple = field(default=gh.DEFAULT_POINT)

    def transform(self, df: DataFrame, keep=("Index",)) -> DataFrame:
        """The twenty features (plus the ``keep`` columns that exist) for every input row."""
        temp = F.coalesce(F.when(~F.isnan("Temperature"), F.col("Temperature")),
                          F.lit(self.median_temperature))
        out = df.withColumn("Temperature", temp)
        out = with_slot_features(out, "timestamp")
        out = out.withColumns({
            "day_of_week": F.pmod(F.col("day"), F.lit(7)).cast("int"),
        })
        out = out.withColumn("is_weekend", F.coalesce(F.col("day_of_week").isin(*WEEKEND_DAYS), F.lit(False)).cast("int"))
        out = gh.with_coordinates(out, "geohash", self.default_point)
        out = out.withColumns(encoded_columns())
        lookup = self.lookup.select("geohash", F.col("geohash_encoded").alias("__enc"))
        out = join_small(out, lookup, on="geohash", how="left", small_rows=self.lookup_rows)
        out = out.withColumns({
            "geohash_encoded": F.coalesce(F.col("__enc"), F.lit(self.global_mean)),
            "traffic_intensity": (F.col("NumberofLanes") * (F.lit(1) + F.col("LargeVehicles_encoded"))).cast("int"),
            "temp_deviation": F.col("Temperature") - F.lit(DEFAULT_TEMPERATURE),
        })
        kept = [c for c in keep if c in df.columns and c not in FEATURE_COLUMNS]
        return out.select(*kept, *[F.col(c) for c in FEATURE_COLUMNS])

    def to_row(self) -> dict:
        return {"median_temperature": self.median_temperature, "road_mode": self.road_mode,
                "weather_mode": self.weather_mode, "global_mean": self.global_mean,
                "lookup_rows": self.lookup_rows, "smoothing": self.smoothing,
                "default_point": json.dumps(list(self.default_point))}

    def save(self, path: str) -> None:
        """Writes the scalars as a one-row table and the lookup as Parquet."""
        spark = self.lookup.sparkSession
        spark.createDataFrame([self.to_row()]).coalesce(1).write.mode("overwrite").json(f"{path}/state")
        self.lookup.write.mode("overwrite").parquet(f"{path}/lookup")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureState":
        row = spark.read.json(f"{path}/state").first()
        lookup = spark.read.parquet(f"{path}/lookup")
        return FeatureState(median_temperature=float(row["median_temperature"]), road_mode=row["road_mode"],
                            weather_mode=row["weather_mode"], global_mean=float(row["global_mean"]),
                            lookup=lookup, lookup_rows=int(row["lookup_rows"]),
                            smoothing=float(row["smoothing"]),
                            default_point=tuple(json.loads(row["default_point"])))


def fit_features(train: DataFrame, smoothing: float = SMOOTHING, default_point=gh.DEFAULT_POINT) -> FeatureState:
    """Fits the feature state on training rows; the scalars come back in one aggregate and the
    cell lookup is materialised once (checkpointed into the shared work folder)."""
    work_dir(train.sparkSession)
    t = F.when(~F.isnan("Temperature"), F.col("Temperature"))
    scalars = train.agg(
        F.coalesce(F.mode("RoadType", deterministic=True), F.lit(DEFAULT_ROAD_MODE)).alias("road_mode"),
        F.coalesce(F.mode("Weather", deterministic=True), F.lit(DEFAULT_WEATHER_MODE)).alias("weather_mode"),
        (F.avg("demand") if "demand" in train.columns else F.lit(None).cast("double")).alias("g"),
        F.approx_count_distinct(t).alias("temps")).first()
    method = "memory" if (scalars["temps"] or 0) <= IN_MEMORY_DISTINCT_MAX else "sort"
    med = fit_median_temperature(train, method).first()
    modes = scalars
    g = DEFAULT_GLOBAL_MEAN if scalars["g"] is None else float(scalars["g"])
    enc = fit_target_encoding(train, smoothing, g)
    lookup = enc.select("geohash", "n", "mean_demand", "geohash_encoded").checkpoint(eager=True)
    rows = lookup.count()
    return FeatureState(median_temperature=float(med["median_temperature"]), road_mode=modes["road_mode"],
                        weather_mode=modes["weather_mode"], global_mean=g, lookup=lookup, lookup_rows=rows,
                        smoothing=smoothing, default_point=tuple(default_point))
