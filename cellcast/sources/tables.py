"""Observation tables and their schemas.

Tables are Parquet folders or files named after the table below a base folder. Reads are lazy;
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the labelled observation table, in table order.
OBSERVATION_COLUMNS = ("Index", "geohash", "day", "timestamp", "demand", "RoadType",
                       "NumberofLanes", "LargeVehicles", "Landmarks", "Temperature", "Weather")

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("Index", T.LongType()),
    T.StructField("geohash", T.StringType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("demand", T.DoubleType()),
    T.StructField("RoadType", T.StringType()),
    T.StructField("NumberofLanes", T.IntegerType()),
    T.StructField("LargeVehicles", T.StringType()),
    T.StructField("Landmarks", T.StringType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Weather", T.StringType()),
])

# Columns of the table to score: the labelled columns without demand.
SCORING_COLUMNS = tuple(c for c in OBSERVATION_COLUMNS if c != "demand")

# Columns of a scenario request.
SCENARIO_COLUMNS = ("request_id", "requested_at", "geohash", "day", "timestamp", "RoadType",
                    "NumberofLanes", "LargeVehicles", "Landmarks", "Temperature", "Weather")

# Columns of landed CSV lines.
LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

NUMERIC_OBSERVATION_COLUMNS = ("Index", "day", "demand", "NumberofLanes", "Temperature")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def nan_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Turns NaN into null in double columns, so that NaN counts as a missing value."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    targets = [c for c in doubles if columns is None or c in columns]
    if not targets:
        return df
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in targets})


def observations(spark: SparkSession, base_dir: str, nan_as_null: bool = True) -> DataFrame:
    """The labelled observations (``demand_obs``)."""
    df = read_table(spark, base_dir, "demand_obs")
    return nan_to_null(df) if nan_as_null else df


def scoring_rows(spark: SparkSession, base_dir: str, nan_as_null: bool = True) -> DataFrame:
    """The observations to score (``score_rows``)."""
    df = read_table(spark, base_dir, "score_rows")
    return nan_to_null(df) if nan_as_null else df


def scenario_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return nan_to_null(read_table(spark, base_dir, "scenario_requests"))


def landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "csv_landing")
