"""Profiling jobs: the exploration and cleaning notebooks' checks as distributed aggregates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators import analytics as an
from cellcast.operators import profile as pr
from cellcast.operators.quantiles import exact_quantiles
from cellcast.operators.sampling import head
from cellcast.sources.tables import NUMERIC_OBSERVATION_COLUMNS, nan_to_null, observations, read_table, scoring_rows


def table_shape_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.table_shape({"demand_obs": observations(spark, base_dir, False),
                           "score_rows": scoring_rows(spark, base_dir, False)})


TABLE_SHAPE_SQL = """
SELECT 'demand_obs' AS table_name, count(*) AS rows, 11 AS columns FROM demand_obs
UNION ALL SELECT 'score_rows', count(*), 10 FROM score_rows
"""


def missing_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the labelled observations, NaN included."""
    return pr.missing_profile(observations(spark, base_dir, False))


MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('demand', 'Temperature') else ''}) AS missing, "
    f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in ('demand', 'Temperature') else ''}) / count(*) ELSE 0 END AS percent FROM demand_obs"
    for c in ("Index", "geohash", "day", "timestamp", "demand", "RoadType", "NumberofLanes",
              "LargeVehicles", "Landmarks", "Temperature", "Weather"))


def duplicate_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows repeating an earlier row on all eleven columns, nulls matching nulls."""
    return pr.duplicate_count(observations(spark, base_dir, False))


DUPLICATE_COUNT_SQL = """
SELECT count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM demand_obs)) AS duplicate_rows
FROM demand_obs
"""


def distinct_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.distinct_profile(observations(spark, base_dir), scoring_rows(spark, base_dir))


DISTINCT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT count(DISTINCT {c}) FROM demand_obs"
    f"{' WHERE NOT isnan(' + c + ')' if c in ('demand', 'Temperature') else ''}) AS train_distinct, "
    + ("CAST(NULL AS BIGINT) AS test_distinct" if c == "demand" else
       f"(SELECT count(DISTINCT {c}) FROM score_rows{' WHERE NOT isnan(' + c + ')' if c == 'Temperature' else ''}) AS test_distinct")
    for c in ("Index", "geohash", "day", "timestamp", "demand", "RoadType", "NumberofLanes",
              "LargeVehicles", "Landmarks", "Temperature", "Weather"))


def describe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.describe(observations(spark, base_dir), NUMERIC_OBSERVATION_COLUMNS)


DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, "
    f"CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, "
    f"quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS v FROM demand_obs)"
    for c in NUMERIC_OBSERVATION_COLUMNS)


def approx_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of the numeric columns in one pass."""
    return pr.approx_quantiles(observations(spark, base_dir), NUMERIC_OBSERVATION_COLUMNS)


def value_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequencies of every value of every column of the rows to score."""
    return pr.value_counts(scoring_rows(spark, base_dir, False))


VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count FROM score_rows "
    f"WHERE {c} IS NOT NULL{' AND NOT isnan(' + c + ')' if c == 'Temperature' else ''} GROUP BY 2"
    for c in ("Index", "geohash", "day", "timestamp", "RoadType", "NumberofLanes", "LargeVehicles",
              "Landmarks", "Temperature", "Weather"))


def histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """50 equal-width bins of demand and of log1p(demand)."""
    return pr.histogram(observations(spark, base_dir), "demand", 50)


def density_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of demand and of log1p(demand) at 200 points."""
    return pr.density_curve(observations(spark, base_dir), "demand", 200, 50)


def _long(section: str, df: DataFrame, key_cols: list[str], metrics: list[str]) -> DataFrame:
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]) if key_cols else F.lit("")
    return df.select(F.lit(section).alias("section"), key.alias("key"),
                     F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                         for m in metrics])).alias("m")).select("section", "key", "m.*")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def eda_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploration notebook's profile in one long table (section, key, metric, value):
    shape, missing values, duplicates, distinct counts, summaries, histograms, group means and
    correlations."""
    raw = observations(spark, base_dir, False)
    obs = observations(spark, base_dir)
    test = scoring_rows(spark, base_dir)
    return _union([
        _long("shape", pr.table_shape({"demand_obs": raw, "score_rows": scoring_rows(spark, base_dir, False)}),
              ["table_name"], ["rows", "columns"]),
        _long("missing", pr.missing_profile(raw), ["column_name"], ["missing", "percent"]),
        _long("duplicates", pr.duplicate_count(raw), [], ["rows", "duplicate_rows"]),
        _long("distinct", pr.distinct_profile(obs, test), ["column_name"], ["train_distinct", "test_distinct"]),
        _long("describe", pr.describe(obs, NUMERIC_OBSERVATION_COLUMNS), ["column_name"],
              ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        _long("histogram", pr.histogram(obs), ["series", "bin"], ["lower", "upper", "count"]),
        _long("hourly_demand", an.hourly_demand(obs), ["hour"], ["rows", "mean_demand"]),
        _long("demand_by_lanes", an.mean_interval(obs), ["NumberofLanes"], ["rows", "mean_demand", "lower", "upper"]),
        _long("box_stats", an.box_stats(obs), ["column_name", "value"],
              ["rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]),
        _long("correlation", an.correlation_matrix(an.correlation_inputs(obs)), ["var_a", "var_b"], ["corr"]),
    ])


def scoring_data_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaning notebook's audit of the rows to score in one long table: a five-row
    preview, summaries, null counts, the duplicate count and value frequencies."""
    raw = scoring_rows(spark, base_dir, False)
    clean = scoring_rows(spark, base_dir)
    numeric = [c for c in NUMERIC_OBSERVATION_COLUMNS if c in raw.columns]
    preview = head(raw, 5).select("Index", *[c for c in numeric if c != "Index"])
    return _union([
        _long("preview", preview, ["Index"], [c for c in numeric if c != "Index"]),
        _long("describe", pr.describe(clean, numeric), ["column_name"],
              ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        _long("missing", pr.missing_profile(raw), ["column_name"], ["missing", "percent"]),
        _long("duplicates", pr.duplicate_count(raw), [], ["rows", "duplicate_rows"]),
        _long("value_counts", pr.value_counts(raw), ["column_name", "value"], ["count"]),
    ])


# Numeric columns whose number of distinct values grows with their table.
UNBOUNDED_COLUMNS = (("demand_obs", "Index"), ("demand_obs", "demand"), ("score_rows", "Index"))


def exact_quantiles_large_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quartiles of the columns with unbounded distinct values, however large they grow."""
    values = [nan_to_null(read_table(spark, base_dir, table)).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).cast("double").alias("value"))
        for table, column in UNBOUNDED_COLUMNS]
    pairs = reduce(DataFrame.union, values)
    keys = ["table_name", "column_name"]
    found = exact_quantiles(pairs, keys, "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], moments=True)
    names = spark.createDataFrame(UNBOUNDED_COLUMNS, "table_name string, column_name string")
    return names.join(found, keys, "left").select(
        *keys, F.coalesce("count", F.lit(0)).cast("long").alias("count"), "q25", "q50", "q75")
