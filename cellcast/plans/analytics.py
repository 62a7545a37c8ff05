"""Analytics jobs over the labelled observations: the tables behind the analytics page, the
hotspot map and the exploration notebook's group charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators import analytics as an
from cellcast.plans import sqltext as q
from cellcast.sources.tables import observations, scoring_rows


def hourly_demand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean observed demand per hour of day."""
    return an.hourly_demand(observations(spark, base_dir))


HOURLY_DEMAND_SQL = f"""
SELECT {q.hour()} AS hour, count(*) AS rows, avg(demand) AS mean_demand
FROM demand_obs GROUP BY 1
"""


def demand_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean demand per road type and per weather; missing values grouped as Unknown."""
    return an.demand_by_category(observations(spark, base_dir))


DEMAND_BY_CATEGORY_SQL = """
SELECT 'RoadType' AS column_name, coalesce(RoadType, 'Unknown') AS value, count(*) AS rows,
       avg(demand) AS mean_demand FROM demand_obs GROUP BY 2
UNION ALL
SELECT 'Weather', coalesce(Weather, 'Unknown'), count(*), avg(demand) FROM demand_obs GROUP BY 2
"""


def demand_by_lanes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.demand_by_lanes(observations(spark, base_dir))


DEMAND_BY_LANES_SQL = """
SELECT NumberofLanes, count(*) AS rows, avg(demand) AS mean_demand
FROM demand_obs WHERE NumberofLanes IS NOT NULL GROUP BY 1
"""


def mean_interval_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.mean_interval(observations(spark, base_dir))


MEAN_INTERVAL_SQL = """
SELECT NumberofLanes, count(*) AS rows, avg(demand) AS mean_demand,
       CASE WHEN count(*) > 1 THEN avg(demand) - 1.96 * stddev_samp(demand) / sqrt(count(*)) END AS lower,
       CASE WHEN count(*) > 1 THEN avg(demand) + 1.96 * stddev_samp(demand) / sqrt(count(*)) END AS upper
FROM demand_obs WHERE NumberofLanes IS NOT NULL GROUP BY 1
"""


def bootstrap_interval_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean demand per lane count with a 1,000-resample bootstrap interval."""
    return an.bootstrap_interval(observations(spark, base_dir))


def box_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.box_stats(observations(spark, base_dir))


BOX_STATS_SQL = """
WITH long AS (
  SELECT 'RoadType' AS column_name, RoadType AS value, demand FROM demand_obs WHERE RoadType IS NOT NULL
  UNION ALL SELECT 'Weather', Weather, demand FROM demand_obs WHERE Weather IS NOT NULL),
q AS (
  SELECT column_name, value, count(*) AS rows, quantile_cont(demand, 0.25) AS q1,
         quantile_cont(demand, 0.5) AS median, quantile_cont(demand, 0.75) AS q3
  FROM long GROUP BY 1, 2)
SELECT q.column_name, q.value, q.rows, q.q1, q.median, q.q3,
       min(CASE WHEN l.demand >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.demand <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.demand END) AS lower_whisker,
       max(CASE WHEN l.demand >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.demand <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.demand END) AS upper_whisker,
       count(*) FILTER (WHERE l.demand < q.q1 - 1.5 * (q.q3 - q.q1) OR l.demand > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN long l ON l.column_name = q.column_name AND l.value = q.value
GROUP BY 1, 2, 3, 4, 5, 6
"""


def temperature_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.temperature_trend(observations(spark, base_dir))


TEMPERATURE_TREND_SQL = """
WITH p AS (SELECT Temperature AS x, demand AS y FROM demand_obs WHERE Temperature IS NOT NULL AND NOT isnan(Temperature))
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN avg(y) - covar_samp(x, y) / var_samp(x) * avg(x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 THEN
            CASE WHEN var_samp(y) > 0 THEN covar_samp(x, y) * covar_samp(x, y) / (var_samp(x) * var_samp(y)) ELSE 1.0 END END AS r2
FROM p
"""


def correlation_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.correlation_matrix(an.correlation_inputs(observations(spark, base_dir)))


_CORR_INPUTS = f"""
SELECT CAST(NumberofLanes AS DOUBLE) AS NumberofLanes,
       CASE WHEN NOT isnan(Temperature) THEN Temperature END AS Temperature,
       CAST({q.hour()} AS DOUBLE) AS hour, CAST({q.minute()} AS DOUBLE) AS minute,
       {q.hour()} + {q.minute()} / 60.0 AS time_of_day_fraction,
       CASE WHEN LargeVehicles = 'Allowed' THEN 1.0 ELSE 0.0 END AS LargeVehicles_encoded,
       CASE WHEN Landmarks = 'Yes' THEN 1.0 ELSE 0.0 END AS Landmarks_encoded, demand
FROM demand_obs"""

CORRELATION_MATRIX_SQL = "WITH v AS (" + _CORR_INPUTS + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS var_a, '{b}' AS var_b, CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
    f"AND min({a}) FILTER (WHERE {b} IS NOT NULL) < max({a}) FILTER (WHERE {b} IS NOT NULL) "
    f"AND min({b}) FILTER (WHERE {a} IS NOT NULL) < max({b}) FILTER (WHERE {a} IS NOT NULL) "
    f"THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS corr FROM v"
    for a in an.CORRELATION_VARIABLES for b in an.CORRELATION_VARIABLES)


def demand_heatmap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, total and mean demand per decoded cell centre."""
    return an.demand_heatmap(observations(spark, base_dir))


DEMAND_HEATMAP_SQL = f"""
SELECT {q.geohash_lat()} AS latitude, {q.geohash_lon()} AS longitude, count(*) AS rows,
       sum(demand) AS total_demand, avg(demand) AS mean_demand
FROM demand_obs GROUP BY 1, 2
"""


def top_hotspots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty highest-demand observations with cell centre and marker radius."""
    return an.top_hotspots(observations(spark, base_dir), k=20)


TOP_HOTSPOTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY demand DESC, Index) AS INTEGER) AS rank, Index, geohash, demand,
       {q.geohash_lat()} AS latitude, {q.geohash_lon()} AS longitude, 20 * demand + 5 AS radius
FROM demand_obs ORDER BY demand DESC, Index LIMIT 20
"""


def cell_hour_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.cell_hour_profile(observations(spark, base_dir))


CELL_HOUR_PROFILE_SQL = f"""
SELECT geohash, {q.hour()} AS hour, count(*) AS rows, avg(demand) AS mean_demand, max(demand) AS max_demand
FROM demand_obs WHERE geohash IS NOT NULL GROUP BY 1, 2
"""


def demand_tier_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.demand_tier_counts(observations(spark, base_dir))


DEMAND_TIER_COUNTS_SQL = f"""
SELECT day, {q.tier('demand')} AS tier, count(*) AS rows, avg(demand) AS mean_demand
FROM demand_obs GROUP BY 1, 2
"""


def dataset_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.dataset_overview(observations(spark, base_dir), scoring_rows(spark, base_dir))


DATASET_OVERVIEW_SQL = """
WITH a AS (SELECT DISTINCT geohash FROM demand_obs WHERE geohash IS NOT NULL),
     b AS (SELECT DISTINCT geohash FROM score_rows WHERE geohash IS NOT NULL)
SELECT (SELECT count(*) FROM demand_obs) AS train_rows, (SELECT count(*) FROM score_rows) AS test_rows,
       (SELECT count(*) FROM demand_obs) + (SELECT count(*) FROM score_rows) AS total_rows,
       (SELECT count(*) FROM (SELECT geohash FROM a UNION SELECT geohash FROM b)) AS distinct_cells,
       (SELECT count(*) FROM a WHERE geohash NOT IN (SELECT geohash FROM b)) AS train_only_cells,
       (SELECT count(*) FROM b WHERE geohash NOT IN (SELECT geohash FROM a)) AS test_only_cells
"""


def approx_distinct_cells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return an.approx_distinct_cells(observations(spark, base_dir), scoring_rows(spark, base_dir))


def unseen_cells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of the rows to score that the training day never saw."""
    train = observations(spark, base_dir).filter(F.col("day") == 48)
    return an.unseen_cells(train, scoring_rows(spark, base_dir))


UNSEEN_CELLS_SQL = """
SELECT geohash, count(*) AS rows FROM score_rows
WHERE geohash IS NOT NULL AND geohash NOT IN (SELECT geohash FROM demand_obs WHERE day = 48 AND geohash IS NOT NULL)
GROUP BY 1
"""


def _long(section: str, df: DataFrame, key_cols: list[str], metrics: list[str]) -> DataFrame:
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]) if key_cols else F.lit("")
    return df.select(F.lit(section).alias("section"), key.alias("key"),
                     F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                         for m in metrics])).alias("m")).select("section", "key", "m.*")


def analytics_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The analytics page in one long table (section, key, metric, value): hourly means,
    means by road type, lane count and weather, and the temperature trend line."""
    obs = observations(spark, base_dir)
    cat = an.demand_by_category(obs)
    parts = [
        _long("hourly_demand", an.hourly_demand(obs), ["hour"], ["rows", "mean_demand"]),
        _long("demand_by_road_type", cat.filter(F.col("column_name") == "RoadType"), ["value"], ["rows", "mean_demand"]),
        _long("demand_by_weather", cat.filter(F.col("column_name") == "Weather"), ["value"], ["rows", "mean_demand"]),
        _long("demand_by_lanes", an.demand_by_lanes(obs), ["NumberofLanes"], ["rows", "mean_demand"]),
        _long("temperature_trend", an.temperature_trend(obs), [], ["pairs", "slope", "intercept", "r2"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hotspot_map_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hotspot map in one long table: demand weights per decoded cell centre and the
    twenty highest-demand observations with their marker radius."""
    obs = observations(spark, base_dir)
    heat = an.demand_heatmap(obs)
    top = an.top_hotspots(obs, 20)
    return (_long("heat_weights", heat, ["latitude", "longitude"], ["rows", "total_demand", "mean_demand"])
            .unionByName(_long("hotspots", top, ["rank", "Index", "geohash"],
                               ["demand", "latitude", "longitude", "radius"])))
