"""When and for how long map cells stay congested."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellcast.functions import geohash as gh
from cellcast.functions.rules import TIER_MODERATE_BELOW
from cellcast.functions.timeslot import minute_of_day, slot_text
from cellcast.plans import sqltext as q
from cellcast.sources.tables import read_table

SLOT_MINUTES = 15
DAY_SLOTS = 24 * 60 // SLOT_MINUTES


def episodes(obs: DataFrame, least: float = TIER_MODERATE_BELOW) -> DataFrame:
    """Unbroken runs of slots in which a cell's demand reaches ``least``, one row for each run.

    A slot without such a row ends a run; midnight doesn't. Rows with an unusable cell, a time outside
    the 15-minute slots or a missing demand are left out. Rows of one slot are merged before cells are
    put in order, so a cell brings at most 96 rows a day to its task, however often it was observed."""
    minutes = minute_of_day("timestamp")
    busy = (obs.where((F.col("demand") >= least) & ~F.isnan("demand") & gh.is_valid("geohash") & (minutes % SLOT_MINUTES == 0))
            .groupBy(F.lower("geohash").alias("geohash"),
                     (F.col("day").cast("long") * DAY_SLOTS + F.floor(minutes / SLOT_MINUTES)).alias("slot"))
            .agg(F.max("demand").alias("demand")))
    place = F.row_number().over(Window.partitionBy("geohash").orderBy("slot"))
    runs = busy.withColumn("run", F.col("slot") - place).groupBy("geohash", "run").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last"), F.max("demand").alias("peak_demand"))

    def day(slot: str) -> F.Column:
        return F.floor(F.col(slot) / DAY_SLOTS).cast("int")

    def time(slot: str) -> F.Column:
        return slot_text(F.pmod(F.col(slot), F.lit(DAY_SLOTS)) * SLOT_MINUTES)

    return runs.select("geohash", day("first").alias("start_day"), time("first").alias("start_time"),
                       day("last").alias("end_day"), time("last").alias("end_time"),
                       (F.col("last") - F.col("first") + 1).cast("int").alias("slots"), "peak_demand")


def congestion_episodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of slots with high demand in every cell."""
    return episodes(read_table(spark, base_dir, "demand_obs"))


CONGESTION_EPISODES_SQL = f"""
WITH s AS (SELECT lower(geohash) AS cell, day * 96 + {q.hour()} * 4 + {q.minute()} // 15 AS slot, max(demand) AS demand
           FROM demand_obs
           WHERE {q.geohash_valid()} AND {q.slot_ok()} AND {q.hour()} BETWEEN 0 AND 23
                 AND {q.minute()} IN (0, 15, 30, 45) AND demand >= 0.15 AND NOT isnan(demand)
           GROUP BY ALL),
r AS (SELECT *, slot - row_number() OVER (PARTITION BY cell ORDER BY slot) AS run FROM s),
e AS (SELECT cell, min(slot) AS a, max(slot) AS b, max(demand) AS peak FROM r GROUP BY cell, run)
SELECT cell AS geohash, a // 96 AS start_day, (a % 96) // 4 || ':' || (a % 4) * 15 AS start_time,
       b // 96 AS end_day, (b % 96) // 4 || ':' || (b % 4) * 15 AS end_time, b - a + 1 AS slots, peak AS peak_demand
FROM e
"""
