"""Demand in cells that training never saw, estimated from the nearest cells that it did see."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.functions import geohash as gh
from cellcast.plans import sqltext as q
from cellcast.session import stored
from cellcast.sources.tables import observations, scoring_rows

NEIGHBOURS = 5
EARTH_KM = 6_371.0
TRAINING_DAY = 48

# Cells of either kind that meet in one task, and how many are compared at once.
UNSEEN_BLOCK = 1_024
KNOWN_BLOCK = 4_096
STRIP = 128

FOUND = "geohash string, nearest double, metres double, neighbour string, n long, total double"


def nearest_in_block(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` nearest known cells of a block for each unseen cell, with the distance to the very nearest."""
    def nearest(unseen: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("geohash").reset_index(drop=True)  # a stable sort then breaks ties by cell
        lat, lon = np.radians(known["latitude"].to_numpy()), np.radians(known["longitude"].to_numpy())
        parts = [pd.DataFrame(columns=["geohash", "nearest", "metres", "neighbour", "n", "total"])]
        for start in range(0, len(unseen) if len(known) else 0, STRIP):
            strip = unseen.iloc[start:start + STRIP]
            a, b = (np.radians(strip[c].to_numpy())[:, None] for c in ("latitude", "longitude"))
            half = np.sin((lat - a) / 2) ** 2 + np.cos(lat) * np.cos(a) * np.sin((lon - b) / 2) ** 2
            km = 2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(half, 1)))
            metres = np.floor(1_000 * km + 0.5)
            order = np.argsort(metres, axis=1, kind="stable")[:, :k]
            row, cell = np.repeat(np.arange(len(strip)), order.shape[1]), order.ravel()
            parts.append(pd.DataFrame({
                "geohash": strip["geohash"].to_numpy()[row], "nearest": km.min(1)[row], "metres": metres[row, cell],
                "neighbour": known["geohash"].to_numpy()[cell], "n": known["n"].to_numpy()[cell], "total": known["total"].to_numpy()[cell]}))
        return pd.concat(parts[1:] or parts)
    return nearest


def unseen_neighbours(training: DataFrame, rows: DataFrame, k: int = NEIGHBOURS, known_block: int = KNOWN_BLOCK) -> DataFrame:
    """For each cell of ``rows`` that ``training`` lacks: its rows, the ``k`` nearest training cells, the
    distance to the nearest one, and the mean demand over all training rows in them.

    Cells are read in any case; unusable ones are left out. Distances between centres are compared in
    whole metres, and equal ones go by the cell's text. Rows are first reduced to cells. Each block of
    unseen cells then meets each block of known ones in a task of its own, which passes on ``k`` cells
    for each unseen one, so the result is exact and no task holds all cells."""
    def cells(df: DataFrame, *measures: F.Column) -> DataFrame:
        return df.where(gh.is_valid("geohash")).groupBy(F.lower("geohash").alias("geohash")).agg(*measures)

    known = stored(gh.with_coordinates(cells(
        training, F.count("demand").alias("n"), F.coalesce(F.sum("demand"), F.lit(0.0)).alias("total"))), "known-cells")
    unseen = stored(gh.with_coordinates(cells(rows, F.count("*").alias("rows")).join(known, "geohash", "left_anti")), "unseen-cells")
    own = {"known": 1 + known.count() // known_block, "unseen": 1 + unseen.count() // UNSEEN_BLOCK}

    def blocks(df: DataFrame, side: str, other: str) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("geohash"), F.lit(own[side])).alias(side),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(own[other] - 1).cast("long"))).alias(other))

    pairs = blocks(unseen, "unseen", "known").groupBy("unseen", "known").cogroup(
        blocks(known, "known", "unseen").groupBy("unseen", "known"))
    near = pairs.applyInPandas(nearest_in_block(k), FOUND).groupBy("geohash").agg(
        F.min("nearest").alias("nearest_km"),
        F.slice(F.sort_array(F.collect_list(F.struct("metres", "neighbour", "n", "total"))), 1, k).alias("near"))

    def total(name: str) -> F.Column:
        return F.aggregate("near", F.lit(0.0), lambda done, cell: done + cell[name])

    return unseen.join(near, "geohash", "left").select(
        "geohash", "rows", F.coalesce("near.neighbour", F.array().cast("array<string>")).alias("neighbours"),
        "nearest_km", F.try_divide(total("total"), total("n")).alias("estimate"))


def unseen_cell_neighbours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimates for the cells of the rows to score that the training day lacks."""
    return unseen_neighbours(observations(spark, base_dir).where(F.col("day") == TRAINING_DAY), scoring_rows(spark, base_dir))


UNSEEN_CELL_NEIGHBOURS_SQL = f"""
WITH k AS (SELECT lower(geohash) AS cell, count(*) FILTER (WHERE NOT isnan(demand)) AS n,
                  sum(demand) FILTER (WHERE NOT isnan(demand)) AS total
           FROM demand_obs WHERE day = 48 AND {q.geohash_valid()} GROUP BY ALL),
u AS (SELECT lower(geohash) AS cell, count(*) AS rows FROM score_rows WHERE {q.geohash_valid()} GROUP BY ALL),
kc AS (SELECT *, radians({q.geohash_lat("cell")}) AS la, radians({q.geohash_lon("cell")}) AS lo FROM k),
uc AS (SELECT *, radians({q.geohash_lat("cell")}) AS la, radians({q.geohash_lon("cell")}) AS lo
       FROM u WHERE cell NOT IN (SELECT cell FROM k)),
d AS (SELECT uc.cell, rows, kc.cell AS near, n, total, 2 * 6371 * asin(sqrt(
          pow(sin((kc.la - uc.la) / 2), 2) + cos(kc.la) * cos(uc.la) * pow(sin((kc.lo - uc.lo) / 2), 2))) AS km
      FROM uc LEFT JOIN kc ON true),
r AS (SELECT *, row_number() OVER (PARTITION BY cell ORDER BY round(1000 * km), near) AS i,
             min(km) OVER (PARTITION BY cell) AS nearest FROM d)
SELECT cell AS geohash, any_value(rows) AS rows, coalesce(list(near ORDER BY i) FILTER (WHERE near IS NOT NULL), []) AS neighbours,
       any_value(nearest) AS nearest_km, sum(total) / sum(n) AS estimate
FROM r WHERE i <= 5 GROUP BY cell
"""
