"""Near-duplicate vectors by an exact range join in a metric space.

Equal vectors are first taken together as one with a number of copies. On unit vectors, a cosine of
at least ``t`` is a distance of at most ``sqrt(2 - 2t)``. Each vector belongs to the cell of its
nearest pivot. By the triangle inequality, a vector can only have a partner in another cell if that
cell's pivot is at most twice this distance farther away than its own; it visits those cells. Every
cell is joined on its own, in tiles of bounded size, and a tile reports a count for each vector and
as many links as keep its groups together, never all pairs.

Vectors that are null, zero, or hold null or non-finite components link with nothing, nor do vectors
of different lengths. Copies of a vector link with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.components import connected_components, settled
from cellcast.sources.tables import read_table

MIN_COSINE = 0.95

# Vectors for each pivot, and the most pivots; they only set how the work is cut up.
CELL_ROWS = 16_384
MAX_PIVOTS = 4_096

# Most vectors on one side of a tile, and rows that are compared with a side at once.
TILE_ROWS = 8_192
STRIP_ROWS = 512

MEMBER = "cell int, home boolean, id long, copies long, vector array<float>"


def units(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def assign(pivots: np.ndarray, reach: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Puts vectors into their own cell and, as visitors, into later cells that may hold partners;
    partners in earlier cells visit this one."""
    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["vector"].map(len)):
                found = units(rows["vector"])
                if found.shape[1] != pivots.shape[1]:  # other lengths have a cell of their own
                    yield rows.assign(cell=-found.shape[1], home=True)
                    continue
                away = np.sqrt(np.maximum(0.0, 2 - 2 * found @ pivots.T))
                own = away.argmin(1)
                near = away <= away.min(1)[:, None] + 2 * reach + 1e-9
                row, cell = np.nonzero(near & (np.arange(len(pivots)) >= own[:, None]))
                yield rows.iloc[row].assign(cell=cell, home=cell == own[row])
    return members


def join_tile(low: np.ndarray, high: np.ndarray, same: bool, least: float,
              low_copies: np.ndarray, high_copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between two sides: for each side the number of linked vectors, copies included, and the
    group within the tile (a place in ``high``, or -1 without links)."""
    counts = np.zeros(len(low), np.int64), np.zeros(len(high), np.int64)
    group, first = np.arange(len(high)), np.full(len(low), -1)
    for start in range(0, len(low), STRIP_ROWS):
        linked = low[start:start + STRIP_ROWS] @ high.T >= least
        if same:
            np.fill_diagonal(linked[:, start:], False)
        for i in np.flatnonzero(linked.any(1)):
            partners = np.flatnonzero(linked[i])
            counts[0][start + i] = high_copies[partners].sum()
            counts[1][partners] += low_copies[start + i]
            first[start + i] = partners[0]
            groups = np.unique(group[np.append(partners, start + i) if same else partners])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    return (*counts, np.where(first < 0, -1, group[first]), np.where(counts[1] > 0, group, -1))


def tile_links(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Joins a tile; gives each linked vector's count and the smallest id of its group there."""
    def links(tile: pd.DataFrame) -> pd.DataFrame:
        low, high = int(tile["low"].iloc[0]), int(tile["high"].iloc[0])
        sides = [tile[tile["block"] == block] for block in (low, high)]
        none = pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
        if not len(sides[0]) or not len(sides[1]):
            return none
        copies = [side["copies"].to_numpy() for side in sides]
        low_n, high_n, low_group, high_group = join_tile(*[units(s["vector"]) for s in sides], low == high, least, *copies)
        if low == high:  # both sides are the same vectors
            high_n = np.zeros_like(high_n)
        found = pd.DataFrame({"id": np.concatenate([s["id"] for s in sides]), "links": np.concatenate([low_n, high_n]),
                              "group": np.concatenate([low_group, high_group])})
        found = found[found["links"] > 0]
        return found.assign(root=found.groupby("group")["id"].transform("min"))[["id", "links", "root"]]
    return links


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS,
                 tile_rows: int = TILE_ROWS) -> DataFrame:
    """For rows with ``vec_id`` and ``embedding``: direct links, component and whether to keep it."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<float>")).alias("vector"))
    classes = settled(rows.where("vector is not null").groupBy("vector")
                      .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    n = classes.count()
    if n == 0:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    picked = classes.orderBy(F.xxhash64("id")).limit(min(MAX_PIVOTS, -(-n // cell_rows))).toPandas()["vector"]
    pivots = units(picked[picked.map(len) == len(picked.iloc[0])])
    members = settled(classes.select("id", "copies", "vector")
                      .mapInPandas(assign(pivots, float(np.sqrt(2 - 2 * min_cosine))), MEMBER))
    sizes = members.groupBy("cell").agg(F.count_if("home").alias("homes"), F.count_if(~F.col("home")).alias("visitors"))
    # Blocks of a cell: first those of its own vectors, then those of visitors. Tiles pair a block of
    # own vectors with each block from itself on.
    blocks = sizes.select("cell", F.ceil(F.col("homes") / tile_rows).cast("int").alias("own"),
                          F.ceil(F.col("visitors") / tile_rows).cast("int").alias("other"))
    spread = F.xxhash64("id", F.lit(1))
    placed = members.join(F.broadcast(blocks), "cell").withColumn("block", F.when(
        F.col("home"), F.pmod(spread, F.greatest("own", F.lit(1)))).otherwise(
        F.col("own") + F.pmod(spread, F.greatest("other", F.lit(1)))).cast("int"))
    meets = F.when(F.col("home"), F.sequence(F.lit(0), F.col("own") + F.col("other") - 1)).when(
        F.col("own") > 0, F.sequence(F.lit(0), F.col("own") - 1))
    tiles = placed.withColumn("with", F.explode(meets)).select(
        "cell", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
        "block", "id", "copies", "vector")
    found = settled(tiles.groupBy("cell", "low", "high").applyInPandas(tile_links(min_cosine), "id long, links long, root long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    known = (classes.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
