"""Clusters of vectors around centroids, exact in whole numbers and equal on every run.

A component ``x`` counts as ``floor(256 * x)``, so distances, sums and new centroids have no rounding
that could depend on the order of rows. The vectors are sorted along a Hilbert curve through their
main directions and stored in blocks of neighbours with a box around each (a zone map). In every
round the distance between box and centroids leaves a few candidates per block; only these are
compared with its vectors. What reaches the driver are counts and sums of each cluster.

Vectors of another length, null ones and those with null or non-finite components are left out.
Components beyond ``LIMIT`` count as ``LIMIT``, so that every distance fits into a long; an inertia that
doesn't is null. Equal distances go to the centroid with the smaller number. With fewer vectors than
clusters, each vector starts one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.components import settled
from cellcast.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
COMPONENTS = 64
SCALE = 256
LIMIT = 1 << 27

# The curve runs through this many directions, each cut into 2 ** CURVE_BITS steps.
DIRECTIONS = 8
CURVE_BITS = 7

BLOCK_ROWS = 128

# Numbers up to here have squared distances that doubles hold exactly, which makes products fast.
EXACT_AS_DOUBLE = 1 << 21

BLOCK = "ids array<long>, vectors binary, low binary, high binary"


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    found = np.floor(SCALE * np.stack(vectors.to_numpy()).astype(np.float64))
    return np.clip(found, -LIMIT, LIMIT).astype(np.int64)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (whole numbers below ``2 ** bits``) on the Hilbert curve. From the
    highest bit down, each step turns the axes as the curve's smaller copies are turned."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            flip = (axis & bit) > 0
            swap = np.where(flip, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(flip, below, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= turned
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | axis >> level & 1
    return key


def along_curve(start: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds each vector's place on the curve. Its directions are those in which the starting
    centroids differ most."""
    middle = start.mean(0)
    directions = np.linalg.svd(start - middle, full_matrices=False)[2][:DIRECTIONS].T
    reach = 2 * np.abs((start - middle) @ directions).max(0) + 1
    steps = 1 << CURVE_BITS

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = whole_numbers(batch["vector"])
                cells = ((rows - middle) @ directions / reach + 1) * (steps / 2)
                yield pd.DataFrame({"place": hilbert_keys(np.clip(cells, 0, steps - 1).astype(np.int64), CURVE_BITS),
                                    "vec_id": batch["vec_id"], "vector": [row.tobytes() for row in rows.astype("<i4")]})
    return keyed


def into_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbours on the curve as blocks: their ids and vectors, and the corners of their box."""
    for batch in batches:
        blocks = []
        for first in range(0, len(batch), BLOCK_ROWS):
            part = batch.iloc[first:first + BLOCK_ROWS]
            vectors = b"".join(part["vector"])
            rows = np.frombuffer(vectors, "<i4").reshape(len(part), -1)
            blocks.append((part["vec_id"].to_numpy(), vectors, rows.min(0).tobytes(), rows.max(0).tobytes()))
        yield pd.DataFrame(blocks, columns=["ids", "vectors", "low", "high"])


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids that may be nearest to a vector in the box: those whose nearest point of the box is
    no farther than the farthest point is from some centroid."""
    below, above = low - centroids, centroids - high
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
    most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(1)
    return np.flatnonzero(least <= most.min())


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest centroids of each row and its squared distance."""
    if max(np.abs(rows).max(), np.abs(centroids).max()) <= EXACT_AS_DOUBLE:
        points, centres = rows.astype(np.float64), centroids.astype(np.float64)
        away = (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)
    else:
        away = np.stack([((rows - centre) ** 2).sum(1) for centre in centroids], 1)
    own = away.argmin(1)
    return own, away[np.arange(len(rows)), own].astype(np.int64)


def assigned(blocks: pd.DataFrame, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block its ids, vectors, clusters and squared distances."""
    for ids, vectors, low, high in blocks.itertuples(index=False):
        low, high = (np.frombuffer(corner, "<i4").astype(np.int64) for corner in (low, high))
        rows = np.frombuffer(vectors, "<i4").reshape(len(ids), -1).astype(np.int64)
        near = candidates(low, high, centroids)
        own, away = nearest(rows, centroids[near])
        yield ids, rows, near[own], away


def sums(centroids: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Number and sum of a task's vectors in each cluster."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            for _, rows, own, _ in assigned(batch, centroids):
                counts += np.bincount(own, minlength=len(centroids))
                for cluster in np.unique(own):
                    totals[cluster] += rows[own == cluster].sum(0)
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"cluster": seen, "n": counts[seen], "total": list(totals[seen])})
    return add


def members(centroids: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, _, own, away in assigned(batch, centroids):
                yield pd.DataFrame({"vec_id": ids, "cluster": own, "distance": away})
    return assign


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2,
            components: int = COMPONENTS) -> tuple[DataFrame, np.ndarray]:
    """Clusters rows with ``vec_id`` and ``embedding``. Returns ``vec_id``, ``cluster`` and ``distance``
    (squared, in 1/256) of each vector, and the centroids.

    The vectors whose ids have the smallest hashes with ``seed`` are the first centroids. Each round
    assigns all vectors and moves every centroid to the floor of its vectors' mean; one without
    vectors stays."""
    spark = vectors.sparkSession
    usable = (F.size("embedding") == components) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", F.col("embedding").alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    start = rows.orderBy(order, "vector").limit(clusters).toPandas()["vector"]
    if start.empty:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, components), np.int64)
    centroids = whole_numbers(start)
    # The hash spreads vectors with one place on the curve, such as copies, over several tasks.
    curve = (rows.mapInPandas(along_curve(centroids), "place long, vec_id long, vector binary")
             .repartitionByRange("place", F.xxhash64("vec_id")).sortWithinPartitions("place"))
    blocks = settled(curve.mapInPandas(into_blocks, BLOCK))
    for _ in range(rounds):
        added = (blocks.mapInPandas(sums(centroids), "cluster int, n long, total array<long>").groupBy("cluster")
                 .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(components)]).alias("total")))
        for row in added.collect():
            centroids[row["cluster"]] = [total // row["n"] for total in row["total"]]
    return settled(blocks.mapInPandas(members(centroids), "vec_id long, cluster int, distance long")), centroids


def with_inertia(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds to each vector the summed distances of its cluster and of all, and a digest of its centroid."""
    spark = found.sparkSession
    totals = {row["cluster"]: row["inertia"] for row in
              found.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    whole = None if None in totals.values() or sum(totals.values()) >= 1 << 63 else sum(totals.values())
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = spark.createDataFrame([(i, inertia, whole, digests[i]) for i, inertia in totals.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(about), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def centroids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters all embeddings."""
    return with_inertia(*cluster(read_table(spark, base_dir, "embeddings")))
