"""Analytics tables: group means, intervals, box statistics, trend lines, correlations,
heat-map weights, hotspots and headline counts.

All are hash aggregates with map-side partial aggregation, so a hot cell or category is
combined inside each task before anything is shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.functions import geohash as gh
from cellcast.functions.codes import binary_code, LANDMARKS_YES, LARGE_VEHICLES_YES
from cellcast.functions.rules import demand_tier
from cellcast.functions.timeslot import hour_of, minute_of, day_fraction
from cellcast.operators.quantiles import exact_quantiles
from cellcast.operators.sizing import join_small

UNKNOWN = "Unknown"
Z95 = 1.96


def hourly_demand(df: DataFrame, ts_col: str = "timestamp", value_col: str = "demand") -> DataFrame:
    """Mean demand per hour of day (unreadable slots count under hour 12)."""
    return (df.select(hour_of(ts_col).alias("hour"), F.col(value_col).alias("__v"))
            .groupBy("hour").agg(F.count(F.lit(1)).alias("rows"), F.avg("__v").alias("mean_demand")))


def demand_by_category(df: DataFrame, columns=("RoadType", "Weather"), value_col: str = "demand") -> DataFrame:
    """Mean demand per value of each categorical column; null joins the literal Unknown group."""
    cols = list(columns)
    narrow = df.select(F.col(value_col).alias("__v"),
                       *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in cols])
    long = narrow.unpivot("__v", cols, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"),
                                                     F.avg("__v").alias("mean_demand"))


def demand_by_lanes(df: DataFrame, lanes_col: str = "NumberofLanes", value_col: str = "demand") -> DataFrame:
    return (df.filter(F.col(lanes_col).isNotNull())
            .groupBy(lanes_col).agg(F.count(F.lit(1)).alias("rows"), F.avg(value_col).alias("mean_demand")))


def mean_interval(df: DataFrame, group_col: str = "NumberofLanes", value_col: str = "demand",
                  z: float = Z95) -> DataFrame:
    """Mean per group with the normal interval ``mean -/+ z * s / sqrt(rows)``."""
    g = (df.filter(F.col(group_col).isNotNull())
         .groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"), F.avg(value_col).alias("mean_demand"),
                                 F.stddev_samp(value_col).alias("__s")))
    half = F.lit(z) * F.col("__s") / F.sqrt(F.col("rows").cast("double"))
    return g.select(group_col, "rows", "mean_demand",
                    F.when(F.col("rows") > 1, F.col("mean_demand") - half).alias("lower"),
                    F.when(F.col("rows") > 1, F.col("mean_demand") + half).alias("upper"))


def _poisson_sampler():
    """Builds the Poisson weight sampler used inside tasks.

    The sampler and its helpers are local functions, so Spark ships them to the Python workers
    by value and the workers need nothing beyond NumPy.
    """
    golden = np.uint64(0x9E3779B97F4A7C15)

    def splitmix64(x):
        with np.errstate(over="ignore"):
            z = x + golden
            z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            return z ^ (z >> np.uint64(31))

    def uniforms(keys, resamples, salt):
        with np.errstate(over="ignore"):
            r = np.arange(resamples, dtype=np.uint64)[None, :]
            x = keys.astype(np.uint64)[:, None] ^ (r * golden) ^ np.uint64(salt)
            z = splitmix64(x)
        return ((z >> np.uint64(11)).astype(np.float64) + 0.5) * (1.0 / (1 << 53))

    def poisson_weights(keys, lam, resamples):
        """Poisson(lam) draws per (key, resample): inverse transform of counter-based uniforms
        through the exact CDF table of each distinct lam, with the normal approximation above
        lam = 50."""
        u = uniforms(keys, resamples, 1)
        lam = lam.astype(np.float64)
        out = np.empty(u.shape, dtype=np.float64)
        for value in np.unique(lam):
            rows = lam == value
            if value <= 50.0:
                kmax = int(value + 12.0 * math.sqrt(value) + 20)
                ks = np.arange(kmax + 1, dtype=np.float64)
                logs = np.array([math.lgamma(k + 1.0) for k in range(kmax + 1)])
                cdf = np.cumsum(np.exp(-value + ks * math.log(value) - logs))
                cdf[-1] = 1.0
                out[rows] = np.searchsorted(cdf, u[rows], side="left")
            else:
                u2 = uniforms(keys[rows], resamples, 2)
                z = np.sqrt(-2.0 * np.log(u[rows])) * np.cos(2.0 * np.pi * u2)
                out[rows] = np.maximum(0.0, np.rint(value + math.sqrt(value) * z))
        return out

    return poisson_weights


def bootstrap_interval(df: DataFrame, group_col: str = "NumberofLanes", value_col: str = "demand",
                       resamples: int = 1000, level: float = 0.95, seed: int = 42,
                       resolution: float = 1e-4) -> DataFrame:
    """Mean per group with a percentile bootstrap interval from ``resamples`` resamples.

    Poisson bootstrap: a resample gives every row an independent Poisson(1) weight, so no
    resample needs a group's rows in one place. Values closer than ``resolution`` share a
    bucket that keeps their exact sum and count; a bucket of c rows gets one Poisson(c)
    weight per resample (the sum of its rows' weights), so the work is bounded by the number
    of buckets, not rows, and a hot group costs no more than any other. Weights come from a
    counter-based hash of (seed, group, bucket, resample), so results do not depend on
    partitioning. Per-resample sums are combined by a grouped aggregate and the interval ends
    are exact percentiles of the resample means.
    """
    base = df.filter(F.col(group_col).isNotNull() & F.col(value_col).isNotNull())
    bucket = F.round(F.col(value_col) / F.lit(resolution)).cast("long")
    buckets = (base.groupBy(F.col(group_col).cast("long").alias("__g"), bucket.alias("__b"))
               .agg(F.count(F.lit(1)).alias("__c"), F.sum(value_col).alias("__sum"))
               .withColumn("__key", F.xxhash64(F.lit(seed), F.col("__g"), F.col("__b"))))
    schema = "__g long, __r int, __w double, __s double"
    poisson_weights = _poisson_sampler()

    def draw(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf["__key"].to_numpy().astype(np.int64).view(np.uint64)
            counts = pdf["__c"].to_numpy().astype(np.float64)
            means = pdf["__sum"].to_numpy() / counts
            w = poisson_weights(keys, counts, resamples)
            groups = pdf["__g"].to_numpy()
            for g in np.unique(groups):
                sel = groups == g
                yield pd.DataFrame({"__g": np.full(resamples, g, dtype="int64"),
                                    "__r": np.arange(resamples, dtype="int32"),
                                    "__w": w[sel].sum(axis=0), "__s": (w[sel] * means[sel, None]).sum(axis=0)})

    # The draw costs ``resamples`` weights per bucket while the buckets are few bytes, so they
    # are spread over all task slots explicitly (adaptive execution would pack them into one).
    slots = max(1, df.sparkSession.sparkContext.defaultParallelism)
    sums = (buckets.repartition(slots, "__g", "__b").mapInPandas(draw, schema)
            .groupBy("__g", "__r").agg(F.sum("__w").alias("__w"), F.sum("__s").alias("__s"))
            .filter(F.col("__w") > 0)
            .select("__g", (F.col("__s") / F.col("__w")).alias("__m")))
    tail = (1.0 - level) / 2.0
    ends = sums.groupBy("__g").agg(F.percentile("__m", F.array(F.lit(tail), F.lit(1.0 - tail))).alias("__q"))
    means = (base.groupBy(F.col(group_col).cast("long").alias("__g"))
             .agg(F.count(F.lit(1)).alias("rows"), F.avg(value_col).alias("mean_demand")))
    out = means.join(ends, on="__g", how="left")
    one = F.col("rows") == 1
    lower = F.when(one, F.col("mean_demand")).otherwise(F.least(F.col("__q")[0], F.col("mean_demand")))
    upper = F.when(one, F.col("mean_demand")).otherwise(F.greatest(F.col("__q")[1], F.col("mean_demand")))
    return out.select(F.col("__g").cast("int").alias(group_col), "rows", "mean_demand",
                      lower.alias("lower"), upper.alias("upper"))


def box_stats(df: DataFrame, columns=("RoadType", "Weather"), value_col: str = "demand",
              whisker: float = 1.5) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the furthest values within
    ``whisker * IQR`` of the quartiles, and outlier counts per value of each column."""
    cols = list(columns)
    long = (df.select(F.col(value_col).alias("__v"), *[F.col(c) for c in cols])
            .unpivot("__v", cols, "column_name", "value")
            .filter(F.col("value").isNotNull() & F.col("__v").isNotNull()))
    quart = (exact_quantiles(long, ["column_name", "value"], "__v", [0.25, 0.5, 0.75], ["q1", "median", "q3"],
                             moments=True)
             .withColumnRenamed("count", "rows"))
    quart = quart.withColumns({
        "__lo": F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1")),
        "__hi": F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1")),
    })
    bounds = quart.select("column_name", "value", "__lo", "__hi")
    v = F.col("__v")
    inside = (v >= F.col("__lo")) & (v <= F.col("__hi"))
    ends = (join_small(long, bounds, on=["column_name", "value"], how="inner")
            .groupBy("column_name", "value")
            .agg(F.min(F.when(inside, v)).alias("lower_whisker"),
                 F.max(F.when(inside, v)).alias("upper_whisker"),
                 F.count_if(~inside).cast("long").alias("outliers")))
    return (quart.join(ends, on=["column_name", "value"], how="left")
            .select("column_name", "value", F.col("rows").cast("long"), "q1", "median", "q3",
                    "lower_whisker", "upper_whisker", "outliers"))


def temperature_trend(df: DataFrame, x_col: str = "Temperature", y_col: str = "demand") -> DataFrame:
    """Least-squares line of y on x over rows where both are present."""
    pairs = df.filter(F.col(x_col).isNotNull() & ~F.isnan(x_col) & F.col(y_col).isNotNull())
    g = pairs.agg(F.count(F.lit(1)).alias("pairs"),
                  F.covar_samp(x_col, y_col).alias("__sxy"), F.var_samp(x_col).alias("__sxx"),
                  F.var_samp(y_col).alias("__syy"), F.avg(x_col).alias("__mx"), F.avg(y_col).alias("__my"))
    ok = (F.col("pairs") >= 2) & (F.col("__sxx") > 0)
    slope = F.when(ok, F.col("__sxy") / F.col("__sxx"))
    r2 = F.when(ok, F.when(F.col("__syy") > 0,
                           F.col("__sxy") * F.col("__sxy") / (F.col("__sxx") * F.col("__syy"))).otherwise(F.lit(1.0)))
    return g.select(F.col("pairs").cast("long"), slope.alias("slope"),
                    F.when(ok, F.col("__my") - slope * F.col("__mx")).alias("intercept"), r2.alias("r2"))


CORRELATION_VARIABLES = ("NumberofLanes", "Temperature", "hour", "minute", "time_of_day_fraction",
                         "LargeVehicles_encoded", "Landmarks_encoded", "demand")


def correlation_inputs(df: DataFrame) -> DataFrame:
    hour, minute = hour_of("timestamp"), minute_of("timestamp")
    return df.select(
        F.col("NumberofLanes").cast("double").alias("NumberofLanes"),
        F.when(~F.isnan("Temperature"), F.col("Temperature")).alias("Temperature"),
        hour.cast("double").alias("hour"), minute.cast("double").alias("minute"),
        day_fraction(hour, minute).alias("time_of_day_fraction"),
        binary_code("LargeVehicles", LARGE_VEHICLES_YES).cast("double").alias("LargeVehicles_encoded"),
        binary_code("Landmarks", LANDMARKS_YES).cast("double").alias("Landmarks_encoded"),
        F.col("demand").cast("double").alias("demand"))


def correlation_matrix(df: DataFrame, variables=CORRELATION_VARIABLES) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present; null when
    either is constant there or fewer than 2 rows remain.

    Two light passes: the means of every variable (used as shifts for numerical stability),
    then one grouped aggregate per null pattern (which variables are present) of counts,
    minima, maxima, shifted sums and shifted cross-products. There are at most 2^k patterns
    (k variables), so the pairwise statistics are combined from a handful of rows.
    """
    names = list(variables)
    spark = df.sparkSession
    shifts = df.agg(*[F.avg(c).alias(c) for c in names]).first()
    shift = {c: (float(shifts[c]) if shifts[c] is not None else 0.0) for c in names}
    pattern = F.lit(0)
    for i, c in enumerate(names):
        pattern = pattern + F.when(F.col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    centred = df.select(pattern.alias("__p"),
                        *[F.coalesce(F.col(c) - F.lit(shift[c]), F.lit(0.0)).alias(f"__c{i}") for i, c in enumerate(names)],
                        *[F.col(c).alias(f"__v{i}") for i, c in enumerate(names)])
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(names)):
        aggs += [F.sum(f"__c{i}").alias(f"s{i}"), F.min(f"__v{i}").alias(f"lo{i}"), F.max(f"__v{i}").alias(f"hi{i}")]
        for j in range(i, len(names)):
            aggs.append(F.sum(F.col(f"__c{i}") * F.col(f"__c{j}")).alias(f"x{i}_{j}"))
    groups = centred.groupBy("__p").agg(*aggs).collect()

    def stats(i: int, j: int):
        need = (1 << i) | (1 << j)
        rows = [g for g in groups if (g["__p"] & need) == need]
        n = sum(g["n"] for g in rows)
        if n < 2:
            return None
        lo_i = min(g[f"lo{i}"] for g in rows); hi_i = max(g[f"hi{i}"] for g in rows)
        lo_j = min(g[f"lo{j}"] for g in rows); hi_j = max(g[f"hi{j}"] for g in rows)
        if lo_i == hi_i or lo_j == hi_j:
            return None
        if i == j:
            return 1.0
        a, b = min(i, j), max(i, j)
        si = sum(g[f"s{i}"] for g in rows); sj = sum(g[f"s{j}"] for g in rows)
        sii = sum(g[f"x{i}_{i}"] for g in rows); sjj = sum(g[f"x{j}_{j}"] for g in rows)
        sij = sum(g[f"x{a}_{b}"] for g in rows)
        cov = sij - si * sj / n
        vi = sii - si * si / n
        vj = sjj - sj * sj / n
        if vi <= 0 or vj <= 0:
            return None
        return max(-1.0, min(1.0, cov / (vi * vj) ** 0.5))

    out = [(a, b, stats(i, j)) for i, a in enumerate(names) for j, b in enumerate(names)]
    return spark.createDataFrame(out, "var_a string, var_b string, corr double")


def demand_heatmap(df: DataFrame, geohash_col: str = "geohash", value_col: str = "demand",
                   default=gh.DEFAULT_POINT) -> DataFrame:
    """Rows, total and mean demand per decoded cell centre (unusable cells share the default).

    Rows are first combined per cell text (map-side, so a hot cell costs one partial row per
    task); only the distinct texts are decoded, then regrouped by centre.
    """
    per_text = (df.groupBy(geohash_col)
                .agg(F.count(F.lit(1)).alias("__n"), F.sum(value_col).alias("__s"), F.count(value_col).alias("__k")))
    located = gh.with_coordinates(per_text, geohash_col, default)
    return (located.groupBy("latitude", "longitude")
            .agg(F.sum("__n").alias("rows"), F.sum("__s").alias("total_demand"), F.sum("__k").alias("__k"))
            .select("latitude", "longitude", "rows", "total_demand",
                    (F.col("total_demand") / F.col("__k")).alias("mean_demand")))


def top_hotspots(df: DataFrame, k: int = 20, default=gh.DEFAULT_POINT) -> DataFrame:
    """The k highest-demand rows (ties by Index), with cell centre and marker radius."""
    top = df.orderBy(F.col("demand").desc_nulls_last(), F.col("Index").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("demand").desc_nulls_last(), F.col("Index").asc_nulls_last())
    top = gh.with_coordinates(top, "geohash", default)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Index", "geohash", "demand",
                      "latitude", "longitude",
                      (F.lit(20.0) * F.col("demand") + F.lit(5.0)).alias("radius"))


def cell_hour_profile(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("geohash").isNotNull())
            .select("geohash", hour_of("timestamp").alias("hour"), "demand")
            .groupBy("geohash", "hour").agg(F.count(F.lit(1)).alias("rows"), F.avg("demand").alias("mean_demand"),
                                            F.max("demand").alias("max_demand")))


def demand_tier_counts(df: DataFrame) -> DataFrame:
    return (df.select("day", demand_tier("demand").alias("tier"), "demand")
            .groupBy("day", "tier").agg(F.count(F.lit(1)).alias("rows"), F.avg("demand").alias("mean_demand")))


def dataset_overview(train: DataFrame, test: DataFrame) -> DataFrame:
    """Row counts of both tables, distinct cells overall and cells found in only one table."""
    cells = (train.select("geohash", F.lit(1).alias("__a"), F.lit(0).alias("__b"))
             .unionByName(test.select("geohash", F.lit(0).alias("__a"), F.lit(1).alias("__b"))))
    per_cell = cells.groupBy("geohash").agg(F.count(F.lit(1)).alias("__rows"), F.max("__a").alias("__a"),
                                            F.max("__b").alias("__b"),
                                            F.sum("__a").alias("__ra"), F.sum("__b").alias("__rb"))
    out = per_cell.agg(
        F.coalesce(F.sum("__ra"), F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce(F.sum("__rb"), F.lit(0)).cast("long").alias("test_rows"),
        F.count_if(F.col("geohash").isNotNull()).cast("long").alias("distinct_cells"),
        F.count_if(F.col("geohash").isNotNull() & (F.col("__b") == 0)).cast("long").alias("train_only_cells"),
        F.count_if(F.col("geohash").isNotNull() & (F.col("__a") == 0)).cast("long").alias("test_only_cells"))
    return out.select("train_rows", "test_rows", (F.col("train_rows") + F.col("test_rows")).alias("total_rows"),
                      "distinct_cells", "train_only_cells", "test_only_cells")


def approx_distinct_cells(train: DataFrame, test: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct cells per day over both tables, in one pass."""
    both = train.select("day", "geohash").unionByName(test.select("day", "geohash"))
    return both.groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                   F.approx_count_distinct("geohash", rsd).cast("long").alias("cells"))


def unseen_cells(train: DataFrame, score: DataFrame) -> DataFrame:
    """Cells of the rows to score that never occur in the training rows."""
    per_cell = score.filter(F.col("geohash").isNotNull()).groupBy("geohash").agg(F.count(F.lit(1)).alias("rows"))
    seen = train.filter(F.col("geohash").isNotNull()).select("geohash").distinct()
    return per_cell.join(seen, on="geohash", how="left_anti")
