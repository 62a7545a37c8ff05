"""Table profiles: shape, missing values, duplicates, distinct counts, summaries, value counts,
histograms, density curves and approximate summaries.

Each profile is one aggregate pass (two where bin edges or group statistics must be known
first); only a handful of scalars ever reach the Spark driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.operators.quantiles import exact_quantiles


def _is_numeric(dt) -> bool:
    return isinstance(dt, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType,
                           T.ByteType, T.DecimalType))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: row and column counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), F.col("rows").cast("long"),
                     F.lit(len(df.columns)).cast("int").alias("columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_profile(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """Missing values per column (NaN counts as missing; empty text does not)."""
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(f.name)
        exprs.append(F.count_if(miss).alias(f.name))
    wide = df.agg(*exprs)
    long = wide.unpivot("__rows", [f.name for f in df.schema.fields], "column_name", "missing")
    out = long.select("column_name", F.col("missing").cast("long"),
                      F.when(F.col("__rows") > 0, F.lit(100.0) * F.col("missing") / F.col("__rows"))
                      .otherwise(F.lit(0.0)).alias("percent"))
    return out.filter(F.col("missing") > 0) if only_missing else out


# Rows among which a task looks for duplicates. It holds each distinct one, at about 250 bytes.
DUPLICATE_TASK_ROWS = 500_000


def duplicate_count(df: DataFrame, columns=None) -> DataFrame:
    """Rows that repeat an earlier row on ``columns`` (all by default); null matches null. Rows are dealt out by
    their values first, so that what a task holds doesn't depend on the size of files or tables."""
    cols = list(df.columns if columns is None else columns)
    parts = max(1, -(-df.count() // DUPLICATE_TASK_ROWS))
    groups = df.select(*cols).repartition(parts, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("__m"))
    return groups.agg(F.coalesce(F.sum("__m"), F.lit(0)).cast("long").alias("rows"),
                      (F.coalesce(F.sum("__m"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Distinct non-missing values per column (NaN missing), as (column_name, distinct). Each column is
    read and counted on its own, so a task holds values of one column only."""
    counts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        counts.append(df.agg(F.count_distinct(c).cast("long").alias("distinct")).select(F.lit(f.name).alias("column_name"), "distinct"))
    return reduce(DataFrame.union, counts)


def distinct_profile(left: DataFrame, right: DataFrame, left_name: str = "train_distinct",
                     right_name: str = "test_distinct") -> DataFrame:
    """Distinct counts per column of two tables side by side; null where a table lacks it."""
    a = distinct_counts(left).withColumnRenamed("distinct", left_name)
    b = distinct_counts(right).withColumnRenamed("distinct", right_name)
    return a.join(b, on="column_name", how="full_outer")


def describe(df: DataFrame, columns=None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles (linear interpolation) and max of
    numeric columns; NaN counts as missing."""
    cols = [f.name for f in df.schema.fields if _is_numeric(f.dataType)] if columns is None else list(columns)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias("__v"))
        for c in cols])).alias("s")).select("s.*")
    # The moments come from the quantiles' own summary pass; columns without values keep a
    # row with a zero count.
    stats = exact_quantiles(long, ["column_name"], "__v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"],
                            moments=True)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    count = F.coalesce(F.col("count"), F.lit(0).cast("long"))
    return (names.join(F.broadcast(stats), on="column_name", how="left")
            .select("column_name", count.alias("count"), "mean",
                    F.when(count >= 2, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max"))


def approx_quantiles(df: DataFrame, columns=None, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles in one pass (rank error about n / accuracy); counts are exact."""
    cols = [f.name for f in df.schema.fields if _is_numeric(f.dataType)] if columns is None else list(columns)
    exprs = []
    for c in cols:
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        exprs += [F.count(v).alias(f"{c}__n"),
                  F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    wide = df.agg(*exprs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("long").alias("count"),
                 F.col(f"{c}__q").alias("q")) for c in cols])).alias("s")).select("s.*")
    return stacked.select("column_name", "count", F.col("q")[0].alias("q25"),
                          F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def value_text(c: str, dt) -> F.Column:
    """The text form of a value: integers in decimal, decimals as their shortest round-trip text."""
    return F.col(c).cast("string")


def value_counts(df: DataFrame, columns=None) -> DataFrame:
    """Frequencies of every non-missing value of every column (NaN left out), as text."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    as_text = []
    for f in fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        as_text.append(c.cast("string").alias(f.name))
    long = df.select(*as_text).unpivot([], [f.name for f in fields], "column_name", "value")
    return (long.filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("count")))


def _series(df: DataFrame, value_col: str) -> DataFrame:
    v = F.col(value_col).cast("double")
    v = F.when(~F.isnan(v), v)
    return df.select(F.explode(F.array(
        F.struct(F.lit(value_col).alias("series"), v.alias("v")),
        F.struct(F.lit(f"log1p_{value_col}").alias("series"), F.log1p(v).alias("v")))).alias("s")) \
        .select("s.*").filter(F.col("v").isNotNull())


def _series_stats(series: DataFrame) -> dict[str, tuple]:
    rows = series.groupBy("series").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"),
                                        F.max("v").alias("mx"), F.stddev_samp("v").alias("sd")).collect()
    return {r["series"]: (r["n"], r["mn"], r["mx"], r["sd"]) for r in rows}


def _edges(mn: float, mx: float, bins: int) -> tuple[float, float]:
    if mn == mx:
        return mn - 0.5, mx + 0.5
    return mn, mx


def histogram(df: DataFrame, value_col: str = "demand", bins: int = 50) -> DataFrame:
    """Equal-width bins of a column and of its log1p; all bins appear, empty ones with 0.

    Edge i is ``lo + i * (hi - lo) / bins`` and the last edge is ``hi``; bin i holds
    ``e_i <= v < e_(i+1)`` and the last bin also holds ``hi``. A value's bin is first guessed
    with a floor and then corrected against the computed edges.
    """
    spark = df.sparkSession
    series = _series(df, value_col)
    stats = _series_stats(series)
    names = [value_col, f"log1p_{value_col}"]
    counted = None
    skeleton = None
    for name in names:
        if name not in stats:
            continue
        n, mn, mx, _ = stats[name]
        lo, hi = _edges(mn, mx, bins)
        width = hi - lo

        def edge(i):
            return F.when(i >= bins, F.lit(hi)).otherwise(F.lit(lo) + (i.cast("double") * F.lit(width)) / F.lit(float(bins)))

        v = F.col("v")
        guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width / bins)).cast("int"), F.lit(0)), F.lit(bins - 1))
        down = F.when(v < edge(guess), guess - 1).otherwise(guess)
        up = F.when((down < bins - 1) & (v >= edge(down + 1)), down + 1).otherwise(down)
        part = (series.filter(F.col("series") == name)
                .select(F.lit(name).alias("series"), F.least(F.greatest(up, F.lit(0)), F.lit(bins - 1)).alias("bin"))
                .groupBy("series", "bin").agg(F.count(F.lit(1)).alias("count")))
        bins_df = spark.range(bins).select(F.lit(name).alias("series"), F.col("id").cast("int").alias("bin"),
                                           edge(F.col("id")).alias("lower"), edge(F.col("id") + 1).alias("upper"))
        counted = part if counted is None else counted.unionByName(part)
        skeleton = bins_df if skeleton is None else skeleton.unionByName(bins_df)
    if skeleton is None:
        schema = "series string, bin int, lower double, upper double, count bigint"
        return spark.createDataFrame([], schema)
    return (skeleton.join(counted, on=["series", "bin"], how="left")
            .select("series", "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


# Bandwidths beyond which the kernel, below 1e-17 of its height, no longer counts.
KERNEL_REACH = 9


def density_curve(df: DataFrame, value_col: str = "demand", points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density of a column and of its log1p at ``points`` evenly spaced points.

    Bandwidth ``s * n^(-1/5)`` (s the sample deviation); ``scaled`` puts the curve on the
    histogram's count scale. Values are first reduced to distinct values with counts, and each of
    those only feeds the points within ``KERNEL_REACH`` bandwidths: the more rows, the fewer points.
    """
    spark = df.sparkSession
    series = _series(df, value_col)
    stats = _series_stats(series)
    distinct = series.groupBy("series", "v").agg(F.count(F.lit(1)).alias("c"))
    parts = []
    for name in [value_col, f"log1p_{value_col}"]:
        if name not in stats:
            continue
        n, mn, mx, sd = stats[name]
        if n < 2 or mn == mx or not sd:
            continue
        h = sd * n ** (-0.2)
        step = (mx - mn) / (points - 1)
        lo, hi = _edges(mn, mx, bins)
        w = (hi - lo) / bins
        j = F.col("j")
        x = F.lit(mn) + j.cast("double") * F.lit(step)
        z = (x - F.col("v")) / F.lit(h)
        kern = F.col("c") * F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2 * math.pi))
        first = F.greatest(F.ceil((F.col("v") - F.lit(mn + KERNEL_REACH * h)) / F.lit(step)), F.lit(0))
        last = F.least(F.floor((F.col("v") - F.lit(mn - KERNEL_REACH * h)) / F.lit(step)), F.lit(points - 1))
        sums = (distinct.filter((F.col("series") == name) & (first <= last))
                .select("v", "c", F.explode(F.sequence(first, last)).alias("j"))
                .groupBy("j").agg(F.sum(kern).alias("__k")))
        part = (spark.range(points).withColumnRenamed("id", "j").join(sums, "j", "left")
                .select(F.lit(name).alias("series"), j.cast("int").alias("point"),
                        x.alias("x"), (F.coalesce("__k", F.lit(0.0)) / F.lit(n * h)).alias("density")))
        parts.append(part.withColumn("scaled", F.col("density") * F.lit(n * w)))
    if not parts:
        return spark.createDataFrame([], "series string, point int, x double, density double, scaled double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
