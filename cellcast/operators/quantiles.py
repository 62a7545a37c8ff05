"""Exact quantiles by linear interpolation without holding a group in memory.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in one buffer,
which does not hold for continuous columns at scale. Two exact methods avoid that:

``sort``
    The values are collapsed to (group, value, count) rows (ties become one row, combined
    map-side), globally ordered with a range-partitioned sort, and given weighted positions
    (see ``positions.weighted_positions``), so a hot group spreads over many sort partitions.
    The order statistics at ranks ``floor(p * (n - 1))`` and the next one are the rows whose
    position range holds those ranks; they are found with a join against the small table of
    wanted ranks (one row per group and probability; broadcast when its size allows).

``bracket``
    One aggregate pass computes each group's count and approximate quantiles at
    ``p - margin`` and ``p + margin``. A second pass counts, per group and probability, the
    values below the lower bound and inside the bracket. When every wanted rank falls inside
    its bracket (the approximate summaries guarantee it up to their rank error; it is checked),
    only the bracketed values, a small fraction of the data, go through the ``sort`` pick with
    ranks shifted by the count below. Groups where a rank misses its bracket (in practice
    groups so small that the margin is under one rank) take the ``sort`` method on their own.

The quantile is the linear interpolation of the two order statistics, exactly as
``percentile`` and pandas compute it. Nothing but a few scalars and the final rows leave the
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.operators.positions import weighted_positions
from cellcast.operators.sizing import join_small

# Largest (estimated) number of distinct values per group for which the in-memory
# ``percentile`` aggregate is used; beyond it the bracket method runs.
IN_MEMORY_DISTINCT_MAX = 200_000

# Accuracy of the approximate summaries that bound the brackets (rank error about n / accuracy).
BRACKET_ACCURACY = 10_000

# Half-width of a bracket in rank fraction, in units of the summaries' rank error.
BRACKET_MARGIN = 3.0


MOMENT_COLUMNS = ("count", "mean", "std", "min", "max")


def _moments() -> list[F.Column]:
    """Value count, mean, sample deviation, min and max of ``__v``."""
    v = F.col("__v")
    return [F.count(v).cast("long").alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max")]


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                    names: list[str] | None = None, method: str = "auto", moments: bool = False) -> DataFrame:
    """One row per group with one column per probability (default names ``q0``, ``q1``, ...);
    nulls in ``value_col`` are left out. Groups without values get no row.

    ``moments`` adds the columns of ``MOMENT_COLUMNS`` (value count, mean, sample deviation,
    min, max), taken from an aggregate pass the method makes anyway.

    ``method``: ``"memory"`` uses Spark's ``percentile`` aggregate (a group's distinct values
    in one buffer), ``"sort"`` and ``"bracket"`` the methods of the module docstring, and
    ``"auto"`` picks ``memory`` only when an approximate distinct count shows every group
    below ``IN_MEMORY_DISTINCT_MAX``, else ``bracket``.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    pairs = (df.select(F.struct(F.lit(0).alias("__one"), *group_cols).alias("__g"),
                       F.col(value_col).cast("double").alias("__v"))
             .filter(F.col("__v").isNotNull()))
    extra = list(MOMENT_COLUMNS) if moments else []
    summary = None
    if method in ("auto", "bracket"):
        summary = _bracket_summary(pairs, probs, moments)
        if method == "auto":
            widest = summary.agg(F.max("__d")).first()[0] or 0
            method = "memory" if widest <= IN_MEMORY_DISTINCT_MAX else "bracket"
    if method == "memory":
        per_group = pairs.groupBy("__g").agg(
            F.percentile("__v", F.array(*[F.lit(float(p)) for p in probs])).alias("__q"),
            *(_moments() if moments else []))
        return per_group.select(*[F.col("__g")[c].alias(c) for c in group_cols],
                                *[F.col("__q")[i].alias(n) for i, n in enumerate(names)], *extra)
    if method == "bracket":
        qs = _bracketed(pairs, summary, probs)
    elif method == "sort":
        qs = _sorted(pairs, probs)
    else:
        raise ValueError(f"unknown method {method!r}")
    # One short array per group (one entry per probability), ordered by probability index.
    per_group = qs.groupBy("__g").agg(F.sort_array(F.collect_list(F.struct("i", "__q"))).alias("__qs"))
    if moments:
        # One row per group: from the checkpointed summary, or one more pass for ``sort``.
        stats = (summary.select("__g", *extra) if summary is not None
                 else pairs.groupBy("__g").agg(*_moments()))
        per_group = per_group.join(stats, on="__g", how="inner")
    return per_group.select(*[F.col("__g")[c].alias(c) for c in group_cols],
                            *[F.col("__qs")[i]["__q"].alias(n) for i, n in enumerate(names)], *extra)


def _rank_columns(n: F.Column, p: float) -> tuple[F.Column, F.Column, F.Column]:
    """(lower rank, upper rank, fraction) of probability ``p`` among ``n`` sorted values."""
    h = F.lit(float(p)) * (n - 1)
    lo = F.floor(h).cast("long")
    # A whole-number position needs only its own rank.
    return lo, F.when(h == lo, lo).otherwise(F.least(lo + 1, n - 1)), h - lo


def _pick(collapsed: DataFrame, keys: list[str], ranks: DataFrame) -> DataFrame:
    """Order statistics at given ranks.

    ``collapsed``: ``keys`` + ``__v`` + ``__c`` (how often the value occurs). ``ranks``:
    ``keys`` + ``i`` + ``__lo``, ``__hi`` (0-based ranks inside the key's sorted values) and
    ``__frac``. Returns ``__g``, ``i`` and the interpolated ``__q``.
    """
    placed = weighted_positions(collapsed, [*keys, "__v"], "__c", "__before")
    starts = placed.groupBy(*keys).agg(F.min("__before").alias("__start"))
    wanted = ranks.join(starts, on=keys, how="inner")
    # A row covers the ranks __at .. __at + __c - 1 inside its key.
    lo_hit = (F.col("__at") <= F.col("__lo")) & (F.col("__lo") < F.col("__at") + F.col("__c"))
    hi_hit = (F.col("__at") <= F.col("__hi")) & (F.col("__hi") < F.col("__at") + F.col("__c"))
    hits = (join_small(placed, wanted, on=keys, how="inner")
            .withColumn("__at", F.col("__before") - F.col("__start"))
            .filter(lo_hit | hi_hit))
    picked = hits.groupBy("__g", "i").agg(
        F.max(F.when(lo_hit, F.col("__v"))).alias("__a"), F.max(F.when(hi_hit, F.col("__v"))).alias("__b"),
        F.first("__frac").alias("__frac"))
    return picked.select("__g", "i", (F.col("__a") + F.col("__frac") * (F.col("__b") - F.col("__a"))).alias("__q"))


def _sorted(pairs: DataFrame, probs: list[float]) -> DataFrame:
    collapsed = pairs.groupBy("__g", "__v").agg(F.count(F.lit(1)).alias("__c"))
    sizes = collapsed.groupBy("__g").agg(F.sum("__c").alias("__n"))
    per_prob = []
    for i, p in enumerate(probs):
        lo, hi, frac = _rank_columns(F.col("__n"), p)
        per_prob.append(F.struct(F.lit(i).alias("i"), lo.alias("__lo"), hi.alias("__hi"), frac.alias("__frac")))
    ranks = sizes.select("__g", F.inline(F.array(*per_prob)))
    return _pick(collapsed, ["__g"], ranks)


def _bracket_summary(pairs: DataFrame, probs: list[float], moments: bool = False) -> DataFrame:
    """Per group: count ``__n``, approximate distinct count ``__d``, the bracket bounds ``__b``
    (lower bounds of all probabilities, then upper bounds) and, when asked, the moments.
    Checkpointed: it is small and read several times."""
    margin = BRACKET_MARGIN / BRACKET_ACCURACY
    bounds = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    return (pairs.groupBy("__g").agg(
        F.count(F.lit(1)).alias("__n"), F.approx_count_distinct("__v").alias("__d"),
        F.percentile_approx("__v", bounds, BRACKET_ACCURACY).alias("__b"),
        *(_moments() if moments else []))
        .checkpoint(eager=True))


def _bracketed(pairs: DataFrame, summary: DataFrame, probs: list[float]) -> DataFrame:
    k = len(probs)
    with_bounds = join_small(pairs, summary.select("__g", "__b"), on="__g", how="inner")
    low = [F.col("__b")[i] for i in range(k)]
    high = [F.col("__b")[k + i] for i in range(k)]
    counts = with_bounds.groupBy("__g").agg(
        *[F.count_if(F.col("__v") < low[i]).alias(f"__below{i}") for i in range(k)],
        *[F.count_if((F.col("__v") >= low[i]) & (F.col("__v") <= high[i])).alias(f"__in{i}") for i in range(k)])
    per_prob = []
    for i, p in enumerate(probs):
        lo, hi, frac = _rank_columns(F.col("__n"), p)
        below = F.col(f"__below{i}")
        per_prob.append(F.struct(
            F.lit(i).alias("i"), (lo - below).alias("__lo"), (hi - below).alias("__hi"), frac.alias("__frac"),
            F.col(f"__in{i}").alias("__in")))
    ranks = (summary.select("__g", "__n").join(counts, on="__g", how="inner")
             .select("__g", F.inline(F.array(*per_prob))).checkpoint(eager=True))
    # Groups with a wanted rank outside its bracket (small groups, where the margin is less
    # than one rank) take the full sort; only those groups' values are read for it.
    missed = ranks.filter((F.col("__lo") < 0) | (F.col("__hi") >= F.col("__in"))).select("__g").distinct()
    missed_groups = missed.count()
    if missed_groups:
        ranks = join_small(ranks, missed, on="__g", how="left_anti", small_rows=missed_groups)
    inside = F.array(*[F.when((F.col("__v") >= low[i]) & (F.col("__v") <= high[i]), F.lit(i)) for i in range(k)])
    bracketed = (with_bounds.select("__g", "__v", F.explode(F.array_compact(inside)).alias("i"))
                 .groupBy("__g", "i", "__v").agg(F.count(F.lit(1)).alias("__c")))
    if missed_groups:
        bracketed = join_small(bracketed, missed, on="__g", how="left_anti", small_rows=missed_groups)
    picked = _pick(bracketed, ["__g", "i"], ranks.drop("__in"))
    if not missed_groups:
        return picked
    rest = join_small(pairs, missed, on="__g", how="left_semi", small_rows=missed_groups)
    return picked.unionByName(_sorted(rest, probs))
