"""Splits, samples and previews.

Random choices come from a seeded 64-bit hash of the row's values, so they do not depend on
partitioning or run order, and identical rows always land on the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 42
SAMPLE_SEED = 4242
TRAIN_DAY = 48
VALIDATION_DAY = 49
VALIDATION_SHARE = 0.2

_UNIT = float(1 << 53)


def hash_unit(df: DataFrame, seed: int, columns=None) -> F.Column:
    """A uniform number in [0, 1) derived from the row's values and a seed."""
    cols = list(df.columns if columns is None else columns)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def random_split(df: DataFrame, validation_share: float = VALIDATION_SHARE,
                 seed: int = SPLIT_SEED) -> DataFrame:
    """Adds ``split`` = 'validation' for about ``validation_share`` of the rows, else 'train'."""
    u = hash_unit(df, seed)
    return df.withColumn("split", F.when(u < F.lit(validation_share), F.lit("validation"))
                         .otherwise(F.lit("train")))


def temporal_split(df: DataFrame, train_day: int = TRAIN_DAY, validation_day: int = VALIDATION_DAY,
                   validation_share: float = VALIDATION_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Training rows are those of ``train_day``, validation rows those of ``validation_day``;
    other days are dropped. When either side is empty the whole table is split at random."""
    train = df.filter(F.col("day") == train_day)
    valid = df.filter(F.col("day") == validation_day)
    if train.isEmpty() or valid.isEmpty():
        return random_split(df, validation_share, seed)
    return (df.filter(F.col("day").isin(train_day, validation_day))
            .withColumn("split", F.when(F.col("day") == train_day, F.lit("train"))
                        .otherwise(F.lit("validation"))))


def sample_n(df: DataFrame, n: int, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ``min(n, rows)`` rows drawn without replacement, the same on every run.

    Rows are ranked by a seeded hash of their values (ties broken by the values). They are first
    thinned by a hash threshold with a safety margin, so the final top-n sort only sees a little
    more than ``n`` rows, from however many partitions they come.
    """
    cols = list(df.columns)
    u = hash_unit(df, seed)
    keyed = df.withColumn("__u", u)
    total = df.count()
    if n >= total:
        return df
    share = n / total
    margin = 6.0 * (share * (1 - share) / total) ** 0.5 + 1.0 / total
    thinned = keyed.filter(F.col("__u") < F.lit(min(1.0, share + margin)))
    if thinned.count() >= n:
        keyed = thinned
    return keyed.orderBy(F.col("__u"), *cols).limit(n).drop("__u")


def head(df: DataFrame, n: int = 5, order_col: str = "Index") -> DataFrame:
    """The ``n`` rows with the smallest ``order_col``."""
    return df.orderBy(F.col(order_col).asc_nulls_last()).limit(n)
