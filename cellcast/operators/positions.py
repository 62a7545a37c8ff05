"""Dense row positions without an unpartitioned window.

``positions_within`` numbers rows inside groups by an integer order column (such as a line
number) in two levels: per block of ``block`` consecutive order values, a count and a running
sum of counts over the group's blocks give each block's first position; a window inside each
block (at most ``block`` rows) adds the offset. No task ever holds a whole group.

``global_positions`` numbers all rows of a table in a sort order: a range-partitioned sort,
a partition-local counter, and a prefix sum over the per-partition counts (one row per
partition, broadcast). The sorted, numbered rows are checkpointed first so that the counts and
the numbers come from the same materialisation.

``file_positions`` numbers rows in the order in which they stand in their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellcast.operators.sizing import join_small
from cellcast.session import stored, work_dir


def positions_within(df: DataFrame, part_cols: list[str], order_col: str, out: str = "position",
                     block: int = 1024) -> DataFrame:
    """Adds ``out``, the 0-based position of each row inside its group in ``order_col`` order.
    ``order_col`` must be an integer that is unique within a group."""
    b = "__block"
    with_block = df.withColumn(b, F.floor(F.col(order_col) / F.lit(block)))
    counts = with_block.groupBy(*part_cols, b).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*part_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("__start", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    inner = Window.partitionBy(*part_cols, b).orderBy(order_col)
    return (with_block.join(starts, on=[*part_cols, b], how="inner")
            .withColumn(out, (F.col("__start") + F.row_number().over(inner) - 1).cast("long"))
            .drop(b, "__start"))


def global_positions(df: DataFrame, order_cols: list, out: str = "position") -> DataFrame:
    """Adds ``out``, the 0-based position of each row in the total order ``order_cols``.

    Rows that tie on every order column are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    work_dir(spark)
    mid = "__mid"
    numbered = df.orderBy(*order_cols).withColumn(mid, F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col(mid), 33)
    counts = numbered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("__start", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    local = F.col(mid).bitwiseAND(F.lit((1 << 33) - 1))
    return (numbered.withColumn("__part", part)
            .join(F.broadcast(starts), on="__part", how="inner")
            .withColumn(out, (F.col("__start") + local).cast("long"))
            .drop(mid, "__part", "__start"))


def running_sums(df: DataFrame, order_cols: list, weights: dict[str, str]) -> DataFrame:
    """For each entry of ``weights`` (new column: summed column) the sum over all rows before this one
    in the total order ``order_cols``.

    Same plan as ``global_positions``: a range-partitioned sort, running sums inside each sort
    partition, and a prefix sum over the per-partition totals (one row per partition, broadcast).
    """
    spark = df.sparkSession
    work_dir(spark)
    mid = "__mid"
    numbered = df.orderBy(*order_cols).withColumn(mid, F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True).withColumn("__part", F.shiftright(F.col(mid), 33))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("__part").orderBy(mid).rowsBetween(Window.unboundedPreceding, -1)
    totals = numbered.groupBy("__part").agg(*[F.sum(c).alias(f"__w_{out}") for out, c in weights.items()])
    starts = totals.select("__part", *[F.coalesce(F.sum(f"__w_{out}").over(w), F.lit(0)).alias(f"__start_{out}") for out in weights])
    found = numbered.join(F.broadcast(starts), on="__part", how="inner")
    return found.select(*df.columns, *[
        (F.col(f"__start_{out}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).cast("long").alias(out) for out, c in weights.items()])


def weighted_positions(df: DataFrame, order_cols: list, weight_col: str, out: str = "before") -> DataFrame:
    """Adds ``out``, the sum of ``weight_col`` over all rows before this one in the total order
    ``order_cols`` (so a row covers positions ``out`` to ``out + weight - 1``)."""
    return running_sums(df, order_cols, {out: weight_col})


def file_positions(files: DataFrame, out: str = "position", each_file: bool = False) -> DataFrame:
    """Adds ``out``, the 0-based position of each row in file order: by path, then by place in the file.
    With ``each_file``, every file starts at 0.

    ``files`` must come straight from a reader. Spark reads a file in blocks, on any number of tasks;
    rows of a block are numbered where they are read, and only the blocks' row counts are summed up."""
    placed = files.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__block"),
                          F.monotonically_increasing_id().alias("__mid"))
    blocks = stored(placed.groupBy("__file", "__block").agg(F.count("*").alias("__n"), F.min("__mid").alias("__first")), "blocks")
    if each_file:
        before = Window.partitionBy("__file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    else:
        blocks = weighted_positions(blocks, ["__file", "__block"], "__n", "__before")
    return (join_small(placed, blocks.drop("__n"), ["__file", "__block"], "inner")
            .withColumn(out, F.col("__before") + F.col("__mid") - F.col("__first"))
            .drop("__file", "__block", "__mid", "__before", "__first"))
