"""CSV files on a file system as landed line records, and the parse of them.

Spark reads the files in blocks, so one large file spreads over many tasks. Lines end at a newline and
get their number from ``file_positions``; ``landed_at`` is the file's modification time. The records
``(file_name, line_no, landed_at, line)`` go through the same parse as landed lines, so CSV files get
the same typed rows, quarantine and per-file shapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators.positions import file_positions
from cellcast.sources.landing import LandingParse, parse_landing


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line records of every CSV file under ``path`` (a folder, file or glob)."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp").alias("landed_at"), F.col("value").alias("line"), "_metadata")
    return file_positions(lines, each_file=True).select(
        "file_name", (F.col("position") + 1).cast("int").alias("line_no"), "landed_at", "line")


def read_csv_files(spark: SparkSession, path: str) -> LandingParse:
    """Parses CSV files: typed observation rows bound by header name, quarantined lines and
    per-file shapes."""
    return parse_landing(csv_lines(spark, path))
