"""Batch jobs over landed CSV lines: typed rows, quarantined lines and per-file shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellcast.sources.landing import parse_landing
from cellcast.sources.tables import landing_lines


def csv_ingest(lines: DataFrame, rows_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Parses landed lines; writes parsed rows and quarantined lines when paths are given."""
    parsed = parse_landing(lines)
    if rows_path:
        parsed.rows.write.mode("overwrite").parquet(rows_path)
    if quarantine_path:
        parsed.quarantine.write.mode("overwrite").parquet(quarantine_path)
    return parsed.rows


def csv_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed observation rows of every landed CSV file."""
    return parse_landing(landing_lines(spark, base_dir)).rows


def landing_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed line that is neither header, blank nor a parsed row, with its reason."""
    return parse_landing(landing_lines(spark, base_dir)).quarantine


def landing_file_shapes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kind, header width and line counts of every landed file."""
    return parse_landing(landing_lines(spark, base_dir)).shapes
