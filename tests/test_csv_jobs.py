"""Training, scoring and merging from CSV files, on made-up files."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cellcast.operators.positions import file_positions
from cellcast.sources.csv_files import csv_lines


def write_csv(folder, name: str, header: str, rows: list[str]) -> None:
    (folder / name).write_text("\n".join([header, *rows]) + "\n", newline="")


@pytest.fixture()
def small_blocks(spark):
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, "500")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_one_file_on_several_tasks_keeps_its_line_numbers(spark, tmp_path, small_blocks):
    texts = {f"{name}.csv": [f"{name}{i}," + "x" * (i * 7 % 90) for i in range(n)] for name, n in (("b", 300), ("a", 1), ("c", 40))}
    for name, rows in texts.items():
        write_csv(tmp_path, name, "h\r", rows)
    lines = csv_lines(spark, str(tmp_path))
    assert spark.read.text(str(tmp_path)).select(F.spark_partition_id()).distinct().count() > 10
    found = {(os.path.basename(r.file_name), r.line_no): r.line for r in lines.collect()}
    assert found == {(name, i): line for name, rows in texts.items() for i, line in enumerate(["h\r", *rows], 1)}


def test_positions_follow_the_order_of_files(spark, tmp_path, small_blocks):
    for name, n in (("a", 3), ("b", 500), ("c", 40)):
        write_csv(tmp_path, f"{name}.csv", f"{name}-1", [f"{name}{i}" for i in range(n)])
    found = sorted((r.position, r.value) for r in file_positions(spark.read.text(str(tmp_path))).collect())
    assert found == list(enumerate(text for name, n in (("a", 3), ("b", 500), ("c", 40)) for text in [f"{name}-1", *[f"{name}{i}" for i in range(n)]]))
