"""Neighbours of unseen cells: the same from many blocks as from one, and without known cells."""

from __future__ import annotations

from cellcast.plans import neighbours
from cellcast.sources.tables import observations, scoring_rows
from conftest import assert_same_rows


def test_blocks_do_not_change_the_neighbours(spark, sf0001):
    training, rows = observations(spark, sf0001).where("day = 48"), scoring_rows(spark, sf0001)
    whole = neighbours.unseen_neighbours(training, rows).collect()
    assert whole and all(len(row["neighbours"]) == neighbours.NEIGHBOURS for row in whole)
    assert_same_rows(neighbours.unseen_neighbours(training, rows, known_block=200).collect(), whole)


def test_no_known_cells(spark, sf0001):
    rows = spark.createDataFrame([("QP02Z1",), ("qp02z1",), ("bad cell",), (None,)], "geohash string")
    found = neighbours.unseen_neighbours(observations(spark, sf0001).where("day = 0"), rows).collect()
    assert [tuple(row) for row in found] == [("qp02z1", 2, [], None, None)]
