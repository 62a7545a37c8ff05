"""Cleaned observations against a plain reading of every value."""

from __future__ import annotations

import math
import re

import pytest

from cellcast.plans import cleaning
from cellcast.sources.tables import OBSERVATION_COLUMNS, observations, read_table


def cleaned(row: dict) -> dict | None:
    if not (row["demand"] is not None and 0 <= row["demand"] <= 1 and row["NumberofLanes"] in range(1, 6)):
        return None
    new = {name: value.strip(" \t\r\n").lower() if isinstance(value, str) else value for name, value in row.items()}
    if not re.fullmatch("[0-9b-hjkmnp-z]+", new["geohash"] or ""):
        new["geohash"] = None
    fields = (new["timestamp"] or "").split(":")[:2]
    if len(fields) == 2 and all(re.fullmatch("[0-9]{1,2}", f) for f in fields) and int(fields[0]) < 24 and int(fields[1]) < 60:
        new["timestamp"] = f"{int(fields[0])}:{int(fields[1])}"
    else:
        new["timestamp"] = None
    for name, values in cleaning.SPELLINGS.items():
        new[name] = {value.lower(): value for value in values}.get(new[name])
    if new["Temperature"] is not None and not -10 <= new["Temperature"] <= 50:
        new["Temperature"] = None
    return {**new, "changed": [name for name in OBSERVATION_COLUMNS if new[name] != row[name]]}


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_rows_are_mended_or_set_aside(spark, request, tmp_path, which):
    obs = observations(spark, request.getfixturevalue(which), nan_as_null=False).select(*OBSERVATION_COLUMNS)
    # Made-up rows: outside of a range, padded, and in other spellings.
    extra = [(1, "QP02Z1\n", 48, "08:00", 1.5, "street", 3, "Allowed", "Yes", 20.0, "Sunny"),
             (2, " qp02z1", 48, "8:0:30", 0.5, "STREET ", 9, "Allowed", "Yes", 20.0, "Sunny"),
             (3, "QP02Z1\n", 48, "8 :00", 0.5, "street", 3, "not allowed", "maybe", math.nan, "\tsunny")]
    obs = obs.union(spark.createDataFrame(extra, obs.schema)).cache()
    folder = str(tmp_path / "clean")
    cleaning.write_clean_tables(obs, folder)
    found = observations(spark, folder)
    rows = [row.asDict() for row in obs.collect()]
    expected = [new for new in map(cleaned, rows) if new]
    assert sorted(map(repr, (row.asDict() for row in found.collect()))) == sorted(map(repr, expected))
    aside = read_table(spark, folder, "set_aside")
    assert aside.count() == len(rows) - len(expected)
    assert {(row["Index"], row["reason"]) for row in aside.where("Index in (1, 2)").collect()} >= {(1, "demand"), (2, "NumberofLanes")}
    assert cleaning.clean_observations(found).where("size(changed) > 0").isEmpty()
    obs.unpersist()
