"""CSV files written by the test (made-up rows) read back through the landing parse."""

from __future__ import annotations

import os
import tempfile

from cellcast.sources.csv_files import csv_lines, read_csv_files


def test_csv_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="cellcast-csv-")
    with open(os.path.join(folder, "a.csv"), "w", newline="") as fh:
        fh.write("Index,geohash,day,timestamp,demand,RoadType,NumberofLanes,LargeVehicles,Landmarks,Temperature,Weather\r\n")
        fh.write("1,tdr1gk,48,8:15,0.25,Street,2,Allowed,No,20.5,Sunny\r\n")
        fh.write("2,tdr1gk,48,8:30,NA,Street,x,Allowed,No,20.5,Sunny\r\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("geohash,day,timestamp,NumberofLanes\ntdr2,49,9:0,3\n\ntdr3,49,9:15,4")
    lines = csv_lines(spark, folder).collect()
    assert len(lines) == 3 + 4
    parsed = read_csv_files(spark, folder)
    rows = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["Index"]) for r in parsed.rows.collect())
    assert rows == [("a.csv", 2, 1), ("b.csv", 2, 0), ("b.csv", 4, 1)]
    reasons = [(r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["reason"]) for r in parsed.quarantine.collect()]
    assert reasons == [("a.csv", 3, "bad_number")]
