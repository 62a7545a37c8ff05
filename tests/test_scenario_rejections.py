"""Rejected and scored scenario requests, and exact quartiles of unbounded columns."""

from __future__ import annotations

import numpy as np

from cellcast.plans.profiling import exact_quantiles_large_job
from cellcast.sources.tables import read_table


def test_quartiles_match_numpy(spark, sf0001):
    for row in exact_quantiles_large_job(spark, sf0001).collect():
        values = read_table(spark, sf0001, row.table_name).select(row.column_name).toPandas()[row.column_name].dropna()
        assert row["count"] == len(values)
        assert np.allclose([row.q25, row.q50, row.q75], np.percentile(values, [25, 50, 75]), rtol=1e-12)
