"""Sketch-based summaries stay within their stated rank error and match the exact moments."""

import os

import numpy as np
import pytest

from revlens.operators import reviews
from revlens.plans import profiling
from revlens.sources import tables
from tests.conftest import data_root

QUARTILE = {"25%": 0.25, "50%": 0.5, "75%": 0.75}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_reviewer_summary_rank_bound(spark, folder):
    root = os.path.join(data_root(), folder)
    approx = {(r.measure, r.statistic): r.value for r in profiling.approx_reviewer_summary(spark, root).collect()}
    exact = {(r.measure, r.statistic): r.value for r in profiling.reviewer_summary(spark, root).collect()}
    profiles = reviews.reviewer_profiles(tables.reviews(spark, root)).toPandas()
    assert set(approx) == set(exact)
    for (measure, statistic), value in approx.items():
        if statistic not in QUARTILE:
            assert value == exact[(measure, statistic)]
            continue
        values = np.sort(profiles[measure].dropna().astype(float).values)
        n, q = len(values), QUARTILE[statistic]
        ranks = [i + 1 for i, x in enumerate(values) if float(np.rint(x * 100) / 100) == value]
        assert any(abs(r - q * n) <= 0.01 * n for r in ranks), (measure, statistic, value)
