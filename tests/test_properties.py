"""Properties that hold for any input: invariance to partitioning, the mean-fill law, describe vs NumPy."""

import math
import os

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.functions import stats
from revlens.operators import catalog, features, reviews
from revlens.sources import tables
from tests.conftest import assert_same_rows, data_root


def test_results_survive_repartitioning(spark):
    root = os.path.join(data_root(), "odd")
    revs, prods = tables.reviews(spark, root), tables.products(spark, root)
    shuffled_revs = revs.repartition(7, F.rand(3))
    shuffled_prods = prods.repartition(5, F.rand(4))
    assert_same_rows(reviews.reviewer_profiles(shuffled_revs).collect(), reviews.reviewer_profiles(revs).collect())
    assert_same_rows(
        features.product_feature_table(shuffled_prods, shuffled_revs).collect(),
        features.product_feature_table(prods, revs).collect(),
    )


def test_mean_fill_keeps_the_mean(spark):
    root = os.path.join(data_root(), "sf0.01")
    prods = tables.products(spark, root)
    filled = catalog.impute_catalog_exact(prods).agg(F.avg("meanImputedPrice")).first()[0]
    observed = prods.where(~F.isnan("price")).agg(F.avg("price")).first()[0]
    assert math.isclose(filled, observed, rel_tol=1e-12)


values = st.lists(
    st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
    min_size=0,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_describe_matches_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs] or [(None,)], "v double")
    got = {r.statistic: r.value for r in stats.describe_columns(df, ["v"]).collect()}
    present = np.array([x for x in xs if x is not None], dtype=float)
    assert got["count"] == len(present)
    if len(present) == 0:
        assert all(got[k] is None for k in got if k != "count")
        return
    expected = {
        "mean": present.mean(), "min": present.min(), "max": present.max(),
        "25%": np.quantile(present, 0.25), "50%": np.quantile(present, 0.5), "75%": np.quantile(present, 0.75),
    }
    for k, e in expected.items():
        assert math.isclose(got[k], e, rel_tol=1e-9, abs_tol=1e-6), (k, got[k], e)
    if len(present) < 2:
        assert got["std"] is None
    else:
        assert math.isclose(got["std"], present.std(ddof=1), rel_tol=1e-6, abs_tol=1e-6)
