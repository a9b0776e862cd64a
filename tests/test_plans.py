"""Physical plans: native execution, pruned scans, pushed filters and the expected shuffles."""

import contextlib
import io
import os
import re

import pytest

from revlens.plans import audit, catalog, models, profiling
from tests.conftest import data_root

ROOT = "sf0.01"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")
PAIRWISE_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")

NATIVE_QUERIES = [
    profiling.reviewer_profiles, profiling.reviewer_summary, profiling.describe_review_columns,
    profiling.dedupe_reviews, profiling.reviews_per_year, profiling.late_arrival_profile,
    audit.quality_audit, audit.orphan_reviews, audit.dangling_related_links, audit.rating_price_correlation,
    catalog.flatten_catalog, catalog.impute_catalog, catalog.impute_catalog_exact, catalog.related_product_features,
    catalog.related_features_by_relation, catalog.product_ratings, catalog.category_rating_summary,
    models.category_index, models.feature_vector_means, models.keyed_split,
]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda q: q.__name__)
def test_no_python_and_no_pairwise_joins(spark, query):
    text = plan_text(query(spark, os.path.join(data_root(), ROOT)))
    assert not any(node in text for node in PYTHON_NODES)
    assert not any(node in text for node in PAIRWISE_JOINS)


def test_caller_functions_are_the_python_step(spark):
    text = plan_text(profiling.shifted_ratings(spark, os.path.join(data_root(), ROOT)))
    assert "MapInArrow" in text


def test_reviewer_profiles_shuffle_once_by_reviewer_and_read_five_columns(spark):
    text = plan_text(profiling.reviewer_profiles(spark, os.path.join(data_root(), ROOT)))
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    assert len(exchanges) == 1 and exchanges[0].startswith("reviewerID")
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["reviewerID", "asin", "helpful", "overall", "reviewTime"]
    )
    assert "partial_" in text  # partial aggregation before the shuffle


def test_lookup_filter_reaches_the_scan(spark):
    text = plan_text(catalog.product_lookup(spark, os.path.join(data_root(), ROOT)))
    assert "PushedFilters: [IsNotNull(asin), EqualTo(asin,0000112755)]" in text


def test_preview_is_a_top_n(spark):
    text = plan_text(catalog.catalog_preview(spark, os.path.join(data_root(), ROOT)))
    assert "TakeOrderedAndProject" in text and "Sort " not in text


def test_correlation_joins_per_product_rows(spark):
    text = plan_text(audit.rating_price_correlation(spark, os.path.join(data_root(), ROOT)))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert all(set(f.split(":")[0] for f in s.split(",")) <= {"asin", "overall", "price"} for s in schemas)


def test_no_pairwise_joins_in_any_reference_query(spark):
    from tests.reference_sql import reference_queries

    root = os.path.join(data_root(), ROOT)
    for name, module, _ in reference_queries():
        text = plan_text(getattr(module, name)(spark, root))
        assert not any(node in text for node in PAIRWISE_JOINS), name
