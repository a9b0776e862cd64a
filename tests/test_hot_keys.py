"""With a tiny hot-key threshold, every popular key takes the broadcast branch; results do not change."""

import os

import pytest

from revlens.operators import audit, links
from revlens.plans import audit as audit_plans, catalog as catalog_plans
from revlens.sources import tables
from tests.conftest import assert_same_rows, data_root
from tests.reference_sql import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_features_through_the_hot_branch(spark, folder):
    root = os.path.join(data_root(), folder)
    products = tables.products(spark, root)
    assert_same_rows(
        links.related_features_by_relation(products, hot_rows=2).collect(),
        duckdb_rows(root, catalog_plans.RELATED_FEATURES_BY_RELATION_SQL),
    )
    assert_same_rows(
        links.related_product_features(products, hot_rows=2).collect(),
        duckdb_rows(root, catalog_plans.RELATED_PRODUCT_FEATURES_SQL),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orphans(spark, folder):
    root = os.path.join(data_root(), folder)
    got = audit.orphan_reviews(tables.reviews(spark, root), tables.products(spark, root))
    assert_same_rows(got.collect(), duckdb_rows(root, audit_plans.ORPHAN_REVIEWS_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dangling_links_through_the_hot_branch(spark, folder):
    root = os.path.join(data_root(), folder)
    got = links.dangling_related_links(tables.products(spark, root), hot_rows=1)
    assert_same_rows(got.collect(), duckdb_rows(root, audit_plans.DANGLING_RELATED_LINKS_SQL))
