"""Empty inputs give the defined empty results, never errors."""

import os

from revlens.operators import audit, catalog, reviews
from revlens.sources import tables
from tests.conftest import data_root


def empty(spark, name):
    return tables.read_table(spark, os.path.join(data_root(), "sf0.001"), name).limit(0)


def test_empty_reviews_and_catalogue(spark):
    revs, prods = empty(spark, "reviews"), empty(spark, "products")
    missing = audit.missing_value_report(revs, prods).collect()
    assert missing and all(r.percent_missing is None for r in missing)
    price = catalog.price_statistics(prods).first()
    assert price.price_count == 0 and price.mean is None and price.median is None
    overview = catalog.catalog_overview(prods).first()
    assert overview.count_total == 0 and overview.mean_price is None
    assert all(r.price is None for r in catalog.approx_price_quantiles(prods).collect())
    summary = {(r.measure, r.statistic): r.value for r in reviews.reviewer_summary(revs).collect()}
    assert len(summary) == 40 and summary[("avg_ratings", "count")] == 0.0
    assert all(v is None for (m, s), v in summary.items() if s != "count")
    corr = audit.rating_price_correlation(revs, prods).first()
    assert corr.pairs == 0 and corr.correlation is None
    assert tuple(audit.orphan_review_flag(revs, prods).first()) == (0, 0)
    assert catalog.category_counts(prods).count() == 0


def test_empty_export_report(spark):
    report = audit.export_missing_report(empty(spark, "catalog_updates")).collect()
    assert report and all(r.percent_missing is None for r in report)
