"""Data-quality audit queries: missing values, correlation, prices, categories, broken references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import audit as ops, catalog, links
from revlens.sources import tables

# Columns and floating-point columns of the two audited tables, for the reference SQL.
_REVIEW_COLUMNS = list(tables.REVIEW_COLUMNS)
_PRODUCT_COLUMNS = list(tables.PRODUCT_COLUMNS)
_DOUBLE_COLUMNS = {"overall", "price"}


def _missing_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        miss = f"{c} IS NULL" + (f" OR isnan({c})" if c in _DOUBLE_COLUMNS else "")
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"round_even(CAST(count_if({miss}) AS DOUBLE) * 100 / nullif(count(*), 0) * 100, 0) / 100 "
            f"AS percent_missing FROM {table}"
        )
    return " UNION ALL ".join(parts)


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Percent of missing values (null, or NaN in doubles) per column of reviews and catalogue."""
    return ops.missing_value_report(tables.reviews(spark, root), tables.products(spark, root))


MISSING_VALUE_REPORT_SQL = _missing_sql("reviews", _REVIEW_COLUMNS) + " UNION ALL " + _missing_sql(
    "products", _PRODUCT_COLUMNS
)

_PAIRS = """
pairs AS (
  SELECT r.overall AS x, p.price AS y FROM reviews r JOIN products p ON r.asin = p.asin
  WHERE r.overall IS NOT NULL AND NOT isnan(r.overall) AND p.price IS NOT NULL AND NOT isnan(p.price)
),
corr AS (
  SELECT count(*) AS pairs,
    CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
  FROM pairs
)"""


def rating_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of rating and price over review rows matched to their product."""
    return ops.rating_price_correlation(tables.reviews(spark, root), tables.products(spark, root))


RATING_PRICE_CORRELATION_SQL = f"""WITH {_PAIRS}
SELECT pairs, correlation, round_even(correlation * 100, 0) / 100 AS correlation_rounded FROM corr"""

_PRICES = "prices AS (SELECT price FROM products WHERE price IS NOT NULL AND NOT isnan(price))"


def price_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample std, min, max and exact median of catalogue prices."""
    return catalog.price_statistics(tables.products(spark, root))


PRICE_STATISTICS_SQL = f"""WITH {_PRICES}
SELECT count(price) AS price_count, avg(price) AS mean, stddev_samp(price) AS std,
  min(price) AS min, max(price) AS max, quantile_cont(price, 0.5) AS median FROM prices"""

_CATEGORY_COUNTS = """
category_counts AS (
  SELECT category, count(*) AS product_count,
    CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank
  FROM (SELECT nullif(categories[1][1], '') AS category FROM products)
  WHERE category IS NOT NULL GROUP BY category
)"""


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products per top category, ranked by count, then name."""
    return catalog.category_counts(tables.products(spark, root))


CATEGORY_COUNTS_SQL = f"WITH {_CATEGORY_COUNTS} SELECT * FROM category_counts"


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review rows whose product id is not in the catalogue."""
    return ops.orphan_reviews(tables.reviews(spark, root), tables.products(spark, root))


_ORPHANS = """
orphans AS (
  SELECT r.* FROM reviews r
  WHERE r.asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin)
)"""

ORPHAN_REVIEWS_SQL = f"WITH {_ORPHANS} SELECT * FROM orphans"


def orphan_review_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether any review names a product outside the catalogue, with the row count."""
    return ops.orphan_review_flag(tables.reviews(spark, root), tables.products(spark, root))


ORPHAN_REVIEW_FLAG_SQL = f"""WITH {_ORPHANS}
SELECT CAST(CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS INTEGER) AS flag, count(*) AS orphan_rows FROM orphans"""

_DANGLING = """
entries AS (SELECT asin, unnest(map_entries(related)) AS kv FROM products),
link_rows AS (SELECT asin, kv.key AS relation, unnest(kv.value) AS target FROM entries),
dangling AS (
  SELECT asin, relation, target FROM link_rows
  WHERE target IS NOT NULL AND target NOT IN (SELECT asin FROM products WHERE asin IS NOT NULL)
)"""


def dangling_related_links(spark: SparkSession, root: str) -> DataFrame:
    """Related-product links whose target is not in the catalogue."""
    return links.dangling_related_links(tables.products(spark, root))


DANGLING_RELATED_LINKS_SQL = f"WITH {_DANGLING} SELECT * FROM dangling"


def dangling_link_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether any related link leaves the catalogue, with the occurrence count."""
    return links.dangling_link_flag(tables.products(spark, root))


DANGLING_LINK_FLAG_SQL = f"""WITH {_DANGLING}
SELECT CAST(CASE WHEN count(*) > 0 THEN 1 ELSE 0 END AS INTEGER) AS flag, count(*) AS dangling_links FROM dangling"""


def quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """The seven audit answers as (check, subject, value) rows."""
    return ops.quality_audit(tables.reviews(spark, root), tables.products(spark, root))


QUALITY_AUDIT_SQL = f"""WITH missing AS ({MISSING_VALUE_REPORT_SQL}),
{_PAIRS}, {_PRICES},
price_stats AS (
  SELECT avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min, max(price) AS max,
    quantile_cont(price, 0.5) AS median FROM prices
),
{_CATEGORY_COUNTS}, {_ORPHANS}, {_DANGLING}
SELECT CASE WHEN table_name = 'reviews' THEN 'q1' ELSE 'q2' END AS "check", column_name AS subject,
  percent_missing AS value FROM missing
UNION ALL SELECT 'q3', NULL, round_even(correlation * 100, 0) / 100 FROM corr
UNION ALL SELECT 'q4', 'mean', mean FROM price_stats
UNION ALL SELECT 'q4', 'std', std FROM price_stats
UNION ALL SELECT 'q4', 'min', min FROM price_stats
UNION ALL SELECT 'q4', 'max', max FROM price_stats
UNION ALL SELECT 'q4', 'median', median FROM price_stats
UNION ALL SELECT 'q5', category, CAST(product_count AS DOUBLE) FROM category_counts
UNION ALL SELECT 'q6', NULL, CASE WHEN count(*) > 0 THEN 1.0 ELSE 0.0 END FROM orphans
UNION ALL SELECT 'q7', NULL, CASE WHEN count(*) > 0 THEN 1.0 ELSE 0.0 END FROM dangling"""


def export_missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Percent missing per column of the text export, counting '' and NA as missing."""
    return ops.export_missing_report(tables.catalog_updates(spark, root))


_EXPORT_TEXT_COLUMNS = ("asin", "title", "price", "categories", "salesRank", "related")
EXPORT_MISSING_REPORT_SQL = " UNION ALL ".join(
    [
        f"SELECT '{c}' AS column_name, round_even(CAST(count_if({c} IS NULL OR {c} = '' OR {c} = 'NA') AS DOUBLE)"
        f" * 100 / nullif(count(*), 0) * 100, 0) / 100 AS percent_missing FROM catalog_updates"
        for c in _EXPORT_TEXT_COLUMNS
    ]
    + [
        "SELECT 'exported_at', round_even(CAST(count_if(exported_at IS NULL) AS DOUBLE) * 100"
        " / nullif(count(*), 0) * 100, 0) / 100 FROM catalog_updates"
    ]
)
