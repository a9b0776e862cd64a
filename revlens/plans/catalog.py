"""Catalogue queries: overview, preview, lookup, flattening, imputation, links and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import catalog as ops, features, links
from revlens.sources import tables

# Product used by the lookup query when no id is given.
DEFAULT_LOOKUP_ASIN = "0000112755"

_NAN_FREE_PRICE = "CASE WHEN isnan(price) THEN NULL ELSE price END"


def catalog_overview(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue size and mean list price."""
    return ops.catalog_overview(tables.products(spark, root))


CATALOG_OVERVIEW_SQL = f"SELECT count(*) AS count_total, avg({_NAN_FREE_PRICE}) AS mean_price FROM products"


def catalog_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n products by id, all columns."""
    return ops.catalog_preview(tables.products(spark, root), n)


CATALOG_PREVIEW_SQL = "SELECT * FROM products ORDER BY asin LIMIT 5"


def product_lookup(spark: SparkSession, root: str, wanted: str = DEFAULT_LOOKUP_ASIN) -> DataFrame:
    """The catalogue row of one product id."""
    return ops.product_lookup(tables.products(spark, root), wanted)


PRODUCT_LOOKUP_SQL = f"SELECT * FROM products WHERE asin = '{DEFAULT_LOOKUP_ASIN}'"


def flatten_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Top category and first sales-rank entry per product."""
    return ops.flatten_catalog(tables.products(spark, root))


_FLAT = """
flat AS (
  SELECT asin, nullif(categories[1][1], '') AS category,
    map_keys(salesRank)[1] AS bestSalesCategory, map_values(salesRank)[1] AS bestSalesRank
  FROM products
)"""

FLATTEN_CATALOG_SQL = f"WITH {_FLAT} SELECT * FROM flat"


def flatten_catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, rank moments, and null and distinct counts of the flattened columns."""
    return ops.flatten_catalog_stats(tables.products(spark, root))


FLATTEN_CATALOG_STATS_SQL = f"""WITH {_FLAT}
SELECT count(*) AS count_total, avg(bestSalesRank) AS mean_bestSalesRank,
  var_samp(bestSalesRank) AS variance_bestSalesRank,
  count_if(category IS NULL) AS numNulls_category, count(DISTINCT category) AS countDistinct_category,
  count_if(bestSalesCategory IS NULL) AS numNulls_bestSalesCategory,
  count(DISTINCT bestSalesCategory) AS countDistinct_bestSalesCategory
FROM flat"""


def distinct_sales_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every sales-rank category with the number of products listing it."""
    return ops.distinct_sales_categories(tables.products(spark, root))


DISTINCT_SALES_CATEGORIES_SQL = """SELECT sales_category, count(*) AS product_count
FROM (SELECT unnest(map_keys(salesRank)) AS sales_category FROM products) GROUP BY sales_category"""


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Price quartiles within a 5% rank error."""
    return ops.approx_price_quantiles(tables.products(spark, root), (0.25, 0.5, 0.75), rank_error=0.05)


def impute_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Prices filled with the mean and an approximate median; titles filled with 'unknown'."""
    return ops.impute_catalog(tables.products(spark, root), rank_error=0.05)


def impute_catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    """Moments, null counts and the 'unknown' count of the imputed columns."""
    return ops.impute_catalog_stats(ops.impute_catalog(tables.products(spark, root), rank_error=0.05))


def impute_catalog_exact(spark: SparkSession, root: str) -> DataFrame:
    """As impute_catalog with the exact median."""
    return ops.impute_catalog_exact(tables.products(spark, root))


IMPUTE_CATALOG_EXACT_SQL = f"""WITH fill AS (
  SELECT avg(p) AS mean_price, quantile_cont(p, 0.5) AS median_price
  FROM (SELECT {_NAN_FREE_PRICE} AS p FROM products)
)
SELECT asin,
  coalesce({_NAN_FREE_PRICE}, fill.mean_price) AS meanImputedPrice,
  coalesce({_NAN_FREE_PRICE}, fill.median_price) AS medianImputedPrice,
  CASE WHEN title IS NULL OR title = '' THEN 'unknown' ELSE title END AS unknownImputedTitle
FROM products, fill"""


def related_edges(spark: SparkSession, root: str) -> DataFrame:
    """The related-products graph as (asin, relation, position, target)."""
    return links.related_edges(tables.products(spark, root))


RELATED_EDGES_SQL = """WITH entries AS (SELECT asin, unnest(map_entries(related)) AS kv FROM products),
lists AS (SELECT asin, kv.key AS relation, kv.value AS ids FROM entries),
positions AS (SELECT asin, relation, ids, unnest(range(1, len(ids) + 1)) AS pos FROM lists)
SELECT asin, relation, CAST(pos - 1 AS INTEGER) AS position, ids[pos] AS target FROM positions"""

_LINK_FEATURES = f"""
prices AS (SELECT asin AS target, {_NAN_FREE_PRICE} AS target_price FROM products),
entries AS (SELECT asin, unnest(map_entries(related)) AS kv FROM products),
lists AS (SELECT asin, kv.key AS relation, kv.value AS ids FROM entries WHERE len(kv.value) > 0),
link_rows AS (SELECT asin, relation, unnest(ids) AS target FROM lists),
by_relation AS (
  SELECT l.asin, l.relation, count(l.target) AS link_count, avg(p.target_price) AS mean_price
  FROM link_rows l LEFT JOIN prices p ON l.target = p.target GROUP BY l.asin, l.relation
)"""


def related_features_by_relation(spark: SparkSession, root: str) -> DataFrame:
    """Link count and mean linked price per product and relation."""
    return links.related_features_by_relation(tables.products(spark, root))


RELATED_FEATURES_BY_RELATION_SQL = f"WITH {_LINK_FEATURES} SELECT * FROM by_relation"

_ALSO_VIEWED = f"""WITH {_LINK_FEATURES},
also_viewed AS (
  SELECT p.asin, b.mean_price AS meanPriceAlsoViewed, b.link_count AS countAlsoViewed
  FROM products p LEFT JOIN by_relation b ON b.asin = p.asin AND b.relation = 'also_viewed'
)"""


def related_product_features(spark: SparkSession, root: str) -> DataFrame:
    """Mean price and count of each product's also-viewed products."""
    return links.related_product_features(tables.products(spark, root))


RELATED_PRODUCT_FEATURES_SQL = f"{_ALSO_VIEWED} SELECT * FROM also_viewed"


def related_product_features_stats(spark: SparkSession, root: str) -> DataFrame:
    """Moments and null counts of the also-viewed features."""
    return links.related_product_features_stats(links.related_product_features(tables.products(spark, root)))


RELATED_PRODUCT_FEATURES_STATS_SQL = f"""{_ALSO_VIEWED}
SELECT count(*) AS count_total,
  avg(meanPriceAlsoViewed) AS mean_meanPriceAlsoViewed, var_samp(meanPriceAlsoViewed) AS variance_meanPriceAlsoViewed,
  count_if(meanPriceAlsoViewed IS NULL) AS numNulls_meanPriceAlsoViewed,
  avg(countAlsoViewed) AS mean_countAlsoViewed, var_samp(countAlsoViewed) AS variance_countAlsoViewed,
  count_if(countAlsoViewed IS NULL) AS numNulls_countAlsoViewed
FROM also_viewed"""

_RATINGS = """
rated AS (
  SELECT asin, avg(x) AS meanRating, count(x) AS countRating
  FROM (SELECT asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS x FROM reviews)
  WHERE x IS NOT NULL AND asin IS NOT NULL GROUP BY asin
),
ratings AS (SELECT p.asin, r.meanRating, r.countRating FROM products p LEFT JOIN rated r ON p.asin = r.asin)"""


def product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean and count of ratings per catalogue product, null when it has none."""
    return features.product_ratings(tables.products(spark, root), tables.reviews(spark, root))


PRODUCT_RATINGS_SQL = f"WITH {_RATINGS} SELECT * FROM ratings"


def product_ratings_stats(spark: SparkSession, root: str) -> DataFrame:
    """Moments and null counts of the per-product rating features."""
    return features.product_ratings_stats(
        features.product_ratings(tables.products(spark, root), tables.reviews(spark, root))
    )


PRODUCT_RATINGS_STATS_SQL = f"""WITH {_RATINGS}
SELECT count(*) AS count_total,
  avg(meanRating) AS mean_meanRating, var_samp(meanRating) AS variance_meanRating,
  count_if(meanRating IS NULL) AS numNulls_meanRating,
  avg(countRating) AS mean_countRating, var_samp(countRating) AS variance_countRating,
  count_if(countRating IS NULL) AS numNulls_countRating
FROM ratings"""


def category_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products, rated reviews, mean rating and its deviation per top category."""
    return features.category_rating_summary(tables.products(spark, root), tables.reviews(spark, root))


CATEGORY_RATING_SUMMARY_SQL = f"""WITH cats AS (
  SELECT asin, nullif(categories[1][1], '') AS category FROM products
),
rated AS (
  SELECT asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r FROM reviews WHERE asin IS NOT NULL
)
SELECT c.category, count(DISTINCT c.asin) AS product_count, count(r.r) AS review_count,
  avg(r.r) AS mean_rating, stddev_samp(r.r) AS rating_std
FROM cats c LEFT JOIN rated r ON r.asin = c.asin
WHERE c.category IS NOT NULL GROUP BY c.category"""


def price_band_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Priced products, rated reviews and mean rating per catalogue price band."""
    return features.price_band_ratings(tables.products(spark, root), tables.reviews(spark, root))


PRICE_BAND_RATINGS_SQL = f"""WITH priced AS (
  SELECT asin, CASE
      WHEN p >= 250 THEN 250.0 WHEN p >= 100 THEN 100.0 WHEN p >= 50 THEN 50.0
      WHEN p >= 25 THEN 25.0 WHEN p >= 10 THEN 10.0 WHEN p >= 0 THEN 0.0 END AS band_low
  FROM (SELECT asin, {_NAN_FREE_PRICE} AS p FROM products)
),
rated AS (
  SELECT asin, CASE WHEN isnan(overall) THEN NULL ELSE overall END AS r FROM reviews WHERE asin IS NOT NULL
)
SELECT band_low, count(DISTINCT p.asin) AS products, count(r.r) AS rated_reviews, avg(r.r) AS mean_rating
FROM priced p LEFT JOIN rated r ON r.asin = p.asin
WHERE band_low IS NOT NULL GROUP BY band_low"""


def seller_brand_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products, price range and ratings per brand, with brand names compared exactly."""
    return features.seller_brand_summary(tables.products(spark, root), tables.reviews(spark, root))


SELLER_BRAND_SUMMARY_SQL = f"""WITH brands AS (
  SELECT brand, count(*) AS product_count, min({_NAN_FREE_PRICE}) AS min_price, max({_NAN_FREE_PRICE}) AS max_price
  FROM products WHERE brand IS NOT NULL GROUP BY brand
),
rated AS (
  SELECT p.brand, count(*) AS rating_count, avg(r.overall) AS mean_rating
  FROM products p JOIN reviews r USING (asin)
  WHERE r.overall IS NOT NULL AND NOT isnan(r.overall) GROUP BY p.brand
)
SELECT b.brand, product_count, min_price, max_price, max_price - min_price AS price_spread,
  coalesce(rating_count, 0) AS rating_count, mean_rating
FROM brands b LEFT JOIN rated ON rated.brand = b.brand"""
