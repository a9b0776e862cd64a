"""Catalogue operators: overview, preview, lookup, flattening, imputation, category counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.functions import fields, stats


def catalog_overview(products: DataFrame) -> DataFrame:
    """Number of products and mean list price (NaN and null prices skipped), in one pass."""
    return products.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg(fields.nan_to_null("price")).alias("mean_price"),
    )


def catalog_preview(products: DataFrame, n: int = 5) -> DataFrame:
    """The n products with the smallest asin: a top-n per task, then one small merge."""
    return products.orderBy("asin").limit(n)


def product_lookup(products: DataFrame, wanted: str) -> DataFrame:
    """The catalogue row whose asin equals ``wanted`` exactly; the filter reaches the Parquet scan."""
    return products.where(F.col("asin") == F.lit(wanted))


def flatten_catalog(products: DataFrame) -> DataFrame:
    """Top category, and the first sales-rank entry in stored order (not the lowest rank)."""
    first_rank = fields.first_map_entry("salesRank")
    return products.select(
        "asin",
        fields.top_category("categories").alias("category"),
        first_rank["key"].alias("bestSalesCategory"),
        first_rank["value"].alias("bestSalesRank"),
    )


def flatten_catalog_stats(products: DataFrame) -> DataFrame:
    """Statistics of the flattened catalogue columns."""
    return flattened_stats(flatten_catalog(products))


def flattened_stats(flat: DataFrame) -> DataFrame:
    """count_total, moments of the first rank, nulls and distinct counts of both category columns."""
    return flat.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg("bestSalesRank").alias("mean_bestSalesRank"),
        F.var_samp("bestSalesRank").alias("variance_bestSalesRank"),
        F.count_if(F.col("category").isNull()).alias("numNulls_category"),
        F.count_distinct("category").alias("countDistinct_category"),
        F.count_if(F.col("bestSalesCategory").isNull()).alias("numNulls_bestSalesCategory"),
        F.count_distinct("bestSalesCategory").alias("countDistinct_bestSalesCategory"),
    )


def category_counts(products: DataFrame) -> DataFrame:
    """Products per top category, ranked by count descending then name.

    The ranking window has no partition key, but it runs after the aggregation
    over the distinct categories only, which is a small, bounded set.
    """
    counts = (
        products.select(fields.top_category("categories").alias("category"))
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    order = Window.orderBy(F.col("product_count").desc(), F.col("category").asc())
    return counts.withColumn("rank", F.row_number().over(order))


def distinct_sales_categories(products: DataFrame) -> DataFrame:
    """Every sales-rank category key with the number of products listing it."""
    return (
        products.select("asin", F.explode(F.map_keys("salesRank")).alias("sales_category"))
        .groupBy("sales_category")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )


def price_statistics(products: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, max and exact median of non-null, non-NaN prices.

    One global aggregation gives the moments; the median comes from the exact
    quantile ranking as a scalar subquery.
    """
    prices = products.select(fields.nan_to_null("price").alias("v")).where(F.col("v").isNotNull())
    median, moments = stats.exact_quantiles_global(prices, "v", [0.5])
    return moments.select(
        F.col("count").cast("bigint").alias("price_count"),
        "mean", "std", "min", "max",
        median.select("quantile").scalar().alias("median"),
    )


def approx_price_quantiles(
    products: DataFrame, probs=(0.25, 0.5, 0.75), rank_error: float = 0.05
) -> DataFrame:
    """Price quantiles from a sketch whose rank error is at most ``rank_error``."""
    accuracy = max(int(4 / rank_error), 100)
    prices = products.select(fields.nan_to_null("price").alias("v"))
    q = prices.agg(F.percentile_approx("v", [float(p) for p in probs], accuracy).alias("q"))
    return q.select(
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(float(p)) for p in probs]).alias("probability"),
                F.coalesce(F.col("q"), F.array_repeat(F.lit(None).cast("double"), len(probs))).alias(
                    "price"
                ),
            )
        ).alias("z")
    ).select("z.probability", "z.price")


def _imputed(products: DataFrame, median_value) -> DataFrame:
    price = fields.nan_to_null("price")
    mean_value = products.select(F.avg(price)).scalar()
    title = F.col("title")
    return products.select(
        "asin",
        F.coalesce(price, mean_value).alias("meanImputedPrice"),
        F.coalesce(price, median_value).alias("medianImputedPrice"),
        F.when(title.isNull() | (title == ""), F.lit("unknown")).otherwise(title).alias(
            "unknownImputedTitle"
        ),
    )


def impute_catalog(products: DataFrame, rank_error: float = 0.05) -> DataFrame:
    """Fill missing prices with the mean and an approximate median, and missing titles with 'unknown'.

    Both fill values are scalar subqueries: one small aggregation each, whose
    single value is shipped to every task; no join and no row reaches the driver.
    """
    accuracy = max(int(4 / rank_error), 100)
    median_value = products.select(
        F.percentile_approx(fields.nan_to_null("price"), 0.5, accuracy)
    ).scalar()
    return _imputed(products, median_value)


def impute_catalog_exact(products: DataFrame) -> DataFrame:
    """As ``impute_catalog`` with the exact median (mean of the two middle prices when even)."""
    prices = products.select(fields.nan_to_null("price").alias("v")).where(F.col("v").isNotNull())
    median, _ = stats.exact_quantiles_global(prices, "v", [0.5])
    median_value = median.select("quantile").scalar()
    return _imputed(products, median_value)


def impute_catalog_stats(imputed: DataFrame) -> DataFrame:
    """count_total, moments and null counts of both filled prices, and the 'unknown' count."""
    return imputed.agg(
        F.count(F.lit(1)).alias("count_total"),
        *stats.moments(imputed, ["meanImputedPrice", "medianImputedPrice"]),
        F.count_if(F.col("unknownImputedTitle") == "unknown").alias("numUnknowns_unknownImputedTitle"),
    )
