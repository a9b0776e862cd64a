"""Per-product features for rating models: ratings, flattened catalogue, linked prices, fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import fields, stats
from revlens.operators import catalog, links


def product_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """meanRating and countRating per catalogue product; both null when it has no rating.

    Reviews are aggregated per asin before the join, so the join sees one row
    per reviewed product however many reviews a popular product has.
    """
    return products.select("asin").join(rated_products(reviews), "asin", "left")


def rated_products(reviews: DataFrame) -> DataFrame:
    """meanRating and countRating per asin with at least one rating."""
    rating = fields.nan_to_null("overall")
    return (
        reviews.select("asin", rating.alias("rating"))
        .where(F.col("asin").isNotNull() & F.col("rating").isNotNull())
        .groupBy("asin")
        .agg(F.avg("rating").alias("meanRating"), F.count("rating").alias("countRating"))
    )


def product_ratings_stats(ratings: DataFrame) -> DataFrame:
    """count_total, moments and null counts of meanRating and countRating."""
    return ratings.agg(
        F.count(F.lit(1)).alias("count_total"),
        *stats.moments(ratings, ["meanRating", "countRating"]),
    )


def product_feature_table(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """One feature row per product: ratings, category, first sales rank, linked prices, fills.

    The catalogue's own columns come from one projection; ratings and linked
    prices are reduced per product before they are joined to it.
    """
    price, title = fields.nan_to_null("price"), F.col("title")
    first_rank = fields.first_map_entry("salesRank")
    own = products.select(
        "asin",
        fields.top_category("categories").alias("category"),
        first_rank["key"].alias("bestSalesCategory"),
        first_rank["value"].alias("bestSalesRank"),
        F.coalesce(price, products.select(F.avg(price)).scalar()).alias("meanImputedPrice"),
        F.when(title.isNull() | (title == ""), F.lit("unknown")).otherwise(title).alias("unknownImputedTitle"),
    )
    return (
        own.join(rated_products(reviews), "asin", "left")
        .join(links.linked_price_features(products), "asin", "left")
        .select(
            "asin", "meanRating", "countRating", "category", "bestSalesCategory", "bestSalesRank",
            "meanPriceAlsoViewed", "countAlsoViewed", "meanImputedPrice", "unknownImputedTitle",
        )
    )


def category_rating_summary(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per top category: catalogue products, rated reviews, mean rating and its sample deviation.

    Ratings are reduced per product first (count, sum, sum of squares), joined
    to the product's category on the unique asin, then summed per category, so
    neither popular products nor large categories concentrate rows in one task.
    """
    rating = fields.nan_to_null("overall")
    per_product = (
        reviews.select("asin", rating.alias("r"))
        .where(F.col("asin").isNotNull() & F.col("r").isNotNull())
        .groupBy("asin")
        .agg(F.count("r").alias("n"), F.sum("r").alias("sx"), F.sum(F.col("r") * F.col("r")).alias("sxx"))
    )
    cats = catalog.flatten_catalog(products).select("asin", "category").where(F.col("category").isNotNull())
    joined = cats.join(per_product, "asin", "left")
    sums = joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("review_count"),
        F.sum("sx").alias("_sx"),
        F.sum("sxx").alias("_sxx"),
    )
    n = F.col("review_count")
    mean = F.try_divide(F.col("_sx"), n)
    variance = F.greatest(
        F.lit(0.0), F.try_divide(F.col("_sxx") - F.try_divide(F.col("_sx") * F.col("_sx"), n), n - 1)
    )
    return sums.select(
        "category",
        "product_count",
        "review_count",
        mean.alias("mean_rating"),
        F.when(n >= 2, F.sqrt(variance)).alias("rating_std"),
    )


# Lower edges of the price bands, in list-price units; the last band is open-ended.
PRICE_BAND_EDGES = (0.0, 10.0, 25.0, 50.0, 100.0, 250.0)


def price_band_ratings(products: DataFrame, reviews: DataFrame, edges=PRICE_BAND_EDGES) -> DataFrame:
    """Per price band: priced products, rated reviews and mean rating of the band's products.

    Ratings are reduced per product before the join with prices, so the join
    sees one row per product. ``band_low`` is the band's lower edge; products
    with a null, NaN or negative price are left out.
    """
    rating = fields.nan_to_null("overall")
    per_product = (
        reviews.select("asin", rating.alias("r"))
        .where(F.col("asin").isNotNull() & F.col("r").isNotNull())
        .groupBy("asin")
        .agg(F.count("r").alias("n"), F.sum("r").alias("sx"))
    )
    price = fields.nan_to_null("price")
    band = F.lit(None).cast("double")
    for edge in edges:
        band = F.when(price >= edge, F.lit(float(edge))).otherwise(band)
    priced = products.select("asin", band.alias("band_low")).where(F.col("band_low").isNotNull())
    return (
        priced.join(per_product, "asin", "left")
        .groupBy("band_low")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rated_reviews"),
            F.try_divide(F.sum("sx"), F.sum("n")).alias("mean_rating"),
        )
    )


def seller_brand_summary(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per brand, as spelled: products, price range, and the ratings of its products.

    Ratings are reduced per product before the join, and brands are summed from one
    row per product, so neither a popular product nor a large brand fills one task.
    """
    price = fields.nan_to_null("price")
    rated = rated_products(reviews).withColumn("total", F.col("meanRating") * F.col("countRating"))
    branded = products.where(F.col("brand").isNotNull()).select("asin", "brand", price.alias("price"))
    return (
        branded.join(rated, "asin", "left")
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            (F.max("price") - F.min("price")).alias("price_spread"),
            F.coalesce(F.sum("countRating"), F.lit(0)).alias("rating_count"),
            F.try_divide(F.sum("total"), F.sum("countRating")).alias("mean_rating"),
        )
    )
