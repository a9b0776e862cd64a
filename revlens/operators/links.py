"""The related-products graph: edge lists, linked-price features and dangling links.

Links are exploded from the nested map once and joined to prices by target id.
Popular products draw many links, so joins on the target either pre-aggregate
per target first (flags, counts) or go through ``skew.lookup_join``, which
joins the hot targets map-side against a bounded broadcast of their prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import fields
from revlens.functions.stats import moments
from revlens.operators.skew import HOT_KEY_ROWS, key_counts, lookup_join


def related_edges(products: DataFrame) -> DataFrame:
    """(asin, relation, position, target): one row per listed id; null elements kept as null."""
    return (
        products.select("asin", F.explode("related").alias("relation", "_ids"))
        .select("asin", "relation", F.posexplode("_ids").alias("position", "target"))
    )


def _prices(products: DataFrame) -> DataFrame:
    """Catalogue id and usable price, for joining on a link's target."""
    return products.select(
        F.col("asin").alias("target"), fields.nan_to_null("price").alias("target_price")
    )


def related_features_by_relation(products: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per product and relation with a non-empty list: link count and mean linked price.

    link_count counts non-null ids, repeats and dangling ids included; the mean
    skips dangling and unpriced ids and weighs repeats.
    """
    lists = products.select("asin", F.explode("related").alias("relation", "_ids")).where(
        F.size("_ids") > 0
    )
    links = lists.select("asin", "relation", F.explode("_ids").alias("target"))
    priced = lookup_join(links, _prices(products), "target", hot_rows)
    return priced.groupBy("asin", "relation").agg(
        F.count("target").alias("link_count"),
        F.avg("target_price").alias("mean_price"),
    )


def related_product_features(
    products: DataFrame, relation: str = "also_viewed", hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """meanPriceAlsoViewed and countAlsoViewed for every product (null without a non-empty list)."""
    return products.select("asin").join(linked_price_features(products, relation, hot_rows), "asin", "left")


def linked_price_features(
    products: DataFrame, relation: str = "also_viewed", hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """The same features, for products with a non-empty list only."""
    ids = fields.relation_list("related", relation)
    links = (
        products.select("asin", ids.alias("_ids"))
        .where(F.size("_ids") > 0)
        .select("asin", F.explode("_ids").alias("target"))
    )
    return (
        lookup_join(links, _prices(products), "target", hot_rows)
        .groupBy("asin")
        .agg(
            F.avg("target_price").alias("meanPriceAlsoViewed"),
            F.count("target").alias("countAlsoViewed"),
        )
    )


def related_product_features_stats(features: DataFrame) -> DataFrame:
    """count_total, moments and null counts of the also-viewed features."""
    return features.agg(
        F.count(F.lit(1)).alias("count_total"),
        *moments(features, ["meanPriceAlsoViewed", "countAlsoViewed"]),
    )


def _known_ids(products: DataFrame) -> DataFrame:
    return products.select(F.col("asin").alias("target")).where(F.col("target").isNotNull())


def dangling_related_links(products: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """(asin, relation, target) for every link occurrence whose target is not in the catalogue.

    The anti-join runs on distinct targets first, so popular targets cost one row
    each; the dangling ids found are then matched back onto the link occurrences
    with the hot-key-safe lookup join.
    """
    links = related_edges(products).where(F.col("target").isNotNull()).select("asin", "relation", "target")
    dangling_ids = (
        key_counts(links, "target").select("target").join(_known_ids(products), "target", "left_anti")
    ).withColumn("_dangling", F.lit(True))
    matched = lookup_join(links, dangling_ids, "target", hot_rows)
    return matched.where(F.col("_dangling")).select("asin", "relation", "target")


def dangling_link_flag(products: DataFrame) -> DataFrame:
    """flag = 1 if any link target is outside the catalogue, with the number of such occurrences."""
    per_target = (
        related_edges(products)
        .where(F.col("target").isNotNull())
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("_occurrences"))
    )
    dangling = per_target.join(_known_ids(products), "target", "left_anti")
    total = dangling.agg(F.coalesce(F.sum("_occurrences"), F.lit(0)).cast("bigint").alias("dangling_links"))
    return total.select(
        F.when(F.col("dangling_links") > 0, 1).otherwise(0).cast("int").alias("flag"), "dangling_links"
    )
