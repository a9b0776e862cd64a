"""The seven-question data-quality audit of reviews and catalogue.

q1/q2 missing percentages, q3 rating-price correlation, q4 price statistics,
q5 category counts, q6 orphan reviews, q7 dangling related links. Every check
runs over all rows; only the small report reaches the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import fields, stats
from revlens.operators import catalog, links


def missing_value_report(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """(table_name, column_name, percent_missing) for every column of both tables."""
    return stats.missing_percent(reviews, "reviews").unionByName(
        stats.missing_percent(products, "products")
    )


def reviews_per_asin(reviews: DataFrame) -> DataFrame:
    """Per reviewed product: rows, rated rows, rating mean, squared deviations and range.

    One partial-then-final aggregation that serves both the rating-price
    correlation and the orphan check, so the audit shuffles reviews once.
    """
    x = fields.nan_to_null("overall")
    return (
        reviews.where(F.col("asin").isNotNull())
        .select("asin", x.alias("x"))
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("x").alias("n"),
            F.avg("x").alias("mx"),
            (F.var_pop("x") * F.count("x")).alias("m2x"),
            F.min("x").alias("lowest"),
            F.max("x").alias("highest"),
        )
    )


def correlation_from_groups(per_asin: DataFrame, products: DataFrame) -> DataFrame:
    """Rating-price correlation from per-product review moments."""
    prices = products.select("asin", fields.nan_to_null("price").alias("y")).where(F.col("y").isNotNull())
    rated = per_asin.where(F.col("n") > 0).join(prices, "asin")
    corr = stats.grouped_pearson(rated, "n", "mx", "m2x", "y", ("lowest", "highest"))
    return corr.select(
        "pairs",
        "correlation",
        fields.round_half_even("correlation", 2).alias("correlation_rounded"),
    )


def rating_price_correlation(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Pearson correlation of (rating, price) over review rows matched to their product.

    Reviews are first reduced per product (count, mean and squared deviations of
    the rating), so the join with prices sees one row per product and a product
    with millions of reviews never skews it; group moments combine exactly.
    """
    return correlation_from_groups(reviews_per_asin(reviews), products)


def orphan_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review rows whose non-null asin is not in the catalogue, all columns unchanged.

    The orphan ids are found from distinct asins alone. They are few, so Spark can
    send them to the reviews, whose text then needs no shuffle; where they are many,
    adaptive execution splits an absent product that holds a large share of reviews.
    """
    known = products.select("asin").where(F.col("asin").isNotNull())
    orphan_ids = reviews.select("asin").where(F.col("asin").isNotNull()).distinct().join(known, "asin", "left_anti")
    return reviews.join(orphan_ids, "asin", "left_semi").select(*reviews.columns)


def orphan_flag_from_groups(per_asin: DataFrame, products: DataFrame) -> DataFrame:
    """Orphan flag and row count from per-product review counts."""
    known = products.select("asin").where(F.col("asin").isNotNull())
    orphan = per_asin.join(known, "asin", "left_anti").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphan_rows")
    )
    return orphan.select(
        F.when(F.col("orphan_rows") > 0, 1).otherwise(0).cast("int").alias("flag"), "orphan_rows"
    )


def orphan_review_flag(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """flag = 1 if any review names a product outside the catalogue, with the orphan row count."""
    return orphan_flag_from_groups(reviews_per_asin(reviews), products)


def quality_audit(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """All seven answers as (check, subject, value) rows."""
    per_asin = reviews_per_asin(reviews)
    missing = missing_value_report(reviews, products)
    q12 = missing.select(
        F.when(F.col("table_name") == "reviews", "q1").otherwise("q2").alias("check"),
        F.col("column_name").alias("subject"),
        F.col("percent_missing").alias("value"),
    )
    q3 = correlation_from_groups(per_asin, products).select(
        F.lit("q3").alias("check"),
        F.lit(None).cast("string").alias("subject"),
        F.col("correlation_rounded").alias("value"),
    )
    price = catalog.price_statistics(products)
    q4 = price.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(s).alias("subject"), F.col(s).cast("double").alias("value"))
                for s in ("mean", "std", "min", "max", "median")
            ])
        ).alias("_s")
    ).select(F.lit("q4").alias("check"), "_s.subject", "_s.value")
    q5 = catalog.category_counts(products).select(
        F.lit("q5").alias("check"),
        F.col("category").alias("subject"),
        F.col("product_count").cast("double").alias("value"),
    )
    q6 = orphan_flag_from_groups(per_asin, products).select(
        F.lit("q6").alias("check"), F.lit(None).cast("string").alias("subject"), F.col("flag").cast("double").alias("value")
    )
    q7 = links.dangling_link_flag(products).select(
        F.lit("q7").alias("check"), F.lit(None).cast("string").alias("subject"), F.col("flag").cast("double").alias("value")
    )
    return q12.unionByName(q3).unionByName(q4).unionByName(q5).unionByName(q6).unionByName(q7)


def export_missing_report(updates: DataFrame) -> DataFrame:
    """(column_name, percent_missing) for every column of the text catalogue export.

    In text columns the CSV markers count: null, the empty string or exactly
    'NA' (case and spaces matter); other columns count only null.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for i, field in enumerate(updates.schema.fields):
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if field.dataType.typeName() == "string":
            missing = missing | (c == "") | (c == "NA")
        exprs.append(F.count_if(missing).alias(f"_m{i}"))
        names.append(field.name)
    counts = updates.agg(*exprs)
    long = counts.select(
        "_rows",
        F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("column_name"), F.col(f"_m{i}").alias("missing"))
                for i, name in enumerate(names)
            ])
        ).alias("_m"),
    )
    pct = fields.round_half_even(F.try_divide(F.col("_m.missing") * 100.0, F.col("_rows")), 2)
    return long.select(F.col("_m.column_name").alias("column_name"), pct.alias("percent_missing"))
