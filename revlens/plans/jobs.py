"""End-to-end batch jobs that write their results: audit report, feature table, feature tasks 0-8."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from revlens.learn import categories, trees, words
from revlens.operators import audit, catalog, features, links
from revlens.plans import loading
from revlens.plans.catalog import (
    FLATTEN_CATALOG_SQL,
    IMPUTE_CATALOG_EXACT_SQL,
    PRODUCT_RATINGS_SQL,
    RELATED_PRODUCT_FEATURES_SQL,
)
from revlens.session import run_dir, stable_dir
from revlens.sources import sinks, tables

_MAP_CHECKS = ("q1", "q2", "q4", "q5")
_SCALAR_CHECKS = ("q3", "q6", "q7")
_REPORT_SCHEMA = StructType(
    [StructField(c, MapType(StringType(), DoubleType())) for c in ("q1", "q2")]
    + [StructField("q3", DoubleType()), StructField("q4", MapType(StringType(), DoubleType()))]
    + [StructField("q5", MapType(StringType(), DoubleType()))]
    + [StructField("q6", DoubleType()), StructField("q7", DoubleType())]
)


def _write_audit_report(answers: DataFrame, output: str) -> None:
    """One JSON object: maps for q1, q2, q4 and q5 (most frequent first), numbers for q3, q6, q7."""
    ordered = F.when(F.col("check") == "q5", -F.col("value")).otherwise(F.lit(0.0))
    entries = sinks.nested_entries(
        answers.where(F.col("subject").isNotNull()), "check", "subject", "value", [ordered, F.col("subject")]
    )
    maps = entries.agg(*[
        F.first(F.when(F.col("check") == c, F.col("entries")), ignorenulls=True).alias(c) for c in _MAP_CHECKS
    ])
    scalars = answers.where(F.col("subject").isNull()).agg(*[
        F.first(F.when(F.col("check") == c, F.col("value")), ignorenulls=True).alias(c) for c in _SCALAR_CHECKS
    ])
    packed = scalars.select(F.struct(*_SCALAR_CHECKS)).scalar()
    report = maps.select(*[
        F.col(f.name) if f.name in _MAP_CHECKS else packed.getField(f.name).alias(f.name) for f in _REPORT_SCHEMA.fields
    ])
    sinks.write_json_report(report, output)


def quality_audit_job(reviews: DataFrame, products: DataFrame, output: str) -> DataFrame:
    """Run the seven-question audit over all rows and write it as one JSON object nested by check.

    Categories under q5 are written most frequent first, then by name. The
    answers (a few dozen rows) are cached while the report is assembled from
    them. Returns the written report as (check, subject, value) rows.
    """
    answers = audit.quality_audit(reviews, products).cache()
    try:
        _write_audit_report(answers, output)
    finally:
        answers.unpersist()
    written = reviews.sparkSession.read.schema(_REPORT_SCHEMA).json(output)
    from_maps = written.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("m")) for c in _MAP_CHECKS])).alias("_r")
    ).select("_r.check", F.explode("_r.m").alias("subject", "value"))
    from_scalars = written.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("value")) for c in _SCALAR_CHECKS])).alias("_r")
    ).select("_r.check", F.lit(None).cast("string").alias("subject"), "_r.value")
    return from_maps.unionByName(from_scalars)


def quality_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the audit, write it as JSON nested by check, return the written rows."""
    return quality_audit_job(
        tables.reviews(spark, root), tables.products(spark, root), run_dir(spark, "quality_audit_job")
    )


def product_feature_table_job(products: DataFrame, reviews: DataFrame, output: str) -> DataFrame:
    """Build the per-product feature table and write it; returns the written table."""
    return sinks.write_table(features.product_feature_table(products, reviews), output)


def product_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-product feature table and return it."""
    return product_feature_table_job(
        tables.products(spark, root), tables.reviews(spark, root), run_dir(spark, "product_feature_table")
    )


PRODUCT_FEATURE_TABLE_SQL = f"""SELECT p.asin, meanRating, countRating, category, bestSalesCategory, bestSalesRank,
  meanPriceAlsoViewed, countAlsoViewed, meanImputedPrice, unknownImputedTitle
FROM products p
JOIN ({PRODUCT_RATINGS_SQL}) USING (asin)
JOIN ({FLATTEN_CATALOG_SQL}) USING (asin)
JOIN ({RELATED_PRODUCT_FEATURES_SQL}) USING (asin)
JOIN ({IMPUTE_CATALOG_EXACT_SQL}) USING (asin)"""


def _feature_tasks(products: DataFrame, reviews: DataFrame, examples: DataFrame):
    """(name, result builder, statistics of the saved result or None) for tasks 0 to 8, in order.

    Statistics are computed from the saved result table, so no task is built twice.
    """

    def synonym_stats(_saved: DataFrame) -> DataFrame:
        vocabulary = words.title_vocabulary(words.title_tokens(products))
        return products.agg(F.count(F.lit(1)).alias("count_total")).select(
            "count_total", vocabulary.select(F.count(F.lit(1))).scalar().alias("size_vocabulary")
        )

    return [
        ("catalog_overview", lambda: catalog.catalog_overview(products), None),
        ("product_ratings", lambda: features.product_ratings(products, reviews), features.product_ratings_stats),
        ("flatten_catalog", lambda: catalog.flatten_catalog(products), catalog.flattened_stats),
        ("related_product_features", lambda: links.related_product_features(products),
         links.related_product_features_stats),
        ("impute_catalog", lambda: catalog.impute_catalog(products), catalog.impute_catalog_stats),
        ("title_synonyms", lambda: words.title_synonyms(products, words.SYNONYM_PROBES, 10), synonym_stats),
        ("category_embedding", lambda: categories.category_embedding(products), categories.embedding_stats),
        ("rating_model", lambda: trees.rating_model(examples), None),
        ("tree_depth_search", lambda: trees.tree_depth_search(examples), None),
    ]


def feature_tasks_job(products: DataFrame, reviews: DataFrame, examples: DataFrame, output: str) -> DataFrame:
    """Run feature tasks 0-8 in order, saving each; a rerun resumes at the first unsaved task.

    A task counts as saved once its marker table exists, which is written only
    after the task's result (and statistics) are complete. Returns one row per
    task: task, name, status ('computed' or 'saved earlier'), path and rows.
    """
    spark = products.sparkSession
    manifest = []
    for index, (name, build, build_stats) in enumerate(_feature_tasks(products, reviews, examples)):
        path = f"{output}/task_{index}_{name}"
        marker = f"{output}/_saved/task_{index}"
        if sinks.table_exists(spark, marker):
            status = "saved earlier"
        else:
            saved = sinks.write_table(build(), path)
            if build_stats is not None:
                build_stats(saved).write.mode("overwrite").parquet(f"{path}_stats")
            spark.createDataFrame([(index, name)], "task int, name string").write.mode("overwrite").parquet(marker)
            status = "computed"
        rows = spark.read.parquet(path).count()
        manifest.append((index, name, status, path, rows))
    return spark.createDataFrame(manifest, "task int, name string, status string, path string, rows bigint")


def feature_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Run feature tasks 0-8, saving each and resuming at the first unsaved task."""
    inputs = [tables.products(spark, root), tables.reviews(spark, root), tables.rating_examples(spark, root)]
    return feature_tasks_job(
        *inputs,
        # saved work counts only for the files it was computed from
        stable_dir(spark, "feature_tasks_job", root, *map(tables.files_version, inputs)),
    )


def reviewer_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the reviewer summary as JSON nested by measure and return it."""
    return loading.reviewer_summary_report(spark, root)
