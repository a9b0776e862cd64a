"""Loading raw exports: review CSV lines and the text catalogue export, with quarantines and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import batch, history, reviews as review_ops, upsert
from revlens.session import run_dir
from revlens.sources import catalog_export, csv_files, review_csv, sinks, tables
from revlens.sources.catalog_export import DECODED_COLUMNS


def load_reviews_csv_job(lines: DataFrame, output: str) -> DataFrame:
    """Parse CSV lines; write typed reviews to ``output``/reviews and rejects to ``output``/rejects.

    Returns the typed reviews as written. Each output parses the lines itself,
    which is cheaper than keeping all parsed lines between the two writes.
    """
    classified = review_csv.classify_lines(lines)
    sinks.write_table(
        classified.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason"),
        f"{output}/rejects",
    )
    return sinks.write_table(review_csv.typed_reviews(classified), f"{output}/reviews")


def load_reviews_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed reviews from the CSV export lines, written with their reject quarantine."""
    return load_reviews_csv_job(tables.review_csv_lines(spark, root), run_dir(spark, "load_reviews_csv"))


def review_csv_rejects(spark: SparkSession, root: str) -> DataFrame:
    """CSV export lines that do not parse as one record, with the reason."""
    return review_csv.review_csv_rejects(tables.review_csv_lines(spark, root))


# Profile measures, in report order.
_MEASURES = list(review_ops.PROFILE_MEASURES)


def csv_reviewer_summary_job(lines: DataFrame, output: str) -> DataFrame:
    """Reviewer summary straight from CSV export lines, written as JSON nested by measure.

    Malformed lines are set aside in ``output``/rejects; the report goes to
    ``output``/summary and is returned as (measure, statistic, value) rows.
    """
    spark = lines.sparkSession
    reviews = load_reviews_csv_job(lines, f"{output}/load")
    summary = review_ops.reviewer_summary(reviews)
    sinks.write_nested_report(summary, f"{output}/summary", "measure", "statistic", "value", _MEASURES)
    return _summary_rows(spark, f"{output}/summary")


def _summary_rows(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

    schema = StructType([StructField(m, MapType(StringType(), DoubleType())) for m in _MEASURES])
    report = spark.read.schema(schema).json(path)
    return report.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("s")) for m in _MEASURES])).alias("_r")
    ).select("_r.measure", F.explode("_r.s").alias("statistic", "value"))


def csv_reviewer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer summary straight from the CSV export lines, written as JSON."""
    return csv_reviewer_summary_job(tables.review_csv_lines(spark, root), run_dir(spark, "csv_reviewer_summary"))


def reviewer_summary_job(reviews: DataFrame, output: str) -> DataFrame:
    """Profile reviewers, summarise, and write the report as JSON nested by measure, then statistic."""
    summary = review_ops.reviewer_summary(reviews)
    sinks.write_nested_report(summary, output, "measure", "statistic", "value", _MEASURES)
    return _summary_rows(reviews.sparkSession, output)


def reviewer_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the reviewer summary as JSON nested by measure and return it."""
    return reviewer_summary_job(tables.reviews(spark, root), run_dir(spark, "reviewer_summary_job"))


def load_catalog_export_job(updates: DataFrame, output: str) -> DataFrame:
    """Decode the export; write decoded rows to ``output``/decoded and bad values to ``output``/quarantine."""
    decoded = catalog_export.decode_export(updates)
    sinks.write_table(catalog_export.decode_failures(decoded), f"{output}/quarantine")
    return sinks.write_table(decoded.select(*DECODED_COLUMNS), f"{output}/decoded")


def load_catalog_export(spark: SparkSession, root: str) -> DataFrame:
    """Decoded export rows with their failure flags, written with the quarantine."""
    return load_catalog_export_job(tables.catalog_updates(spark, root), run_dir(spark, "load_catalog_export"))


def catalog_decode_failures(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine of undecodable export values to its own table and return it."""
    output = run_dir(spark, "catalog_decode_failures")
    failures = catalog_export.decode_failures(catalog_export.decode_export(tables.catalog_updates(spark, root)))
    return sinks.write_table(failures, f"{output}/quarantine")


def upsert_catalog_job(products: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """Apply the newest valid export version per product and write the merged catalogue.

    Flagged export rows go to ``output``/quarantine and are not applied; the
    merged table goes to ``output``/catalog. Applying the same export to the
    result again gives the same table.
    """
    decoded = catalog_export.decode_export(updates)
    sinks.write_table(catalog_export.decode_failures(decoded), f"{output}/quarantine")
    merged = upsert.apply_versions(products, upsert.latest_valid_versions(decoded))
    return sinks.write_table(merged, f"{output}/catalog")


def upsert_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with the newest valid export version of each product applied, written."""
    return upsert_catalog_job(
        tables.products(spark, root), tables.catalog_updates(spark, root), run_dir(spark, "upsert_catalog")
    )


def catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods of equal catalogue entries per product, written as a history table."""
    decoded = catalog_export.decode_export(tables.catalog_updates(spark, root))
    return sinks.write_table(history.catalog_history(decoded), run_dir(spark, "catalog_history"))


def export_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the typed catalogue as CSV files and return what a scan of them reads."""
    products, output = tables.products(spark, root), run_dir(spark, "export_catalog_csv")
    csv_files.write_csv(products, output)
    return csv_files.read_csv(spark, output, products.schema)


EXPORT_CATALOG_CSV_SQL = "SELECT * FROM products"


def export_super_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each export row's category text with the first name quoted in it."""
    updates = tables.catalog_updates(spark, root).select("asin", "exported_at", "categories")
    return batch.apply_per_value(updates, "categories", batch.first_quoted, "string", "super_category")


EXPORT_SUPER_CATEGORIES_SQL = r"""
WITH opened AS (SELECT *, regexp_extract(categories, '[''"]') AS quote FROM catalog_updates),
rest AS (SELECT *, substr(categories, strpos(categories, quote) + 1) AS rest FROM opened)
SELECT asin, exported_at, categories,
  CASE WHEN quote <> '' AND strpos(rest, quote) > 0 THEN substr(rest, 1, strpos(rest, quote) - 1) END AS super_category
FROM rest"""
