"""Reading the shop's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The tables this library works on, one Parquet file each.
REVIEWS = "reviews"
PRODUCTS = "products"
CATALOG_UPDATES = "catalog_updates"
REVIEW_CSV_LINES = "review_csv_lines"
RATING_EXAMPLES = "rating_examples"
ALL_TABLES = (REVIEWS, PRODUCTS, CATALOG_UPDATES, REVIEW_CSV_LINES, RATING_EXAMPLES)

REVIEW_COLUMNS = (
    "reviewerID", "asin", "reviewerName", "helpful", "reviewText",
    "overall", "summary", "unixReviewTime", "reviewTime", "loaded_at",
)
PRODUCT_COLUMNS = (
    "asin", "title", "price", "imUrl", "brand",
    "categories", "salesRank", "related", "description",
)


def table_path(root: str, name: str) -> str:
    """Path of one table's Parquet file under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def files_version(table: DataFrame) -> str:
    """A text that changes when a table's files are replaced, added or removed.

    Only file names, sizes and modification times are read, no columns.
    """
    files = table.select(*(f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time"))).distinct()
    total = F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))
    return "-".join(map(str, files.agg(F.count("*"), total).first()))


def reviews(spark: SparkSession, root: str) -> DataFrame:
    """The reviews table."""
    return read_table(spark, root, REVIEWS)


def products(spark: SparkSession, root: str) -> DataFrame:
    """The typed catalogue."""
    return read_table(spark, root, PRODUCTS)


def catalog_updates(spark: SparkSession, root: str) -> DataFrame:
    """The text-form catalogue export."""
    return read_table(spark, root, CATALOG_UPDATES)


def review_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw review CSV export lines."""
    return read_table(spark, root, REVIEW_CSV_LINES)


def rating_examples(spark: SparkSession, root: str) -> DataFrame:
    """Ready-made rating model examples."""
    return read_table(spark, root, RATING_EXAMPLES)
