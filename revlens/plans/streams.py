"""Streaming queries over the review and export tables, each resuming from its checkpoint on rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import stable_dir
from revlens.sources import tables
from revlens.streaming import cases, catalog as catalog_streams, reviews as review_streams
from revlens.streaming.io import output_for, parquet_stream, table_glob

# Files per micro-batch: a first run over a large table commits progress in
# bounded steps instead of one all-or-nothing batch.
FILES_PER_TRIGGER = 1000


def _reviews_stream(spark: SparkSession, root: str) -> DataFrame:
    return parquet_stream(spark, table_glob(root, tables.REVIEWS), FILES_PER_TRIGGER)


def _output(spark: SparkSession, job: str, root: str, *names: str) -> str:
    """Where the job's stream over these tables keeps its progress and results."""
    return output_for([tables.read_table(spark, root, name) for name in names], stable_dir(spark, job, root))


def incremental_review_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated review table fed by a restartable stream of reviews."""
    return review_streams.ingest_reviews(
        _reviews_stream(spark, root), _output(spark, "incremental_review_ingest", root, tables.REVIEWS)
    )


def streaming_reviewer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer profiles kept current from the review stream."""
    return review_streams.live_reviewer_profiles(
        _reviews_stream(spark, root), _output(spark, "streaming_reviewer_profiles", root, tables.REVIEWS)
    )


def streaming_product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating count and mean per product, kept current from the review stream."""
    return review_streams.live_product_ratings(
        _reviews_stream(spark, root), _output(spark, "streaming_product_ratings", root, tables.REVIEWS)
    )


def streaming_reviews_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per review year from the stream, late rows included."""
    return review_streams.live_reviews_per_year(
        _reviews_stream(spark, root), _output(spark, "streaming_reviews_per_year", root, tables.REVIEWS)
    )


def streaming_orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Alert table of streamed reviews whose product is not in the catalogue."""
    return review_streams.orphan_alerts(
        _reviews_stream(spark, root), tables.products(spark, root), _output(spark, "streaming_orphan_reviews", root, tables.REVIEWS)
    )


def streaming_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue kept current from a stream of export rows."""
    updates = parquet_stream(spark, table_glob(root, tables.CATALOG_UPDATES), FILES_PER_TRIGGER)
    return catalog_streams.stream_catalog_upsert(
        updates, tables.products(spark, root), _output(spark, "streaming_catalog_upsert", root, tables.CATALOG_UPDATES)
    )


def streaming_missing_products(spark: SparkSession, root: str) -> DataFrame:
    """Cases of products reviewed before their catalogue entry arrived."""
    updates = parquet_stream(spark, table_glob(root, tables.CATALOG_UPDATES), FILES_PER_TRIGGER)
    output = _output(spark, "streaming_missing_products", root, tables.REVIEWS, tables.CATALOG_UPDATES)
    return cases.missing_products(_reviews_stream(spark, root), updates, output)
