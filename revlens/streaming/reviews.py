"""Review streams: deduplicating ingest, live profiles and ratings, counts per year, orphan alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import fields
from revlens.operators import reviews as review_ops
from revlens.operators.audit import orphan_reviews as batch_orphan_reviews
from revlens.streaming.io import batch_log_writer, compact_log, read_or_empty, run_until_caught_up, upsert_writer


def ingest_reviews(stream: DataFrame, output: str) -> DataFrame:
    """Each distinct review once, with the earliest arrival among all its deliveries so far.

    Every batch writes its own distinct reviews to ``output``/batches; a replayed batch rewrites
    the same folder. Reading merges the batches, so it does not matter in which order files
    arrive or how they are cut into batches. Progress is kept in ``output``/_checkpoint.
    """
    spark, write_log = stream.sparkSession, batch_log_writer(f"{output}/batches")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_log(review_ops.dedupe_reviews(batch), batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(write), f"{output}/_checkpoint")
    return review_ops.dedupe_reviews(read_or_empty(spark, f"{output}/batches", stream.schema).select(*stream.columns))


def _live_table(aggregated: DataFrame, output: str, keys: list[str], schema: str) -> DataFrame:
    """Run an updating aggregation whose sink folds each batch into ``output``/current."""
    spark = aggregated.sparkSession
    sink = upsert_writer(f"{output}/log", f"{output}/current", keys, schema)
    run_until_caught_up(aggregated.writeStream.outputMode("update").foreachBatch(sink), f"{output}/_checkpoint")
    return compact_log(spark, f"{output}/log", f"{output}/current", keys, schema)


PROFILE_SCHEMA = (
    "reviewerID string, number_products_rated bigint, avg_ratings double, "
    "reviewing_since int, helpful_votes bigint, total_votes bigint"
)


def live_reviewer_profiles(stream: DataFrame, output: str) -> DataFrame:
    """Reviewer profiles kept current as reviews stream in; every row counts, however late.

    Spark's streaming aggregation keeps one state row per reviewer (counts,
    sums, minimum year) and emits the reviewers touched by each batch.
    """
    profiles = review_ops.reviewer_profiles(stream)
    return _live_table(profiles, output, ["reviewerID"], PROFILE_SCHEMA)


RATINGS_SCHEMA = "asin string, rating_count bigint, rating_mean double"


def live_product_ratings(stream: DataFrame, output: str) -> DataFrame:
    """Rating count and mean per product id, kept current as reviews stream in."""
    totals = review_ops.rating_totals_per_product(stream).select("asin", "rating_count", F.col("rating_mean"))
    return _live_table(totals, output, ["asin"], RATINGS_SCHEMA)


YEAR_SCHEMA = "year int, review_count bigint"


def live_reviews_per_year(stream: DataFrame, output: str) -> DataFrame:
    """Reviews per review year (event time), counting rows that arrive years late.

    No watermark: a watermark would drop late rows, and the state is one
    counter per calendar year, so it stays small without eviction.
    """
    years = (
        stream.select(fields.review_year("reviewTime").alias("year"))
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("review_count"))
    )
    return _live_table(years, output, ["year"], YEAR_SCHEMA)


def orphan_alerts(stream: DataFrame, products: DataFrame, output: str) -> DataFrame:
    """Append arriving reviews whose product is not in the catalogue to ``output``/alerts.

    Each micro-batch runs the batch orphan check (distinct ids against the
    catalogue, then a hot-key-safe match back onto the batch's reviews) with
    adaptive execution, and writes its alerts to its own ``batch_id=N`` folder,
    so a replayed batch rewrites the same rows.
    """
    spark = stream.sparkSession
    alerts_path = f"{output}/alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts = batch_orphan_reviews(batch, products)
        alerts.write.mode("overwrite").parquet(f"{alerts_path}/batch_id={batch_id}")

    run_until_caught_up(stream.writeStream.foreachBatch(write), f"{output}/_checkpoint")
    return read_or_empty(spark, alerts_path, stream.schema).select(*stream.columns)
