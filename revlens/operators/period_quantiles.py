"""Quantiles of ratings and prices over time, from stored monthly sketches.

Each arrival month is summarised once, as one KLL sketch per measure. Sketches merge, so years and
the whole history come from the stored months, and a new month costs a pass over its own reviews.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import fields, stats
from revlens.operators.skew import HOT_KEY_ROWS, lookup_join
from revlens.sources.sinks import table_exists

#: Size of the sketches; merged ranks are off by less than 1% of the values.
SKETCH_SIZE = 400
SUMMARY = "month string, measure string, sketch binary"


def add_months(reviews: DataFrame, products: DataFrame, store: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Summarise the months after the newest one in ``store``, append them and return all stored months.

    Only complete months should be given: a stored month is not read again, whatever arrives later.
    Months count by ``loaded_at`` in UTC. Null and NaN values are skipped.
    """
    spark = reviews.sparkSession
    if table_exists(spark, store):
        newest = spark.read.schema(SUMMARY).parquet(store).agg(F.max("month")).first()[0]
        if newest:
            year, month = map(int, newest.split("-"))
            start = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=timezone.utc)
            reviews = reviews.where(F.col("loaded_at") >= F.timestamp_seconds(F.lit(int(start.timestamp()))))
    days = F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int")
    month = F.date_format(F.date_from_unix_date(days), "yyyy-MM")
    prices = products.where("asin IS NOT NULL").groupBy("asin").agg(F.max(fields.nan_to_null("price")).alias("price"))
    rows = lookup_join(reviews.select("asin", month.alias("month"), fields.nan_to_null("overall").alias("rating")), prices, "asin", hot_rows)
    values = rows.unpivot("month", ["rating", "price"], "measure", "value").where("value IS NOT NULL AND month IS NOT NULL")
    summaries = values.groupBy("month", "measure").agg(F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
    summaries.write.mode("append").parquet(store)
    return spark.read.schema(SUMMARY).parquet(store)


def period_quantiles(months: DataFrame, probabilities: tuple[float, ...] = stats.QUARTILES) -> DataFrame:
    """(period, measure, probability, value_count, value) for months, years and 'all', from stored months alone."""
    periods = F.explode(F.array("month", F.substring("month", 1, 4), F.lit("all"))).alias("period")
    merged = months.select(periods, "measure", "sketch").groupBy("period", "measure").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    ranks = F.array(*map(F.lit, probabilities))
    return merged.select("period", "measure", F.kll_sketch_get_n_double("sketch").alias("value_count"), F.explode(F.arrays_zip(ranks.alias("probability"), F.kll_sketch_get_quantile_double("sketch", ranks).alias("value"))).alias("q")).select(
        "period", "measure", F.col("q.probability"), "value_count", F.col("q.value")
    )
