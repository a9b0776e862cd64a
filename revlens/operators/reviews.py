"""Review-level operators: typing text fields, reviewer profiles, per-product and per-year rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import fields, stats

PROFILE_MEASURES = (
    "number_products_rated",
    "avg_ratings",
    "reviewing_since",
    "helpful_votes",
    "total_votes",
)


def parse_review_fields(reviews: DataFrame) -> DataFrame:
    """Rating with NaN as null, helpfulness votes as two integers, review year as an integer."""
    helpful, total = fields.votes("helpful")
    return reviews.select(
        "reviewerID",
        "asin",
        fields.nan_to_null("overall").alias("overall"),
        helpful.alias("helpful_votes"),
        total.alias("total_votes"),
        fields.review_year("reviewTime").alias("year"),
    )


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """One row per reviewer: rows with a product, mean rating, first year, summed votes.

    One hash aggregation keyed by reviewer: partial aggregation runs before the
    shuffle, so a reviewer with a tenth of all reviews costs one row per task.
    """
    parsed = parse_review_fields(reviews).where(F.col("reviewerID").isNotNull())
    return parsed.groupBy("reviewerID").agg(
        F.count("asin").alias("number_products_rated"),
        F.avg("overall").alias("avg_ratings"),
        F.min("year").alias("reviewing_since"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"),
    )


def profile_measures(profiles: DataFrame) -> DataFrame:
    """The five profile measures as (measure, value) rows."""
    return profiles.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                for m in PROFILE_MEASURES
            ])
        ).alias("_m")
    ).select("_m.measure", "_m.value")


def _measure_keys(spark) -> DataFrame:
    return spark.createDataFrame([(m,) for m in PROFILE_MEASURES], "measure string")


def summarize_profiles(profiles: DataFrame, exact: bool = True, accuracy: int | None = None) -> DataFrame:
    """Eight statistics for each of the five profile measures, rounded to 2 decimals."""
    return stats.describe(
        profile_measures(profiles),
        _measure_keys(profiles.sparkSession),
        "measure",
        exact=exact,
        accuracy=accuracy,
        digits=2,
    )


def reviewer_summary(reviews: DataFrame) -> DataFrame:
    """Summary of reviewer profiles with exact, linearly interpolated quartiles."""
    return summarize_profiles(reviewer_profiles(reviews), exact=True)


def approx_reviewer_summary(reviews: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """As ``reviewer_summary`` but the quartiles come from a sketch within ``rank_error``.

    The sketch is asked for four times the stated accuracy, so its worst case stays inside the bound.
    """
    accuracy = int(4 / rank_error)
    return summarize_profiles(reviewer_profiles(reviews), exact=False, accuracy=accuracy)


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Rows with a usable rating (not null, not NaN) and a product id; nothing else filtered."""
    return reviews.where(
        F.col("asin").isNotNull() & F.col("overall").isNotNull() & ~F.isnan("overall")
    )


def rating_totals_per_product(reviews: DataFrame) -> DataFrame:
    """Sum, mean and count of ratings per reviewed product (null sums when none)."""
    rating = fields.nan_to_null("overall")
    return (
        reviews.where(F.col("asin").isNotNull())
        .select("asin", rating.alias("rating"))
        .groupBy("asin")
        .agg(
            F.sum("rating").alias("rating_sum"),
            F.avg("rating").alias("rating_mean"),
            F.count("rating").alias("rating_count"),
        )
    )


def rating_totals_summary(reviews: DataFrame) -> DataFrame:
    """count, mean, std, min, quartiles and max of per-product rating sums and means."""
    totals = rating_totals_per_product(reviews)
    spark = reviews.sparkSession
    long = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("rating_sum").alias("measure"), F.col("rating_sum").alias("value")),
                F.struct(F.lit("rating_mean").alias("measure"), F.col("rating_mean").alias("value")),
            )
        ).alias("_m")
    ).select("_m.measure", "_m.value")
    keys = spark.createDataFrame([("rating_sum",), ("rating_mean",)], "measure string")
    return stats.describe(long, keys, "measure")


def describe_review_columns(reviews: DataFrame) -> DataFrame:
    """Describe rating, parsed votes, review year and Unix review time over all review rows."""
    helpful, total = fields.votes("helpful")
    typed = reviews.select(
        fields.nan_to_null("overall").alias("overall"),
        helpful.alias("helpful_votes"),
        total.alias("total_votes"),
        fields.review_year("reviewTime").alias("year"),
        F.col("unixReviewTime"),
    )
    return stats.describe_columns(
        typed, ["overall", "helpful_votes", "total_votes", "year", "unixReviewTime"], key="column"
    )


def reviews_per_product(reviews: DataFrame) -> DataFrame:
    """Review rows per product id, repeats included."""
    return reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count")
    )


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Rows, distinct reviewers and mean rating per readable review year."""
    return (
        reviews.select(
            fields.review_year("reviewTime").alias("year"),
            "reviewerID",
            fields.nan_to_null("overall").alias("overall"),
        )
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count_distinct("reviewerID").alias("reviewer_count"),
            F.avg("overall").alias("mean_rating"),
        )
    )


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct review, with the earliest arrival time among its copies.

    Rows are the same review when equal in every column but ``loaded_at``;
    grouping treats null as equal to null and NaN as equal to NaN.
    """
    key_cols = [c for c in reviews.columns if c != "loaded_at"]
    return reviews.groupBy(*key_cols).agg(F.min("loaded_at").alias("loaded_at")).select(
        *reviews.columns
    )


def late_arrival_profile(reviews: DataFrame) -> DataFrame:
    """Per arrival month (UTC): rows, mean and largest delay in days, rows over 30 and 365 days late.

    The delay is arrival time minus review date, both as epoch time, so the
    result does not depend on the session time zone. It sizes how long a stream
    must keep state open for late rows.
    """
    arrival = F.unix_micros("loaded_at") / 1e6
    delay_days = (arrival - F.col("unixReviewTime")) / 86400.0
    month = F.date_format(F.date_from_unix_date(F.floor(arrival / 86400).cast("int")), "yyyy-MM")
    return (
        reviews.select(month.alias("arrival_month"), delay_days.alias("delay"))
        .groupBy("arrival_month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("delay").alias("mean_delay_days"),
            F.max("delay").alias("max_delay_days"),
            F.count_if(F.col("delay") > 30).alias("over_30_days"),
            F.count_if(F.col("delay") > 365).alias("over_365_days"),
        )
    )


def helpfulness_by_rating(reviews: DataFrame) -> DataFrame:
    """Per star rating: reviews, reviews with parsed votes, summed votes and the helpful share."""
    parsed = parse_review_fields(reviews).where(F.col("overall").isNotNull())
    return (
        parsed.groupBy(F.col("overall").alias("rating"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("total_votes").alias("voted_reviews"),
            F.sum("helpful_votes").alias("helpful_votes"),
            F.sum("total_votes").alias("total_votes"),
        )
        .withColumn("helpful_share", F.try_divide(F.col("helpful_votes"), F.col("total_votes")))
    )


def reviewer_cohorts(reviews: DataFrame) -> DataFrame:
    """Reviewers grouped by the year of their first review, with their activity in each later year.

    Reviews are reduced per (reviewer, year) first; each reviewer's first year
    comes from those rows, so the join matches one small row per reviewer-year.
    """
    per_year = (
        parse_review_fields(reviews)
        .where(F.col("reviewerID").isNotNull() & F.col("year").isNotNull())
        .groupBy("reviewerID", "year")
        .agg(F.count(F.lit(1)).alias("_reviews"))
    )
    first = per_year.groupBy("reviewerID").agg(F.min("year").alias("cohort_year"))
    return (
        per_year.join(first, "reviewerID")
        .groupBy("cohort_year", F.col("year").alias("activity_year"))
        .agg(F.count(F.lit(1)).alias("active_reviewers"), F.sum("_reviews").alias("reviews"))
    )


def word_count(c: str) -> F.Column:
    """Words in a text: runs of non-whitespace, over the whole text; null for a null text."""
    return F.size(F.filter(F.split(F.col(c), r"\s+"), lambda w: w != ""))


def review_length_by_rating(reviews: DataFrame) -> DataFrame:
    """Per star rating: reviews, mean and longest review length in words, mean summary length."""
    rated = reviews.select(
        fields.nan_to_null("overall").alias("rating"),
        F.when(F.col("reviewText").isNotNull(), word_count("reviewText")).alias("review_words"),
        F.when(F.col("summary").isNotNull(), word_count("summary")).alias("summary_words"),
    ).where(F.col("rating").isNotNull())
    return rated.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_words").alias("mean_review_words"),
        F.max("review_words").alias("max_review_words"),
        F.avg("summary_words").alias("mean_summary_words"),
    )
