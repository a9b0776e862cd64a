"""Review profiling queries: typed fields, reviewer profiles and summaries, rollups, dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import batch, period_quantiles, reviews as ops
from revlens.plans.sql_parts import PARSED_REVIEWS, PROFILES, describe_sql
from revlens.session import run_dir
from revlens.sources import tables

_MEASURES = list(ops.PROFILE_MEASURES)


def parse_review_fields(spark: SparkSession, root: str) -> DataFrame:
    """Rating, helpful and total votes, and review year per review row."""
    return ops.parse_review_fields(tables.reviews(spark, root))


PARSE_REVIEW_FIELDS_SQL = f"""WITH {PARSED_REVIEWS}
SELECT reviewerID, asin, overall, helpful_votes, total_votes, year FROM parsed"""


def reviewer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: rows with a product, mean rating, first year, summed votes."""
    return ops.reviewer_profiles(tables.reviews(spark, root))


REVIEWER_PROFILES_SQL = f"WITH {PARSED_REVIEWS}, {PROFILES} SELECT * FROM profiles"

_PROFILE_LONG = "long_values AS (" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM profiles" for m in _MEASURES
) + ")"


def reviewer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Eight statistics of each reviewer-profile measure, rounded to 2 decimals."""
    return ops.reviewer_summary(tables.reviews(spark, root))


REVIEWER_SUMMARY_SQL = (
    f"WITH {PARSED_REVIEWS}, {PROFILES}, {_PROFILE_LONG}, "
    + describe_sql("long_values", "measure", _MEASURES, rounded=True)
)


def approx_reviewer_summary(spark: SparkSession, root: str) -> DataFrame:
    """As reviewer_summary with sketch quartiles (1% rank error)."""
    return ops.approx_reviewer_summary(tables.reviews(spark, root), rank_error=0.01)


def rated_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with a usable rating and product id."""
    return ops.rated_reviews(tables.reviews(spark, root))


RATED_REVIEWS_SQL = "SELECT * FROM reviews WHERE asin IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)"


def rating_totals_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Rating sum, mean and count per reviewed product."""
    return ops.rating_totals_per_product(tables.reviews(spark, root))


_RATING_TOTALS = """
totals AS (
  SELECT asin,
    sum(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS rating_sum,
    avg(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS rating_mean,
    count(CASE WHEN isnan(overall) THEN NULL ELSE overall END) AS rating_count
  FROM reviews WHERE asin IS NOT NULL GROUP BY asin
)"""

RATING_TOTALS_PER_PRODUCT_SQL = f"WITH {_RATING_TOTALS} SELECT asin, rating_sum, rating_mean, rating_count FROM totals"


def rating_totals_summary(spark: SparkSession, root: str) -> DataFrame:
    """Describe of the per-product rating sums and means."""
    return ops.rating_totals_summary(tables.reviews(spark, root))


RATING_TOTALS_SUMMARY_SQL = (
    f"WITH {_RATING_TOTALS}, long_values AS ("
    "SELECT 'rating_sum' AS measure, rating_sum AS v FROM totals "
    "UNION ALL SELECT 'rating_mean', rating_mean FROM totals), "
    + describe_sql("long_values", "measure", ["rating_sum", "rating_mean"], rounded=False)
)


def describe_review_columns(spark: SparkSession, root: str) -> DataFrame:
    """Describe of rating, votes, review year and review time."""
    return ops.describe_review_columns(tables.reviews(spark, root))


_REVIEW_COLUMNS = ["overall", "helpful_votes", "total_votes", "year", "unixReviewTime"]
DESCRIBE_REVIEW_COLUMNS_SQL = (
    f"WITH {PARSED_REVIEWS}, long_values AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS v FROM parsed" for c in _REVIEW_COLUMNS)
    + "), "
    + describe_sql("long_values", '"column"', _REVIEW_COLUMNS, rounded=False)
)


def reviews_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Review rows per product id."""
    return ops.reviews_per_product(tables.reviews(spark, root))


REVIEWS_PER_PRODUCT_SQL = "SELECT asin, count(*) AS review_count FROM reviews WHERE asin IS NOT NULL GROUP BY asin"


def reviews_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct reviewers and mean rating per review year."""
    return ops.reviews_per_year(tables.reviews(spark, root))


REVIEWS_PER_YEAR_SQL = f"""WITH {PARSED_REVIEWS}
SELECT year, count(*) AS review_count, count(DISTINCT reviewerID) AS reviewer_count, avg(overall) AS mean_rating
FROM parsed WHERE year IS NOT NULL GROUP BY year"""


def dedupe_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct review, with its earliest arrival."""
    return ops.dedupe_reviews(tables.reviews(spark, root))


DEDUPE_REVIEWS_SQL = """SELECT reviewerID, asin, reviewerName, helpful, reviewText, overall, summary,
  unixReviewTime, reviewTime, min(loaded_at) AS loaded_at
FROM reviews GROUP BY ALL"""


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the five input tables, in one union of global counts."""
    parts = [
        tables.read_table(spark, root, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in tables.ALL_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("reviews", "products", "catalog_updates", "review_csv_lines", "rating_examples")
)


def shifted_ratings(spark: SparkSession, root: str) -> DataFrame:
    """A caller's batch function applied to every review: new_rating = overall + a + b."""
    reviews = tables.reviews(spark, root).select("reviewerID", "asin", "overall")
    return batch.map_batches(
        reviews,
        batch.add_to_rating,
        "reviewerID string, asin string, overall double, new_rating double",
        a=1,
        b=0,
    )


SHIFTED_RATINGS_SQL = "SELECT reviewerID, asin, overall, overall + 1 + 0 AS new_rating FROM reviews"


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Arrival delays of reviews per arrival month."""
    return ops.late_arrival_profile(tables.reviews(spark, root))


LATE_ARRIVAL_PROFILE_SQL = """WITH d AS (
  SELECT strftime(CAST(to_timestamp(floor(epoch(loaded_at))) AS DATE), '%Y-%m') AS arrival_month,
    (epoch(loaded_at) - unixReviewTime) / 86400.0 AS delay
  FROM reviews
)
SELECT arrival_month, count(*) AS rows, avg(delay) AS mean_delay_days, max(delay) AS max_delay_days,
  count_if(delay > 30) AS over_30_days, count_if(delay > 365) AS over_365_days
FROM d GROUP BY arrival_month"""


def helpfulness_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, voted reviews, summed votes and helpful share per star rating."""
    return ops.helpfulness_by_rating(tables.reviews(spark, root))


HELPFULNESS_BY_RATING_SQL = f"""WITH {PARSED_REVIEWS}
SELECT overall AS rating, count(*) AS reviews, count(total_votes) AS voted_reviews,
  CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes, CAST(sum(total_votes) AS BIGINT) AS total_votes,
  CAST(sum(helpful_votes) AS DOUBLE) / nullif(sum(total_votes), 0) AS helpful_share
FROM parsed WHERE overall IS NOT NULL GROUP BY overall"""


def reviewer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Active reviewers and reviews per first-review-year cohort and activity year."""
    return ops.reviewer_cohorts(tables.reviews(spark, root))


REVIEWER_COHORTS_SQL = f"""WITH {PARSED_REVIEWS},
per_year AS (
  SELECT reviewerID, year, count(*) AS n FROM parsed
  WHERE reviewerID IS NOT NULL AND year IS NOT NULL GROUP BY reviewerID, year
),
first AS (SELECT reviewerID, min(year) AS cohort_year FROM per_year GROUP BY reviewerID)
SELECT f.cohort_year, p.year AS activity_year, count(*) AS active_reviewers, CAST(sum(p.n) AS BIGINT) AS reviews
FROM per_year p JOIN first f ON p.reviewerID = f.reviewerID GROUP BY f.cohort_year, p.year"""


def review_length_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Reviews and review and summary lengths in words per star rating."""
    return ops.review_length_by_rating(tables.reviews(spark, root))


REVIEW_LENGTH_BY_RATING_SQL = r"""WITH w AS (
  SELECT CASE WHEN isnan(overall) THEN NULL ELSE overall END AS rating,
    len(list_filter(regexp_split_to_array(reviewText, '\s+'), lambda x: x <> '')) AS review_words,
    len(list_filter(regexp_split_to_array(summary, '\s+'), lambda x: x <> '')) AS summary_words
  FROM reviews
)
SELECT rating, count(*) AS reviews, avg(review_words) AS mean_review_words,
  max(review_words) AS max_review_words, avg(summary_words) AS mean_summary_words
FROM w WHERE rating IS NOT NULL GROUP BY rating"""


def reviews_with_new_column(spark: SparkSession, root: str) -> DataFrame:
    """Every review with a column that a vectorised function computes: its rating plus one."""
    return batch.map_column(tables.reviews(spark, root), "overall", batch.add_one, "double", "new_col")


REVIEWS_WITH_NEW_COLUMN_SQL = "SELECT *, overall + 1 AS new_col FROM reviews"


def price_quantiles_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of ratings and reviewed products' prices per arrival month, year and overall."""
    months = period_quantiles.add_months(tables.reviews(spark, root), tables.products(spark, root), run_dir(spark, "price_quantiles_over_time"))
    return period_quantiles.period_quantiles(months)
