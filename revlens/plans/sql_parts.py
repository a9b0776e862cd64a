"""Shared SQL fragments (DuckDB dialect) for the reference SQL of the queries."""

# Review fields typed as the library types them: NaN rating as null, votes from
# exactly '[h, t]', year from the text after the first ', ' of the review date.
PARSED_REVIEWS = r"""
parsed AS (
  SELECT reviewerID, asin,
    CASE WHEN isnan(overall) THEN NULL ELSE overall END AS overall,
    CASE WHEN regexp_full_match(helpful, '\[([0-9]+), ([0-9]+)\]')
         THEN TRY_CAST(regexp_extract(helpful, '^\[([0-9]+), ([0-9]+)\]$', 1) AS BIGINT) END AS helpful_votes,
    CASE WHEN regexp_full_match(helpful, '\[([0-9]+), ([0-9]+)\]')
         THEN TRY_CAST(regexp_extract(helpful, '^\[([0-9]+), ([0-9]+)\]$', 2) AS BIGINT) END AS total_votes,
    CASE WHEN strpos(reviewTime, ', ') > 0
          AND regexp_full_match(trim(substr(reviewTime, strpos(reviewTime, ', ') + 2)), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(substr(reviewTime, strpos(reviewTime, ', ') + 2)) AS INTEGER) END AS year,
    unixReviewTime
  FROM reviews
)"""

PROFILES = r"""
profiles AS (
  SELECT reviewerID,
    count(asin) AS number_products_rated,
    avg(overall) AS avg_ratings,
    min(year) AS reviewing_since,
    CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes,
    CAST(sum(total_votes) AS BIGINT) AS total_votes
  FROM parsed WHERE reviewerID IS NOT NULL GROUP BY reviewerID
)"""


def describe_sql(long_cte: str, key: str, keys: list[str], rounded: bool) -> str:
    """SQL that describes (key, v) rows of ``long_cte`` for every key in ``keys``."""
    values = ", ".join(f"('{k}')" for k in keys)
    val = "round_even(value * 100, 0) / 100" if rounded else "value"
    return f"""
keys AS (SELECT * FROM (VALUES {values}) t({key})),
described AS (
  SELECT k.{key},
    CAST(count(l.v) AS DOUBLE) AS "count", avg(l.v) AS "mean", stddev_samp(l.v) AS "std",
    min(l.v) AS "min", quantile_cont(l.v, 0.25) AS "25%", quantile_cont(l.v, 0.5) AS "50%",
    quantile_cont(l.v, 0.75) AS "75%", max(l.v) AS "max"
  FROM keys k LEFT JOIN {long_cte} l ON l.{key} = k.{key} GROUP BY k.{key}
),
unpivoted AS (
  SELECT * FROM described UNPIVOT INCLUDE NULLS
    (value FOR statistic IN ("count", "mean", "std", "min", "25%", "50%", "75%", "max"))
)
SELECT {key}, statistic, {val} AS value FROM unpivoted"""
