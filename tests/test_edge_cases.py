"""Hand-built edge cases for missing values, malformed text, rounding, nesting, links and statistics."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.functions import fields, stats
from revlens.operators import audit, catalog, features, links, reviews

REVIEW_SCHEMA = (
    "reviewerID string, asin string, reviewerName string, helpful string, reviewText string, overall double, "
    "summary string, unixReviewTime bigint, reviewTime string, loaded_at timestamp"
)
PRODUCT_SCHEMA = (
    "asin string, title string, price double, imUrl string, brand string, categories array<array<string>>, "
    "salesRank map<string,int>, related map<string,array<string>>, description string"
)


def review(reviewer="U1", asin="A", overall=4.0, helpful="[1, 2]", review_time="09 3, 2013"):
    return (reviewer, asin, None, helpful, None, overall, None, 0, review_time, None)


def product(asin, title=None, price=None, categories=None, sales_rank=None, related=None):
    return (asin, title, price, None, None, categories, sales_rank, related, None)


def test_profiles_count_non_null_asins_and_drop_null_reviewers(spark):
    df = spark.createDataFrame(
        [review(asin="A"), review(asin="A"), review(asin=None), review(reviewer=None)], REVIEW_SCHEMA
    )
    rows = reviews.reviewer_profiles(df).collect()
    assert len(rows) == 1 and rows[0].number_products_rated == 2


def test_nan_is_missing(spark):
    df = spark.createDataFrame(
        [review(overall=1.0), review(overall=float("nan")), review(overall=None), review(overall=3.0)], REVIEW_SCHEMA
    )
    assert reviews.reviewer_profiles(df).first().avg_ratings == 2.0
    pct = {r.column_name: r.percent_missing for r in stats.missing_percent(df, "reviews").collect()}
    assert pct["overall"] == 50.0


def test_votes_and_year_parsing(spark):
    df = spark.createDataFrame(
        [review(helpful="[2, 3]", review_time="09 3, 2013"), review(helpful="[2,3]", review_time="2013-09-03"),
         review(helpful=None, review_time=None), review(helpful="n/a", review_time="a, b, c"),
         review(helpful="[2,  3]", review_time="x,  2011 ")],
        REVIEW_SCHEMA,
    )
    got = [(r.helpful_votes, r.total_votes, r.year) for r in reviews.parse_review_fields(df).collect()]
    assert got == [(2, 3, 2013), (None, None, None), (None, None, None), (None, None, None), (None, None, 2011)]


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "v double")
    out = {r.statistic: r.value for r in stats.describe_columns(df, ["v"]).collect()}
    assert (out["25%"], out["50%"], out["75%"]) == (1.75, 2.5, 4.75)


def test_no_values_gives_count_zero(spark):
    df = spark.createDataFrame([(None,)], "v double")
    out = {r.statistic: r.value for r in stats.describe_columns(df, ["v"]).collect()}
    assert out["count"] == 0.0 and all(out[s] is None for s in out if s != "count")


def test_round_half_even_like_numpy(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-0.125,)], "x double")
    got = [r.y for r in df.select(fields.round_half_even("x").alias("y")).collect()]
    assert got == [float(np.round(x, 2)) for x in (0.125, 1.015, 2.675, -0.125)]


@pytest.mark.parametrize("values", [
    list(range(5000)),
    [1.0] * 3000 + [2.0] * 1500 + [7.5] * 499 + [100.0],
    list(np.random.default_rng(3).normal(size=4001)),
])
def test_exact_quantiles_on_the_sketch_path(spark, values):
    """Groups above the small-group size go through the sketch window; results stay exact."""
    df = spark.createDataFrame([("k", float(v)) for v in values], "key string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {r.quantile_index: r.quantile for r in stats.exact_quantiles(df, "key", "v", probs, accuracy=100).collect()}
    expected = np.quantile(np.array(values, dtype=float), probs)
    for i, e in enumerate(expected):
        assert math.isclose(got[i], e, rel_tol=1e-12, abs_tol=1e-12)


def _rank_ok(sorted_values, value, p, error):
    n = len(sorted_values)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - p * n) <= error * n for r in ranks)


def test_approx_price_quantiles_within_rank_error(spark):
    prices = list(np.random.default_rng(5).exponential(20, size=3000).round(2))
    df = spark.createDataFrame([product(f"P{i}", price=float(p)) for i, p in enumerate(prices)] + [product("N")], PRODUCT_SCHEMA)
    ordered = sorted(prices)
    for r in catalog.approx_price_quantiles(df).collect():
        assert _rank_ok(ordered, r.price, r.probability, 0.05)
    median_fill = catalog.impute_catalog(df).where("asin = 'N'").first().medianImputedPrice
    assert _rank_ok(ordered, median_fill, 0.5, 0.05)


def test_imputation(spark):
    df = spark.createDataFrame(
        [product("A", price=1.0, title=None), product("B", price=2.0, title=""), product("C", price=3.0, title=" "),
         product("D", price=10.0, title="unknown"), product("E", price=None, title="x")],
        PRODUCT_SCHEMA,
    )
    filled = {r.asin: r for r in catalog.impute_catalog_exact(df).collect()}
    assert filled["E"].meanImputedPrice == 4.0 and filled["E"].medianImputedPrice == 2.5
    assert [filled[a].unknownImputedTitle for a in "ABCD"] == ["unknown", "unknown", " ", "unknown"]
    assert catalog.impute_catalog_stats(catalog.impute_catalog_exact(df)).first().numUnknowns_unknownImputedTitle == 3


def test_impute_with_no_prices_gives_null(spark):
    df = spark.createDataFrame([product("A", price=None), product("B", price=float("nan"))], PRODUCT_SCHEMA)
    rows = catalog.impute_catalog(df).collect() + catalog.impute_catalog_exact(df).collect()
    assert all(r.meanImputedPrice is None and r.medianImputedPrice is None for r in rows)


def test_first_category_and_first_sales_rank(spark):
    df = spark.createDataFrame(
        [product("A", categories=[["Kid's"]]), product("B", categories=[[]], sales_rank={}),
         product("C", categories=[[""]]), product("D", categories=[]), product("E", categories=[[" "]])],
        PRODUCT_SCHEMA,
    )
    # Python dicts reach the JVM as hash maps, so build the ordered map in Spark
    ordered = F.create_map(F.lit("z"), F.lit(9), F.lit("a"), F.lit(1))
    df = df.withColumn("salesRank", F.when(F.col("asin") == "A", ordered).otherwise(F.col("salesRank")))
    got = {r.asin: (r.category, r.bestSalesCategory, r.bestSalesRank) for r in catalog.flatten_catalog(df).collect()}
    assert got == {"A": ("Kid's", "z", 9), "B": (None, None, None), "C": (None, None, None),
                   "D": (None, None, None), "E": (" ", None, None)}


def test_also_viewed_features(spark):
    df = spark.createDataFrame(
        [product("A", related={"also_viewed": ["B", "B", "C", "D", "Z"]}), product("B", price=10.0),
         product("C", price=40.0), product("D"), product("E", related={"also_viewed": []}),
         product("F", related={"also_viewed": ["Z"]}), product("G", related={"also_viewed": [None]}),
         product("H", related={"also_bought": ["B"]})],
        PRODUCT_SCHEMA,
    )
    got = {r.asin: (r.meanPriceAlsoViewed, r.countAlsoViewed) for r in links.related_product_features(df).collect()}
    assert got["A"] == (20.0, 5)
    assert got["E"] == (None, None) and got["F"] == (None, 1) and got["G"] == (None, 0) and got["H"] == (None, None)


def test_product_ratings_null_not_zero(spark):
    products = spark.createDataFrame([product("A"), product("B"), product("C")], PRODUCT_SCHEMA)
    revs = spark.createDataFrame(
        [review(asin="B", overall=None), review(asin="C", overall=4.0), review(asin="C", overall=float("nan")),
         review(asin="Z", overall=5.0)],
        REVIEW_SCHEMA,
    )
    got = {r.asin: (r.meanRating, r.countRating) for r in features.product_ratings(products, revs).collect()}
    assert got == {"A": (None, None), "B": (None, None), "C": (4.0, 1)}


def test_orphan_and_dangling_flags(spark):
    products = spark.createDataFrame([product("A", related={"also_viewed": ["A"]})], PRODUCT_SCHEMA)
    ok = spark.createDataFrame([review(asin="A"), review(asin=None)], REVIEW_SCHEMA)
    bad = spark.createDataFrame([review(asin="A"), review(asin="Z")], REVIEW_SCHEMA)
    assert audit.orphan_review_flag(ok, products).first().flag == 0
    assert tuple(audit.orphan_review_flag(bad, products).first()) == (1, 1)
    assert links.dangling_link_flag(products).first().flag == 0
    broken = spark.createDataFrame(
        [product("A", related={"also_viewed": ["A"], "also_bought": ["Q", "Q", None]})], PRODUCT_SCHEMA
    )
    assert tuple(links.dangling_link_flag(broken).first()) == (1, 2)
    assert len(links.dangling_related_links(broken).collect()) == 2


def test_degenerate_correlation_is_null(spark):
    products = spark.createDataFrame([product("A", price=5.0), product("B", price=5.0)], PRODUCT_SCHEMA)
    revs = spark.createDataFrame([review(asin="A", overall=1.0), review(asin="B", overall=4.0)], REVIEW_SCHEMA)
    assert audit.rating_price_correlation(revs, products).first().correlation is None
    single = spark.createDataFrame([review(asin="A", overall=1.0)], REVIEW_SCHEMA)
    assert audit.rating_price_correlation(single, products).first().correlation is None


def test_correlation_matches_numpy(spark):
    rng = np.random.default_rng(11)
    prices = {f"P{i}": float(rng.uniform(1, 100)) for i in range(40)}
    products = spark.createDataFrame([product(a, price=p) for a, p in prices.items()], PRODUCT_SCHEMA)
    pairs = [(f"P{int(rng.integers(0, 40))}", float(rng.integers(1, 6))) for _ in range(500)]
    revs = spark.createDataFrame([review(asin=a, overall=o) for a, o in pairs], REVIEW_SCHEMA)
    got = audit.rating_price_correlation(revs, products).first()
    expected = np.corrcoef([o for _, o in pairs], [prices[a] for a, _ in pairs])[0, 1]
    assert got.pairs == 500 and math.isclose(got.correlation, expected, rel_tol=1e-9)


def test_title_tokens_keep_empty_tokens(spark):
    from revlens.learn import words

    df = spark.createDataFrame([product("A", title="A  b "), product("B", title=""), product("C")], PRODUCT_SCHEMA)
    got = {r.asin: r.tokens for r in words.title_tokens(df).collect()}
    assert got == {"A": ["a", "", "b", ""], "B": [""]}


def test_dedupe_keeps_first_arrival_and_nan(spark):
    import datetime

    t1, t2 = datetime.datetime(2014, 1, 1), datetime.datetime(2014, 1, 5)
    base = ("U", "A", None, "[1, 2]", "txt", float("nan"), None, 1, "x", None)
    rows = [base[:-1] + (t2,), base[:-1] + (t1,), ("U", "A", None, "[1, 2]", "TXT", float("nan"), None, 1, "x", t1)]
    out = reviews.dedupe_reviews(spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()
    assert len(out) == 2
    assert {r.reviewText: r.loaded_at for r in out} == {"txt": t1, "TXT": t1}
    assert all(math.isnan(r.overall) for r in out)


def test_batch_function_sees_nulls_apart_from_nan(spark):
    from revlens.operators import batch

    df = spark.createDataFrame([("U", "A", 1.0), ("U", "A", None), ("U", "A", float("nan"))], "reviewerID string, asin string, overall double")
    out = batch.map_batches(df, batch.add_to_rating, "reviewerID string, asin string, overall double, new_rating double", a=1, b=0)
    got = sorted((r.new_rating for r in out.collect()), key=lambda v: (v is None, v is not None and math.isnan(v)))
    assert got[0] == 2.0 and math.isnan(got[1]) and got[2] is None
    assert batch.apply_per_value(df, "overall", lambda v: v * 2, "double", "twice").where(F.col("twice").isNull()).count() == 1


@pytest.mark.parametrize("values", [list(range(5001)), [3.0] * 2500 + [4.0] * 2500 + [9.0]])
def test_global_exact_quantiles_on_the_sketch_path(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    probs = [0.25, 0.5, 0.75]
    quantiles, moments = stats.exact_quantiles_global(df, "v", probs, accuracy=100)
    got = {r.quantile_index: r.quantile for r in quantiles.collect()}
    for i, e in enumerate(np.quantile(np.array(values, dtype=float), probs)):
        assert math.isclose(got[i], e, rel_tol=1e-12, abs_tol=1e-12)
    assert moments.first()["count"] == len(values)


def test_category_rating_summary_single_review_category(spark):
    products = spark.createDataFrame(
        [product("A", categories=[["Solo"]]), product("B", categories=[["Pair"]]), product("C", categories=[["Pair"]]),
         product("D", categories=[["Empty"]])],
        PRODUCT_SCHEMA,
    )
    revs = spark.createDataFrame(
        [review(asin="A", overall=4.0), review(asin="B", overall=2.0), review(asin="C", overall=4.0)], REVIEW_SCHEMA
    )
    got = {r.category: r for r in features.category_rating_summary(products, revs).collect()}
    assert (got["Solo"].review_count, got["Solo"].mean_rating, got["Solo"].rating_std) == (1, 4.0, None)
    assert got["Pair"].mean_rating == 3.0 and math.isclose(got["Pair"].rating_std, math.sqrt(2.0))
    assert (got["Empty"].review_count, got["Empty"].mean_rating, got["Empty"].rating_std) == (0, None, None)
