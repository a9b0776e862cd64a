"""The rating model built from raw reviews: no example may see its own rating or a test rating."""

import math
import os

import pytest
from pyspark.sql import functions as F

from revlens.learn import review_model
from revlens.sources import tables
from tests.conftest import data_root


def shop(spark, folder="sf0.01"):
    root = os.path.join(data_root(), folder)
    return tables.reviews(spark, root), tables.products(spark, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_examples_are_the_distinct_rated_reviews_of_known_products(spark, tmp_path, folder):
    reviews, products = shop(spark, folder)
    r = review_model.review_rating_model(reviews.repartition(5), products, str(tmp_path)).first()
    distinct = reviews.drop("loaded_at").distinct().where("overall IS NOT NULL AND NOT isnan(overall)")
    assert r.example_rows == distinct.join(products.select("asin").distinct(), "asin", "left_semi").count()
    assert r.train_rows + r.test_rows == r.example_rows
    assert abs(r.test_rows - 0.25 * r.example_rows) <= 3 * math.sqrt(0.1875 * r.example_rows) + 1
    assert 0 < r.test_rmse < 1.1 * r.baseline_rmse


def test_features_use_only_training_ratings_of_other_folds(spark):
    rows = [("a", "x", 5.0, 0), ("a", "x", 1.0, 1), ("a", "x", 3.0, 1), ("a", "x", 2.0, -1), ("b", "x", 4.0, 2), ("b", None, 1.0, 0)]
    examples = spark.createDataFrame(rows, "asin string, category string, overall double, fold int").withColumns({"facts": F.array(F.lit(None).cast("double")), "own": F.array(F.lit(7.0))})
    found = review_model.with_features(examples).collect()

    def expected(asin, category, fold):
        seen = [r for r in rows if r[3] >= 0 and r[3] != fold]
        mean = sum(r[2] for r in seen) / len(seen)
        out = []
        for own in ([r[2] for r in seen if r[0] == asin], [r[2] for r in seen if category and r[1] == category]):
            out += [(sum(own) + 5 * mean) / (len(own) + 5), len(own)]
        return (*out, -1.0, 7.0)

    got = sorted((r.fold, r.overall, *(round(x, 9) for x in r.features)) for r in found)
    assert got == sorted((fold, overall, *(round(x, 9) for x in expected(asin, category, fold))) for asin, category, overall, fold in rows)


def test_test_ratings_change_no_feature(spark):
    reviews, products = shop(spark)
    rated = review_model.rated_examples(reviews, products)
    changed = rated.withColumn("overall", F.when(F.col("fold") < 0, 1.0).otherwise(F.col("overall")))
    features = lambda examples: sorted(map(repr, review_model.with_features(examples).select("fold", "features").collect()))
    assert features(rated) == features(changed)


def test_unrelated_ratings_are_not_predicted(spark, tmp_path):
    reviews, products = shop(spark, "sf0.1")
    noise = reviews.dropDuplicates([c for c in reviews.columns if c not in ("overall", "loaded_at")]).withColumn("overall", 1.0 + F.pmod(F.xxhash64("reviewText", "asin", "reviewerID", "summary", "unixReviewTime"), F.lit(5)))
    r = review_model.review_rating_model(noise, products, str(tmp_path)).first()
    assert r.test_rmse > 0.99 * r.baseline_rmse


def test_no_reviews_give_no_errors(spark, tmp_path):
    reviews, products = shop(spark)
    assert tuple(review_model.review_rating_model(reviews.limit(0), products, str(tmp_path)).first()) == (0, 0, 0, None, None)
