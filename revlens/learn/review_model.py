"""A rating model from raw reviews and products: examples, out-of-fold features, tree and test error."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import fields
from revlens.learn import trees
from revlens.operators.reviews import dedupe_reviews, word_count
from revlens.operators.skew import lookup_join
from revlens.sources.sinks import write_table

TEST_SHARE = 0.25
#: Training examples are dealt into this many folds; ratings of an example's own fold are not used for it.
FOLDS = 5
#: Weight of the overall mean in a product's or category's mean, in ratings.
PRIOR_RATINGS = 5.0
#: Value of a feature that is not known; trees can split it off, as all others are at least 0.
UNKNOWN = -1.0


def rated_examples(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct rated reviews of catalogue products, with their ``fold``: -1 for test, else 0 to 4.

    The fold follows from what the review says apart from its rating, so it is the same on every
    run. Texts are reduced to their length here and travel no further.
    """
    distinct = dedupe_reviews(reviews).withColumn("overall", fields.nan_to_null("overall")).where("overall IS NOT NULL AND asin IS NOT NULL")
    said = [F.col(c) for c in reviews.columns if c not in ("overall", "loaded_at")]
    draw = fields.unit_interval_hash(*said, seed=trees.SPLIT_SEED)
    fold = F.when(draw < TEST_SHARE, -1).otherwise(F.floor((draw - TEST_SHARE) / (1 - TEST_SHARE) * FOLDS)).cast("int")
    helpful, total = fields.votes("helpful")
    own = [
        F.try_divide(helpful.cast("double"), total).alias("helpful_share"), total.cast("double").alias("votes"),
        fields.review_year("reviewTime").cast("double").alias("year"),
        word_count("reviewText").cast("double").alias("review_words"), word_count("summary").cast("double").alias("summary_words"),
    ]
    rated = distinct.select("asin", "overall", fold.alias("fold"), F.array(*own).alias("own"))
    return lookup_join(rated, product_facts(products), "asin").where("facts IS NOT NULL")


def product_facts(products: DataFrame) -> DataFrame:
    """(asin, category, facts): one row per product id with the catalogue's numbers; repeated ids take the largest."""
    rank = fields.first_map_entry("salesRank")["value"].cast("double")
    links = F.aggregate(F.map_values("related"), F.lit(0.0), lambda n, listed: n + F.coalesce(F.array_size(listed), F.lit(0)))
    facts = F.array(fields.nan_to_null("price"), rank, links, F.length("title").cast("double"))
    return products.where("asin IS NOT NULL").groupBy("asin").agg(F.max(fields.top_category()).alias("category"), F.max(facts).alias("facts"))


def rating_sums(examples: DataFrame, key: str) -> DataFrame:
    """(key, sums): number and sum of training ratings per fold."""
    by_fold = [F.struct(F.count_if(F.col("fold") == k).alias("n"), F.sum(F.when(F.col("fold") == k, F.col("overall")).otherwise(0.0)).alias("total")) for k in range(FOLDS)]
    return examples.where("fold >= 0").groupBy(key).agg(F.array(*by_fold).alias(f"{key} sums"))


def other_folds(sums: Column, fold: Column) -> tuple[Column, Column]:
    """Number and sum of the training ratings outside ``fold``."""
    parts = [F.when(fold == k, F.lit(0.0)).otherwise(F.coalesce(sums[k][name].cast("double"), F.lit(0.0))) for name in ("n", "total") for k in range(FOLDS)]
    add = lambda own: reduce(lambda a, b: a + b, own)
    return add(parts[:FOLDS]), add(parts[FOLDS:])


def with_features(examples: DataFrame) -> DataFrame:
    """(fold, overall, features): mean ratings of the product and its category from other folds, and plain facts.

    A test example sees all training ratings; a training example only those of the other folds.
    Means are drawn towards the mean over all products, which leaves the own fold out as well.
    """
    joined = examples
    for key in ("asin", "category"):
        joined = lookup_join(joined, rating_sums(examples, key), key)
    everything = examples.withColumn("all", F.lit(1)).transform(rating_sums, "all").select("all sums").scalar()
    n, total = other_folds(everything, F.col("fold"))
    overall_mean = F.coalesce(F.try_divide(total, n), F.lit(0.0))
    features = []
    for key in ("asin", "category"):
        n, total = other_folds(F.col(f"{key} sums"), F.col("fold"))
        features += [(total + PRIOR_RATINGS * overall_mean) / (n + PRIOR_RATINGS), n]
    known = F.transform(F.concat("facts", "own"), lambda x: F.coalesce(x, F.lit(UNKNOWN)))
    return joined.select("fold", "overall", F.concat(F.array(*features), known).alias("features"))


def review_rating_model(reviews: DataFrame, products: DataFrame, output: str, depth: int = 5) -> DataFrame:
    """One row: numbers of examples, test error of the mean training rating and of a regression tree.

    The examples are written to ``output``, because fitting reads them once per level. An error is null
    where there is no training or no test example.
    """
    examples = write_table(rated_examples(reviews, products), f"{output}/rated")
    examples = write_table(with_features(examples), f"{output}/examples")
    train, test = examples.where("fold >= 0"), examples.where("fold < 0")
    scored = trees.predict(trees.fit_tree(train, depth), test) if train.head(1) else test.withColumn("prediction", F.lit(None).cast("double"))
    mean = train.select(F.avg("overall")).scalar()
    error = lambda guess: F.sqrt(F.avg(F.pow(F.col("overall") - guess, 2)))
    n = train.select(F.count(F.lit(1))).scalar()
    result = scored.agg(F.count(F.lit(1)).alias("test_rows"), error(mean).alias("baseline_rmse"), error(F.col("prediction")).alias("test_rmse"))
    return result.select((n + F.col("test_rows")).alias("example_rows"), n.alias("train_rows"), "test_rows", "baseline_rmse", "test_rmse")
