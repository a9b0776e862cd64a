"""Rating models: a repeatable keyed split, the mean-predictor baseline and regression trees.

Trees are fitted with Spark ML's DecisionTreeRegressor on the feature arrays
turned into vectors; fitting is distributed (per-partition histograms of 32
bins, merged per level). Always seeded, so fits repeat.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import fields

# Settings of the rating-model tasks: split seed, candidate thresholds per feature and the
# depths compared by the search; the tree seed is fixed so that fits repeat.
SPLIT_SEED = 42
MAX_BINS = 32
DEPTHS = (5, 7, 9, 12)
TREE_SEED = 7


def training_rows(examples: DataFrame) -> DataFrame:
    """Examples of the training split."""
    return examples.where(F.col("split") == "train")


def test_rows(examples: DataFrame) -> DataFrame:
    """Examples of the test split."""
    return examples.where(F.col("split") == "test")


def keyed_split(train: DataFrame, weights: Sequence[float] = (0.75, 0.25), seed: int = SPLIT_SEED) -> DataFrame:
    """(example_id, part): 'fit' or 'validation' by a hash of the id and the seed.

    Unlike a seeded random split, the assignment does not depend on the
    partitioning or the order rows are read in.
    """
    return train.select("example_id", split_part(weights, seed).alias("part"))


def split_part(weights: Sequence[float] = (0.75, 0.25), seed: int = SPLIT_SEED) -> Column:
    """'fit' or 'validation' of an example, as ``keyed_split`` assigns it."""
    fit_share = weights[0] / float(sum(weights))
    u = fields.unit_interval_hash(F.col("example_id"), seed=seed)
    return F.when(u < fit_share, F.lit("fit")).otherwise(F.lit("validation"))


def with_vectors(examples: DataFrame) -> DataFrame:
    """The feature array as an ML vector column for fitting."""
    return examples.withColumn("featureVector", array_to_vector("features"))


def fit_tree(train: DataFrame, depth: int, seed: int = TREE_SEED) -> DecisionTreeRegressionModel:
    """Fit a seeded variance regression tree of the given depth on rated rows."""
    tree = DecisionTreeRegressor(
        featuresCol="featureVector",
        labelCol="overall",
        maxDepth=depth,
        maxBins=MAX_BINS,
        minInstancesPerNode=1,
        impurity="variance",
        seed=seed,
    )
    return tree.fit(with_vectors(train.where(F.col("overall").isNotNull())))


def predict(model: DecisionTreeRegressionModel, examples: DataFrame) -> DataFrame:
    """Score examples with a fitted tree (adds ``prediction``)."""
    return model.transform(with_vectors(examples)).drop("featureVector")


def rmse(scored: DataFrame, label: str = "overall", prediction: str = "prediction") -> DataFrame:
    """One row: the root mean squared error over rows with both values."""
    err = F.col(label) - F.col(prediction)
    return scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def mean_predictor_rmse(examples: DataFrame) -> DataFrame:
    """Test error of always predicting the mean training rating (a scalar subquery)."""
    train_mean = training_rows(examples).select(F.avg("overall")).scalar()
    test = test_rows(examples).where(F.col("overall").isNotNull())
    err = F.col("overall") - train_mean
    return test.agg(
        F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(err * err)).alias("test_rmse")
    ).select(train_mean.alias("train_mean"), "test_rows", "test_rmse")


def rating_tree_predictions(examples: DataFrame, depth: int = 5) -> DataFrame:
    """(example_id, overall, prediction) for every test example from a tree fitted on all training rows."""
    model = fit_tree(training_rows(examples), depth)
    return predict(model, test_rows(examples)).select("example_id", "overall", "prediction")


def rating_model(examples: DataFrame, depth: int = 5) -> DataFrame:
    """One row: test_rmse of a depth-``depth`` tree fitted on all training rows."""
    scored = rating_tree_predictions(examples, depth)
    return rmse(scored).select(F.col("rmse").alias("test_rmse"))


def tree_depth_search(
    examples: DataFrame,
    depths: Sequence[int] = DEPTHS,
    seed: int = SPLIT_SEED,
    final_depth: int | None = None,
    parallelism: int = 4,
) -> DataFrame:
    """(depth, valid_rmse, chosen, test_rmse): pick the depth with the lowest validation error.

    Trees are fitted on the keyed 75% split and scored on the other 25%; the
    shallower depth wins ties, and its already-fitted model scores the test
    rows. ``final_depth`` forces the tested depth instead. The two split parts
    are cached for the fits and released afterwards. ``parallelism`` trees are
    fitted at once from separate threads, as Spark ML's tuners do; every fit is
    seeded, so the results do not depend on it.
    """
    train = training_rows(examples)
    labelled = train.withColumn("part", split_part(seed=seed))
    fit_part = labelled.where(F.col("part") == "fit").drop("part").cache()
    valid_part = labelled.where(F.col("part") == "validation").drop("part").cache()
    try:
        evaluator = RegressionEvaluator(labelCol="overall", predictionCol="prediction", metricName="rmse")

        def fit_and_score(depth: int):
            model = fit_tree(fit_part, depth)
            return depth, evaluator.evaluate(predict(model, valid_part)), model

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(fit_and_score, depths))
    finally:
        fit_part.unpersist()
        valid_part.unpersist()
    best = min(results, key=lambda r: (r[1], r[0]))
    chosen_depth = final_depth if final_depth is not None else best[0]
    chosen_model = next((m for d, _, m in results if d == chosen_depth), None)
    if chosen_model is None:
        chosen_model = fit_tree(train, chosen_depth)
    test_rmse = evaluator.evaluate(predict(chosen_model, test_rows(examples).where(F.col("overall").isNotNull())))
    spark = examples.sparkSession
    rows = [
        (int(d), float(v), d == chosen_depth, float(test_rmse) if d == chosen_depth else None)
        for d, v, _ in results
    ]
    return spark.createDataFrame(rows, "depth int, valid_rmse double, chosen boolean, test_rmse double")
