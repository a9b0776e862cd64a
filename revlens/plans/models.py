"""Model queries: title word vectors and synonyms, category encodings, rating trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.learn import categories, review_model, trees, words
from revlens.session import run_dir
from revlens.sources import tables


def title_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased title tokens per product, split at single spaces."""
    return words.title_tokens(tables.products(spark, root))


def title_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Title tokens occurring at least 100 times, with their counts."""
    return words.title_vocabulary(words.title_tokens(tables.products(spark, root)))


TITLE_VOCABULARY_SQL = """SELECT token, count(*) AS occurrences
FROM (SELECT unnest(string_split(lower(title), ' ')) AS token FROM products WHERE title IS NOT NULL)
GROUP BY token HAVING count(*) >= 100"""


def title_word_vectors(spark: SparkSession, root: str) -> DataFrame:
    """16-dimensional Word2Vec vectors of the title vocabulary."""
    vectors, _ = words.learned_vectors(words.title_tokens(tables.products(spark, root)))
    return vectors


def title_synonyms(spark: SparkSession, root: str) -> DataFrame:
    """The ten title words nearest to each probe word."""
    return words.title_synonyms(tables.products(spark, root), words.SYNONYM_PROBES, k=10)


def title_synonyms_stats(spark: SparkSession, root: str) -> DataFrame:
    """Number of products and size of the title vocabulary."""
    products = tables.products(spark, root)
    vocabulary = words.title_vocabulary(words.title_tokens(products))
    return products.agg(F.count(F.lit(1)).alias("count_total")).select(
        "count_total", vocabulary.select(F.count(F.lit(1))).scalar().alias("size_vocabulary")
    )


TITLE_SYNONYMS_STATS_SQL = f"""SELECT (SELECT count(*) FROM products) AS count_total,
  (SELECT count(*) FROM ({TITLE_VOCABULARY_SQL})) AS size_vocabulary"""


def category_index(spark: SparkSession, root: str) -> DataFrame:
    """Top categories numbered by frequency, then name."""
    return categories.category_index(tables.products(spark, root))


_CATEGORY_COUNTS = """counts AS (
  SELECT category, count(*) AS product_count FROM (SELECT nullif(categories[1][1], '') AS category FROM products)
  WHERE category IS NOT NULL GROUP BY category
)"""

CATEGORY_INDEX_SQL = f"""WITH {_CATEGORY_COUNTS}
SELECT category, product_count,
  CAST(row_number() OVER (ORDER BY product_count DESC, category) - 1 AS INTEGER) AS category_index FROM counts"""


def category_one_hot_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the one-hot category vectors: each category's share."""
    return categories.category_one_hot_means(tables.products(spark, root))


CATEGORY_ONE_HOT_MEANS_SQL = f"""WITH {_CATEGORY_COUNTS}
SELECT CAST(row_number() OVER (ORDER BY product_count DESC, category) - 1 AS INTEGER) AS position, category,
  product_count / sum(product_count) OVER () AS mean FROM counts"""


def category_pca_variance(spark: SparkSession, root: str) -> DataFrame:
    """Eigenvalue and explained share of each leading principal component."""
    return categories.category_pca_variance(tables.products(spark, root))


def category_embedding(spark: SparkSession, root: str) -> DataFrame:
    """Index, one-hot and PCA vectors of each product's top category."""
    return categories.category_embedding(tables.products(spark, root))


def category_embedding_stats(spark: SparkSession, root: str) -> DataFrame:
    """Row count and the mean one-hot and PCA vectors."""
    return categories.category_embedding_stats(tables.products(spark, root))


def feature_vector_means(spark: SparkSession, root: str) -> DataFrame:
    """Element-wise mean of the feature arrays per split, with the count of non-null values."""
    examples = tables.rating_examples(spark, root)
    return (
        examples.select("split", F.posexplode("features").alias("position", "value"))
        .groupBy("split", "position")
        .agg(F.avg("value").alias("mean"), F.count("value").alias("examples"))
    )


FEATURE_VECTOR_MEANS_SQL = """SELECT split, CAST(pos - 1 AS INTEGER) AS position, avg(features[pos]) AS mean,
  count(features[pos]) AS examples
FROM (SELECT split, features, unnest(range(1, len(features) + 1)) AS pos FROM rating_examples)
GROUP BY split, pos"""


def keyed_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 75/25 fit/validation assignment of the training examples."""
    return trees.keyed_split(trees.training_rows(tables.rating_examples(spark, root)))


def mean_predictor_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Test error of predicting every rating with the training mean."""
    return trees.mean_predictor_rmse(tables.rating_examples(spark, root))


MEAN_PREDICTOR_RMSE_SQL = """WITH m AS (SELECT avg(overall) AS train_mean FROM rating_examples WHERE split = 'train')
SELECT m.train_mean, count(*) AS test_rows, sqrt(avg((overall - m.train_mean) * (overall - m.train_mean))) AS test_rmse
FROM rating_examples, m WHERE split = 'test' AND overall IS NOT NULL GROUP BY m.train_mean"""


def rating_tree_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Depth-5 regression-tree predictions for the test examples."""
    return trees.rating_tree_predictions(tables.rating_examples(spark, root), depth=5)


def rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Test error of a depth-5 regression tree fitted on all training examples."""
    return trees.rating_model(tables.rating_examples(spark, root), depth=5)


def tree_depth_search(spark: SparkSession, root: str) -> DataFrame:
    """Validation error per tree depth, the chosen depth and its test error."""
    return trees.tree_depth_search(tables.rating_examples(spark, root))


def review_rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Test error of a rating tree built from raw reviews and the catalogue."""
    return review_model.review_rating_model(tables.reviews(spark, root), tables.products(spark, root), run_dir(spark, "review_rating_model"))
