"""Top-category encoding: frequency index, one-hot vectors and a PCA projection, as one pipeline.

The category vocabulary is small (tens of names), so the fitted index, the
K x K covariance behind PCA and the mean vectors are all bounded by K.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PCA, OneHotEncoder, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.functions import fields

PCA_COMPONENTS = 15


def categorized(products: DataFrame) -> DataFrame:
    """(asin, category) for products whose top category is non-null and non-empty."""
    return products.select("asin", fields.top_category("categories").alias("category")).where(
        F.col("category").isNotNull()
    )


def category_index(products: DataFrame) -> DataFrame:
    """(category, product_count, category_index): 0-based, most frequent first, ties by name."""
    counts = categorized(products).groupBy("category").agg(F.count(F.lit(1)).alias("product_count"))
    order = Window.orderBy(F.col("product_count").desc(), F.col("category").asc())
    return counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))


def fit_category_embedding(cats: DataFrame, k: int = PCA_COMPONENTS) -> PipelineModel | None:
    """Fit index -> one-hot (no category dropped) -> PCA(min(k, K)) as one pipeline; None without categories."""
    n_categories = cats.select(F.count_distinct("category")).first()[0]
    if n_categories == 0:
        return None
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="categoryIndex", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCol="categoryIndex", outputCol="categoryOneHot", dropLast=False),
        PCA(k=min(k, n_categories), inputCol="categoryOneHot", outputCol="categoryPCA"),
    ])
    return pipeline.fit(cats)


def category_embedding(products: DataFrame, k: int = PCA_COMPONENTS) -> DataFrame:
    """Per product: category, its index, one-hot and PCA vectors (as arrays); no rows without categories."""
    cats = categorized(products)
    model = fit_category_embedding(cats, k)
    if model is None:
        vectors = "categoryIndex int, categoryOneHot array<double>, categoryPCA array<double>"
        return products.sparkSession.createDataFrame([], f"asin string, category string, {vectors}")
    return model.transform(cats).select(
        "asin",
        "category",
        F.col("categoryIndex").cast("int").alias("categoryIndex"),
        vector_to_array("categoryOneHot").alias("categoryOneHot"),
        vector_to_array("categoryPCA").alias("categoryPCA"),
    )


def category_embedding_stats(products: DataFrame, k: int = PCA_COMPONENTS) -> DataFrame:
    """count_total and the mean one-hot and PCA vectors; 0 and empty arrays without categories."""
    return embedding_stats(category_embedding(products, k))


def embedding_stats(encoded: DataFrame) -> DataFrame:
    """count_total and the element-wise means of an encoded table's one-hot and PCA arrays."""
    if encoded.isEmpty():  # the summarizer has no mean of no rows
        means = "meanVector_categoryOneHot array<double>, meanVector_categoryPCA array<double>"
        return encoded.sparkSession.createDataFrame([(0, [], [])], f"count_total bigint, {means}")
    stats = encoded.select(
        F.count(F.lit(1)).alias("count_total"),
        Summarizer.mean(array_to_vector("categoryOneHot")).alias("one_hot"),
        Summarizer.mean(array_to_vector("categoryPCA")).alias("pca"),
    )
    return stats.select(
        "count_total",
        vector_to_array("one_hot").alias("meanVector_categoryOneHot"),
        vector_to_array("pca").alias("meanVector_categoryPCA"),
    )


def category_one_hot_means(products: DataFrame) -> DataFrame:
    """(position, category, mean): the mean one-hot vector, i.e. each category's share."""
    index = category_index(products)
    total = categorized(products).select(F.count(F.lit(1))).scalar()
    return index.select(
        F.col("category_index").alias("position"),
        "category",
        F.try_divide(F.col("product_count"), total).alias("mean"),
    )


def category_pca_variance(products: DataFrame, k: int = PCA_COMPONENTS) -> DataFrame:
    """(component, eigenvalue, explained_ratio) of the one-hot covariance (divisor n - 1).

    With category shares p the covariance is (diag(p) - p p') n / (n - 1), so one
    count per category gives all of it. The ratio is null where nothing varies.
    """
    counts = [r.product_count for r in category_index(products).collect()]  # one row per category
    n, found = sum(counts), []
    if n >= 2:
        p = np.array(counts) / n
        values = np.linalg.eigvalsh((np.diag(p) - np.outer(p, p)) * n / (n - 1))[::-1][:k]
        total = (1 - p @ p) * n / (n - 1) if len(p) > 1 else 0.0
        found = [(j, max(0.0, float(v)), max(0.0, float(v / total)) if total else None) for j, v in enumerate(values, 1)]
    return products.sparkSession.createDataFrame(found, "component int, eigenvalue double, explained_ratio double")
