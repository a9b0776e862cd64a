"""Title tokens, the frequent-token vocabulary, Word2Vec vectors and nearest words.

Word2Vec keeps its vocabulary times the vector size on the driver; the minimum
count bounds the vocabulary to at most (total tokens / min_count) words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.functions import fields

# Word2Vec settings of the title-vector task.
VECTOR_SIZE = 16
MIN_COUNT = 100
SEED = 102
WINDOW_SIZE = 5
MAX_ITER = 1
STEP_SIZE = 0.025
# Probe words of the synonym task.
SYNONYM_PROBES = ("piano", "rice", "laptop")


def title_tokens(products: DataFrame) -> DataFrame:
    """(asin, tokens) for every product with a title: lower-cased, split at single spaces."""
    return products.where(F.col("title").isNotNull()).select(
        "asin", fields.title_tokens("title").alias("tokens")
    )


def title_vocabulary(tokens: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(token, occurrences) for tokens seen at least ``min_count`` times, empty tokens included."""
    return (
        tokens.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= min_count)
    )


def train_word_vectors(
    tokens: DataFrame,
    vector_size: int = VECTOR_SIZE,
    min_count: int = MIN_COUNT,
    seed: int = SEED,
    num_partitions: int | None = None,
    window_size: int = WINDOW_SIZE,
    max_iter: int = MAX_ITER,
    step_size: float = STEP_SIZE,
) -> Word2VecModel:
    """Fit Word2Vec on the token lists.

    Training runs on ``num_partitions`` partitions, by default as many as the
    titles are read in, so it grows with them. More than one give slightly
    different vectors on each fit despite the seed; pass 1 for vectors that
    repeat exactly.
    """
    w2v = Word2Vec(
        vectorSize=vector_size,
        minCount=min_count,
        seed=seed,
        numPartitions=num_partitions or max(1, tokens.rdd.getNumPartitions()),
        windowSize=window_size,
        maxIter=max_iter,
        stepSize=step_size,
        inputCol="tokens",
        outputCol="titleVector",
    )
    return w2v.fit(tokens.select("tokens"))


def has_vocabulary(tokens: DataFrame, min_count: int = MIN_COUNT) -> bool:
    """True if some token occurs at least ``min_count`` times (Word2Vec cannot fit otherwise)."""
    return title_vocabulary(tokens, min_count).limit(1).count() > 0


VECTORS_SCHEMA = "word string, vector array<double>"


def learned_vectors(tokens: DataFrame, **settings) -> tuple[DataFrame, int]:
    """(word, vector) rows and the vector width; no rows when the vocabulary is empty."""
    min_count = settings.get("min_count", MIN_COUNT)
    if not has_vocabulary(tokens, min_count):
        return tokens.sparkSession.createDataFrame([], VECTORS_SCHEMA), settings.get("vector_size", VECTOR_SIZE)
    model = train_word_vectors(tokens, **settings)
    return word_vectors(model), model.getVectorSize()


def title_synonyms(products: DataFrame, probes: Sequence[str] = SYNONYM_PROBES, k: int = 10, **settings) -> DataFrame:
    """The k nearest title words of each probe, from vectors learned on the titles."""
    vectors, dim = learned_vectors(title_tokens(products), **settings)
    # with an empty vocabulary no probe has a vector, so no rows come out
    return nearest_words(vectors, probes, k, dim)


def word_vectors(model: Word2VecModel) -> DataFrame:
    """(word, vector) with the vector as an array of doubles."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def _cosine(a, b, dim: int):
    """Cosine of two arrays of width ``dim``, written out element by element."""
    dot = sum((F.get(a, i) * F.get(b, i) for i in range(dim)), F.lit(0.0))
    norm_a = F.sqrt(sum((F.get(a, i) * F.get(a, i) for i in range(dim)), F.lit(0.0)))
    norm_b = F.sqrt(sum((F.get(b, i) * F.get(b, i) for i in range(dim)), F.lit(0.0)))
    return F.try_divide(dot, norm_a * norm_b)


def nearest_words(vectors: DataFrame, probes: Sequence[str], k: int = 10, dim: int = VECTOR_SIZE) -> DataFrame:
    """(probe, rank, word, similarity): the k words most cosine-similar to each probe.

    Each probe's vector is a scalar subquery, so the vocabulary is scanned once
    per probe with no join; the top k per probe is a window limit. A probe
    outside the vocabulary gives no rows; the probe itself is never listed.
    """
    parts = []
    for probe in probes:
        probe_vector = vectors.where(F.col("word") == probe).select("vector").scalar()
        parts.append(
            vectors.where((F.col("word") != probe) & probe_vector.isNotNull()).select(
                F.lit(probe).alias("probe"),
                F.col("word"),
                _cosine(F.col("vector"), probe_vector, dim).alias("similarity"),
            )
        )
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    order = Window.partitionBy("probe").orderBy(F.col("similarity").desc(), F.col("word").asc())
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("probe", "rank", "word", "similarity")
