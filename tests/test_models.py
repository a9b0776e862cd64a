"""Learned outputs: checks that hold for any correct fit (splits, trees, encodings, word vectors)."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from revlens.learn import categories, trees, words
from revlens.sources import tables
from tests.conftest import data_root


def examples(spark, folder="sf0.01"):
    return tables.rating_examples(spark, os.path.join(data_root(), folder))


def test_keyed_split_ignores_partitioning_and_meets_the_bound(spark):
    train = trees.training_rows(examples(spark, "sf0.1"))
    one = {r.example_id: r.part for r in trees.keyed_split(train.repartition(1)).collect()}
    many = {r.example_id: r.part for r in trees.keyed_split(train.repartition(7).orderBy(F.rand(1))).collect()}
    assert one == many
    n = len(one)
    v = sum(1 for p in one.values() if p == "validation")
    assert abs(v - 0.25 * n) <= 3 * math.sqrt(0.1875 * n) + 1
    assert n == train.count()


def test_tree_beats_the_mean_predictor(spark):
    ex = examples(spark)
    baseline = trees.mean_predictor_rmse(ex).first().test_rmse
    predictions = trees.rating_tree_predictions(ex).collect()
    labels = [r.overall for r in trees.training_rows(ex).collect()]
    assert len(predictions) == trees.test_rows(ex).count()
    assert all(min(labels) <= p.prediction <= max(labels) for p in predictions)
    assert len({p.prediction for p in predictions}) <= 32
    model_rmse = trees.rating_model(ex).first().test_rmse
    assert 0 < model_rmse < baseline


def test_depth_search_picks_the_lowest_validation_error(spark):
    rows = trees.tree_depth_search(examples(spark)).collect()
    assert [r.depth for r in sorted(rows, key=lambda r: r.depth)] == [5, 7, 9, 12]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    assert chosen[0].valid_rmse == min(r.valid_rmse for r in rows)
    assert chosen[0].test_rmse is not None and all(r.test_rmse is None for r in rows if not r.chosen)


def _shares(spark, folder):
    products = tables.products(spark, os.path.join(data_root(), folder))
    index = categories.category_index(products).orderBy("category_index").collect()
    counts = np.array([r.product_count for r in index], dtype=float)
    return products, index, counts


def test_one_hot_means_are_category_shares(spark):
    products, index, counts = _shares(spark, "sf0.01")
    means = categories.category_one_hot_means(products).orderBy("position").collect()
    assert [m.category for m in means] == [r.category for r in index]
    assert np.allclose([m.mean for m in means], counts / counts.sum())
    stats = categories.category_embedding_stats(products).first()
    assert stats.count_total == counts.sum()
    assert np.allclose(stats.meanVector_categoryOneHot, counts / counts.sum())


def test_pca_matches_the_covariance_eigenvalues(spark):
    products, _, counts = _shares(spark, "sf0.01")
    n = counts.sum()
    p = counts / n
    cov = (np.diag(p) - np.outer(p, p)) * n / (n - 1)
    eig_values, eig_vectors = np.linalg.eigh(cov)
    order = np.argsort(eig_values)[::-1]
    eig_values, eig_vectors = eig_values[order], eig_vectors[:, order]
    k = min(15, len(p))
    rows = categories.category_pca_variance(products).orderBy("component").collect()
    assert [r.component for r in rows] == list(range(1, k + 1))
    assert np.allclose([r.eigenvalue for r in rows], eig_values[:k], atol=1e-9)
    assert np.allclose([r.explained_ratio for r in rows], eig_values[:k] / np.trace(cov), atol=1e-9)
    pca_mean = np.array(categories.category_embedding_stats(products).first().meanVector_categoryPCA)
    expected = eig_vectors[:, :k].T @ p
    gaps = np.abs(np.diff(eig_values))
    for j in range(k):
        unique = (j == 0 or gaps[j - 1] > 1e-9) and gaps[j] > 1e-9
        if unique:
            assert math.isclose(abs(pca_mean[j]), abs(expected[j]), abs_tol=1e-6)


def test_category_embedding_rows(spark):
    products = tables.products(spark, os.path.join(data_root(), "sf0.01"))
    rows = categories.category_embedding(products).collect()
    assert len(rows) == categories.categorized(products).count()
    assert all(sum(r.categoryOneHot) == 1.0 and r.categoryOneHot[r.categoryIndex] == 1.0 for r in rows)
    assert all(len(r.categoryPCA) == 15 for r in rows)


def test_word_vectors_and_synonyms(spark):
    products = tables.products(spark, os.path.join(data_root(), "sf0.1"))
    tokens = words.title_tokens(products)
    vocabulary = {r.token for r in words.title_vocabulary(tokens).collect()}
    assert vocabulary
    vectors, dim = words.learned_vectors(tokens)
    got = {r.word: r.vector for r in vectors.collect()}
    assert set(got) == vocabulary and dim == 16
    assert all(len(v) == 16 and all(math.isfinite(x) for x in v) for v in got.values())
    synonyms = words.nearest_words(vectors, words.SYNONYM_PROBES, 10, dim).collect()
    for probe in words.SYNONYM_PROBES:
        listed = sorted((r for r in synonyms if r.probe == probe), key=lambda r: r.rank)
        if probe not in got:
            assert not listed
            continue
        assert [r.rank for r in listed] == list(range(1, min(10, len(got) - 1) + 1))
        assert all(r.word != probe for r in listed)
        sims = [r.similarity for r in listed]
        assert sims == sorted(sims, reverse=True)
        a = np.array(got[probe])
        for r in listed:
            b = np.array(got[r.word])
            assert math.isclose(r.similarity, a @ b / (np.linalg.norm(a) * np.linalg.norm(b)), rel_tol=1e-9)
        others = [w for w in got if w != probe]
        best = max(a @ np.array(got[w]) / (np.linalg.norm(a) * np.linalg.norm(got[w])) for w in others)
        assert math.isclose(sims[0], best, rel_tol=1e-9)


def test_empty_vocabulary_gives_no_rows(spark):
    products = tables.products(spark, os.path.join(data_root(), "sf0.001"))
    vectors, _ = words.learned_vectors(words.title_tokens(products))
    assert vectors.count() == 0
    assert words.title_synonyms(products).count() == 0


def _catalogue(spark, n):
    """Made-up products that all share one top category."""
    row = [(f"B{i:09d}", [["Books"]]) for i in range(n)]
    return spark.createDataFrame(row, "asin string, categories array<array<string>>")


def test_no_category_gives_defined_results(spark):
    products = _catalogue(spark, 0)
    stats = categories.category_embedding_stats(products).first()
    assert (stats.count_total, stats.meanVector_categoryOneHot, stats.meanVector_categoryPCA) == (0, [], [])
    assert categories.category_embedding(products).count() == 0
    assert categories.category_pca_variance(products).count() == 0


def test_one_category_does_not_vary(spark):
    row = categories.category_pca_variance(_catalogue(spark, 5)).collect()
    assert [tuple(r) for r in row] == [(1, 0.0, None)]
