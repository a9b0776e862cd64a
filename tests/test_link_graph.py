"""The related-product graph: ranks against a dense solution, recommendations on a small made-up shop."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from revlens.operators import link_graph


def dense_ranks(products, damping=0.85):
    """PageRank from the linear equations of the whole graph."""
    ids = sorted({asin for asin, _ in products})
    links = {asin: set() for asin in ids}
    for asin, related in products:
        links[asin] |= {t for listed in (related or {}).values() for t in listed or [] if t in links and t != asin}
    n, at = len(ids), {asin: k for k, asin in enumerate(ids)}
    moves = np.zeros((n, n))
    for asin, targets in links.items():
        for t in targets or ids:
            moves[at[t], at[asin]] = 1 / len(targets or ids)
    ranks = np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))
    return {asin: (sum(asin in t for t in links.values()), ranks[at[asin]]) for asin in ids}


SHAPES = {
    # dead ends, a chain, a ring that keeps its weight, links to unknown products, to itself and repeated ones
    "odd": [("a", {"x": ["b", "b", None, "nowhere", "a"], "y": ["b", "c"]}), ("b", None), ("c", {"x": ["d"]}), ("d", {"x": ["e"]}), ("e", {}), ("r1", {"x": ["r2"]}), ("r2", {"x": ["r1"]}), ("a", {"x": ["e"]})],
    "no links": [("a", None), ("b", {"x": []})],
    "star": [(f"s{k}", {"x": ["hub"]}) for k in range(50)] + [("hub", {"x": ["s0"]})],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_ranks_solve_the_equations(spark, tmp_path, shape):
    products = spark.createDataFrame(SHAPES[shape], "asin string, related map<string,array<string>>")
    want = dense_ranks(SHAPES[shape])
    found = {r.asin: (r.in_links, r.link_rank) for r in link_graph.link_rank(products, str(tmp_path)).collect()}
    assert found.keys() == want.keys()
    for asin, (in_links, rank) in want.items():
        assert found[asin] == (in_links, pytest.approx(rank, rel=1e-3))


def test_repeated_links_are_dropped_without_a_shuffle_of_their_own(spark):
    products = spark.createDataFrame(SHAPES["odd"] + [("a", {"z": ["c"]}), (None, {"x": ["a"]})], "asin string, related map<string,array<string>>")
    for hot_rows in (1, 1_000_000):
        links = link_graph.catalog_links(products, hot_rows)
        found = {r.asin: sorted(r.targets) for r in links.collect()}
        assert found == {"a": ["b", "c", "e"], "b": [], "c": ["d"], "d": ["e"], "e": [], "r1": ["r2"], "r2": ["r1"]}
        assert not re.search(r"hashpartitioning\(asin#\d+, target#", links._jdf.queryExecution().executedPlan().toString())


def test_recommendations_skip_reviewed_products_and_count_likes_once(spark):
    products = spark.createDataFrame(
        [("p1", {"x": ["p3", "p4", "p3"], "y": ["p3", "gone"]}), ("p2", {"x": ["p3", "p5", None]}), ("p3", None), ("p4", None), ("p5", {"x": ["p1"]})],
        "asin string, related map<string,array<string>>",
    )
    reviews = spark.createDataFrame(
        [("ann", "p1", 5.0), ("ann", "p1", 5.0), ("ann", "p2", 4.0), ("ann", "p5", 1.0), ("bob", "p1", float("nan")), ("bob", "p2", 3.9), ("eve", "p1", 2.0), ("eve", "p1", 4.0), (None, "p1", 5.0), ("eve", None, 5.0), ("eve", "gone", 5.0)],
        "reviewerID string, asin string, overall double",
    )
    for hot_rows in (1, 1_000_000):
        found = link_graph.recommend_products(reviews, products, k=2, hot_rows=hot_rows)
        assert sorted(map(tuple, found.collect())) == [("ann", 1, "p3", 2), ("ann", 2, "p4", 1), ("eve", 1, "p3", 1), ("eve", 2, "p4", 1)]


@pytest.mark.parametrize("hot_rows", [100, 1_000_000])
def test_busy_reviewers_get_the_same_recommendations(spark, hot_rows):
    """Compared with counting one by one, where a reviewer likes half of all products; some ids are missing or repeated."""
    draw = random.Random(3)
    ids = [f"p{k}" for k in range(60)]
    products = [(asin, {"x": draw.sample(ids, 5) + [None, "gone"], "y": draw.sample(ids, 3)} if draw.random() < 0.9 else None) for asin in ids + ids[:9]]
    reviews = [(draw.choice(["busy", "busy", "ann", "bob", "eve", None]), draw.choice([*ids, "gone", None]), draw.choice([1.0, 4.0, 5.0, float("nan"), None])) for _ in range(120)]

    links = {asin: set() for asin in ids}
    for asin, related in products:
        links[asin] |= {t for listed in (related or {}).values() for t in listed if t in links and t != asin}
    want = []
    for who in {r for r, *_ in reviews} - {None}:
        seen = {asin for r, asin, _ in reviews if r == who}
        liked = {asin for r, asin, stars in reviews if r == who and stars is not None and stars >= 4}
        score = Counter(t for asin in liked for t in links.get(asin, ()) if t not in seen)
        want += [(who, rank, asin, score[asin]) for rank, asin in enumerate(sorted(score, key=lambda a: (-score[a], a))[:10], 1)]
    found = link_graph.recommend_products(
        spark.createDataFrame(reviews, "reviewerID string, asin string, overall double"),
        spark.createDataFrame(products, "asin string, related map<string,array<string>>"), hot_rows=hot_rows,
    )
    assert sorted(map(tuple, found.collect())) == sorted(want)
