"""The Merkle manifest against a tree hashed level by level in memory, on rows made up for the tests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from revlens.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(level, fanout):
    """Root, and per leaf the (left, right) digests of each level."""
    proofs, places = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for leaf, place in enumerate(places):
            start = place - place % fanout
            proofs[leaf].append(("".join(level[start:place]), "".join(level[place + 1 : start + fanout])))
            places[leaf] = place // fanout
        level = [digest(*level[k : k + fanout]) for k in range(0, len(level), fanout)]
    return level[0], proofs


@pytest.mark.parametrize("fanout, block", [(2, 4), (3, 9), (2, 1 << 13)])
def test_proofs_equal_a_tree_in_memory(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", block)
    rng = random.Random(fanout)
    # one group holds most rows; others are small, empty text, null, or have repeated and null order values
    rows = [(k, "hot", f"text {k}") for k in range(150)] + [(rng.randrange(9), rng.choice(["b", "", None, "é"]), "é" * (k % 3)) for k in range(45)] + [(None, "b", None), (7, "single", "x"), (7, "b", "x"), (7, "b", "x")]
    docs = spark.createDataFrame(rows, "root int, tree string, text string").withColumn("leaf", manifest.row_digest("root", "text")).repartition(5)
    found = manifest.merkle_manifest(docs, "leaf", "tree", "root", fanout)

    framed = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    groups = {}
    for number, group, text in rows:
        groups.setdefault(group, []).append((number is not None, number or 0, digest(framed(number), framed(text))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {name: tree([leaf for *_, leaf in sorted(groups[name])], fanout) for name in names}
    root, above = tree([trees[name][0] for name in names], fanout)
    want = [(name, leaf, trees[name][0], root, proof + upper) for name, upper in zip(names, above) for (*_, leaf), proof in zip(sorted(groups[name]), trees[name][1])]

    got = [(r.row.tree, r.digest, r.tree_digest, r.root, [tuple(run) for run in r.proof]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    folded = found.select(manifest.fold_proof(F.col("digest"), F.col("proof")).alias("root"), manifest.proof_digest(F.col("proof")).alias("siblings")).collect()
    assert {r.root for r in folded} == {root}
    assert sorted(r.siblings for r in folded) == sorted(digest(*(side for run in proof for side in run)) for *_, proof in want)
    assert found.where(manifest.fold_proof(manifest.row_digest("row.root", F.lit("changed")), F.col("proof")) == F.col("root")).count() == 0


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None)], "id int, lang string").withColumn("leaf", manifest.row_digest("id"))
    only = manifest.merkle_manifest(docs, "leaf", "lang", "id").first()
    assert (only.root, only.tree_digest, only.proof) == (digest("1:1"), digest("1:1"), [])
    assert manifest.merkle_manifest(docs.limit(0), "leaf", "lang", "id").count() == 0
