"""Formatting reply trees and repairing turns, against brute force. All messages are made up for the tests."""

import random
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from revlens.llm import chat, turn_repair

# thread, message, parent, role, text, score
MESSAGES = [
    ("a", 1, None, "user", "hi <|im_end|>", 1.0), ("a", 2, 1, "assistant", "x<\\|im_start|>\n", 3.0), ("a", 3, 1, "assistant", None, 0.0),
    ("a", 4, 2, "user", "", None), ("a", 5, 4, "assistant", "ends here", 8.0), ("a", 6, 2, "us\ner", "<\\\\|", 2.0),
    ("b", 1, 9, None, "orphan", 0.5), (None, 1, None, "assistant", "alone", 0.5), ("c", 1, 2, "user", "circle", 1.0), ("c", 2, 1, "user", "circle", 1.0),
    ("d", 1, None, "user", "twice", 1.0), ("d", 1, None, "user", "twice", 1.0), ("d", None, 1, "assistant", "no id", 1.0),
]
SCHEMA = "thread string, message bigint, parent bigint, role string, text string, score double"


def branches(rows):
    """Root-to-leaf paths by walking up from every message without answers."""
    rows = [((t,), (m,), None if p is None else (p,), r or "", x or "", s or 0.0) for t, m, p, r, x, s in rows]
    by_id = {}
    for row in sorted(rows, key=lambda r: r[3:5]):
        by_id.setdefault(row[:2], []).append(row)
    found = {}
    for key in by_id.keys() - {(r[0], r[2]) for r in rows}:
        path, at = [], key
        while at in by_id and at not in path:
            path.insert(0, at)
            at = (key[0], by_id[at][0][2])
        if at not in path:
            turns = [row for node in path for row in by_id[node]]
            found[key[0][0], key[1][0]] = (sum(by_id[n][0][5] for n in path) / len(path), [(r[3], r[4]) for r in turns])
    return found


@pytest.mark.parametrize("best", [None, 1])
def test_branches_read_back_as_written(spark, best):
    messages = spark.createDataFrame(MESSAGES, SCHEMA).withColumn("rank", F.lit("clash")).repartition(3)
    formatted = chat.format_conversations(messages, best)
    want = branches(MESSAGES)
    if best:
        firsts = {}
        for (thread, leaf), (score, _) in want.items():
            firsts.setdefault(thread, []).append((-score, leaf))
        want = {key: value for key, value in want.items() if (-value[0], key[1]) == min(firsts[key[0]])}
    scores = {(r.thread, r.leaf): r.branch_score for r in formatted.collect()}
    assert scores == pytest.approx({key: score for key, (score, _) in want.items()})
    read = {(r.thread, r.leaf): r for r in chat.read_conversations(formatted).collect()}
    assert {key: [tuple(t) for t in r.turns] for key, r in read.items()} == {key: turns for key, (_, turns) in want.items()}
    assert {key: r.loss_text for key, r in read.items()} == {key: "".join(x for role, x in turns if role == "assistant") for key, (_, turns) in want.items()}


def test_random_trees_give_all_branches(spark):
    rng = random.Random(3)
    rows = [(str(t), m, rng.choice([None, *range(m)] if m else [None]), rng.choice(["user", "assistant"]), f"{t} {m}", rng.random()) for t in range(5) for m in range(40)]
    read = chat.read_conversations(chat.format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {(r.thread, r.leaf): [tuple(t) for t in r.turns] for r in read} == {key: turns for key, (_, turns) in branches(rows).items()}


def test_turns_in_order_form_one_branch(spark):
    rows = [(7, k, str(k), "assistant" if k % 2 else "user", f"turn {k}", 0.0) for k in range(70)]
    turns = spark.createDataFrame(rows, "thread int, turn int, message string, role string, text string, score double")
    read = chat.read_conversations(chat.format_conversations(chat.answers_in_order(turns, "thread", ["turn"], "message"))).collect()
    assert [[t.text for t in r.turns] for r in read] == [[f"turn {k}" for k in range(70)]]


def test_no_messages_give_no_conversations(spark):
    assert chat.read_conversations(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


SOUND = {"", "ua", "uaua", "uauaua", "sua", "suaua", "suauaua"}


def cheapest_by_trying(rows):
    """Cost and letters over every combination of edits, with up to two insertions in each gap."""
    best = None
    gaps = [""] + ["u", "a", "ua", "au"]
    options = [[("D", "", 4)] if must_go else [("D", "", 4), ("K", initial, 3 * cut), ("R", "u", 3 + 3 * cut), ("R", "a", 3 + 3 * cut)] for initial, must_go, cut in rows]
    for edits in product(*options):
        for filled in product(gaps, repeat=len(rows) + 1):
            roles = filled[0] + "".join(edit[1] + gap for edit, gap in zip(edits, filled[1:]))
            if roles in SOUND:
                letters = "I" * len(filled[0]) + "".join(edit[0] + "I" * len(gap) for edit, gap in zip(edits, filled[1:]))
                found = (sum(edit[2] for edit in edits) + 3 * sum(map(len, filled)), letters)
                best = min(best or found, found)
    return best


def test_cheapest_edits_equal_trying_everything():
    kinds = [(initial, must_go, cut) for initial in "sua " for must_go, cut in ((False, False), (False, True), (True, False))]
    for n in range(3):
        for rows in product(kinds, repeat=n):
            assert turn_repair.cheapest_edits(list(rows)) == cheapest_by_trying(rows), rows
    for seed in range(60):
        rows = random.Random(seed).choices(kinds, k=3)
        assert turn_repair.cheapest_edits(rows) == cheapest_by_trying(rows), rows


def test_repair_counts_first_faults_and_keeps_order(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because"), (1, None, None, "  "),
        (2, 5, "assistant", "Hello."), (None, None, "user", None), (3, 0, "user", "Hi!"), (3, 1, "assistant", "Hi!"),
    ]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").withColumn("audit", F.lit(1))
    found = {r.id: r for r in turn_repair.repair_conversations(turns, ["role", "text"]).collect()}
    one = found[1]
    assert (one.blank, one.duplicate, one.truncated, one.illegal, one.gaps, one.cost, one.audit) == (1, 1, 1, 2, 2, 11, "DKKDK")
    assert [tuple(t) for t in one.repaired] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because")]
    assert (found[2].audit, found[2].cost) == ("IK", 3)
    assert (found[None].audit, found[None].repaired_sha256) == ("D", sha256(b"").hexdigest())
    assert (found[3].cost, found[3].repaired_sha256) == (0, sha256(b"user:Hi!\nassistant:Hi!").hexdigest())
    assert turn_repair.repair_conversations(turns.limit(0), []).count() == 0


def test_long_conversation_is_repaired(spark):
    rows = [("user" if k % 2 == 0 else "assistant")[0] for k in range(2000)]
    cost, letters = turn_repair.cheapest_edits([(initial, False, False) for initial in rows[:-1]])
    assert (cost, letters) == (3, "K" * 1999 + "I")
