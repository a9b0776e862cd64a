"""Repairing the turn structure of conversations at the lowest cost.

A sound conversation has an optional system turn, then user and assistant turns in alternation,
ending with the assistant. Each row can be kept, given another role or deleted, and empty turns can
be inserted anywhere. The cheapest edits are a shortest path through a small graph of (row, last
role). A path's weight is one integer: its high digits hold the cost and its low digits the letters
of the edits, left-aligned and padded with zeros at the end, so the plain minimum of integers
settles both the cost and the order among equally cheap repairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Letters of the edits in ASCII order; a letter's digit is its place here, and 0 is padding.
EDITS = " DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
DIGIT_BITS = 3

#: Last roles: none yet, system, user, assistant. A conversation may end after none or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: The role initials that may follow, and what is last after them.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role that a changed or inserted turn takes, and its name.
FILLED = ((USER, "user"), (USER, "user"), (ASSISTANT, "assistant"), (USER, "user"))

CONVERSATIONS_PER_BATCH = 500
TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
RESULT_FIELDS = [
    *(pa.field(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "gaps", "cost")),
    pa.field("audit", pa.string()), pa.field("repaired", pa.list_(TURN)), pa.field("repaired_sha256", pa.string()),
]
RESULT = "blank bigint, duplicate bigint, truncated bigint, illegal bigint, gaps bigint, cost bigint, audit string, repaired array<struct<role:string,text:string>>, repaired_sha256 string"


def cheapest_edits(rows: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; of equally cheap ones, the letters that sort first.

    ``rows`` holds each turn's role initial, whether it must go and whether it is truncated.
    """
    # at most two turns are inserted between rows, so every repair fits into these digits
    width = DIGIT_BITS * (3 * len(rows) + 3)
    letters = (1 << width) - 1

    def edit(letter: int, cost: int, rest: int) -> int:
        """The path that starts with this edit and goes on with ``rest``."""
        return (rest >> width) + cost << width | letter << width - DIGIT_BITS | (rest & letters) >> DIGIT_BITS

    def inserted(paths: list[int]) -> list[int]:
        best = paths
        for _ in range(2):
            best = [min(path, edit(INSERT, INSERT_COST, best[FILLED[last][0]])) for last, path in enumerate(paths)]
        return best

    unfinished = DELETE_COST * (2 * len(rows) + 4) << width
    paths = inserted([0, unfinished, unfinished, 0])
    for initial, must_go, truncated in reversed(rows):
        extra = TRUNCATED_COST * truncated
        options = [[edit(DELETE, DELETE_COST, path)] for path in paths]
        if not must_go:
            for last, found in enumerate(options):
                found.append(edit(REROLE, REROLE_COST + extra, paths[FILLED[last][0]]))
                if initial in FOLLOWS[last]:
                    found.append(edit(KEEP, extra, paths[FOLLOWS[last][initial]]))
        paths = inserted([min(found) for found in options])
    best = paths[NONE]
    digits = (best >> shift & 7 for shift in range(width - DIGIT_BITS, -1, -DIGIT_BITS))
    return best >> width, "".join(EDITS[d] for d in digits if d)


def apply_edits(rows: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns (role, text)."""
    left, last, out = iter(rows), NONE, []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter == "K":
            last = FOLLOWS[last][role[0]]
        else:
            last, role = FILLED[last]
        out.append((role, text))
    return out


def repair(rows: list[tuple[int | None, str, str]]) -> tuple:
    """Faults and repair of one conversation, given as (turn, role, text) in order."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen, judged = set(), []
    for _, role, text in rows:
        said = text.strip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said.endswith(SENTENCE_ENDS) else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        judged.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    cost, audit = cheapest_edits(judged)
    repaired = apply_edits([(role, text) for _, role, text in rows], audit)
    digest = sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
    return (*faults.values(), illegal, gaps, cost, audit, [{"role": r, "text": t} for r, t in repaired], digest)


def repair_conversations(turns: DataFrame, order: list[str], conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Count the structural faults of every conversation and repair it at the lowest cost.

    One row per conversation: ``id``, the number of ``blank``, ``duplicate`` and ``truncated`` turns
    (a turn counts for its first fault), ``illegal`` neighbours, ``gaps`` in the turn numbers, the
    ``cost`` and letters (``audit``) of the repair, the ``repaired`` turns and the SHA-256 of
    their ``role:text`` lines. Turns follow the numbers in ``turn``, null first, then ``order``, which should
    tell all rows apart. A null role or text counts as one space; a role without a known initial is
    changed or deleted. Rows without an id form one conversation. An empty table gives no rows.

    Conversations are read one at a time from sorted partitions, so a task holds only one. The
    integers grow with a conversation: 10,000 turns take seconds, 100,000 minutes.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(" "))
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).cast("bigint").alias("turn"), blank(role).alias("role"), blank(text).alias("text"), *(F.col(c).alias(f"order {k}") for k, c in enumerate(order)))
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", *rows.columns[4:]).select("id", "turn", "role", "text")
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        columns = pa.schema([first.schema.field("id"), *RESULT_FIELDS])
        every = (row for batch in chain([first], batches) for row in zip(*(column.to_pylist() for column in batch.columns)))
        done = ((conv, *repair([row[1:] for row in own])) for conv, own in groupby(every, key=lambda row: row[0]))
        while portion := list(islice(done, CONVERSATIONS_PER_BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*portion), columns)], schema=columns)

    return ordered.mapInArrow(repaired, f"id {rows.schema['id'].dataType.simpleString()}, {RESULT}")
