"""Training conversations from reply trees.

Messages that answer each other form trees. Every path from a first message down to one without
answers is a branch; branches are ranked by score and each chosen one becomes one conversation.
Paths are found by self-joins that double their reach every round: after k rounds a message knows
its ancestor 2**k steps up, so a thread of a thousand turns takes ten rounds. Only ids and scores
take part in them; texts are joined to the chosen paths at the end.

The template marks turns as ``<|im_start|>role`` line break ``text<|im_end|>``. Wherever a text itself holds
``<|``, with or without backslashes between, one backslash is added, so no text can forge a mark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import saved

START, END, LINE_BREAK = "<|im_start|>", "<|im_end|>", "<|line_break|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash inside everything that could open a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    """Undo ``escaped``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def answers_in_order(turns: DataFrame, thread: str, order: list[str], message: str) -> DataFrame:
    """Give turns that merely follow each other a ``parent``: the ``message`` id of the turn before."""
    return turns.withColumn("parent", F.lag(message).over(Window.partitionBy(thread).orderBy(*order)))


def _ancestors(links: DataFrame) -> list[DataFrame]:
    """Per k, every message's ancestor 2**k steps up (``up``) and the ``score`` of the messages up to it."""
    parents = links.select("thread", F.col("message").alias("up"), "score")
    reach = saved(links.drop("score").withColumnRenamed("parent", "up").join(parents, ["thread", "up"]), "chat/ancestors")
    steps, known = [], reach.count()
    while known:
        steps.append(reach)
        onward = reach.select("thread", F.col("message").alias("up"), F.col("up").alias("further"), F.col("score").alias("more"))
        reach = saved(
            reach.join(onward, ["thread", "up"]).select("thread", "message", F.col("further").alias("up"), (F.col("score") + F.col("more")).alias("score")),
            "chat/ancestors",
        )
        # every round some messages run out of ancestors, unless only circular replies are left
        before, known = known, reach.count()
        if known == before:
            break
    return steps


def _jump(steps: DataFrame, own: str) -> DataFrame:
    return steps.select("thread", F.col("message").alias(own), "up", F.col("score").alias("more"))


def reply_branches(links: DataFrame, best: int | None = None) -> DataFrame:
    """All paths from a first message to one without answers, or the ``best`` of each thread.

    ``links`` has ``thread``, ``message``, ``parent`` and ``score``. Returns one row per message of a path:
    ``thread``, ``leaf`` (the last message, which names the path), ``rank``, ``branch_score`` (mean score of its
    messages), ``position`` from 0 and ``message``. Ties go to the smaller leaf.
    """
    steps = _ancestors(links)
    answered = links.select("thread", F.col("parent").alias("message")).distinct()
    state = links.join(answered, ["thread", "message"], "left_anti").select("thread", F.col("message").alias("leaf"), F.col("message").alias("top"), F.lit(1).alias("n"), "score")
    for k in reversed(range(len(steps))):
        state = state.join(_jump(steps[k], "top"), ["thread", "top"], "left").select(
            "thread", "leaf", F.coalesce("up", "top").alias("top"),
            (F.col("n") + F.when(F.col("up").isNotNull(), 1 << k).otherwise(0)).alias("n"),
            (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
        )
    if steps:  # replies that go round in a circle never reach a first message
        state = state.join(_jump(steps[0], "top"), ["thread", "top"], "left_anti")
    place = Window.partitionBy("thread").orderBy(F.desc("branch_score"), "leaf")
    ranked = state.withColumn("branch_score", F.col("score") / F.col("n")).withColumn("rank", F.row_number().over(place))
    chosen = ranked.where(F.col("rank") <= best) if best else ranked

    path = saved(chosen.select("thread", "leaf", "rank", "branch_score", (F.col("n") - 1).alias("position"), F.col("leaf").alias("message")), "chat/leaves")
    for k in reversed(range(len(steps))):
        here = F.struct("position", "message")
        above = F.struct((F.col("position") - (1 << k)).alias("position"), F.col("up").alias("message"))
        path = path.join(_jump(steps[k], "message"), ["thread", "message"], "left").select(
            "thread", "leaf", "rank", "branch_score", F.inline(F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above)))
        )
    return saved(path, "chat/paths")


def format_conversations(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Write each chosen branch as one conversation and return the written table.

    ``messages`` has ``thread``, ``message`` (an id within the thread), ``parent`` (the message it answers),
    ``role``, ``text`` and ``score``; other columns are ignored. Returns ``thread``, ``leaf``, ``rank``,
    ``branch_score``, ``text`` in the template and ``loss``: start and length, in characters, of each assistant text in it.

    Null roles and texts are empty, and a null score counts as 0. A message whose parent is missing
    starts a tree. Rows that repeat an id answer the smallest of their parents and stand next to
    each other, ordered by role and text. Circular replies have no first message and are left out.
    An empty table gives no conversations.
    """
    # ids are wrapped, so that a null thread or message is a key like any other
    keys = [F.struct("thread").alias("thread"), F.struct("message").alias("message")]
    parent = F.when(F.col("parent").isNotNull(), F.struct(F.col("parent").alias("message"))).alias("parent")
    links = messages.select(*keys, parent, F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    links = saved(links.groupBy("thread", "message").agg(F.min("parent").alias("parent"), F.min("score").alias("score")), "chat/links")

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    turns = messages.select(*keys, (role == LEARNED_ROLE).alias("learned"), head.alias("head"), escaped(text).alias("body"))
    turns = reply_branches(links, best).join(turns, ["thread", "message"])

    tail = END + "\n"
    length = F.length("head") + F.length("body") + len(tail)
    until = Window.partitionBy("thread", "leaf").orderBy("position", "head", "body").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(length.cast("bigint")).over(until)
    span = F.struct((F.col("end") - len(tail) - F.length("body")).alias("start"), F.length("body").cast("bigint").alias("length"))
    piece = F.struct("end", F.concat("head", "body", F.lit(tail)).alias("piece"), F.when(F.col("learned"), span).alias("span"))
    whole = turns.withColumn("end", end).groupBy("thread", "leaf").agg(F.first("rank").alias("rank"), F.first("branch_score").alias("branch_score"), F.array_sort(F.collect_list(piece)).alias("pieces"))
    return saved(
        whole.select("thread.thread", "leaf.message", "rank", "branch_score", F.array_join("pieces.piece", "").alias("text"), F.array_compact("pieces.span").alias("loss")).withColumnRenamed("message", "leaf"),
        "chat/conversations",
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Take formatted conversations apart again: ``thread``, ``leaf``, ``turns`` (role, text), ``loss_text``
    and ``formatted_chars``, the length of the formatted text.

    ``loss_text`` is all text that the loss covers, without escapes and with nothing between the turns.
    """
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def parse(text: str) -> list[dict[str, str]]:
        turns = []
        for part in text.split(END + "\n")[:-1]:
            role, said = part.removeprefix(START).split("\n", 1)
            turns.append({"role": unescaped(role.replace(LINE_BREAK, "\n")), "text": unescaped(said)})
        return turns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            covered = ["".join(unescaped(text[s["start"] : s["start"] + s["length"]]) for s in spans) for text, spans in zip(texts, batch.column("loss").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("thread"), batch.column("leaf"), pa.array(map(parse, texts), pa.list_(turn)), pa.array(covered, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["thread", "leaf", "turns", "loss_text", "formatted_chars"],
            )

    types = {c: formatted.schema[c].dataType.simpleString() for c in ("thread", "leaf")}
    return formatted.select("thread", "leaf", "text", "loss").mapInArrow(read, f"thread {types['thread']}, leaf {types['leaf']}, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars bigint")
