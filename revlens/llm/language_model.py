"""Scoring documents with a recurrent language model trained on the corpus.

Texts are cut into slices, each with its own list of distinct words. Word totals over the
whole corpus are found by sending every slice's words to buckets by hash and the totals back to
the slices, so no task ever holds the whole vocabulary. Frequent words are symbols of the
network; all others share a few symbols by their ending and are told apart by their frequency.

The network is trained in rounds. In each, every slice trains a copy on all of its training
documents, from their first word to their last, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from revlens.llm.recurrent import Network, log_likelihoods, train
from revlens.llm.storage import saved
from revlens.llm.words import slices, split_words
from revlens.llm.words import rows as rows_of

SLICE_BYTES = 2 << 20
#: Slices that one task scores, on average.
SLICES_PER_TASK = 8
FREQUENT_WORDS = 480
ROUNDS = 3
SMOOTHING = 0.1

#: Symbols of rare words: ending in a full stop, in a comma, in another sign, in a letter or digit.
ENDINGS = 4
#: Distinct words of all slices that one bucket sums up, on average.
BUCKET_WORDS = 1_000_000


class Counts(NamedTuple):
    """Corpus totals over training texts; a text's end counts as a token."""

    tokens: int
    distinct: int
    ends: int
    rare_tokens: np.ndarray
    rare_words: np.ndarray
    frequent: np.ndarray
    frequent_tokens: np.ndarray

    def by_symbol(self) -> np.ndarray:
        """Training tokens of each network symbol."""
        return np.concatenate([[self.ends], self.rare_tokens, self.frequent_tokens])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as codes into their slice's distinct words."""
    import xxhash
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for part in (p for batch in batches for p in slices(batch, "text", SLICE_BYTES)):
        codes, distinct, starts = split_words(pc.ascii_lower(pc.fill_null(part.column("text"), "")))
        words = distinct.to_numpy(zero_copy_only=False)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], dtype="<u8")
        last = pc.utf8_slice_codeunits(distinct, -1).dictionary_encode()
        kinds = [0 if c == "." else 1 if c == "," else 3 if c.isalnum() else 2 for c in last.dictionary.to_pylist()]
        endings = np.array(kinds, dtype=np.uint8)[np.asarray(last.indices)]
        learn = np.asarray(pc.fill_null(part.column("learn"), False))
        counts = np.bincount(codes, np.repeat(learn, np.diff(starts)), len(words)).astype("<u4")
        values = [hashes, endings, counts, starts.astype("<i8"), codes.astype("<u2" if len(words) < 2**16 else "<u4")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([part.column("id").to_pylist()], pa.list_(part.schema.field("id").type)), pa.array([learn.tolist()]), pa.array([len(words)]), *(pa.array([v.tobytes()], pa.binary()) for v in values)],
            names=["slice", "ids", "learn", "n_words", "words", "endings", "counts", "starts", "codes"],
        )
        number += 1


def _buckets(encoded: DataFrame) -> int:
    """Number of buckets that the slices' words are spread over."""
    return int(1 + (encoded.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS)


def _word_totals(encoded: DataFrame) -> DataFrame:
    """Corpus totals per slice and bucket, and one row of statistics per bucket (slice -1)."""
    buckets = _buckets(encoded)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            words, endings, counts = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["endings"], np.uint8), np.frombuffer(row["counts"], "<u4")
            bucket = (words % np.uint64(buckets)).astype(np.int64)
            owned = [(b, bucket == b) for b in np.unique(bucket).tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in owned], pa.int64()), pa.array([row["slice"]] * len(owned), pa.int64()), *(pa.array([v[own].tobytes() for _, own in owned], pa.binary()) for v in (words, endings, counts))],
                names=["bucket", "slice", "words", "endings", "counts"],
            )

    def total(bucket: int, rows: list[dict]) -> Iterator[pa.RecordBatch]:
        words = np.concatenate([np.frombuffer(r["words"], "<u8") for r in rows])
        counts = np.concatenate([np.frombuffer(r["counts"], "<u4") for r in rows])
        distinct, first, place = np.unique(words, return_index=True, return_inverse=True)
        totals = np.bincount(place, counts).astype("<i8")
        endings = np.concatenate([np.frombuffer(r["endings"], np.uint8) for r in rows])[first]
        known = totals > 0
        top = np.argsort(-totals, kind="stable")[:FREQUENT_WORDS]
        top = top[totals[top] > 0]
        summary = {
            "tokens": np.bincount(endings, totals, ENDINGS).astype(np.int64).tolist(), "distinct": np.bincount(endings[known], minlength=ENDINGS).tolist(),
            "top": [{"word": int(w), "times": int(t), "ending": int(e)} for w, t, e in zip(distinct[top].view(np.int64), totals[top], endings[top])],
        }
        yield pa.RecordBatch.from_pylist([{"slice": -1, "bucket": bucket, "totals": None, "summary": summary}], schema)
        at = 0
        for r in rows:
            n = len(r["words"]) // 8
            yield pa.RecordBatch.from_pylist([{"slice": r["slice"], "bucket": bucket, "totals": totals[place[at : at + n]].tobytes(), "summary": None}], schema)
            at += n

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows = None, []
        for row in rows_of(batches):
            if row["bucket"] != bucket and rows:
                yield from total(bucket, rows)
                rows = []
            bucket = row["bucket"]
            rows.append(row)
        if rows:
            yield from total(bucket, rows)

    summary = pa.struct([("tokens", pa.list_(pa.int64())), ("distinct", pa.list_(pa.int64())), ("top", pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int64()), ("ending", pa.int32())])))])
    schema = pa.schema([("slice", pa.int64()), ("bucket", pa.int64()), ("totals", pa.binary()), ("summary", summary)])
    sent = encoded.select("slice", "words", "endings", "counts").mapInArrow(send, "bucket bigint, slice bigint, words binary, endings binary, counts binary")
    answered = sent.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        answer, "slice bigint, bucket bigint, totals binary, summary struct<tokens: array<bigint>, distinct: array<bigint>, top: array<struct<word: bigint, times: bigint, ending: int>>>"
    )
    return saved(answered, "word-totals")


def _corpus_counts(encoded: DataFrame, totals: DataFrame) -> Counts:
    """Totals for the formulas and the most frequent words, from sums over all buckets."""
    summaries = totals.where("slice = -1").select("summary.*")
    sums = summaries.agg(*(F.sum(F.get(c, F.lit(e))) for c in ("tokens", "distinct") for e in range(ENDINGS))).first()
    tokens, distinct = np.array([[x or 0 for x in sums[:ENDINGS]], [x or 0 for x in sums[ENDINGS:]]], dtype=np.int64)
    top = summaries.select(F.inline("top")).orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).collect()
    ends = encoded.agg(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    rare_tokens, rare_words = tokens.copy(), distinct.copy()
    for r in top:
        rare_tokens[r.ending] -= r.times
        rare_words[r.ending] -= 1
    frequent = np.array([r.word for r in top], dtype=np.int64).view(np.uint64)
    return Counts(int(tokens.sum()) + ends, int(distinct.sum()) + (ends > 0), ends, rare_tokens, rare_words, frequent, np.array([r.times for r in top], dtype=np.int64))


def _symbols(row: dict, counts: Counts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts of a slice as network symbols with end symbols, their starts, and each word's symbol."""
    words, endings = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["endings"], np.uint8)
    starts = np.frombuffer(row["starts"], "<i8")
    codes = np.frombuffer(row["codes"], "<u2" if len(words) < 2**16 else "<u4")
    of_word = 1 + endings.astype(np.int64)
    if len(counts.frequent):
        order = np.argsort(counts.frequent)
        near = order[np.minimum(np.searchsorted(counts.frequent, words, sorter=order), len(order) - 1)]
        of_word = np.where(counts.frequent[near] == words, 1 + ENDINGS + near, of_word)
    out = np.insert(of_word[codes], starts[1:], 0)
    return out, starts + np.arange(len(starts)), of_word


def train_network(encoded: DataFrame, counts: Counts, rounds: int = ROUNDS) -> Network:
    """Train on every training document: copies per task, averaged by the symbols they saw."""
    network = Network(1 + ENDINGS + len(counts.frequent))
    network.start_from(counts.by_symbol())

    def learn(flat: np.ndarray, number: int):
        def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for row in rows_of(batches):
                symbols, starts, _ = _symbols(row, counts)
                order = np.random.default_rng([number, row["slice"]]).permutation(np.flatnonzero(row["learn"]))
                yield from (symbols[starts[i] : starts[i + 1]] for i in order)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Network(network.size).unpack(flat)
            seen = train(own, texts(batches))
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([(own.pack() * seen).astype("<f8").tobytes()], pa.binary())], names=["seen", "weights"])

        return fit

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.to_pylist()]
        if rows:
            total = sum(np.frombuffer(r["weights"], "<f8") for r in rows)
            yield pa.RecordBatch.from_arrays([pa.array([sum(r["seen"] for r in rows)]), pa.array([total.tobytes()], pa.binary())], names=["seen", "weights"])

    fields = "seen bigint, weights binary"
    for k in range(rounds):
        copies = encoded.select("slice", "learn", "words", "endings", "starts", "codes").mapInArrow(learn(network.pack(), k), fields)
        sums = copies.repartition(16).mapInArrow(add, fields).collect()  # at most 16 rows
        if sums:
            network.unpack(sum(np.frombuffer(r.weights, "<f8") for r in sums) / sum(r.seen for r in sums))
    return network


def score_likelihood(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows where ``learn`` holds.

    Returns ``id``, ``learn``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies) and ``score`` (the
    recurrent model). A-Z are lower-cased. Null and empty texts consist of their end. Repeated
    rows count as often as they occur. With nothing to learn from, the untrained network scores.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), learn.alias("learn"), F.col(text_column).cast("string").alias("text"))
    encoded = saved(texts.mapInArrow(_encode, f"slice bigint, ids array<{id_type}>, learn array<boolean>, n_words bigint, words binary, endings binary, counts binary, starts binary, codes binary"), "encoded-texts")
    totals = _word_totals(encoded)
    counts = _corpus_counts(encoded, totals)
    weights, size = (network := train_network(encoded, counts)).pack(), network.size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Network(size).unpack(weights)
        answers: dict[int, bytes] = {}
        for row in rows_of(batches):
            if row["bucket"] >= 0:
                answers[row["bucket"]] = row["totals"]
                continue
            words = np.frombuffer(row["words"], "<u8")
            bucket, times = words % np.uint64(buckets), np.zeros(len(words))
            for b, values in answers.items():
                times[bucket == b] = np.frombuffer(values, "<i8")
            answers = {}
            symbols, starts, of_word = _symbols(row, counts)
            codes = np.frombuffer(row["codes"], "<u2" if len(words) < 2**16 else "<u4")
            text = np.repeat(np.arange(len(starts) - 1), np.diff(starts) - 1)
            scale = counts.tokens + SMOOTHING * (counts.distinct + 1)
            base = np.log10((times + SMOOTHING) / scale)
            ending = np.minimum(of_word - 1, ENDINGS - 1)
            within = np.log10((times + SMOOTHING) / (counts.rare_tokens + SMOOTHING * (counts.rare_words + 1))[ending])
            within[of_word > ENDINGS] = 0
            per_text = lambda values: np.bincount(text, values[codes], len(starts) - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["ids"], arrow_id), pa.array(row["learn"]), pa.array(np.diff(starts)),
                    pa.array((per_text((times > 0).astype(float)) + (counts.ends > 0)).astype(np.int64)),
                    pa.array(np.full(len(starts) - 1, counts.tokens)),
                    pa.array(per_text(base) + np.log10((counts.ends + SMOOTHING) / scale)),
                    pa.array(log_likelihoods(model, symbols, starts) / np.log(10) + per_text(within)),
                ],
                names=["id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    arrow_id, buckets = to_arrow_type(docs.schema[id_column].dataType), _buckets(encoded)
    texts_last = encoded.select("slice", F.lit(-1).cast("bigint").alias("bucket"), F.lit(None).cast("binary").alias("totals"), "ids", "learn", "words", "endings", "starts", "codes")
    together = totals.where("slice >= 0").select("slice", "bucket", "totals").unionByName(texts_last, allowMissingColumns=True)
    # a fixed number of slices a task, so that tasks stay as small when the corpus grows
    ordered = together.repartition(1 + encoded.count() // SLICES_PER_TASK, "slice").sortWithinPartitions("slice", F.desc("bucket"))
    return ordered.mapInArrow(score, f"id {id_type}, learn boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
