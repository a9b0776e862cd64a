"""Quality scoring by compression.

Two zstandard dictionaries are built, one from texts labelled good and one from texts labelled
bad. A text that compresses better with the good dictionary resembles good text. Texts are
compressed in blocks, so that the dictionaries matter as much at the end of a long text as at
its start. The normalised difference of the two compressed sizes, together with how far the
text compresses at all, is turned into a probability by a logistic curve fitted on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.words import slices

BLOCK_BYTES = 2048
DICTIONARY_BYTES = 64 << 10
LEVEL = 3

#: Labelled texts of each class that the dictionaries are built from, one excerpt of each.
DICTIONARY_TEXTS = 4000
EXCERPT_CHARACTERS = 2048
#: Labelled texts that the curve is fitted on.
CALIBRATION_TEXTS = 20_000


class Classifier(NamedTuple):
    """The two dictionaries and the curve's coefficients."""

    good: bytes
    bad: bytes
    weights: list[float]


def _order() -> Column:
    """A repeatable random order of documents."""
    return F.xxhash64(F.col("id").cast("string"), F.lit("sample"))


def sample_labels(labels: DataFrame, id_column: str, label_column: str, curve: bool, rows: int) -> DataFrame:
    """At most ``rows`` labelled ids with ``good``; the mean decides on conflicting labels.

    Half of all ids serve the curve and half the dictionaries, which know their own texts too
    well to calibrate on.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg((F.avg(label_column) >= 0.5).alias("good"))
    return known.where((F.pmod(F.xxhash64("id", F.lit("use")), F.lit(2)) == 0) == F.lit(curve)).orderBy(_order(), "id").limit(rows)


def texts_of(docs: DataFrame, chosen: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``text`` and ``good`` of the chosen documents; the few ids go to the texts, not the texts to them."""
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id")


def build_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary of the samples; their plain text where there are too few to train one."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=200, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def fit_dictionaries(chosen: DataFrame) -> tuple[bytes, bytes]:
    """Dictionaries of good and bad text from one excerpt of each chosen document."""
    last_start = F.greatest(F.length("text") - EXCERPT_CHARACTERS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("id"), last_start.cast("bigint")).cast("int") + 1
    excerpts = chosen.where("text <> ''").select("good", F.substring("text", start, F.lit(EXCERPT_CHARACTERS)).alias("excerpt"))
    rows = excerpts.orderBy(_order(), "excerpt").limit(2 * DICTIONARY_TEXTS).collect()
    return tuple(build_dictionary([r.excerpt.encode() for r in rows if r.good is good]) for good in (True, False))


def compressed_sizes(docs: DataFrame, good: bytes, bad: bytes, text_column: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``good_bytes`` and ``bad_bytes``: each whole text's size, plain and compressed.

    The text column itself is dropped. Null counts as empty and has size 0 throughout.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        def compressor(content: bytes):
            if not content:
                return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False).compress
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False).compress

        both = [compressor(good), compressor(bad)]
        for batch in (p for whole in batches for p in slices(whole, text_column)):
            sizes = np.zeros((3, len(batch)), dtype=np.int64)
            texts = pc.fill_null(batch.column(text_column), "").cast(pa.binary())
            for i, value in enumerate(texts):
                text = memoryview(value.as_buffer()) if value.as_py() else b""
                blocks = [text[k : k + BLOCK_BYTES] for k in range(0, len(text), BLOCK_BYTES)]
                sizes[:, i] = len(text), *(sum(len(c(b)) for b in blocks) for c in both)
            kept = batch.drop_columns([text_column])
            for name, column in zip(("n_bytes", "good_bytes", "bad_bytes"), sizes):
                kept = kept.append_column(name, pa.array(column))
            yield kept

    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text_column)
    return docs.mapInArrow(compress, f"{others}, n_bytes bigint, good_bytes bigint, bad_bytes bigint")


def features() -> list[Column]:
    """What the curve sees: the normalised size difference, and the compressed share of the text."""
    both = F.col("good_bytes") + F.col("bad_bytes")
    difference = F.coalesce(F.try_divide(F.col("bad_bytes") - F.col("good_bytes"), both), F.lit(0.0))
    share = F.coalesce(F.try_divide(both, 2 * F.col("n_bytes")), F.lit(0.0))
    return [F.lit(1.0), difference * 10, difference * difference * 100, share, share * share, difference * share * 10]


def fit_curve(x: np.ndarray, good: np.ndarray) -> list[float]:
    """Logistic regression with a small ridge, which also settles one-class data.

    Newton steps on standardised features are halved until they improve the fit, so that the
    curve converges on any sample.
    """
    centre, scale = x[:, 1:].mean(axis=0), x[:, 1:].std(axis=0) + 1e-9
    z = np.column_stack([x[:, 0], (x[:, 1:] - centre) / scale])
    loss = lambda w: np.logaddexp(0, np.where(good > 0, -1, 1) * (z @ w)).sum() + 0.5 * w @ w
    weights = np.zeros(z.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + np.eye(z.shape[1]), z.T @ (good - p) - weights)
        while np.abs(step).max() > 1e-9 and loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-7:
            break
    plain = weights[1:] / scale
    return [float(weights[0] - plain @ centre), *plain.tolist()]


def probability(weights: list[float]) -> Column:
    """The curve as a column over the compressed sizes."""
    total = sum((w * f for w, f in zip(weights, features())), F.lit(0.0))
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), total))))


def fit_classifier(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> Classifier:
    """Fit dictionaries and curve on the labelled ones among ``docs``.

    Both use bounded samples in a repeatable random order. Without any usable label every text
    scores 0.5.
    """
    of_class = lambda good: sample_labels(labels.where((F.col(label_column) >= 0.5) == F.lit(good)), id_column, label_column, False, DICTIONARY_TEXTS)
    chosen = of_class(True).unionByName(of_class(False))
    good, bad = fit_dictionaries(texts_of(docs, chosen, id_column, text_column))
    for_curve = texts_of(docs, sample_labels(labels, id_column, label_column, True, CALIBRATION_TEXTS), id_column, text_column)
    sized = compressed_sizes(for_curve, good, bad)
    rows = sized.orderBy(_order(), "n_bytes").limit(CALIBRATION_TEXTS).select(F.col("good").cast("double"), *features()).collect()
    if not rows:
        return Classifier(good, bad, [0.0] * len(features()))
    table = np.array(rows, dtype=float)
    return Classifier(good, bad, fit_curve(table[:, 1:], table[:, 0]))


def score_quality(docs: DataFrame, classifier: Classifier, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good, computed from the whole text.

    The text column is dropped and all others stay. Null and empty texts get the curve's value
    for no evidence.
    """
    sized = compressed_sizes(docs, classifier.good, classifier.bad, text_column)
    return sized.withColumn("score", probability(classifier.weights)).drop("n_bytes", "good_bytes", "bad_bytes")
