"""Language identification for web pages by combining evidence.

Four kinds of evidence are multiplied as in Bayes' rule: how likely the page's text is in each
language, the language its markup declares, the suffix of its address, and what its site is
written in. The last three are learned from the pages themselves, by adding up the text's
verdicts per declared language, suffix, domain and host. Host estimates are smoothed towards
their domain's and those towards the overall mix, so that small sites borrow from larger groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved
from revlens.llm.words import slices

CELLS = 1 << 14
MARKUP = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"

#: Neighbouring letter groups depend on each other, so a text counts as at most this many.
EFFECTIVE_GROUPS = 60
#: Weight of the more general estimate, in pages.
PRIOR_PAGES = 5.0


def letter_groups(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed groups of three bytes of all lower-cased texts, and the start of each text's groups."""
    flat = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.binary())
    data = np.frombuffer(b" ".join(flat.to_pylist()) + b"   ", np.uint8).astype(np.uint32)
    cells = (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA6B) ^ data[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(18)
    lengths = np.asarray(pc.binary_length(flat), dtype=np.int64) + 1
    return cells, np.concatenate([[0], np.cumsum(lengths)])


def fit_letters(docs: DataFrame, languages: list[str], language_column: str, text_column: str) -> np.ndarray:
    """Log probability of each letter group in each language, from all documents."""
    number = {x: i for i, x in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(number) * CELLS, dtype=np.int64)
        for part in (p for batch in batches for p in slices(batch, "text")):
            cells, starts = letter_groups(part.column("text"))
            own = np.array([number[x] for x in part.column("language").to_pylist()])
            total += np.bincount(np.repeat(own, np.diff(starts)) * CELLS + cells[: starts[-1]], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["cell", "times"])

    known = docs.where(F.col(language_column).isNotNull()).select(F.col(language_column).alias("language"), F.col(text_column).cast("string").alias("text"))
    totals = np.full(len(number) * CELLS, 0.5)
    # at most one row per cell and language
    for cell, times in known.mapInArrow(count, "cell bigint, times bigint").groupBy("cell").agg(F.sum("times")).collect():
        totals[cell] += times
    totals = totals.reshape(len(number), CELLS)
    return np.log(totals / totals.sum(axis=1, keepdims=True))


def text_evidence(pages: DataFrame, letters: np.ndarray, id_column: str, address_column: str, markup_column: str) -> DataFrame:
    """Per page: its declared language, host, domain and suffix, and the text's log likelihoods."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "markup")):
            cells, starts = letter_groups(pc.replace_substring_regex(pc.fill_null(part.column("markup"), ""), MARKUP, " "))
            groups = np.diff(starts)
            scale = np.minimum(1, EFFECTIVE_GROUPS / groups)
            scores = np.stack([np.add.reduceat(own[cells], starts[:-1]) * scale for own in letters], axis=1)
            yield part.drop_columns(["markup"]).append_column("text_log", pa.array(list(scores), pa.list_(pa.float64())))

    host = F.lower(F.regexp_extract(F.coalesce(F.col(address_column), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(markup_column), F.lit("")), r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    facts = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("suffix"), declared.alias("declared"), F.col(markup_column).cast("string").alias("markup"),
    )
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in facts.schema if f.name != "markup")
    return facts.mapInArrow(judge, f"{fields}, text_log array<double>")


def _normalised(logs: list[Column]) -> list[Column]:
    """Probabilities from unnormalised logarithms."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    parts = [F.exp(x - top) for x in logs]
    return [p / reduce(add, parts) for p in parts]


def identify_languages(pages: DataFrame, docs: DataFrame, id_column: str = "page_id", address_column: str = "url", markup_column: str = "html", language_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Most probable language of every page.

    ``docs`` supplies texts with a known language. Returns ``id``, ``language``,
    ``probability``, ``text_language`` (from the text alone) and ``declared``. Pages without
    text, address or declaration are judged by what remains, in the end by the overall mix.
    Without any known language the result's languages are null. Repeated rows are kept.
    """
    languages = [r[0] for r in docs.select(language_column).where(F.col(language_column).isNotNull()).distinct().orderBy(language_column).collect()]
    if not languages:
        nothing = F.lit(None).cast("string")
        return pages.select(F.col(id_column).alias("id"), nothing.alias("language"), F.lit(None).cast("double").alias("probability"), nothing.alias("text_language"), nothing.alias("declared"))
    n = range(len(languages))
    evidence = text_evidence(pages, fit_letters(docs, languages, language_column, text_column), id_column, address_column, markup_column)
    from_text = _normalised([F.get("text_log", F.lit(i)) for i in n])
    judged = saved(evidence.select("*", F.array(*from_text).alias("by_text")), "page-evidence")

    def totals(*keys: str) -> DataFrame:
        """Pages per language for each key, by the text's verdict."""
        name = keys[0] if keys else "all"
        return judged.groupBy(*keys).agg(F.array(*(F.sum(F.get("by_text", F.lit(i))) for i in n)).alias(f"{name}_pages"))

    everything = totals().first()[0] or [0.0] * len(languages)
    joined = judged.withColumn("all_pages", F.array(*map(F.lit, everything)))
    for key in ("declared", "suffix", "domain", "host"):
        joined = joined.join(totals(key), key)
    at = lambda name, i: F.get(f"{name}_pages", F.lit(i))
    whole = lambda name: reduce(add, (at(name, i) for i in n))

    def evidence_log(i: int) -> Column:
        own = F.get("by_text", F.lit(i))  # a page does not vouch for itself
        overall = (at("all", i) + 1) / (whole("all") + len(languages))
        domain = (at("domain", i) - own + PRIOR_PAGES * overall) / (whole("domain") - 1 + PRIOR_PAGES)
        host = (at("host", i) - own + PRIOR_PAGES * domain) / (whole("host") - 1 + PRIOR_PAGES)
        given = lambda name: (at(name, i) - own + PRIOR_PAGES * whole(name) / whole("all")) / (at("all", i) - own + PRIOR_PAGES)
        floor = lambda x: F.log(F.greatest(x, F.lit(1e-9)))
        told = F.when(F.col("declared") != "", floor(given("declared"))).otherwise(F.lit(0.0))
        return F.get("text_log", F.lit(i)) + floor(host) + told + floor(given("suffix"))

    fused = joined.select("id", "declared", "by_text", F.array(*_normalised([evidence_log(i) for i in n])).alias("fused"))
    named = F.array(*map(F.lit, languages))
    best = lambda values: F.get(named, (F.array_position(values, F.array_max(values)) - 1).cast("int"))
    return fused.select("id", best("fused").alias("language"), F.array_max("fused").alias("probability"), best("by_text").alias("text_language"), F.nullif("declared", F.lit("")).alias("declared"))
