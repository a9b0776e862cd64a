"""Word k-grams of texts as native Spark expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything in ASCII except digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_array(text: Column) -> Column:
    """Words of the text with A-Z lower-cased; an empty array for null and empty texts."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def gram_hashes(words: str, k: int) -> Column:
    """Hashes of all runs of ``k`` words of the array column ``words``, by start position."""
    column = F.col(words)
    starts = F.slice(column, F.lit(1), F.greatest(F.size(column) - (k - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *(F.get(column, i + j) for j in range(1, k))))
