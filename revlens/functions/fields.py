"""Column expressions that type the text-held and nested fields of reviews and products.

All of them are plain Catalyst expressions, so they run inside whole-stage
codegen; malformed values give null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Helpfulness votes are stored as text: '[', digits, ', ', digits, ']'.
VOTES_PATTERN = r"^\[([0-9]+), ([0-9]+)\]\z"
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def col(c: str | Column) -> Column:
    """A column from a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Read NaN as missing, so that counts and means skip it."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def votes(c: str | Column) -> tuple[Column, Column]:
    """(helpful, total) from text exactly '[h, t]'; null for anything else."""
    text = col(c)
    helpful, total = (F.regexp_extract(text, VOTES_PATTERN, k).try_cast("bigint") for k in (1, 2))
    # a number too large for its column makes the whole text unusable
    ok = text.rlike(VOTES_PATTERN) & helpful.isNotNull() & total.isNotNull()
    return F.when(ok, helpful), F.when(ok, total)


def review_year(c: str | Column) -> Column:
    """The integer after the first ', ' of a review date, trimmed of spaces; else null."""
    text = col(c)
    separator = F.instr(text, ", ")
    rest = F.trim(F.substring(text, separator + 2, F.length(text)))
    return F.when((separator > 0) & rest.rlike(SIGNED_INTEGER), rest.try_cast("int"))


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round the way NumPy rounds frames: scale, round half to even, unscale.

    0.125 gives 0.12 and 1.015 gives 1.01, because the scaled double is rounded.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * scale) / scale


def top_category(c: str | Column = "categories") -> Column:
    """First element of the first category path; null if missing, empty or ''."""
    return F.nullif(F.get(F.get(col(c), 0), 0), F.lit(""))


def first_map_entry(c: str | Column) -> Column:
    """The first entry of a map in stored order, as a struct(key, value); null if empty."""
    return F.get(F.map_entries(col(c)), 0)


def relation_list(c: str | Column, relation: str) -> Column:
    """The list stored under one relation of a related-products map; null if absent."""
    return F.try_element_at(col(c), F.lit(relation))


def title_tokens(c: str | Column = "title") -> Column:
    """Lower-case each character, then split at every single space; empty tokens are kept."""
    # lower() alone would turn a capital sigma at a word's end into the final form
    return F.split(F.lower(F.translate(col(c), "Σ", "σ")), " ", -1)


def unit_interval_hash(*cols: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the given values and the seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)
