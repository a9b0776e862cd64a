"""Decoding the text-form catalogue export into typed columns, flagging what does not decode.

Nested values arrive as printed Python literals: ``[['Tools', 'Saws']]``,
``{'Tools': 12}``, ``{'also_viewed': ['B00001ABCD']}``. Each value is checked
against an anchored regular expression for its whole shape, then taken apart
with ``regexp_extract_all`` and ``transform``. Everything runs as JVM
expressions inside the scan stage; no row goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quoted string: single or double quotes; a backslash may escape only a quote or a backslash.
_SQ = r"""'(?:[^'\\]++|\\['"\\])*+'"""
_DQ = r""""(?:[^"\\]++|\\['"\\])*+\""""
STRING = f"(?:{_SQ}|{_DQ})"
_WS = r"\s*+"
STRING_LIST = rf"\[{_WS}(?:{STRING}(?:{_WS},{_WS}{STRING})*+)?{_WS}\]"
INTEGER = r"-?[0-9]+"

CATEGORIES_SHAPE = rf"^\[{_WS}(?:{STRING_LIST}(?:{_WS},{_WS}{STRING_LIST})*+)?{_WS}\]\z"
EMPTY_LIST = rf"^\[{_WS}\]\z"
_RANK_ENTRY = rf"({STRING}){_WS}:{_WS}({INTEGER})"
SALES_RANK_SHAPE = rf"^\{{{_WS}(?:{STRING}{_WS}:{_WS}{INTEGER}(?:{_WS},{_WS}{STRING}{_WS}:{_WS}{INTEGER})*+)?{_WS}\}}\z"
_RELATED_ENTRY = rf"({STRING}){_WS}:{_WS}({STRING_LIST})"
RELATED_SHAPE = (
    rf"^\{{{_WS}(?:{STRING}{_WS}:{_WS}{STRING_LIST}"
    rf"(?:{_WS},{_WS}{STRING}{_WS}:{_WS}{STRING_LIST})*+)?{_WS}\}}\z"
)
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"

EXPORTED_COLUMNS = ("price", "categories", "salesRank", "related")


def is_missing_text(c: Column) -> Column:
    """Null, empty, or exactly the CSV missing marker NA."""
    return c.isNull() | (c == "") | (c == "NA")


def _unquote(token: Column) -> Column:
    body = F.substring(token, F.lit(2), F.length(token) - 2)
    return F.regexp_replace(body, F.lit(r"\\(.)"), F.lit("$1"))


def _strings(list_text: Column) -> Column:
    return F.transform(F.regexp_extract_all(list_text, F.lit(STRING), 0), _unquote)


def decode_price(raw: Column) -> tuple[Column, Column]:
    """(price, bad): a plain decimal after trimming spaces, else null and flagged."""
    trimmed = F.trim(raw)
    ok = trimmed.rlike(PLAIN_DECIMAL)
    value = F.when(~is_missing_text(raw) & ok, trimmed.try_cast("double"))
    bad = ~is_missing_text(raw) & ~ok
    return value, bad


def decode_categories(raw: Column) -> tuple[Column, Column]:
    """(categories, bad): a list of lists of quoted strings."""
    ok = raw.rlike(CATEGORIES_SHAPE)
    # an empty outer list looks like an inner one
    lists = F.when(raw.rlike(EMPTY_LIST), F.array().cast("array<string>")).otherwise(F.regexp_extract_all(raw, F.lit(STRING_LIST), 0))
    value = F.when(~is_missing_text(raw) & ok, F.transform(lists, _strings))
    return value, ~is_missing_text(raw) & ~ok


def decode_sales_rank(raw: Column) -> tuple[Column, Column]:
    """(salesRank, bad): a dict of quoted keys to int ranks, in written order."""
    keys = F.transform(F.regexp_extract_all(raw, F.lit(_RANK_ENTRY), 1), _unquote)
    ranks = F.transform(F.regexp_extract_all(raw, F.lit(_RANK_ENTRY), 2), lambda r: r.try_cast("int"))
    # every rank must fit an int, and printed dicts never repeat a key
    ok = (
        raw.rlike(SALES_RANK_SHAPE)
        & F.forall(ranks, lambda r: r.isNotNull())
        & (F.size(F.array_distinct(keys)) == F.size(keys))
    )
    value = F.when(~is_missing_text(raw) & ok, F.map_from_arrays(keys, ranks))
    return value, ~is_missing_text(raw) & ~ok


def decode_related(raw: Column) -> tuple[Column, Column]:
    """(related, bad): a dict of quoted keys to lists of quoted strings."""
    keys = F.transform(F.regexp_extract_all(raw, F.lit(_RELATED_ENTRY), 1), _unquote)
    lists = F.transform(F.regexp_extract_all(raw, F.lit(_RELATED_ENTRY), 2), _strings)
    ok = raw.rlike(RELATED_SHAPE) & (F.size(F.array_distinct(keys)) == F.size(keys))
    value = F.when(~is_missing_text(raw) & ok, F.map_from_arrays(keys, lists))
    return value, ~is_missing_text(raw) & ~ok


def decode_export(updates: DataFrame) -> DataFrame:
    """Typed price and nested columns, the raw texts (``raw_*``) and ``bad_columns``.

    A missing value (null, '' or 'NA') decodes to null and is never flagged.
    """
    price, bad_price = decode_price(F.col("price"))
    categories, bad_categories = decode_categories(F.col("categories"))
    sales_rank, bad_sales_rank = decode_sales_rank(F.col("salesRank"))
    related, bad_related = decode_related(F.col("related"))
    flags = [
        F.when(bad_price, F.lit("price")),
        F.when(bad_categories, F.lit("categories")),
        F.when(bad_sales_rank, F.lit("salesRank")),
        F.when(bad_related, F.lit("related")),
    ]
    return updates.select(
        "asin",
        "exported_at",
        "title",
        price.alias("price"),
        categories.alias("categories"),
        sales_rank.alias("salesRank"),
        related.alias("related"),
        F.array_compact(F.array(*flags)).alias("bad_columns"),
        *[F.col(c).alias(f"raw_{c}") for c in ("title",) + EXPORTED_COLUMNS],
    )


DECODED_COLUMNS = ("asin", "exported_at", "title", "price", "categories", "salesRank", "related", "bad_columns")


def load_catalog_export(updates: DataFrame) -> DataFrame:
    """One typed row per export row (repeats kept) with the list of columns that failed to decode."""
    return decode_export(updates).select(*DECODED_COLUMNS)


def decode_failures(decoded: DataFrame) -> DataFrame:
    """Quarantine rows: (asin, exported_at, column, raw_value), one per bad value."""
    bad = decoded.select("asin", "exported_at", F.explode("bad_columns").alias("column"), *[
        f"raw_{c}" for c in EXPORTED_COLUMNS
    ])
    raw = F.coalesce(*[F.when(F.col("column") == c, F.col(f"raw_{c}")) for c in EXPORTED_COLUMNS])
    return bad.select("asin", "exported_at", "column", raw.alias("raw_value"))
