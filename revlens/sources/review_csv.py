"""Parsing raw review CSV export lines into typed reviews, with a quarantine of bad lines.

Each stored line is checked on its own: fields split at commas; a field is
unquoted (no double quote at all) or wholly quoted, with inner quotes doubled.
The whole-line grammar and the field split are anchored regular expressions
with possessive quantifiers, so even 30 KB review texts match in linear time
inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of the export's header line, in field order.
REVIEW_CSV_HEADER = (
    "reviewerID", "asin", "reviewerName", "helpful", "reviewText",
    "overall", "summary", "unixReviewTime", "reviewTime",
)

# A field must end where a comma or the line end follows, so the two kinds never compete.
_FIELD = r"""(?:[^",]*+(?=,|\z)|"(?:[^"]++|"")*+"(?=,|\z))"""
WELL_QUOTED_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Each field preceded by a comma (one is prepended to the line).
_FIELD_AFTER_COMMA = rf",({_FIELD})"


def split_fields(line: Column) -> Column:
    """The raw fields of a well-quoted line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)


def field_value(raw: Column) -> Column:
    """Unquote a quoted field; an unquoted empty field or NA is null."""
    quoted = F.startswith(raw, F.lit('"'))
    body = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, body).when((raw == "") | (raw == "NA"), F.lit(None)).otherwise(raw)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with their fields and a reason: null when accepted."""
    body = lines.where(F.col("line_number") != 1)
    well_quoted = F.col("line").rlike(WELL_QUOTED_LINE)
    fields = F.when(well_quoted, split_fields(F.col("line")))
    reason = F.when(~well_quoted, F.lit("bad_quoting")).when(
        F.size(fields) != len(REVIEW_CSV_HEADER), F.lit("field_count")
    )
    return body.select("file_name", "line_number", "line", fields.alias("_fields"), reason.alias("reason"))


def typed_reviews(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed review rows (overall double, unixReviewTime bigint)."""
    values = [field_value(F.col("_fields")[i]).alias(name) for i, name in enumerate(REVIEW_CSV_HEADER)]
    accepted = classified.where(F.col("reason").isNull()).select("file_name", "line_number", *values)
    return accepted.select(
        "file_name", "line_number", "reviewerID", "asin", "reviewerName", "helpful", "reviewText",
        # the cast alone would also read texts such as 5d and NaN
        F.when(F.trim("overall").rlike(NUMBER), F.col("overall").try_cast("double")).alias("overall"),
        "summary",
        F.col("unixReviewTime").try_cast("bigint").alias("unixReviewTime"),
        "reviewTime",
    )


def load_reviews_csv(lines: DataFrame) -> DataFrame:
    """Typed review rows from the accepted lines; ids stay text, NA reads as missing."""
    return typed_reviews(classify_lines(lines))


def review_csv_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse as one record: (file_name, line_number, line, reason)."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_number", "line", "reason"
    )
