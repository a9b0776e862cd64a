"""Scanning CSV files on shared storage into typed DataFrames.

Exports quote fields with double quotes and double them inside, and write NA
for missing values. Schema inference samples the files, which would turn ids
such as 0012 into numbers, so named columns can be forced to a type: the
inferred schema is patched and the files are read again with it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructField, StructType

# Text that marks a missing value in the exports.
MISSING_MARKERS = ("NA",)

# How lossless files write a null; no escaped text can look like it.
NULL_MARK = r"\N"
# In lossless files a backslash opens an escape, so that every record stays on one line.
ESCAPES = (("\\", "\\\\"), ("\n", r"\n"), ("\r", r"\r"))


def _reader(spark: SparkSession, null_value: str):
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("mode", "PERMISSIVE")
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str | DataType] | None = None,
    missing: Sequence[str] = MISSING_MARKERS,
    infer: bool = True,
) -> DataFrame:
    """Read CSV files with a header; ``types`` forces named columns (e.g. ids to string).

    The first marker in ``missing`` is read as null by the reader itself; any
    further markers are turned into null in text columns. Records spanning
    lines are not supported, so every file can be split across tasks.
    """
    markers = list(missing) or [""]
    reader = _reader(spark, markers[0])
    if types:
        inferred = reader.option("inferSchema", infer).csv(path).schema
        forced = {
            name: (DataType.fromDDL(t) if isinstance(t, str) else t) for name, t in types.items()
        }
        schema = StructType([
            StructField(f.name, forced.get(f.name, f.dataType), True) for f in inferred.fields
        ])
        df = reader.schema(schema).csv(path)
    else:
        df = reader.option("inferSchema", infer).csv(path)
    extra = markers[1:]
    if not extra:
        return df
    return df.select(*[
        F.when(F.col(f"`{f.name}`").isin(extra), F.lit(None)).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str) -> None:
    r"""Write ``df`` as CSV files with a header from which ``read_csv`` restores every value.

    Nulls are written as ``\N`` and empty texts as ``""``. In texts, backslashes and line breaks are
    escaped with a backslash. Lists, maps and structs are written as JSON, other types as text.
    """

    def cell(field: StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if not isinstance(field.dataType, AtomicType):
            return F.to_json(value)
        text = value.cast("string")
        for plain, escape in ESCAPES if field.dataType.typeName() == "string" else ():
            text = F.replace(text, F.lit(plain), F.lit(escape))
        return text

    cells = df.select(*(F.coalesce(cell(f), F.lit(NULL_MARK)).alias(f.name) for f in df.schema.fields))
    kept = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    cells.write.options(header=True, **kept).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan files of ``write_csv`` by their header and restore the columns named in ``schema``."""
    cells = scan_csv(spark, path, missing=[NULL_MARK], infer=False)

    def value(field: StructField) -> Column:
        text = F.col(f"`{field.name}`")
        if not isinstance(field.dataType, AtomicType):
            return F.from_json(text, field.dataType)
        if field.dataType.typeName() != "string":
            return text.cast(field.dataType)
        (backslash, doubled), *breaks = ESCAPES

        def unescaped(part: Column) -> Column:
            for plain, escape in breaks:
                part = F.replace(part, F.lit(escape), F.lit(plain))
            return part

        # text is taken apart at doubled backslashes first, so that none of them can open an escape
        parts = F.split(text, re.escape(doubled), -1)
        return F.when(text.isNotNull(), F.array_join(F.transform(parts, unescaped), backslash))

    return cells.select(*(value(f).alias(f.name) for f in schema.fields))
