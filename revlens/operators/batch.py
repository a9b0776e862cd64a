"""Running callers' own Python functions over a table, batch-wise through Arrow.

These are the escape hatch for logic that has no native expression; the
library's own operators never use them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle

# Functions of this module run in Python workers; ship them by value so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nullable_pandas(arrow_type):
    """Pandas dtypes that keep null apart from NaN (pd.NA versus a float NaN)."""
    mapping = {
        pa.float64(): pd.Float64Dtype(),
        pa.float32(): pd.Float32Dtype(),
        pa.int64(): pd.Int64Dtype(),
        pa.int32(): pd.Int32Dtype(),
        pa.int16(): pd.Int16Dtype(),
        pa.int8(): pd.Int8Dtype(),
        pa.bool_(): pd.BooleanDtype(),
    }
    return mapping.get(arrow_type)


def map_batches(df: DataFrame, fn: Callable[..., pd.DataFrame], schema, *args, **kwargs) -> DataFrame:
    """Apply ``fn(batch, *args, **kwargs)`` to every Arrow batch of every partition.

    ``fn`` sees each batch as a pandas frame with nullable dtypes, so a null
    stays ``pd.NA`` and a NaN stays NaN; it sees batches, not whole partitions,
    so it must be row-local. Its output must match ``schema`` (a StructType or DDL).
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import DataType, StructType

    if not isinstance(schema, StructType):
        schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        for record_batch in batches:
            pdf = record_batch.to_pandas(types_mapper=_nullable_pandas)
            out = fn(pdf, *args, **kwargs)
            table = pa.Table.from_pandas(out, schema=arrow_schema, preserve_index=False)
            yield from table.to_batches()

    return df.mapInArrow(run, schema)


def map_column(df: DataFrame, column: str, fn: Callable[[pd.Series], pd.Series], return_type, name: str) -> DataFrame:
    """Attach ``fn(column)``, where ``fn`` turns one pandas Series into another of the same length.

    As in ``map_batches``, the Series has a nullable dtype, so nulls and NaN stay apart.
    """
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import DataType

    kind = DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    arrow_type = to_arrow_type(kind)

    def run(values: pa.Array) -> pa.Array:
        return pa.array(fn(values.to_pandas(types_mapper=_nullable_pandas)), type=arrow_type)

    return df.withColumn(name, F.arrow_udf(run, kind)(F.col(column)))


def apply_per_value(df: DataFrame, column: str, fn: Callable, return_type, name: str) -> DataFrame:
    """Attach ``fn(value)`` per non-null value (Arrow-batched Python UDF); nulls stay null."""

    def guarded(value):
        return None if value is None else fn(value)

    udf = F.udf(guarded, return_type, useArrow=True)
    return df.withColumn(name, udf(F.col(column)))


def add_to_rating(batch: pd.DataFrame, a: float = 1, b: float = 0) -> pd.DataFrame:
    """Example batch function: the rating shifted by two constants (null stays null, NaN stays NaN)."""
    out = batch[["reviewerID", "asin", "overall"]].copy()
    out["new_rating"] = out["overall"] + a + b
    return out


def add_one(values: pd.Series) -> pd.Series:
    """Example column function: each value plus one."""
    return values + 1


def first_quoted(text: str) -> str | None:
    """Example value function: what stands between the first quote character and its next occurrence."""
    start = min((at for at in map(text.find, "'\"") if at >= 0), default=-1)
    end = text.find(text[start], start + 1) if start >= 0 else -1
    return text[start + 1 : end] if end >= 0 else None
