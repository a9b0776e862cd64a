"""Saving intermediate tables where every executor can read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import run_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return the written table.

    Later steps then read finished files: a lost executor costs a reread, not a recomputation.
    """
    path = run_dir(df.sparkSession, f"llm/{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh shared folder for files that a job writes itself."""
    return run_dir(spark, f"llm/{job}")
