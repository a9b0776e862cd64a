"""From raw documents to a tokenised training corpus.

Each stage takes the documents that the one before it kept, as a table read back from storage:
low quality goes first, then near duplicates, then documents holding benchmark items; sources
are mixed to their targets, and the result is written as flat token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, mixing, near_duplicates, quality, queries, token_files
from revlens.llm.storage import new_folder, saved
from revlens.sources.tables import read_table

MIN_QUALITY = 0.3


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is more likely bad than the threshold allows."""
    classifier = queries.quality_classifier(spark, sf_dir)
    # the text is scored as a copy, because scoring consumes the column it reads
    scored = quality.score_quality(docs.withColumn("scored text", F.col("text")), classifier, "scored text")
    return scored.where(F.col("score") >= MIN_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their word targets."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and list its documents as the files hold them."""
    folder = new_folder(spark, "training-corpus")
    token_files.write_token_files(docs, folder, queries.tokenizer_definition(), queries.END_ID)
    return token_files.read_checksums(spark, folder)


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, saving what each returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
