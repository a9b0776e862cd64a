"""The corpus queries over a folder of tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, exact_duplicates, language, language_model, licenses, mixing, near_duplicates, quality, repeated_passages, token_files
from revlens.llm.storage import new_folder
from revlens.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0


def held_out(id_column: str, folds: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == 0, F.lit(False))


def tokenizer_definition(folder: str | None = None) -> str:
    """The tokenizer's JSON from ``folder`` or, by default, the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def quality_classifier(spark: SparkSession, root: str) -> quality.Classifier:
    """The classifier, fitted on labelled documents outside the held-out fold."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return quality.fit_classifier(docs, labels.where(~held_out("doc_id", 5)))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with the fold it was judged in."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_classifier(spark, root))
    return scored.select("doc_id", held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = licenses.scan_licenses(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def token_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Tokenise all documents into flat files and list what the files hold."""
    folder = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), folder, tokenizer_definition(), END_ID)
    return token_files.read_checksums(spark, folder)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document so that sources reach their targets."""
    # the id is taken out first: next to a calculation with copies, Spark would keep the whole document for it
    mixed = mixing.mix_sources(read_table(spark, root, "documents")).select("doc.doc_id", "size", "source_size", "target", "copies")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    leaks = decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return leaks.withColumnRenamed("id", "doc_id")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    found = exact_duplicates.exact_duplicates(read_table(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("key")).alias("text_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    found = near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a language model that never saw the held-out fold."""
    scored = language_model.score_likelihood(read_table(spark, root, "documents"), ~held_out("doc_id", 10))
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page."""
    found = language.identify_languages(read_table(spark, root, "pages"), read_table(spark, root, "documents"))
    return found.withColumnRenamed("id", "page_id")


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages that occurred earlier."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"), with_text=False)
    return cut.withColumnRenamed("id", "doc_id")
