"""Stream sources, the run loop and an idempotent per-batch upsert log."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def table_glob(root: str, name: str) -> str:
    """A glob matching exactly one table file, usable as a file-stream source path."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or a glob), oldest first.

    The schema is read once from the files' footers; file streams need it fixed.
    """
    schema: StructType = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, commit, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    handle = query.start(path) if path is not None else query.start()
    handle.awaitTermination()


def batch_log_writer(log_path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink writing each batch to its own ``batch_id=N`` folder.

    A batch replayed after a failure overwrites its own folder with the same
    rows, so the log stays exactly-once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    return write


def newest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the newest batch in a log of ``batch_log_writer``."""
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*value_cols, F.col("batch_id")), F.col("batch_id"))
    latest = log.groupBy(*keys).agg(newest.alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols + ["batch_id"]])


def _folded_upto(spark: SparkSession, current_root: str) -> int:
    try:
        return spark.read.parquet(f"{current_root}/_marker").first()["upto"]
    except AnalysisException:
        return -1


def compact_log(spark: SparkSession, log_path: str, current_root: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Fold the batches logged since the last fold into the current table and return it.

    Each fold writes a new version ``current_root``/upto=N (N = newest batch
    folded in), then records N in ``current_root``/_marker; the next fold reads
    that version plus only the log partitions with a larger batch id, so its
    cost follows the new updates and the number of keys, not the length of the
    history. A fold interrupted before its marker is simply redone.
    """
    upto = _folded_upto(spark, current_root)
    try:
        fresh = spark.read.parquet(log_path).where(F.col("batch_id") > upto)
    except AnalysisException:
        fresh = None
    previous = spark.read.parquet(f"{current_root}/upto={upto}") if upto >= 0 else None
    if fresh is None or fresh.limit(1).count() == 0:
        if previous is None:
            return spark.createDataFrame([], schema)
        return previous.drop("batch_id")
    newest_batch = fresh.agg(F.max("batch_id")).first()[0]
    if previous is not None:
        fresh = fresh.unionByName(previous.select(*fresh.columns))
    merged = newest_rows(fresh, keys)
    merged.write.mode("overwrite").parquet(f"{current_root}/upto={newest_batch}")
    spark.createDataFrame([(int(newest_batch),)], "upto bigint").write.mode("overwrite").parquet(
        f"{current_root}/_marker"
    )
    return spark.read.parquet(f"{current_root}/upto={newest_batch}").drop("batch_id")


def upsert_writer(
    log_path: str,
    current_root: str,
    keys: Sequence[str],
    schema: str,
    after_fold: Callable[[DataFrame, int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that logs a batch of updated rows and folds it into the current table.

    The table is therefore current after every batch. A batch replayed after a
    failure rewrites its own log folder with the same rows and is folded at most
    once more, so the table stays exactly-once. ``after_fold`` receives the new
    current table and the batch id.
    """
    write_log = batch_log_writer(log_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_log(batch, batch_id)
        current = compact_log(batch.sparkSession, log_path, current_root, keys, schema)
        if after_fold is not None:
            after_fold(current, batch_id)

    return write


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A written table, or an empty one with ``schema`` if nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def output_for(sources: Sequence[DataFrame], base: str) -> str:
    """The folder under ``base`` where a stream over these tables goes on, or a new one.

    New files are only added to what was read before. If a file already read was replaced or removed, its
    old rows cannot be taken back, so the stream starts again in a new folder.
    """
    spark, columns = sources[0].sparkSession, ("file_path", "file_size", "file_modification_time")
    present = reduce(DataFrame.union, [table.select(*(f"_metadata.{c}" for c in columns)) for table in sources]).distinct()
    seen = read_or_empty(spark, f"{base}/files", "run int, file_path string, file_size bigint, file_modification_time timestamp")
    run = seen.agg(F.max("run")).first()[0] or 0
    read = seen.where(F.col("run") == run).drop("run")
    if read.join(present, list(columns), "left_anti").head(1):
        run, read = run + 1, read.limit(0)
    added = present.join(read, list(columns), "left_anti").select(F.lit(run).alias("run"), *columns)
    if added.head(1):
        added.write.mode("append").parquet(f"{base}/files")
    return f"{base}/run-{run}"
