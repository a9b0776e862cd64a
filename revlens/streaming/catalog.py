"""Streaming catalogue upsert: export rows applied as they arrive, newest version winning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.operators import upsert
from revlens.sources import catalog_export, sinks
from revlens.streaming.io import compact_log, run_until_caught_up, upsert_writer

VERSION_SCHEMA = (
    "asin string, title string, price double, categories array<array<string>>, "
    "salesRank map<string,int>, related map<string,array<string>>, updated_at timestamp"
)


def stream_catalog_upsert(updates_stream: DataFrame, products: DataFrame, output: str) -> DataFrame:
    """Apply streamed export rows to the catalogue; an older version arriving late never wins.

    Two streaming queries share the decoded stream: one appends undecodable
    values to ``output``/quarantine, the other keeps the newest valid version
    per product in Spark's state store (a running ``max_by`` by export time and
    raw texts); each batch's changed versions are logged, folded into the newest
    version per product, and the merged catalogue is rewritten to
    ``output``/catalog, so the table is current after every batch. It is
    returned as written after the last batch.
    """
    decoded = catalog_export.decode_export(updates_stream)
    run_until_caught_up(
        catalog_export.decode_failures(decoded).writeStream.format("parquet").outputMode("append"),
        f"{output}/_checkpoint_quarantine",
        f"{output}/quarantine",
    )
    versions = upsert.latest_valid_versions(decoded)

    def merge_catalog(latest: DataFrame, batch_id: int) -> None:
        upsert.apply_versions(products, latest).write.mode("overwrite").parquet(f"{output}/catalog")

    sink = upsert_writer(
        f"{output}/versions", f"{output}/latest_versions", ["asin"], VERSION_SCHEMA, after_fold=merge_catalog
    )
    run_until_caught_up(
        versions.writeStream.outputMode("update").foreachBatch(sink), f"{output}/_checkpoint_versions"
    )
    spark = updates_stream.sparkSession
    latest = compact_log(spark, f"{output}/versions", f"{output}/latest_versions", ["asin"], VERSION_SCHEMA)
    return sinks.write_table(upsert.apply_versions(products, latest), f"{output}/catalog")
