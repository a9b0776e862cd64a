"""The history of catalogue entries: what each product's entry said, and from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.upsert import EXPORTED, version_order


def catalog_history(decoded: DataFrame) -> DataFrame:
    """One row per period in which a product's exported values stayed the same.

    ``decoded`` comes from ``catalog_export.decode_export``; rows with an undecodable value are left
    out. Of versions exported at the same time the one that an upsert would apply counts. Equal
    neighbours form one period; text, list order and map order all matter. valid_to is the start
    of the next period, null for the current one.
    """
    valid = decoded.where((F.size("bad_columns") == 0) & F.col("asin").isNotNull())
    newest = F.max_by(F.struct(*EXPORTED), version_order())
    versions = valid.groupBy("asin", "exported_at").agg(newest.alias("entry"))
    in_time = Window.partitionBy("asin").orderBy("exported_at")
    # maps cannot be compared, their entries can
    values = F.struct(*(F.map_entries(f"entry.{c}").alias(c) if c in ("salesRank", "related") else F.col(f"entry.{c}") for c in EXPORTED))
    changed = versions.withColumn("values", values).withColumn("previous", F.lag("values").over(in_time)).where(~F.col("values").eqNullSafe(F.col("previous")))
    return changed.select("asin", F.col("exported_at").alias("valid_from"), F.lead("exported_at").over(in_time).alias("valid_to"), "entry.*")
