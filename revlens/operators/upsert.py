"""Merging exported catalogue versions into the typed catalogue.

Per product the newest valid export version wins; ties on the export time go
to the greatest raw texts (title, price, categories, salesRank, related; null
lowest). The winner is found with one partial-then-final ``max_by``
aggregation per asin, so products exported many times never skew a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources import catalog_export

# Columns an export version replaces; imUrl, brand and description are kept.
EXPORTED = ("title", "price", "categories", "salesRank", "related")
CATALOG_COLUMNS = ("asin", "title", "price", "imUrl", "brand", "categories", "salesRank", "related", "description")


def version_order() -> F.Column:
    """Which of two versions of a product is newer: export time, then raw texts, null lowest."""
    return F.struct(
        F.col("exported_at"),
        *[F.col(f"raw_{c}") for c in EXPORTED],
    )


def latest_valid_versions(decoded: DataFrame) -> DataFrame:
    """(asin, exported columns, updated_at) of the newest valid version of each product."""
    valid = decoded.where((F.size("bad_columns") == 0) & F.col("asin").isNotNull())
    winner = F.max_by(F.struct(*[F.col(c) for c in EXPORTED], F.col("exported_at")), version_order())
    return valid.groupBy("asin").agg(winner.alias("_v")).select(
        "asin", *[F.col(f"_v.{c}").alias(c) for c in EXPORTED], F.col("_v.exported_at").alias("updated_at")
    )


def apply_versions(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Full outer merge on asin: exported columns from the version, the others from the catalogue."""
    updated = F.col("updated_at") if "updated_at" in catalog.columns else F.lit(None).cast("timestamp")
    base = catalog.select(*CATALOG_COLUMNS, updated.alias("updated_at"))
    c = base.alias("c")
    v = latest.alias("v")
    merged = c.join(v, F.col("c.asin") == F.col("v.asin"), "full_outer")
    has_version = F.col("v.asin").isNotNull()
    out = [F.coalesce(F.col("v.asin"), F.col("c.asin")).alias("asin")]
    for col in CATALOG_COLUMNS[1:]:
        if col in EXPORTED:
            out.append(F.when(has_version, F.col(f"v.{col}")).otherwise(F.col(f"c.{col}")).alias(col))
        else:
            out.append(F.col(f"c.{col}").alias(col))
    out.append(F.when(has_version, F.col("v.updated_at")).otherwise(F.col("c.updated_at")).alias("updated_at"))
    return merged.select(*out)


def upsert_catalog(products: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalogue with the newest valid export version of each product applied."""
    decoded = catalog_export.decode_export(updates)
    return apply_versions(products, latest_valid_versions(decoded))
