"""Products that are reviewed before their catalogue entry arrives, as cases that open and close."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from revlens.sources.catalog_export import decode_export
from revlens.streaming.io import batch_log_writer, newest_rows, read_or_empty, run_until_caught_up

# Functions of this module run in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CASE = "asin string, opened bigint, waiting_reviews bigint, closed bigint"
#: When the product became known, and how many reviews arrived at each earlier time.
STATE = "known bigint, times array<bigint>, reviews array<bigint>"


def follow_product(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a product's new reviews and export rows, and yield its case as it stands now.

    A product can only become known earlier than thought, never later. So reviews from after that
    time are forgotten, and the state holds no more than the reviews still waiting. A product that
    had and has no waiting review has no case, and nothing is yielded for it.

    This runs once per product and batch, mostly for a few rows, where each pandas operation costs
    more than the rows do. So the rows are taken out as arrays, and the case is one row of objects.
    """
    known, times, reviews = state.get if state.exists else (None, [], [])
    waiting = Counter(dict(zip(times, reviews)))
    for batch in batches:
        at, exported = batch["at"].to_numpy(), batch["exported"].to_numpy()
        if exported.any():
            first = int(at[exported].min())
            known = first if known is None else min(first, known)
        waiting.update(at[~exported].tolist())
    waiting = {at: n for at, n in waiting.items() if known is None or at < known}
    state.update((known, list(waiting), list(waiting.values())))
    if waiting or times:
        case = (key[0], min(waiting, default=None), sum(waiting.values()), known)
        yield pd.DataFrame([case], columns=["asin", "opened", "waiting_reviews", "closed"], dtype="object")


def missing_products(reviews: DataFrame, updates: DataFrame, output: str) -> DataFrame:
    """(asin, opened_at, waiting_reviews, closed_at) for products reviewed before their first valid export.

    Both streams are read by one query that keeps a small state per product, so either may run ahead.
    After each batch the cases it touched are written to ``output``/cases, where the newest row per product
    counts; a case without waiting reviews is void. A restart goes on from ``output``/_checkpoint.
    """
    spark = reviews.sparkSession
    arrived = reviews.select("asin", F.unix_micros("loaded_at").alias("at"), F.lit(False).alias("exported"))
    valid = decode_export(updates).where(F.size("bad_columns") == 0)
    both = arrived.union(valid.select("asin", F.unix_micros("exported_at"), F.lit(True))).where("asin IS NOT NULL AND at IS NOT NULL")
    cases = both.groupBy("asin").applyInPandasWithState(follow_product, CASE, STATE, "update", GroupStateTimeout.NoTimeout)
    run_until_caught_up(cases.writeStream.outputMode("update").foreachBatch(batch_log_writer(f"{output}/cases")), f"{output}/_checkpoint")
    newest = newest_rows(read_or_empty(spark, f"{output}/cases", f"{CASE}, batch_id int"), ["asin"])
    return newest.where("waiting_reviews > 0").select("asin", F.timestamp_micros("opened").alias("opened_at"), "waiting_reviews", F.timestamp_micros("closed").alias("closed_at"))
