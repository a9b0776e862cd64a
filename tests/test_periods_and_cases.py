"""Quantiles from stored months, and cases of missing products across restarts."""

import os
import shutil
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from revlens.operators.period_quantiles import add_months, period_quantiles
from revlens.plans import streams
from revlens.sources import catalog_export, tables
from revlens.streaming.cases import missing_products
from revlens.streaming.io import parquet_stream
from tests.conftest import assert_same_rows, data_root
from tests.test_streams import land


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_stay_within_the_rank_error(spark, tmp_path, folder):
    root = os.path.join(data_root(), folder)
    reviews, products = tables.reviews(spark, root), tables.products(spark, root)
    border = "timestamp'2013-03-01'"
    add_months(reviews.where(f"loaded_at < {border}"), products, str(tmp_path / "months"))
    # the earlier reviews are gone by now, and the stored months are not read again
    months = add_months(reviews.where(f"loaded_at >= {border} OR overall = 1"), products, str(tmp_path / "months"))
    found = period_quantiles(months).collect()

    price = {}
    for p in products.select("asin", "price").collect():
        price[p.asin] = max((v for v in (price.get(p.asin), p.price) if v is not None and v == v), default=None)
    values = defaultdict(list)
    for r in reviews.select("asin", "overall", F.date_format("loaded_at", "yyyy-MM").alias("month")).collect():
        for measure, value in (("rating", r.overall), ("price", price.get(r.asin))):
            if value is not None and value == value:
                for period in (r.month, r.month[:4], "all"):
                    values[period, measure].append(value)
    assert {(r.period, r.measure, r.probability) for r in found} == {(*key, p) for key in values for p in (0.25, 0.5, 0.75)}
    for r in found:
        own = sorted(values[r.period, r.measure])
        n = len(own)
        assert r.value_count == n
        first, last = bisect_left(own, r.value) + 1, bisect_right(own, r.value)
        assert first <= last
        assert first - (0.05 * n + 1) <= r.probability * n <= last + 0.05 * n + 1


def expected_cases(reviews, updates):
    """Cases by comparing every review with its product's earliest valid export."""
    known = catalog_export.decode_export(updates).where("size(bad_columns) = 0").groupBy("asin").agg(F.min("exported_at").alias("closed_at"))
    waiting = reviews.where("asin IS NOT NULL").join(known, "asin", "left").where("closed_at IS NULL OR closed_at > loaded_at")
    return waiting.groupBy("asin").agg(F.min("loaded_at"), F.count("*"), F.first("closed_at")).collect()


@pytest.mark.parametrize("ahead", ["reviews", "catalog_updates", "both"])
def test_cases_do_not_depend_on_which_stream_runs_ahead(spark, tmp_path, ahead):
    root = os.path.join(data_root(), "odd")
    paths = {name: land(tables.table_path(root, name), str(tmp_path / "staged" / name), 2) for name in ("reviews", "catalog_updates")}
    for name, parts in paths.items():
        os.makedirs(tmp_path / name)
        os.link(parts[0], tmp_path / name / "0.parquet")
        if ahead == name:
            os.link(parts[1], tmp_path / name / "1.parquet")
    run = lambda: missing_products(*(parquet_stream(spark, str(tmp_path / name), 1) for name in paths), str(tmp_path / "out"))
    run()
    for name, parts in paths.items():
        if ahead != name:
            os.link(parts[1], tmp_path / name / "1.parquet")
    want = expected_cases(tables.reviews(spark, root), tables.catalog_updates(spark, root))
    assert want
    assert_same_rows(run().collect(), want)
    assert_same_rows(run().collect(), want)


def test_only_products_that_waited_get_rows_in_the_case_table(spark, tmp_path):
    late = 2**53 + 1  # microseconds that a float cannot hold
    updates = "asin string, exported_at timestamp, title string, price string, categories string, salesRank string, related string"

    def arrive(name, rows, schema):
        times = [(asin, datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=at), *rest) for asin, at, *rest in rows]
        spark.createDataFrame(times, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def run():
        found = missing_products(*(parquet_stream(spark, str(tmp_path / name)) for name in ("reviews", "updates")), str(tmp_path / "out"))
        written = spark.read.parquet(str(tmp_path / "out" / "cases"))
        return [sorted(map(tuple, table.collect())) for table in (
            found.select("asin", F.unix_micros("opened_at"), "waiting_reviews", F.unix_micros("closed_at")), written.groupBy("asin").count()
        )]

    # a repeated delivery counts twice, equal times don't wait, and a review without a product is left out
    arrive("reviews", [("open", 5), ("open", 5), ("open", 9), ("known", 7), ("void", 5), ("far", late), (None, 1)], "asin string, loaded_at timestamp")
    exports = [("open", 8, "1.5"), ("open", 2, "no price"), ("known", 7, "2"), ("void", 6, None), ("never reviewed", 1, "3")]
    arrive("updates", [(asin, at, "title", price, None, None, None) for asin, at, price in exports], updates)
    cases, written = run()
    assert cases == [("far", late, 1, None), ("open", 5, 2, 8), ("void", 5, 1, 6)]
    assert written == [("far", 1), ("open", 1), ("void", 1)]
    # an older export voids a case; what comes after that leaves the table alone
    arrive("updates", [("void", 4, "title", None, None, None, None)], updates)
    run()
    arrive("reviews", [("void", 5), ("known", 8)], "asin string, loaded_at timestamp")
    cases, written = run()
    assert cases == [("far", late, 1, None), ("open", 5, 2, 8)]
    assert written == [("far", 1), ("open", 1), ("void", 2)]


def test_a_replaced_file_is_read_again(spark, tmp_path):
    root = tmp_path / "tables"
    os.makedirs(root)
    source = tables.table_path(os.path.join(data_root(), "sf0.001"), "reviews")
    table = pq.read_table(source)
    pq.write_table(table.slice(0, 50), root / "reviews.parquet")
    ratings = lambda: sum(r.rating_count for r in streams.streaming_product_ratings(spark, str(root)).collect())
    usable = lambda t: sum(a is not None and o is not None and o == o for a, o in zip(t["asin"].to_pylist(), t["overall"].to_pylist()))
    assert ratings() == usable(table.slice(0, 50))
    shutil.copy(source, root / "reviews.parquet")
    assert ratings() == usable(table) == ratings()
