"""Streaming jobs: stopped and restarted between batches, they end equal to the batch results."""

import os

import pyarrow.parquet as pq

from revlens.operators import audit, reviews, upsert
from revlens.streaming import catalog as catalog_streams, reviews as review_streams
from revlens.streaming.io import parquet_stream
from revlens.sources import tables
from tests.conftest import assert_same_rows, data_root

FOLDER = "odd"


def land(source_path, landing, parts, order_by=None):
    """Split a table into ``parts`` files in ``landing``, in arrival order; returns the file paths."""
    table = pq.read_table(source_path)
    if order_by:
        table = table.sort_by(order_by)
    os.makedirs(landing, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def run_in_two_starts(spark, tmp_path, name, job):
    """Land a third of the reviews, run, then land the rest and run again from the checkpoint."""
    source = tables.table_path(os.path.join(data_root(), FOLDER), "reviews")
    staged = tmp_path / "staged"
    landing = tmp_path / "landing"
    paths = land(source, str(staged), 3, order_by=[("loaded_at", "ascending")])
    os.makedirs(landing)
    os.link(paths[0], landing / os.path.basename(paths[0]))
    output = str(tmp_path / name)
    job(parquet_stream(spark, str(landing), max_files_per_trigger=1), output)
    for p in paths[1:]:
        os.link(p, landing / os.path.basename(p))
    return job(parquet_stream(spark, str(landing), max_files_per_trigger=1), output)


def all_reviews(spark):
    return tables.reviews(spark, os.path.join(data_root(), FOLDER))


def test_ingest_dedupes_across_restarts(spark, tmp_path):
    got = run_in_two_starts(spark, tmp_path, "ingest", review_streams.ingest_reviews)
    assert_same_rows(got.collect(), reviews.dedupe_reviews(all_reviews(spark)).collect())


def test_ingest_does_not_depend_on_file_order(spark, tmp_path):
    source = tables.table_path(os.path.join(data_root(), FOLDER), "reviews")
    land(source, str(tmp_path / "landing"), 3, order_by=[("loaded_at", "descending")])
    expected = reviews.dedupe_reviews(all_reviews(spark)).collect()
    for files in (1, None):
        stream = parquet_stream(spark, str(tmp_path / "landing"), max_files_per_trigger=files)
        assert_same_rows(review_streams.ingest_reviews(stream, str(tmp_path / f"out-{files}")).collect(), expected)


def test_replaced_files_change_the_version(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(5).write.parquet(path)
    before = tables.files_version(spark.read.parquet(path))
    assert before == tables.files_version(spark.read.parquet(path))
    spark.range(5).write.mode("overwrite").parquet(path)
    assert before != tables.files_version(spark.read.parquet(path))


def test_live_profiles_equal_batch_profiles(spark, tmp_path):
    got = run_in_two_starts(spark, tmp_path, "profiles", review_streams.live_reviewer_profiles)
    assert_same_rows(got.collect(), reviews.reviewer_profiles(all_reviews(spark)).collect())


def test_live_ratings_and_years(spark, tmp_path):
    ratings = run_in_two_starts(spark, tmp_path, "ratings", review_streams.live_product_ratings)
    expected = reviews.rating_totals_per_product(all_reviews(spark)).select("asin", "rating_count", "rating_mean")
    assert_same_rows(ratings.collect(), expected.collect())
    years = run_in_two_starts(spark, tmp_path / "y", "years", review_streams.live_reviews_per_year)
    expected_years = reviews.reviews_per_year(all_reviews(spark)).select("year", "review_count")
    assert_same_rows(years.collect(), expected_years.collect())


def test_orphan_alerts(spark, tmp_path):
    products = tables.products(spark, os.path.join(data_root(), FOLDER))
    got = run_in_two_starts(spark, tmp_path, "orphans", lambda s, o: review_streams.orphan_alerts(s, products, o))
    assert_same_rows(got.collect(), audit.orphan_reviews(all_reviews(spark), products).collect())


def test_streamed_upsert_equals_batch_upsert(spark, tmp_path):
    root = os.path.join(data_root(), FOLDER)
    products = tables.products(spark, root)
    paths = land(tables.table_path(root, "catalog_updates"), str(tmp_path / "staged"), 4)
    landing = tmp_path / "landing"
    os.makedirs(landing)
    output = str(tmp_path / "upsert")
    # arrive in stored order, which is not export-time order: late old versions must not win
    for p in paths:
        os.link(p, landing / os.path.basename(p))
        got = catalog_streams.stream_catalog_upsert(parquet_stream(spark, str(landing), 1), products, output)
    expected = upsert.upsert_catalog(products, tables.catalog_updates(spark, root))
    assert_same_rows(got.collect(), expected.collect())


def test_ingest_collapses_a_hot_review(spark, tmp_path):
    """Made-up stream where one review is delivered many times, at different arrival times."""
    import datetime

    import pyarrow as pa

    base = datetime.datetime(2014, 1, 1)
    rows = [("U1", "A1", None, "[1, 2]", "same text", float("nan"), "s", 1, "x", base + datetime.timedelta(minutes=m))
            for m in range(3000, 0, -1)]
    rows += [("U2", "A2", None, None, "other", None, None, 2, None, base)]
    columns = ["reviewerID", "asin", "reviewerName", "helpful", "reviewText", "overall", "summary",
               "unixReviewTime", "reviewTime", "loaded_at"]
    table = pa.Table.from_pylist([dict(zip(columns, r)) for r in rows])
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(table, landing / "part-000.parquet")
    got = review_streams.ingest_reviews(parquet_stream(spark, str(landing)), str(tmp_path / "out")).collect()
    by_reviewer = {r.reviewerID: r for r in got}
    assert len(got) == 2
    assert by_reviewer["U1"].loaded_at == base + datetime.timedelta(minutes=1)
    assert by_reviewer["U1"].overall != by_reviewer["U1"].overall  # NaN kept
    assert by_reviewer["U2"].overall is None
