"""Catalogue history, lossless CSV files and per-value functions."""

import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import batch, upsert
from revlens.operators.history import catalog_history
from revlens.plans import loading
from revlens.sources import catalog_export, csv_files, tables
from tests.conftest import assert_same_rows, data_root

EXPORT = "asin string, exported_at timestamp, title string, price string, categories string, salesRank string, related string"


def periods(rows):
    """Periods per product from decoded rows, one version at a time."""
    newest = {}
    for r in rows:
        if r.asin is not None and not r.bad_columns:
            raw = tuple((v is not None, v or "") for v in (r.raw_title, r.raw_price, r.raw_categories, r.raw_salesRank, r.raw_related))
            known = newest.get((r.asin, r.exported_at))
            if known is None or raw > known[0]:
                newest[r.asin, r.exported_at] = raw, (r.title, r.price, r.categories, r.ranks, r.links)
    out = {}
    for (asin, at), (_, values) in sorted(newest.items(), key=lambda item: item[0]):
        own = out.setdefault(asin, [])
        if not own or own[-1][2] != values:
            if own:
                own[-1][1] = at
            own.append([at, None, values])
    return [(asin, *period) for asin, own in out.items() for period in own]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "made up"])
def test_history_equals_walking_through_the_versions(spark, folder):
    if folder == "made up":
        rows = [("p", "A", "1"), ("p", "B", "1"), ("p", "B", "1"), ("p", "A", "1"), ("p", "A", "x"), ("p", None, "1"), ("q", None, None), ("q", None, "NA"), (None, "A", "1")]
        updates = spark.createDataFrame([(a, t, p, f"2014-01-{k + 1:02}") for k, (a, t, p) in enumerate(rows)], "asin string, title string, price string, day string")
        updates = updates.select("asin", F.to_timestamp("day").alias("exported_at"), "title", "price", *(F.lit(None).cast("string").alias(c) for c in ("categories", "salesRank", "related")))
        updates = updates.unionByName(updates).repartition(3)
    else:
        updates = tables.catalog_updates(spark, os.path.join(data_root(), folder))
    decoded = catalog_export.decode_export(updates)
    # entry lists keep the order that a map loses on its way into Python
    entries = {"ranks": F.map_entries("salesRank"), "links": F.map_entries("related")}
    want = periods(decoded.withColumns(entries).collect())
    found = catalog_history(decoded)
    got = found.withColumns(entries).collect()
    assert sorted(((r.asin, r.valid_from, r.valid_to, (r.title, r.price, r.categories, r.ranks, r.links)) for r in got), key=lambda w: w[:2]) == sorted(want, key=lambda w: w[:2])
    current = found.where("valid_to IS NULL").select("asin", *upsert.EXPORTED).collect()
    assert_same_rows(current, upsert.latest_valid_versions(decoded).drop("updated_at").collect())
    if folder == "made up":
        assert [r.title for r in sorted(got, key=lambda r: r.valid_from) if r.asin == "p"] == ["A", "B", "A", None]


TEXTS = [None, "", "NA", "NaN", "null", "\\N", "\\\\N", "\\n", "a\nb\r\n", "\\", " edge ", "\t", ",", '"', '""', 'say "hi", ok\\"', "é 😀", "0012", "#", "'", "\\\\\n\\r"]


def test_csv_files_keep_every_value(spark, tmp_path):
    rows = [
        (t, [None, 0.1, float("nan"), float("inf"), -0.0][k % 5], [None, [], [None], [[]], [[t, None], ["x"]]][k % 5], [None, {}, {"b": 1, "a": None}, {t or "-": 2}][k % 4], k, None)
        for k, t in enumerate(TEXTS)
    ]
    df = spark.createDataFrame(rows, "`a,b` string, price double, lists array<array<string>>, ranks map<string,int>, n bigint, nothing string").repartition(3)
    csv_files.write_csv(df, str(tmp_path / "files"))
    back = csv_files.read_csv(spark, str(tmp_path / "files"), df.schema)
    entries = F.map_entries("ranks")
    order = lambda d: sorted(map(repr, d.withColumn("ranks", entries).collect()))
    assert order(back) == order(df)
    lines = spark.read.text(str(tmp_path / "files")).where("value LIKE '\"a,b\",%'").count()
    assert lines > 0


def test_csv_files_of_an_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "a string, b map<string,int>")
    csv_files.write_csv(df, str(tmp_path / "none"))
    assert csv_files.read_csv(spark, str(tmp_path / "none"), df.schema).collect() == []


def test_exported_catalogue_keeps_map_order(spark):
    root = os.path.join(data_root(), "sf0.01")
    ranks = lambda d: {r[0]: r[1:] for r in d.select("asin", F.map_entries("salesRank"), F.map_entries("related")).collect()}
    assert ranks(loading.export_catalog_csv(spark, root)) == ranks(tables.products(spark, root))


@pytest.mark.parametrize("text, name", [
    ("""[["Kid's", 'Toys']]""", "Kid's"), ("[['']]", ""), ("[[]]", None), ("None", None), ("[['Tools', 'Sa", "Tools"), ("[['Too", None), ("""[["Kid's 'Toys'""", None), ("'a\\'b'", "a\\"), ("' x '", " x "),
])
def test_first_quoted_name(text, name):
    assert batch.first_quoted(text) == name
