"""Scanning CSV files: doubled quotes, NA markers and forced id types."""

from revlens.operators import batch
from revlens.sources.csv_files import scan_csv


def write(tmp_path, text):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text(text, encoding="utf-8")
    return str(folder)


# Made-up export rows for this test.
CSV_TEXT = 'asin,title,price\n0012,"a ""q"", b",NA\n0013,plain,2.5\n0014,n/a,NA\n'


def test_forced_types_keep_leading_zeros(spark, tmp_path):
    path = write(tmp_path, CSV_TEXT)
    rows = scan_csv(spark, path, types={"asin": "string"}).orderBy("asin").collect()
    assert rows[0].asin == "0012" and rows[0].title == 'a "q", b' and rows[0].price is None
    assert rows[1].price == 2.5
    inferred = scan_csv(spark, path).schema["asin"].dataType.typeName()
    assert inferred in ("integer", "long")


def test_more_missing_markers(spark, tmp_path):
    path = write(tmp_path, CSV_TEXT)
    rows = scan_csv(spark, path, types={"asin": "string"}, missing=("NA", "n/a")).orderBy("asin").collect()
    assert rows[2].title is None


def test_vectorised_column_function(spark):
    import pandas as pd

    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "overall double")

    def doubled(s: pd.Series) -> pd.Series:
        return s * 2

    out = batch.map_column(df, "overall", doubled, "double", "twice").collect()
    assert sorted((r.twice for r in out), key=lambda v: (v is None, v)) == [2.0, 6.0, None]
