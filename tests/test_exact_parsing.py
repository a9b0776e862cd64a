"""Text fields at the edges of their grammar; all texts are made up for the tests."""

from pyspark.sql import functions as F

from revlens.functions import fields, stats
from revlens.operators import audit
from revlens.sources import catalog_export, review_csv


def test_votes_year_and_tokens(spark):
    rows = [("[2, 3]", "09 3, 2013", "Σ ΟΔΟΣ"), ("[2, 3]\n", "09\n3, 2013", None), ("[99999999999999999999, 3]", "2013", "")]
    df = spark.createDataFrame(rows, "votes string, day string, title string")
    helpful, total = fields.votes("votes")
    found = df.select(helpful, total, fields.review_year("day"), fields.title_tokens()).collect()
    assert [tuple(r) for r in found] == [(2, 3, 2013, ["σ", "οδοσ"]), (None, None, 2013, None), (None, None, None, [""])]


def test_export_texts(spark):
    df = spark.createDataFrame([("[]", "12.99"), ("[[]]", "12.99\n"), ("[['x']]\n", "1")], "categories string, price string")
    found = df.select(*catalog_export.decode_categories(F.col("categories")), *catalog_export.decode_price(F.col("price"))).collect()
    assert [tuple(r) for r in found] == [([], False, 12.99, False), ([[]], False, None, True), (None, True, 1.0, False)]


def test_csv_numbers_and_line_ends(spark):
    line = lambda overall, end="": f'A1,B1,n,"[0, 0]",text,{overall},s,0,"09 3, 2013"{end}'
    texts = [line("5"), line("5d"), line("NaN"), line("4.5", "\r"), line("4.5", "\n")]
    lines = spark.createDataFrame([("f", k + 2, t) for k, t in enumerate(texts)], "file_name string, line_number bigint, line string")
    classified = review_csv.classify_lines(lines)
    assert {r.line_number: r.overall for r in review_csv.typed_reviews(classified).collect()} == {2: 5.0, 3: None, 4: None}
    assert {r.reason for r in classified.where("line_number > 4").collect()} == {"bad_quoting"}


def test_correlation_with_a_constant_side(spark):
    groups = spark.createDataFrame([(k, float(k), 1.0, 12.99) for k in (1, 3, 7, 11)], "n bigint, mean double, m2 double, price double")
    assert stats.grouped_pearson(groups, "n", "mean", "m2", "price").first().correlation is None


def test_correlation_where_all_ratings_are_equal(spark):
    # means of 3.3 differ in their last bits between products with different numbers of reviews
    reviews = spark.createDataFrame([(f"p{k}", 3.3) for k in range(1, 9) for _ in range(k * k)], "asin string, overall double")
    products = spark.createDataFrame([(f"p{k}", float(k)) for k in range(1, 9)], "asin string, price double")
    assert tuple(audit.rating_price_correlation(reviews, products).first()) == (204, None, None)
