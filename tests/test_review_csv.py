"""CSV line parsing against a brute-force reading of the same quoting rules."""

import os

from revlens.sources import review_csv, tables
from tests.conftest import assert_same_rows, data_root

HEADER = "reviewerID,asin,reviewerName,helpful,reviewText,overall,summary,unixReviewTime,reviewTime"


def split_line(line):
    """Fields of a line by the export's rules, or None if any field breaks the quoting rule."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            if j < n and line[j] != ",":
                return None
            fields.append(("quoted", "".join(buf)))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            raw = line[i:j]
            if '"' in raw:
                return None
            fields.append(("plain", raw))
        if j >= n:
            return fields
        i = j + 1


def value(field):
    kind, text = field
    if kind == "plain" and text in ("", "NA"):
        return None
    return text


def to_float(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def to_int(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def brute_force(rows):
    accepted, rejected = [], []
    for file_name, line_number, line in rows:
        if line_number == 1:
            continue
        fields = split_line(line)
        if fields is None:
            rejected.append((file_name, line_number, line, "bad_quoting"))
        elif len(fields) != 9:
            rejected.append((file_name, line_number, line, "field_count"))
        else:
            v = [value(f) for f in fields]
            accepted.append((file_name, line_number, v[0], v[1], v[2], v[3], v[4], to_float(v[5]), v[6], to_int(v[7]), v[8]))
    return accepted, rejected


# Made-up export lines covering the quoting rules, for this test only.
ODD_LINES = [
    ("made_up.csv", 1, HEADER),
    ("made_up.csv", 2, 'A1,0012,"Smith, J.","[2, 3]","a ""q"", b",5,ok,1,"09 3, 2013"'),
    ("made_up.csv", 3, "A2,0013,NA,,text,NA,,2,x"),
    ("made_up.csv", 4, 'A3,0014,"NA",[1,text,4.0,s,3,y'),
    ("made_up.csv", 5, 'A4,0015,name,"[0, 0]","unterminated,5.0,s,4,z'),
    ("made_up.csv", 6, "A5,0016,name,h,t,5.0,s,5"),
    ("made_up.csv", 7, "A6,0017,name,h,t,5.0,s,5,y,extra"),
    ("made_up.csv", 8, 'A7,0018,na"me,h,t,5.0,s,5,y'),
    ("made_up.csv", 9, 'A8,0019,"x"y,h,t,5.0,s,5,y'),
    ("made_up.csv", 10, ",,,,,,,,"),
    ("made_up.csv", 11, 'A9,0020,"",h,"",abc,s,notanumber,""'),
    ("made_up.csv", 12, ""),
]


def _check(spark, lines_df):
    rows = [(r.file_name, r.line_number, r.line) for r in lines_df.collect()]
    accepted, rejected = brute_force(rows)
    assert_same_rows(review_csv.load_reviews_csv(lines_df).collect(), accepted)
    assert_same_rows(review_csv.review_csv_rejects(lines_df).collect(), rejected)
    total = sum(1 for r in rows if r[1] != 1)
    assert len(accepted) + len(rejected) == total


def test_made_up_lines(spark):
    df = spark.createDataFrame(ODD_LINES, "file_name string, line_number bigint, line string")
    _check(spark, df)
    typed = {r.line_number: r for r in review_csv.load_reviews_csv(df).collect()}
    assert typed[2].asin == "0012" and typed[2].reviewerName == "Smith, J." and typed[2].reviewText == 'a "q", b'
    assert typed[2].overall == 5.0
    assert typed[3].reviewerName is None and typed[3].overall is None and typed[3].helpful is None
    assert typed[4].reviewerName == "NA"
    reasons = {r.line_number: r.reason for r in review_csv.review_csv_rejects(df).collect()}
    assert reasons == {5: "bad_quoting", 6: "field_count", 7: "field_count", 8: "bad_quoting", 9: "bad_quoting", 12: "field_count"}


def test_whole_tables(spark):
    for folder in ("sf0.01", "odd"):
        _check(spark, tables.review_csv_lines(spark, os.path.join(data_root(), folder)))
