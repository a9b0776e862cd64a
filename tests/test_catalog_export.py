"""Export decoding and catalogue upserts against a brute-force parser of the printed-literal grammar."""

import datetime
import os

from revlens.operators import upsert
from revlens.plans import loading
from revlens.sources import catalog_export, tables
from tests.conftest import assert_same_rows, data_root, normalize

WS = " \t\n\x0b\f\r"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class Bad(Exception):
    pass


def _ws(s, i):
    while i < len(s) and s[i] in WS:
        i += 1
    return i


def _string(s, i):
    if i >= len(s) or s[i] not in "'\"":
        raise Bad
    quote, j, buf = s[i], i + 1, []
    while j < len(s):
        c = s[j]
        if c == "\\":
            if j + 1 < len(s) and s[j + 1] in "'\"\\":
                buf.append(s[j + 1])
                j += 2
                continue
            raise Bad
        if c == quote:
            return "".join(buf), j + 1
        buf.append(c)
        j += 1
    raise Bad


def _seq(s, i, open_, close, item):
    if i >= len(s) or s[i] != open_:
        raise Bad
    i = _ws(s, i + 1)
    out = []
    if i < len(s) and s[i] == close:
        return out, i + 1
    while True:
        value, i = item(s, i)
        out.append(value)
        i = _ws(s, i)
        if i < len(s) and s[i] == ",":
            i = _ws(s, i + 1)
            continue
        if i < len(s) and s[i] == close:
            return out, i + 1
        raise Bad


def _string_list(s, i):
    return _seq(s, i, "[", "]", _string)


def _int(s, i):
    j = i + 1 if i < len(s) and s[i] == "-" else i
    k = j
    while k < len(s) and s[k].isdigit() and s[k] in "0123456789":
        k += 1
    if k == j:
        raise Bad
    value = int(s[i:k])
    if not INT_MIN <= value <= INT_MAX:
        raise Bad
    return value, k


def _entry(value_parser):
    def parse(s, i):
        key, i = _string(s, i)
        i = _ws(s, i)
        if i >= len(s) or s[i] != ":":
            raise Bad
        value, i = value_parser(s, _ws(s, i + 1))
        return (key, value), i

    return parse


def _whole(parser, s):
    value, i = parser(s, 0)
    if i != len(s):
        raise Bad
    return value


def decode(kind, raw):
    """(value, bad) for one raw text by the export rules."""
    if raw is None or raw == "" or raw == "NA":
        return None, False
    try:
        if kind == "price":
            t = raw.strip(" ")
            head, _, tail = t.partition(".")
            ok = head.isdigit() and head.isascii() and ("." not in t or (tail.isdigit() and tail.isascii()))
            if not ok:
                raise Bad
            return float(t), False
        if kind == "categories":
            return _whole(lambda s, i: _seq(s, i, "[", "]", _string_list), raw), False
        parser = _entry(_int) if kind == "salesRank" else _entry(_string_list)
        entries = _whole(lambda s, i: _seq(s, i, "{", "}", parser), raw)
        if len({k for k, _ in entries}) != len(entries):
            raise Bad
        return dict(entries), False
    except Bad:
        return None, True


def brute_force(rows):
    decoded, failures = [], []
    for r in rows:
        values, bad = {}, []
        for kind in ("price", "categories", "salesRank", "related"):
            values[kind], flagged = decode(kind, r[kind])
            if flagged:
                bad.append(kind)
                failures.append((r["asin"], r["exported_at"], kind, r[kind]))
        decoded.append((r["asin"], r["exported_at"], r["title"], values["price"], values["categories"],
                        values["salesRank"], values["related"], bad))
    return decoded, failures


# Made-up export rows covering quoting, escapes and broken texts, for this test only.
T0 = datetime.datetime(2014, 1, 1)
ODD_EXPORT = [
    ("A1", T0, "t", " 12.50 ", "[[\"Kid's\", 'Toys']]", "{'z': 9, 'a': 1}", "{'also_viewed': ['B', \"C\"], 'x': []}"),
    ("A2", T0, "t", "$3", "[[]]", "{}", "{}"),
    ("A3", T0, None, "12,99", "[['']]", "{'a': }", "{'also_viewed': ['B'"),
    ("A4", T0, "", "NA", "None", "{'a': 99999999999}", "None"),
    ("A5", T0, "t", "", "[[u'Toys']]", "{'a': 1, 'a': 2}", "{'k': ['x'], 'k': []}"),
    ("A6", T0, "t", "7", "[['Caf\\xe9']]", "NA", ""),
    ("A7", T0, "t", "7.", "[['a\\'b', \"c\\\"d\", 'e\\\\f']]", None, "{'r': ['it\\'s']}"),
    ("A8", T0, "t", " NA", "junk", "{'a':-3}", "{ 'r' : [ 'x' , 'y' ] }"),
]
SCHEMA = "asin string, exported_at timestamp, title string, price string, categories string, salesRank string, related string"


def _check(updates):
    rows = [r.asDict() for r in updates.collect()]
    decoded, failures = brute_force(rows)
    assert_same_rows(catalog_export.load_catalog_export(updates).collect(), decoded)
    assert_same_rows(catalog_export.decode_failures(catalog_export.decode_export(updates)).collect(), failures)


def test_made_up_rows(spark):
    updates = spark.createDataFrame(ODD_EXPORT, SCHEMA)
    _check(updates)
    got = {r.asin: r for r in catalog_export.load_catalog_export(updates).collect()}
    assert got["A1"].price == 12.5 and got["A1"].categories == [["Kid's", "Toys"]]
    assert got["A1"].bad_columns == []
    assert got["A3"].bad_columns == ["price", "salesRank", "related"]
    assert got["A4"].bad_columns == ["categories", "salesRank", "related"]
    assert got["A7"].categories == [["a'b", 'c"d', "e\\f"]]
    assert got["A2"].categories == [[]] and got["A2"].salesRank == {} and got["A2"].related == {}


def test_map_entry_order_is_kept(spark):
    updates = spark.createDataFrame(ODD_EXPORT[:1], SCHEMA)
    entries = catalog_export.load_catalog_export(updates).selectExpr(
        "map_keys(salesRank) AS k", "map_keys(related) AS r"
    ).first()
    assert entries.k == ["z", "a"] and entries.r == ["also_viewed", "x"]


def test_whole_tables(spark):
    for folder in ("sf0.01", "odd"):
        _check(tables.catalog_updates(spark, os.path.join(data_root(), folder)))


def brute_force_upsert(products, updates):
    decoded, _ = brute_force(updates)
    best = {}
    for raw, dec in zip(updates, decoded):
        if dec[7] or raw["asin"] is None:
            continue
        order = (raw["exported_at"],) + tuple(
            (raw[c] is not None, raw[c] or "") for c in ("title", "price", "categories", "salesRank", "related")
        )
        if raw["asin"] not in best or order > best[raw["asin"]][0]:
            best[raw["asin"]] = (order, dec)
    out = {}
    for p in products:
        out[p["asin"]] = (p["asin"], p["title"], p["price"], p["imUrl"], p["brand"], p["categories"],
                          p["salesRank"], p["related"], p["description"], None)
    for asin, (_, dec) in best.items():
        old = out.get(asin)
        keep = (old[3], old[4], old[8]) if old else (None, None, None)
        out[asin] = (asin, dec[2], dec[3], keep[0], keep[1], dec[4], dec[5], dec[6], keep[2], dec[1])
    return list(out.values())


def test_upsert_matches_brute_force_and_is_idempotent(spark, tmp_path):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_root(), folder)
        products, updates = tables.products(spark, root), tables.catalog_updates(spark, root)
        merged = loading.upsert_catalog_job(products, updates, str(tmp_path / folder / "first"))
        expected = brute_force_upsert([r.asDict() for r in products.collect()], [r.asDict() for r in updates.collect()])
        assert_same_rows(merged.collect(), expected)
        again = loading.upsert_catalog_job(merged, updates, str(tmp_path / folder / "second"))
        assert_same_rows(again.collect(), merged.collect())
        assert merged.select("asin").distinct().count() == merged.count()


def test_upsert_tie_break_prefers_greater_raw_texts(spark):
    products = spark.createDataFrame([], tables_schema())
    # made-up versions exported at the same instant
    updates = spark.createDataFrame(
        [("P1", T0, None, "5", None, None, None), ("P1", T0, "b", "4", None, None, None), ("P1", T0, "a", "9", None, None, None)],
        SCHEMA,
    )
    row = upsert.upsert_catalog(products, updates).first()
    assert (row.title, row.price) == ("b", 4.0)
    assert normalize(row.updated_at) == T0


def tables_schema():
    return ("asin string, title string, price double, imUrl string, brand string, categories array<array<string>>, "
            "salesRank map<string,int>, related map<string,array<string>>, description string")
