"""Run the reference SQL of the queries in DuckDB over the same Parquet tables."""

import importlib
import pkgutil

import duckdb

import revlens.plans

TABLE_NAMES = ("reviews", "products", "catalog_updates", "review_csv_lines", "rating_examples")


def reference_queries():
    """(query name, plan module, SQL) for every query that states its answer as SQL."""
    out = []
    for info in pkgutil.iter_modules(revlens.plans.__path__):
        module = importlib.import_module(f"revlens.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                if hasattr(module, name):
                    out.append((name, module, getattr(module, attr)))
    return sorted(out, key=lambda t: t[0])


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()
