"""Queries over a folder of the shop's Parquet tables: each takes (spark, folder) and returns a DataFrame.

Where a query has one right answer, a DuckDB SQL text beside it states that
answer over the same tables (registered as views under their table names);
the tests compare the two.
"""
