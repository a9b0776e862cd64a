"""Every query that has reference SQL returns the same rows as DuckDB on that SQL."""

import os

import pytest

from tests.conftest import assert_same_rows, data_root
from tests.reference_sql import duckdb_rows, reference_queries

CASES = [(name, module, sql) for name, module, sql in reference_queries()]
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, module, sql, folder):
    root = os.path.join(data_root(), folder)
    actual = getattr(module, name)(spark, root).collect()
    expected = duckdb_rows(root, sql)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", ["title_vocabulary", "title_synonyms_stats"])
def test_vocabulary_where_tokens_are_frequent(spark, name):
    """The smaller scales have no token at the minimum count; sf0.1 does."""
    from revlens.plans import models

    root = os.path.join(data_root(), "sf0.1")
    actual = getattr(models, name)(spark, root).collect()
    expected = duckdb_rows(root, getattr(models, f"{name.upper()}_SQL"))
    assert actual and len(actual) == len(expected)
    assert_same_rows(actual, expected)
