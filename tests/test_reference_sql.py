"""Every query with reference SQL returns what the SQL returns, on the sf0.01 tables
and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from compare import duckdb_result, mismatches
from trendspark.plans import queries
from trendspark.plans.reference_sql import REFERENCE_SQL, ROUNDED_COLUMNS
from pyspark.sql import types as T

LIBRARY_QUERIES = sorted(n for n in REFERENCE_SQL if hasattr(queries, n))


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_query_matches_reference_sql(spark, sf001, name):
    expected = duckdb_result(REFERENCE_SQL[name], sf001)
    result = getattr(queries, name)(spark, sf001)
    doubles = tuple(f.name for f in result.schema.fields if isinstance(f.dataType, T.DoubleType))
    assert sorted(doubles) == sorted(ROUNDED_COLUMNS.get(name, ()))
    actual = result.toPandas()
    assert mismatches(actual, expected) == []
    assert mismatches(actual, expected, rel=0.0) == []


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_query_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    odd = f"{data_dir}/odd"
    expected = duckdb_result(REFERENCE_SQL[name], odd)
    actual = getattr(queries, name)(spark, odd).toPandas()
    assert mismatches(actual, expected) == []


def test_every_reference_has_a_query():
    missing = [n for n in REFERENCE_SQL if not hasattr(queries, n)]
    assert missing == []
