"""Test that each query with a plain SQL equivalent returns the same schema and rows as the SQL."""

from __future__ import annotations

from inspect import getmembers, isfunction

import pytest

from rowhouse.analytics import queries as analytics
from rowhouse.audits import queries as audits
from rowhouse.plain_sql import plain_sql
from rowhouse.plans import queries as jobs
from rowhouse.streaming import queries as streams
from tests.support.compare import assert_rows, run_sql

SPARK_TYPE_NAMES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

QUERIES = [
    query
    for module in (analytics, audits, jobs, streams)
    for _, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and plain_sql(query)
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, site, query):
    expected = run_sql(site, plain_sql(query))
    types = [
        SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    result = query(spark, site)
    assert result.dtypes == list(zip(expected.columns, types))
    assert_rows(result, expected.fetchall())
