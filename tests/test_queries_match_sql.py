"""Test that each query with a reference SQL statement returns the same rows as that statement."""

import importlib
import importlib.util

import pytest

from halfstar.cli import get_all_jobs
from tests.support import assert_same_rows, run_sql


def queries_with_sql():
    for name, query in get_all_jobs().items():
        sql_module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module_name):
            sql = getattr(importlib.import_module(sql_module_name), name.upper(), None)
            if sql:
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("query, sql", list(queries_with_sql()))
def test_query_matches_sql_on_sample_data(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), run_sql(sql, small_dir))


@pytest.mark.parametrize("query, sql", list(queries_with_sql()))
def test_query_matches_sql_on_edge_cases_without_broadcast(
    spark, odd_dir, no_broadcast, query, sql
):
    expected = run_sql(sql, odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, odd_dir), expected)
