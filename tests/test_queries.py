"""Compare each query with its reference SQL on the sample tables, and on edge-case rows using the large-data code paths."""

import importlib
import inspect
import pkgutil

import pytest

import linetally.queries
from tests.helpers import assert_matches_sql


def iter_queries_with_sql():
    for module_info in pkgutil.iter_modules(
        linetally.queries.__path__, "linetally.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if sql := getattr(module, f"{name.upper()}_SQL", None):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
class TestAgainstSql:
    def test_sample_tables(self, spark, data_dir, query, sql):
        sample_dir = f"{data_dir}/sf0.001"
        assert_matches_sql(query(spark, sample_dir), sample_dir, sql)

    def test_edge_case_rows(self, spark, odd_dir, as_if_huge, query, sql):
        assert_matches_sql(query(spark, odd_dir), odd_dir, sql)
