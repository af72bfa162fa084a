"""Every query that has a DuckDB statement returns the same rows as that
statement, over the smallest tables and over the odd copy (NULLs, repeated
rows and repeated keys)."""

from __future__ import annotations

import pytest
from support import assert_same_rows, duckdb_frame

from pitwall.plans import analysis, collection, features, modeling, reports, storage, updates
from pitwall.plans.sql import available, statement
from pitwall.streaming import ingest, order

PLAN_MODULES = (analysis, collection, features, reports, storage, modeling, updates, ingest, order)


def plan_function(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


NAMES = available()


def test_every_statement_has_a_job():
    for name in NAMES:
        assert plan_function(name) is not None


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_on_tiny_tables(spark, tiny, name):
    got = plan_function(name)(spark, tiny).toPandas()
    assert_same_rows(got, duckdb_frame(tiny, statement(name)), rel=1e-6)


@pytest.mark.parametrize("name", NAMES)
def test_matches_statement_on_odd_tables(spark, odd, name):
    got = plan_function(name)(spark, odd).toPandas()
    assert_same_rows(got, duckdb_frame(odd, statement(name)), rel=1e-6)
