"""Each query with a DuckDB statement of its result matches it exactly."""

from __future__ import annotations

import pytest

from factorlens.plans import sql_statements
from factorlens.plans import correlation, evaluation, ingest, modeling, panel, trading

from .conftest import data_root
from .helpers import assert_same_rows, duckdb_rows

MODULES = [ingest, panel, correlation, evaluation, modeling, trading]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


ORACLES = sql_statements()
ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, name, root):
    folder = data_root() / root
    if not folder.exists():
        folder = data_root().parent / root
    if not folder.exists():
        pytest.skip(f"no {root} tables")
    cols, rows = duckdb_rows(str(folder), ORACLES[name])
    assert_same_rows(job(name)(spark, str(folder)), cols, rows)
