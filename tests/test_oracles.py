"""Each query with a SQL statement of its result agrees with DuckDB, on the
sf0.01 tables and on the odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

from importlib import resources

import pytest

from lotwise.plans import analytics, audits, clearance, expiry, loads, outcomes
from lotwise.streaming import order_lines as streams
from lotwise.streaming import outages
from tests.conftest import scale_dir
from tests.frames import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark

MODULES = (clearance, expiry, analytics, audits, loads, outcomes, streams, outages)
SQL_DIR = resources.files("lotwise.plans") / "sql"
NAMES = sorted(p.name[:-4] for p in SQL_DIR.iterdir() if p.name.endswith(".sql"))


def query_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return request.param, duck_connection(scale_dir(request.param))


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_its_sql(spark, tables, name):
    scale, duck = tables
    df = query_function(name)(spark, scale_dir(scale))
    sql = (SQL_DIR / f"{name}.sql").read_text()
    cols = df.columns
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck, sql, cols), name)
