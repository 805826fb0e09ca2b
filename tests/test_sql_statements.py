"""Every job with a plain-SQL statement of its result agrees with DuckDB at sf0.01."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import assert_same_rows
from optmargin.plans import deal_book, margining, reference_data
from optmargin.plans.sql_statements import STATEMENTS
from optmargin.sources.tables import RAW_TABLES, table_path

# Columns holding money rounded to cents after a float sum.
ROUNDED = {"margin_call"}
JOB_MODULES = (reference_data, deal_book, margining)


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def folders():
    root = os.environ.get("TEST_DATA_DIR", "")
    found = ["sf0.01"]
    # The odd tables (nulls, repeated rows, repeated keys) sit beside the scale folders.
    if root and os.path.isdir(os.path.join(root, "odd")):
        found.append("odd")
    return found


@pytest.fixture(scope="module", params=folders())
def data(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, request.param)
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data, name):
    folder, duck = data
    df = job(name)(spark, folder)
    actual = [tuple(r) for r in df.collect()]
    cursor = duck.execute(STATEMENTS[name])
    expected = cursor.fetchall()
    names = [d[0] for d in cursor.description]
    assert names == df.columns
    rounded = {i for i, c in enumerate(df.columns) if c in ROUNDED}
    assert_same_rows(actual, expected, rel=1e-9, abs_=1e-7, cents=rounded)
