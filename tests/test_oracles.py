"""Every job with reference SQL returns the same rows as that SQL run by DuckDB over the
same tables, on the smallest data folder and on the folder of odd rows (nulls, repeated
rows and repeated keys)."""

import os

import pytest

from market_movers.catalog import JOBS
from market_movers.plans.sql import all_sql
from tests.compare import diff, duck, sql_rows

SQL = all_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(os.path.join(data_root, f)) for f in FOLDERS
            if os.path.isdir(os.path.join(data_root, f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"no {folder} folder")
    df = JOBS[name](spark, os.path.join(data_root, folder))
    rows = [tuple(r) for r in df.collect()]
    expected = sql_rows(connections[folder], SQL[name], df.columns)
    assert diff(rows, expected, df.columns) is None
