"""Every job that has a reference SQL query returns the same rows as DuckDB on the same tables,
on the small scale and on the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from ledgerscope.catalog import JOBS, REFERENCE_SQL

FOLDERS = tuple(os.environ.get("REFERENCE_FOLDERS", "sf0.001,odd").split(","))
_duck = {}


def _con(folder):
    if folder not in _duck:
        _duck[folder] = duck_for(data_dir(folder))
    return _duck[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, folder):
    actual = JOBS[name](spark, data_dir(folder)).toPandas()
    expected = _con(folder).execute(REFERENCE_SQL[name]).df()
    assert_same_rows(actual, expected)
