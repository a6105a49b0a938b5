"""Every named result equals its reference SQL, run independently in DuckDB
over the same input tables, as a multiset of rows.

Runs on the smallest scale and on the copy with nulls, repeated rows and
repeated keys."""

from __future__ import annotations

import os

import pytest

from genowatch.plans import reference_sql, results
from tests.helpers import duck_over, duck_rows, rows

NAMES = sorted(reference_sql.all_sql())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck_over(folder)


@pytest.mark.parametrize("name", NAMES)
def test_result_matches_reference_sql(spark, folder, con, name):
    df = getattr(results, name)(spark, folder)
    got = rows(df)
    want = duck_rows(con, reference_sql.all_sql()[name], df.columns)
    assert got == want
