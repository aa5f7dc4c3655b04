"""Every report with a DuckDB statement gives the same rows in both engines.

Runs on the smallest scale and on the ``odd`` copy, whose nulls, repeated
rows and repeated keys exercise the cleaning rules.
"""

from __future__ import annotations

import os

import pytest

import compare
import registry

ORACLES = registry.oracles()
FUNCTIONS = registry.report_functions()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, tables_root):
    path = os.path.join(tables_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(tables_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    return compare.duckdb_on(folder)


def test_every_oracle_has_a_report():
    assert set(ORACLES) <= set(FUNCTIONS)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_sql(spark, folder, duck, name):
    df = FUNCTIONS[name](spark, folder)
    cols = df.columns
    got = compare.rows_of_spark(df, cols)
    want = compare.rows_of_duckdb(duck, ORACLES[name], cols)
    only_spark, only_sql = compare.diff(got, want)
    assert not only_spark and not only_sql, (only_spark[:3], only_sql[:3])
