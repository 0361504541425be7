"""Each job with a reference SQL statement returns exactly what DuckDB computes from it."""

from __future__ import annotations

import os

import pytest

import compare
from quoteline import catalog
from quoteline.plans import reference_sql, reference_sql_names

# Jobs whose reference SQL fixes the row order as well as the rows.
ORDERED = {"vehicles_per_contract", "code_lookup", "balance_mismatches"}


# Jobs where distinct rows tied on the ordering key may resolve either way; on
# data with such ties only the keys and their version times are compared.
TIES_ALLOWED = {
    "incremental_merge": "SELECT counsel_id, COALESCE(updated_at, created_at) AS t FROM ({sql})",
    "stream_change_merge": "SELECT counsel_id, COALESCE(updated_at, created_at) AS t FROM ({sql})",
}


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return compare.duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(data_dir):
    return compare.duck(os.path.join(data_dir, "odd"))


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    result = getattr(catalog, name)(spark, sf001)
    problem = compare.diff(result, duck_sf001, reference_sql(name), ordered=name in ORDERED)
    assert problem is None, problem


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, data_dir, duck_odd, name):
    folder = os.path.join(data_dir, "odd")
    result = getattr(catalog, name)(spark, folder)
    sql = reference_sql(name)
    if name in TIES_ALLOWED:
        result = result.selectExpr("counsel_id", "coalesce(updated_at, created_at) AS t")
        sql = TIES_ALLOWED[name].format(sql=sql)
    problem = compare.diff(result, duck_odd, sql)
    assert problem is None, problem
