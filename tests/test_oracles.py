"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import importlib

import pytest

from comparing import duck, rows_of, sorted_rows

MODULES = ["billing", "invoicing", "ledger", "approvals", "maintenance", "analytics"]


def _cases():
    for mod in MODULES:
        m = importlib.import_module(f"wipledger.plans.{mod}")
        for name in dir(m):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(m, name[:-4].lower(), None)
                if callable(fn):
                    yield pytest.param(fn, getattr(m, name), id=f"{mod}.{fn.__name__}")


@pytest.mark.parametrize("job,sql", list(_cases()))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir)
    con = duck(data_dir)
    want = con.execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert rows_of(got) == sorted_rows(want.fetchall())
