"""Approximate reports stay within their stated error against exact answers computed from the same rows."""

from __future__ import annotations

import bisect

import pyarrow.parquet as pq
import pytest

from wipledger.plans import analytics as J


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quantile_ranks_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = pq.read_table(f"{data_dir}/costs.parquet",
                      columns=["wip_category", "realized_bill_rate_attr", "project_bill_rate_attr"]).to_pylist()
    ratios = {}
    for r in t:
        if r["realized_bill_rate_attr"] is not None and r["project_bill_rate_attr"] not in (None, 0):
            ratios.setdefault(r["wip_category"], []).append(
                float(r["realized_bill_rate_attr"] / r["project_bill_rate_attr"]))
    got = {r["wip_category"]: r for r in J.approx_realization_quantiles(spark, data_dir).collect()}
    assert set(got) == set(ratios)
    for cat, values in ratios.items():
        values.sort()
        n = len(values)
        assert got[cat]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[cat][col]
            lo, hi = bisect.bisect_left(values, v - 1e-12), bisect.bisect_right(values, v + 1e-12)
            target = q * n
            assert lo <= target + 0.01 * n + 1 and hi >= target - 0.01 * n - 1, (cat, col)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_items_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = pq.read_table(f"{data_dir}/costs.parquet", columns=["project_number", "expenditure_item_id"]).to_pylist()
    rows, items = {}, {}
    for r in t:
        rows[r["project_number"]] = rows.get(r["project_number"], 0) + 1
        if r["expenditure_item_id"] is not None:
            items.setdefault(r["project_number"], set()).add(r["expenditure_item_id"])
    got = {r["project_number"]: r for r in J.approx_distinct_items_per_project(spark, data_dir).collect()}
    assert {k: v["rows"] for k, v in got.items()} == rows
    for k, v in got.items():
        exact = len(items.get(k, ()))
        assert abs(v["items"] - exact) <= 0.05 * exact
