"""Physical plans stay on the JVM: no Python UDFs, no Cartesian products, filters and columns pushed to scans."""

from __future__ import annotations

import importlib
import inspect

import pytest

MODULES = ["billing", "invoicing", "ledger", "approvals", "maintenance", "analytics", "reports", "rules", "refresh"]
SKIP = {"load_all_matters"}


def _jobs():
    for mod in MODULES:
        m = importlib.import_module(f"wipledger.plans.{mod}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == m.__name__ and params[:2] == ["spark", "data_dir"] and name not in SKIP \
                    and not name.startswith("_"):
                yield pytest.param(fn, id=f"{mod}.{name}")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", list(_jobs()))
def test_no_python_or_cartesian_operators(spark, small_dir, capsys, job):
    text = plan_text(job(spark, small_dir), capsys)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_billing_window_pushes_filters_and_prunes_columns(spark, small_dir, capsys):
    from wipledger.plans.billing import billing_window
    text = plan_text(billing_window(spark, small_dir), capsys)
    assert "PushedFilters: [IsNotNull(expenditure_item_date)" in text
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert read_schema.split("struct<", 1)[1].count(":") == 5


def test_report_kind_filter_reaches_the_scan(spark, small_dir, capsys):
    from wipledger.plans.reports import load_matter_credits
    text = plan_text(load_matter_credits(spark, small_dir), capsys)
    assert "EqualTo(report,matter_credits)" in text


# Jobs whose single-partition step receives at most one row per input partition: global counts, the one
# latest approval document, and the per-partition offset table that numbers transactions and calls.
GATHERS_ONE_ROW_PER_PARTITION = {"transfer_split_costs", "purge_sessions", "fetch_approval_queue",
                                 "refresh_working_set", "posting_status", "event_attribute_requests",
                                 "apply_event_responses", "retag_posted_costs", "link_invoice_runs", "answered_event_calls",
                                 "invoice_run_reconciliation"}


@pytest.mark.parametrize("job", list(_jobs()))
def test_nothing_else_is_gathered_into_one_partition(spark, small_dir, capsys, job):
    text = plan_text(job(spark, small_dir), capsys)
    if job.__name__ not in GATHERS_ONE_ROW_PER_PARTITION:
        assert "SinglePartition" not in text
        assert "Window" not in text
