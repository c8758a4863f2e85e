"""Repricing followed through to the write-down events, and the changes a refresh would make."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from comparing import rows_of
from wipledger.operators import events as E, pricing as P
from wipledger.plans import billing, refresh

GROUP = ["request_id", "project_number", "contract_number", "contract_line_number", "wip_category", "task_number",
         "exp_bu_id", "exp_org_id", "dept_name"]


def test_amounts_are_those_of_the_events(spark, small_dir):
    """Before repricing as ``generate_wip_events`` gives them, afterwards as it does from the written costs."""
    out = tempfile.mkdtemp(prefix="repriced-")
    effects = billing.bill_repriced_costs(spark, small_dir, out)
    contracts, requests = (spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in ("contracts", "invoice_requests"))
    for side, folder in (("amount_before", small_dir), ("amount_after", out)):
        costs = spark.read.parquet(os.path.join(folder, "costs.parquet"))
        events = E.generate_events(E.wip_deltas(costs), contracts, requests).filter("bill_trns_amount <> 0")
        assert rows_of(effects.filter(f"{side} <> 0").select(*GROUP, side)) == rows_of(events.select(*GROUP, "bill_trns_amount"))
    assert effects.filter("amount_before <> amount_after").count() > 0
    written = spark.read.parquet(os.path.join(out, "billing_events.parquet"))
    assert written.columns == spark.read.parquet(os.path.join(small_dir, "billing_events.parquet")).columns


def test_sessions_without_accepted_requests_keep_their_amounts(spark, odd_dir):
    costs, requests = (spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")) for t in ("costs", "adjustment_requests"))
    touched = P.request_verdicts(costs, requests).filter("status = 'ok' and kind <> 'nonbillable'").select("session_id")
    effects = billing.bill_repriced_costs(spark, odd_dir)
    same = effects.join(touched, "session_id", "left_anti")
    assert same.count() > 0 and same.filter("amount_before <> amount_after").count() == 0


def test_nothing_changes_right_after_a_refresh(spark, small_dir):
    out = tempfile.mkdtemp(prefix="refreshed-")
    changes = refresh.refresh_changes(spark, small_dir)
    assert {r.change for r in changes.select("change").distinct().collect()} >= {"added", "dropped"}
    refresh.refresh_working_set(spark, small_dir, out)
    os.symlink(os.path.join(small_dir, "report_responses.parquet"), os.path.join(out, "report_responses.parquet"))
    assert refresh.refresh_changes(spark, out).count() == 0


def test_items_are_compared_by_amount_and_null_ids_are_one_group(spark):
    rows = lambda *r: spark.createDataFrame([(1, i, None if a is None else D(a)) for i, a in r],
                                            "session_id long, expenditure_item_id long, realized_bill_rate_amt decimal(18,6)")
    stored = rows((1, 5), (2, 5), (3, None), (None, 2), (None, 2), (4, 6))
    reported = rows((1, 5), (2, 7), (3, None), (None, 1), (5, None), (4, 3), (4, 3))
    found = {r.expenditure_item_id: tuple(r)[2:] for r in refresh.compare_items(stored, reported).collect()}
    assert found == {2: ("changed", 1, 1, D(5), D(7)), None: ("changed", 2, 1, D(4), D(1)), 5: ("added", 0, 1, None, None)}
