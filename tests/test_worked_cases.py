"""Small hand-computed cases for repricing, deltas, events, ledger rows, rate backfill and approval levels.

Item 1 has quantity 10 at project rate 100 (amount 1,000); item 2 has
quantity 5 at 200 (amount 1,000). Both are in one billing group.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from wipledger.operators import contracts as C, events as E, ledger as G, pricing as P
from wipledger.schema import COSTS_DDL

REQ = ("request_id bigint, session_id bigint, project_number string, item_list string, adj_pct decimal(18,6), "
       "adj_amt decimal(18,6), sel_amt decimal(18,6), billable_flag string, justification string, "
       "bill_hold_flag string")


def costs_df(spark, rows):
    """Cost rows from dicts; unnamed columns are NULL."""
    fields = [f.split(" ")[0] for f in COSTS_DDL.split(", ")]
    base = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], COSTS_DDL)
    return base


def two_items(spark, **extra):
    common = dict(session_id=1, project_number="P1", contract_number="C1", contract_line_num="1",
                  wip_category="Labor Fees", task_number="T1", billable_flag="Y", bill_hold_flag="N")
    common.update(extra)
    return costs_df(spark, [
        dict(common, expenditure_item_id=1, quantity=D(10), project_bill_rate_attr=D(100),
             project_bill_rate_amt=D(1000), standard_bill_rate_attr=D(120), realized_bill_rate_attr=D(100),
             realized_bill_rate_amt=D(1000)),
        dict(common, expenditure_item_id=2, quantity=D(5), project_bill_rate_attr=D(200),
             project_bill_rate_amt=D(1000), standard_bill_rate_attr=D(220), realized_bill_rate_attr=D(200),
             realized_bill_rate_amt=D(1000)),
    ])


def req(spark, *rows):
    return spark.createDataFrame(list(rows), REQ)


def by_item(df, *cols):
    return {r["expenditure_item_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_percent_cut_then_one_event(spark):
    costs = two_items(spark)
    out = P.reprice(costs, req(spark, (1, 1, "P1", "-1-2-", D(10), None, None, None, ":: cut", "BO")))
    got = by_item(out, "realized_bill_rate_attr", "realized_bill_rate_amt", "internal_comment", "bill_hold_flag")
    assert got[1] == (D(90), D(900), " cut", None)
    assert got[2] == (D(180), D(900), " cut", None)
    deltas = E.wip_deltas(out)
    assert [r["delta"] for r in deltas.collect()] == [D(200)]
    contracts = spark.createDataFrame([(1, 10, "P1", "C1", 5, "USD", "BU", "Hourly")],
                                      "session_id bigint, project_id bigint, project_number string, "
                                      "contract_number string, contract_id bigint, currency_code string, "
                                      "bu_name string, contract_type_name string")
    reqs = spark.createDataFrame([(7, 1, None, "C1", None)], "request_id bigint, session_id bigint, "
                                 "project_number string, contract_number string, bill_thru date")
    ev = E.generate_events(deltas, contracts, reqs).collect()
    assert [(r["bill_trns_amount"], r["bill_trns_currency_code"], r["fusion_flag"]) for r in ev] == \
        [(D("-200.00"), "USD", "N")]


def test_target_amount_prorates(spark):
    out = P.reprice(two_items(spark), req(spark, (1, 1, None, "-1-2-", None, D(1500), D(2000), "Y", "x", "N")))
    assert by_item(out, "realized_bill_rate_amt", "realized_bill_rate_attr") == {
        1: (D(750), D(75)), 2: (D(750), D(150))}


def test_target_amount_defaults_to_selection_total(spark):
    out = P.reprice(two_items(spark), req(spark, (1, 1, None, '{"expids":[{"EXP_ID":"1"},{"EXP_ID":2}]}', None,
                                                  D(1500), None, None, None, None)))
    assert by_item(out, "realized_bill_rate_amt") == {1: (D(750),), 2: (D(750),)}


def test_legacy_reduction(spark):
    out = P.legacy_reprice(two_items(spark), req(spark, (1, 1, None, "-1-2-", None, D(1500), D(2000), None, None,
                                                         None)))
    assert by_item(out, "realized_bill_rate_amt", "realized_bill_rate_attr") == {
        1: (D(250), D(25)), 2: (D(250), D(50))}


def test_legacy_repricing_spreads_rows_without_a_request(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    costs = costs_df(session, [dict(session_id=1, expenditure_item_id=i, quantity=D(1), project_bill_rate_amt=D(9)) for i in range(400)])
    out = P.legacy_reprice(costs, req(session, (1, 1, None, "-1-2-", D(10), None, None, None, None, None)))
    rows = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(rows) == 400 and max(rows) < 200


def test_non_billable_zeroes_rates_keeps_amounts(spark):
    out = P.reprice(two_items(spark), req(spark, (1, 1, None, "-1-", None, None, None, "N", "why", "Y")))
    got = by_item(out, "standard_bill_rate_attr", "project_bill_rate_attr", "realized_bill_rate_attr",
                  "project_bill_rate_amt", "bill_hold_flag", "billable_flag", "internal_comment")
    assert got[1] == (D(0), D(0), D(0), D(1000), "N", "N", "why")
    assert got[2] == (D(220), D(200), D(200), D(1000), "N", "Y", None)


def test_rejected_requests_change_and_hold_nothing(spark):
    out = P.reprice(two_items(spark), req(spark, (1, 1, "P1", "-1-9-", D(10), None, None, None, "unknown item", "BO"),
                                          (2, 1, "P1", "--", D(10), None, None, None, "no selection", "BO")))
    assert by_item(out, "realized_bill_rate_amt", "bill_hold_flag", "request_id") == {i: (D(1000), "N", None) for i in (1, 2)}


def test_hold_others_for_bo(spark):
    out = P.reprice(two_items(spark), req(spark, (1, 1, "P1", "-1-", D(10), None, None, None, None, "BO")))
    assert by_item(out, "bill_hold_flag") == {1: (None,), 2: ("O",)}


def test_conflicting_requests_are_rejected(spark):
    costs = two_items(spark)
    out = P.reprice(costs, req(spark, (1, 1, None, "-1-", D(10), None, None, None, None, None),
                               (2, 1, None, "-1-2-", D(20), None, None, None, None, None)))
    assert by_item(out, "realized_bill_rate_amt") == {1: (D(1000),), 2: (D(1000),)}
    v = P.validate_requests(costs, req(spark, (1, 1, None, "-1-", D(10), None, None, None, None, None),
                                       (2, 1, None, "-1-2-", D(20), None, None, None, None, None),
                                       (3, 1, None, "--", D(20), None, None, None, None, None),
                                       (4, 1, None, "-9-", D(20), None, None, None, None, None)))
    assert {r["request_id"]: r["status"] for r in v.collect()} == {
        1: "conflict", 2: "conflict", 3: "no selection", 4: "unknown item"}


def test_offsetting_changes_give_no_group(spark):
    out = P.reprice(two_items(spark), req(spark, (1, 1, None, "-1-", D(-10), None, None, None, None, None),
                                          (2, 1, None, "-2-", D(10), None, None, None, None, None)))
    assert E.wip_deltas(out).count() == 0


def test_all_null_realized_gives_no_group(spark):
    costs = two_items(spark).withColumn("realized_bill_rate_amt", F.lit(None).cast("decimal(18,6)"))
    assert E.wip_deltas(costs).count() == 0


def test_split_transfer_quantities(spark):
    costs = two_items(spark).filter("expenditure_item_id = 1").withColumn("orig_transaction_reference",
                                                                         F.lit("SRC-123-4"))
    splits = spark.createDataFrame([(1, "P2", "T9", None, D(60), "MULTI_SPLIT_TRANS"),
                                    (1, "P3", None, D(3), None, "MULTI_SPLIT_TRANS"),
                                    (1, "P4", None, D(1), None, "multi_split_trans")],
                                   "session_id bigint, project_number string, task_number string, "
                                   "quantity decimal(18,6), percentage decimal(18,6), action string")
    txns = G.split_transfer(costs, req(spark, (1, 1, None, "-1-", None, None, None, None, "move", None)), splits)
    refd = G.assign_references(txns, ["kind", "project_number"]).collect()
    assert sorted(r["quantity"] for r in refd) == [D(-10), D(3), D(6)]
    refs = {r["kind"] + r["project_number"]: r["reference"] for r in refd}
    assert len(set(refs.values())) == 3
    assert refs["reversalP1"].startswith("SRC-") and refs["reversalP1"].count("-") == 2
    assert refs["splitP2"].startswith("WIP-") and refs["splitP3"].startswith("WIP-")


def test_adjust_hours_three_rows(spark):
    costs = two_items(spark).filter("expenditure_item_id = 1")
    hours = spark.createDataFrame([(5, 1, 1, D(7), ":late entry:"), (5, 1, 1, D(7), ":late entry:")],
                                  "request_id bigint, session_id bigint, expenditure_item_id bigint, "
                                  "adjusted_hours decimal(18,6), justification string")
    rows = {r["kind"]: (r["quantity"], r["realized_rate"], r["justification"])
            for r in G.adjust_hours(costs, hours).collect()}
    assert rows == {"reversal": (D(-10), D(100), "late entry"), "hours": (D(7), D(100), "late entry"),
                    "remainder": (D(3), D(0), "late entry")}


def test_backfill_needs_exactly_one_rate(spark):
    costs = two_items(spark).withColumn("project_bill_rate_attr", F.lit(None).cast("decimal(18,6)"))
    rates = spark.createDataFrame([(1, 1, D(50), D(40)), (1, 2, D(50), D(40)), (1, 2, D(60), D(45)),
                                   (1, 1, D(50), D(40))],
                                  "session_id bigint, expenditure_item_id bigint, standard_rate decimal(18,6), "
                                  "agreement_rate decimal(18,6)")
    got = by_item(P.backfill_rates(costs, rates), "match_count", "standard_bill_rate_amt", "project_bill_rate_amt")
    assert got == {1: (1, D(500), D(400)), 2: (2, D(0), D(0))}


@pytest.mark.parametrize("levels,expected", [([2, 2, None], 2), ([2, 3], None)])
def test_approval_level(spark, levels, expected):
    costs = spark.createDataFrame([(1, "P1", lv) for lv in levels],
                                  "session_id bigint, project_number string, job_approval_id bigint")
    contracts = spark.createDataFrame([(1, 9, "P1")], "session_id bigint, contract_id bigint, project_number string")
    assert C.approval_level(costs, contracts).collect()[0]["approval_level"] == expected


def test_rounding_is_half_away_from_zero(spark):
    from wipledger.sources.loaders import value_costs
    raw = spark.createDataFrame([(1, "10.005", "3", "-10.005")],
                                "session_id bigint, ATTRPRJBILLRATE string, QUANTITY string, ATTRSTDBILLRATE string")
    for f in ("ATTRRLZBILLRATE", "EXTERNAL_BILL_RATE", "FIRST_NAME", "LAST_NAME"):
        raw = raw.withColumn(f, F.lit(None).cast("string"))
    from wipledger.sources.loaders import COST_FIELDS
    for f in COST_FIELDS:
        if f not in raw.columns:
            raw = raw.withColumn(f, F.lit(None).cast("string"))
    r = value_costs(raw).collect()[0]
    assert (r["project_bill_rate_attr"], r["project_bill_rate_amt"]) == (D("10.01"), D("30.02"))
    assert r["standard_bill_rate_attr"] == D("-10.01")
    assert r["person_name"] == " " and r["total_amount"] == D("0.00")


def test_rate_schedule_rules(spark):
    import datetime
    from wipledger.operators.rules import resolve_rate_schedule
    day = datetime.date(2024, 3, 1)
    costs = spark.createDataFrame([
        (1, 11, 7, 70, 501, 901, day, "Labor Fees"),   # person schedule active on the day
        (1, 12, 7, 70, 502, 902, day, "Labor Fees"),   # no person period: job schedule
        (1, 13, 7, 70, 503, 903, day, "Hard Costs"),   # other category: third schedule of the person
        (1, 14, 7, 70, 504, 904, day, "Hard Costs"),   # two third-schedule rows: ambiguous
        (1, 11, 7, 70, 501, 901, day.replace(year=2025), "Labor Fees"),   # a copy of item 11 outside the period
    ], "session_id bigint, expenditure_item_id bigint, project_id bigint, task_id bigint, "
       "incurred_by_person_id bigint, job_id bigint, expenditure_item_date date, wip_category string")
    cols = ("session_id bigint, project_id string, task_id bigint, incurred_by_person_id bigint, "
            "person_job_id bigint, job_id bigint, start_date_active date, end_date_active date, "
            "attribute_number1 bigint, attribute_number2 bigint, attribute_number3 bigint, rate_schedule_id bigint, "
            "rate decimal(18,6), markup_percentage decimal(18,6), raw_cost_rate decimal(18,6)")
    lo, hi = datetime.date(2024, 1, 1), datetime.date(2024, 12, 31)
    rates = spark.createDataFrame([
        (1, "7", 70, 501, None, None, lo, hi, 100, None, None, None, None, None, None),
        (1, "7", 70, 501, None, None, None, None, None, None, None, 100, D(250), None, None),
        (1, "7", 70, None, 902, None, None, None, None, 200, None, 200, None, D(2), D(60)),
        (1, "7", 70, 503, None, None, None, None, None, None, 300, 300, D(75), None, None),
        (1, "7", 70, 504, None, None, None, None, None, None, 400, 400, D(10), None, None),
        (1, "7", 70, 504, None, None, None, None, None, None, 400, 400, D(11), None, None),
    ], cols)
    got = {(r["expenditure_item_id"], r["schedule_rule"], r["bill_rate"]) for r in resolve_rate_schedule(costs, rates).collect()}
    assert got == {(11, "person", D(250)), (11, None, None), (12, "job", D(120)), (13, "other", D(75)), (14, "other", None)}


def test_proforma_bills_open_costs_once_and_always_totals(spark):
    import datetime
    from wipledger.operators.invoices import proforma_lines
    from wipledger.schema import EVENTS_DDL
    day = datetime.date(2024, 3, 1)
    item = dict(session_id=1, project_number="P1", contract_number="C1", task_number="T1", expenditure_item_date=day,
                quantity=D(2), project_bill_rate_amt=D(50), expenditure_item_id=1)
    costs = costs_df(spark, [item, item, dict(item, expenditure_item_id=2), dict(item, bill_hold_flag="O"),
                             dict(item, billable_flag="N"), dict(item, invoiced_flag="Y"), dict(item, session_id=2)])
    requests = spark.createDataFrame([(7, 1, None, "C1", None, day), (8, 3, None, None, None, day)],
                                     "request_id bigint, session_id bigint, project_number string, contract_number string, "
                                     "bill_from date, bill_thru date")
    lines = proforma_lines(requests, costs, spark.createDataFrame([], EVENTS_DDL))
    assert {(r.request_id, r.line, r.task_number, r.quantity, r.amount) for r in lines.collect()} == {
        (7, "cost", "T1", D(4), D(100)), (7, "total", None, None, D(100)), (8, "total", None, None, D(0))}


def test_requests_conflict_only_within_their_session(spark):
    from wipledger.operators.selection import request_conflicts
    costs = costs_df(spark, [dict(session_id=s, expenditure_item_id=i, project_number="P1") for s in (1, 1, 2) for i in (1, 2, 3)])
    lists = spark.createDataFrame([(10, 1, "P1", "-1-1-2-9-"), (9, 1, None, "-1-"), (11, 2, None, "-2-3-"), (12, 1, "P2", "-3-")],
                                  "request_id bigint, session_id bigint, project_number string, item_list string")
    hours = spark.createDataFrame([(5, 1, 2), (5, 1, 2), (6, 1, 3), (6, 1, 3)],
                                  "request_id bigint, session_id bigint, expenditure_item_id bigint")
    got = {tuple(r[:3]): r.requests for r in request_conflicts(costs, {"tagging": lists, "hours": hours}).collect()}
    assert got == {(1, 1, 1): ["tagging 9", "tagging 10"], (1, 2, 2): ["hours 5", "tagging 10"]}
