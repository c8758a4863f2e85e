"""Overlapping requests, repeated rows and numbers out of range, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from wipledger.operators import events as E
from wipledger.operators import outbox as O
from wipledger.operators import reconcile as RC
from wipledger.sources.sinks import append_once, call_history

EVENT = ("request_id long, session_id long, project_number string, contract_number string, contract_line_number long, "
         "wip_category string, task_number string, exp_bu_id long, exp_org_id long, dept_name string, "
         "bill_trns_amount decimal(18,2), evnt_completion_date date, event_type_name string")


def test_overlapping_requests_write_one_event_per_group(spark):
    row = lambda request, day: (request, 1, "P", "C", 1, "Labor", None, 1, 1, "D", None, dt.date(2024, 1, day),
                                E.ADJUSTMENT_EVENT_TYPE)
    new = spark.createDataFrame([row(1, 5), row(2, 9), row(3, 2)], EVENT).withColumn("bill_trns_amount", F.lit(-7).cast("decimal(18,2)"))
    old = new.drop("request_id").limit(1).withColumn("bill_trns_amount", F.lit(3).cast("decimal(18,6)"))
    requests = spark.createDataFrame([(1, "P", "C")], "session_id long, project_number string, contract_number string")
    written = E.replace_adjustment_events(old, new, requests).collect()
    assert [(r.evnt_completion_date.day, int(r.bill_trns_amount)) for r in written] == [(9, -7)]


def test_event_keys_are_unique_for_equal_events(spark):
    row = (1, 1, "P", "C", None, None, "N", 5, "Labor", "T")
    events = spark.createDataFrame([row, row], "request_id long, session_id long, project_number string, contract_number string, "
                                   "event_id long, event_num long, fusion_flag string, bill_trns_amount long, wip_category string, task_number string")
    first, again = ({r.request_key for r in O.event_requests(events).collect()} for _ in range(2))
    assert len(first) == 2 and first == again


REPLY = "reply_id long, request_id long, step string, call_no long, status int, received_ts timestamp, body string"


def reply(i, step, call_no, status, body="{}", hour=1, request=1):
    """A reply of the billing service, made up for these tests."""
    return i, request, step, call_no, status, dt.datetime(2024, 1, 1, hour), body


def test_sibling_events_get_their_own_ids(spark):
    base = spark.createDataFrame([(1, 1, "P", "C", 1, "Labor", None, 1, 1, "D", None, None, "T")] * 2, EVENT).drop("bill_trns_amount")
    events = base.withColumns({"bill_trns_amount": F.lit(5), "fusion_flag": F.lit("N"), "event_id": F.lit(None).cast("long"),
                               "event_num": F.lit(None).cast("long")})
    made = [reply(i, "event", i, 201, json.dumps({"EventId": 70 + i, "EventNumber": 7 + i})) for i in (1, 2)]
    replies = spark.createDataFrame(made + [reply(i, "attributes", i - 2, 200) for i in (3, 4)], REPLY)
    calls = RC.number_calls(O.event_requests(events))
    answered = RC.answered_calls(calls, replies)
    posted = RC.apply_event_replies(events.drop("request_id"), answered)
    assert sorted((r.event_id, r.event_num, r.fusion_flag) for r in posted.collect()) == [(71, 8, "Y"), (72, 9, "Y")]
    costs = base.withColumnRenamed("contract_line_number", "contract_line_num").withColumn("event_attr", F.lit("WIP"))
    other = costs.withColumn("dept_name", F.lit(None).cast("string"))
    untagged = costs.withColumn("event_attr", F.lit(None).cast("string"))
    tagged = RC.retag_costs(costs.union(other).union(untagged), answered).collect()
    assert sorted((r.event_attr or "", r.retagged) for r in tagged) == [("", False)] * 2 + [("C - 9", True)] * 2 + [("WIP", False)] * 2


def test_the_reply_that_counts(spark):
    """Call 1 is accepted at the second try, call 2 lacks its attributes, call 3 fails, call 4 has no reply."""
    rows = [(1, 1, "P", "C", None, None, flag, n, "Labor", "T") for n, flag in ((1, "N"), (2, "N"), (3, "Y"), (4, "Y"))]
    events = spark.createDataFrame(rows, "request_id long, session_id long, project_number string, contract_number string, "
                                   "event_id long, event_num long, fusion_flag string, bill_trns_amount long, wip_category string, "
                                   "task_number string").withColumns({c: F.lit(None).cast("string") for c in (
                                       "contract_line_number", "exp_bu_id", "exp_org_id", "dept_name")})
    created = json.dumps({"EventId": 5, "EventNumber": 6})
    said = [reply(1, "event", 1, 503, "busy"), reply(2, "event", 1, 201, created, 2), reply(2, "event", 1, 201, created, 2),
            reply(3, "attributes", 1, 200), reply(4, "event", 2, 201, created), reply(5, "event", 3, 404, "gone"),
            reply(6, "event", 3, 400, "bad", 3), reply(7, "event", 9, 200), reply(8, "event", 4, 200, request=2)]
    answered = RC.answered_calls(RC.number_calls(O.event_requests(events)), spark.createDataFrame(said, REPLY))
    assert sorted((r.call_no, r.accepted, r.posted, r.status) for r in answered.collect()) == [
        (1, True, True, 201), (2, True, False, 201), (3, False, False, 400), (4, False, False, None)]
    status = RC.posting_status(answered).first()
    assert (status.requests, status.succeeded, status.failed, status.skipped, status.failed_call, status.posted) == (4, 2, 1, 1, 3, "N")
    assert status.message == "Call 3 failed with status 400: bad"


def test_repeated_jobs_log_each_call_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "calls")
    calls = spark.createDataFrame([("k1", "u1", "{}"), ("k2", "u2", "{}")], "request_key string, url string, body string")
    said = lambda *rows: spark.createDataFrame(list(rows), "request_key string, status int, body string")
    for _ in range(2):
        log = append_once(call_history(calls, said(("k1", 200, "ok")), "2026-01-01"), path, "call_key")
        assert sorted((r.url, r.response_code) for r in log.collect()) == [("u1", 200), ("u2", None)]
    later = append_once(call_history(calls, said(("k1", 200, "ok"), ("k2", 500, "no")), "2026-01-02"), path, "call_key")
    assert sorted((r.url, r.response_code or 0) for r in later.collect()) == [("u1", 200), ("u2", 0), ("u2", 500)]


def test_hours_rows_send_their_rates(spark):
    columns = ("session_id long, reference string, project_number string, task_number string, quantity int, batch_name string, "
               "status string, kind string, orig_transaction_reference string, transaction_source string, document_name string, "
               "unit_of_measure string, person_name string, expenditure_item_date date, exp_org_id long, expenditure_type_name string, "
               "standard_rate int, project_rate int, realized_rate int, justification string")
    rows = spark.createDataFrame([(1, "R1", "P", None, 2, "1", "Pending", "remainder", "R0", *[None] * 7, 9, 8, 0, "late")], columns)
    body = json.loads(O.transaction_outbox(rows).first().body)
    assert (body["StandardBillRate"], body["ProjectBillRate"], body["RealizedBillRate"]) == ("9", "8", "0")
    assert body["TaskNumber"] == "" and body["justification"] == "late"
    plain = O.transaction_outbox(rows.drop("realized_rate")).first().body
    assert "justification" not in json.loads(plain)
