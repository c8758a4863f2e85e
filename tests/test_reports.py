"""Report loaders against a plain-Python decoder, and an XML round trip of rows rendered by Spark."""

from __future__ import annotations

import base64
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from comparing import rows_of, sorted_rows
from wipledger.plans import reports as J
from wipledger.sources import loaders as L

BYTES = re.compile(r"<(?:[A-Za-z_][\w.-]*:)?reportBytes(?:\s[^>]*)?>([^<]*)</")


def documents(data_dir, report):
    """(response row, parsed root) for each decodable response of a report, decoded without Spark."""
    t = pq.read_table(f"{data_dir}/report_responses.parquet").to_pylist()
    out = []
    for r in t:
        if r["report"] != report or r["status"] not in (200, 201):
            continue
        m = BYTES.search(r["body"] or "")
        if not m or not m.group(1).replace("\r", "").replace("\n", ""):
            continue
        try:
            text = base64.b64decode(m.group(1).replace("\r", "").replace("\n", ""), validate=True).decode("utf-8")
            root = ET.fromstring(text)
        except (ValueError, ET.ParseError):
            continue
        if root.tag == "DATA_DS":
            out.append((r, root))
    return out


def latest(docs):
    best = {}
    for r, root in docs:
        k = r["session_id"]
        if k not in best or (r["received_ts"], r["response_id"]) > (best[k][0]["received_ts"], best[k][0]["response_id"]):
            best[k] = (r, root)
    return list(best.values())


def txt(el, name):
    c = el.find(name)
    if c is None or c.text is None:
        return None
    v = c.text.strip(" ")
    return v or None


def num(v):
    try:
        return None if v is None else Decimal(v)
    except InvalidOperation:
        return None


def r2(v):
    return None if v is None else v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cost_report_matches_plain_decoder(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = []
    for r, root in latest(documents(data_dir, "project_costs")):
        for g in root.findall("G_PROJECT_COST"):
            q = num(txt(g, "QUANTITY"))
            rates = [num(txt(g, f)) for f in ("ATTRSTDBILLRATE", "ATTRPRJBILLRATE", "ATTRRLZBILLRATE")]
            amts = [None if x is None or q is None else r2(x * q) for x in rates]
            ext = num(txt(g, "EXTERNAL_BILL_RATE")) or Decimal(0)
            want.append((r["session_id"], num(txt(g, "EXPENDITURE_ITEM_ID")), txt(g, "PROJECT_NUMBER"), q,
                         *[r2(x) for x in rates], *amts, None if q is None else r2(ext * q),
                         f"{txt(g, 'FIRST_NAME') or ''} {txt(g, 'LAST_NAME') or ''}"))
    got = J.load_cost_report(spark, data_dir).select(
        "session_id", "expenditure_item_id", "project_number", "quantity", "standard_bill_rate_attr",
        "project_bill_rate_attr", "realized_bill_rate_attr", "standard_bill_rate_amt", "project_bill_rate_amt",
        "realized_bill_rate_amt", "total_amount", "person_name")
    assert rows_of(got) == sorted_rows(want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_append_only_loaders_keep_every_response(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = [(txt(g, "EXPENDITURE_TYPE_NAME"), num(txt(g, "EXPENDITURE_TYPE_ID")), r["session_id"])
            for r, root in documents(data_dir, "exp_types") for g in root.findall("G_EXP_TYPES")]
    assert rows_of(J.load_expenditure_types(spark, data_dir)) == sorted_rows(want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approval_queue_is_the_latest_report(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = documents(data_dir, "inv_approval")
    want = []
    if docs:
        _, root = max(docs, key=lambda d: (d[0]["received_ts"], d[0]["response_id"]))
        want = [(txt(g, "TASKNUMBER"), txt(g, "CONTRACT_NUMBER")) for g in root.findall("G_INV_APPROVAL")]
    got = J.fetch_approval_queue(spark, data_dir).select("tasknumber", "contract_number")
    assert rows_of(got) == sorted_rows(want)


def test_rates_keep_latest_response_per_item(spark, odd_dir):
    docs = documents(odd_dir, "rates")
    seen = {}
    for r, root in {d[0]["response_id"]: d for d in docs}.values():
        for g in root.findall("G_RATES"):
            key = (r["session_id"], num(txt(g, "EXPENDITURE_ITEM_ID")))
            seen.setdefault(key, []).append(((r["received_ts"], r["response_id"]), num(txt(g, "STANDARD_RATE"))))
    want = []
    for key, vals in seen.items():
        top = max(v[0] for v in vals)
        want += [(*key, v[1]) for v in vals if v[0] == top]
    got = J.load_rate_report(spark, odd_dir).select("session_id", "expenditure_item_id", "standard_rate")
    assert rows_of(got) == sorted_rows(want)


def test_round_trip_through_rendered_report(spark):
    """Rows rendered to a report document by Spark and shredded back come out unchanged."""
    rows = spark.createDataFrame([("200001-0001", "Time", "1"), ("200001-0002", None, "2"),
                                  ("200001-0003", "Costs & Fees <x>", None)],
                                 "PROJECT_NUMBER string, EXPENDITURE_TYPE_NAME string, TASK_NUMBER string")
    doc = rows.select(F.to_xml(F.struct("*"), {"rowTag": "G_ALL_PROJECTS"}).alias("x")) \
        .agg(F.concat(F.lit("<DATA_DS>"), F.array_join(F.collect_list("x"), ""), F.lit("</DATA_DS>")).alias("x"))
    envelope = doc.select(
        F.lit(1).cast("bigint").alias("response_id"), F.lit(9).cast("bigint").alias("session_id"),
        F.lit(None).cast("bigint").alias("contract_id"), F.lit("all_projects").alias("report"),
        F.lit(200).alias("status"), F.current_timestamp().alias("received_ts"),
        F.concat(F.lit("<env><ns2:reportBytes>"), F.base64(F.encode("x", "UTF-8")),
                 F.lit("</ns2:reportBytes></env>")).alias("body"))
    back = L.load_project_tasks(envelope).select("project_number", "task_number")
    assert rows_of(back) == sorted_rows([("200001-0001", "1"), ("200001-0002", "2"), ("200001-0003", None)])


def test_bad_documents_give_no_rows(spark):
    made_up = [  # invented broken responses: truncated base64, a fault, and a document that is not a report
        (1, 1, None, "exp_types", 200, "<r><reportBytes>PERBVEFfRFM+PEdf</reportBytes></r>"),
        (2, 1, None, "exp_types", 500, "<fault>boom</fault>"),
        (3, 1, None, "exp_types", 200,
         f"<r><reportBytes>{base64.b64encode(b'<OTHER><G_EXP_TYPES/></OTHER>').decode()}</reportBytes></r>"),
    ]
    resp = spark.createDataFrame(made_up, "response_id bigint, session_id bigint, contract_id bigint, report string, "
                                          "status int, body string").withColumn("received_ts", F.current_timestamp())
    assert L.load_expenditure_types(resp).count() == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_response_health_matches_plain_decoder(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = pq.read_table(f"{data_dir}/report_responses.parquet").to_pylist()
    stats = {}
    for r in rows:
        s = stats.setdefault((r["report"], r["status"]), [0, set(), 0, 0])
        s[0] += 1
        s[1].add(r["response_id"])
    for report in {r["report"] for r in rows}:
        for r, root in documents(data_dir, report):
            s = stats[(r["report"], r["status"])]
            s[2] += 1
            s[3] += sum(1 for child in root if child.tag.startswith("G_"))
    want = [(k[0], k[1], v[0], len(v[1]), v[2], v[3]) for k, v in stats.items()]
    assert rows_of(J.report_response_health(spark, data_dir)) == sorted_rows(want)


def date10(v):
    import datetime
    try:
        return None if v is None else datetime.date.fromisoformat(v[:10])
    except ValueError:
        return None


def integer(v):
    try:
        return None if v is None else int(v)
    except ValueError:
        return None


LATEST = {
    "load_invoice_history": ("invoice_history", "G_INVOICE_HISTORY", lambda r, g: (
        r["session_id"], r["contract_id"], integer(txt(g, "PROJECT_INVOICE_ID")), txt(g, "TRX_NUMBER"),
        date10(txt(g, "TRX_DATE")), num(txt(g, "ADJUSTED_AMOUNT")) or Decimal(0), num(txt(g, "INVOICE_AMOUNT")),
        num(txt(g, "TAX_AMOUNT")), num(txt(g, "TOTAL_INVOICE_AMOUNT")), num(txt(g, "AMOUNT_DUE_REMAINING")),
        date10(txt(g, "LAST_RCPT_DATE")))),
    "load_matter_credits": ("matter_credits", "G_MATTER_CREDITS", lambda r, g: (
        r["session_id"], txt(g, "PROJECT_NUMBER"), txt(g, "EXPENDITURE_TYPE_NAME"), num(txt(g, "BILLED_AMOUNT")),
        num(txt(g, "PAID_AMOUNT")), num(txt(g, "APPLIED_AMOUNT")), num(txt(g, "AVAILABLE_AMOUNT")),
        txt(g, "INVOICE_CURRENCY_CODE"))),
    "load_interprojects": ("interprojects", "G_INTERPROJECT", lambda r, g: (
        r["session_id"], txt(g, "PROJECT_NUMBER"), *[num(txt(g, f)) for f in
                                                     ("LABOR_WIP", "FEES_WIP", "HARD_WIP", "SOFT_WIP")])),
    "load_invoice_headers": ("invoice_headers", "G_INVOICE_HEADERS", lambda r, g: (
        r["session_id"], integer(txt(g, "INVOICE_ID")), integer(txt(g, "CONTRACT_ID")),
        txt(g, "INVOICE_CURRENCY_CODE"), integer(txt(g, "REQUEST_ID")), txt(g, "PC"), txt(g, "CREATION_DATE"),
        integer(txt(g, "INVOICE_LINE_ID")), num(txt(g, "INVOICE_CURR_BILLED_AMT")), txt(g, "INVOICE_DATE"),
        integer(txt(g, "ORG_ID")), num(txt(g, "WRITE_OFF_AMOUNT")))),
    "load_contract_report": ("project_contracts", "G_PROJECT_CONTRACTS", lambda r, g: (
        r["session_id"], integer(txt(g, "PROJECT_ID")), txt(g, "PROJECT_NUMBER"), txt(g, "CONTRACT_NUMBER"),
        integer(txt(g, "CONTRACT_ID")), txt(g, "BU_NAME"), txt(g, "CURRENCY_CODE"), txt(g, "CONTRACT_TYPE_NAME"),
        txt(g, "CUSTOMER_NAME"), num(txt(g, "RETAINER_BALANCE")), integer(txt(g, "BUSINESS_UNIT_ID")),
        txt(g, "ATTRIBUTE4"), txt(g, "ATTRIBUTE16"), txt(g, "PARTY_NUMBER"))),
    "load_event_report": ("project_events", "G_PROJECT_EVENTS", lambda r, g: (
        r["session_id"], integer(txt(g, "PROJECT_ID")), txt(g, "SEGMENT1"), integer(txt(g, "EVENT_ID")),
        integer(txt(g, "EVENT_NUM")), num(txt(g, "BILL_TRNS_AMOUNT")), txt(g, "INVOICEDSTATUS"),
        txt(g, "CONTRACT_NUMBER"), txt(g, "CONTRACT_LINE_NUMBER"), txt(g, "ATTRIBUTE2"), txt(g, "ATTRIBUTE3"),
        txt(g, "TASK_NUMBER"), txt(g, "EVENT_TYPE_NAME"), date10(txt(g, "EVNT_COMPLETION_DATE")),
        integer(txt(g, "INVOICE_NUM")), "Y")),
}

APPENDED = {
    "load_users": ("users", "G_USERS", lambda r, g: tuple(
        integer(txt(g, f)) if f in L.USER_INTEGERS else txt(g, f) for f in L.USER_FIELDS)),
    "load_user_roles": ("user_roles", "G_USER_ROLES", lambda r, g: tuple(
        integer(txt(g, f)) if f == "USER_ID" else txt(g, f) for f in L.ROLE_FIELDS)),
}


@pytest.mark.parametrize("job", sorted(LATEST))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_latest_report_loaders(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    report, group, row = LATEST[job]
    want = [row(r, g) for r, root in latest(documents(data_dir, report)) for g in root.findall(group)]
    assert rows_of(getattr(J, job)(spark, data_dir)) == sorted_rows(want)


@pytest.mark.parametrize("job", sorted(APPENDED))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_appended_report_loaders(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    report, group, row = APPENDED[job]
    want = [row(r, g) for r, root in documents(data_dir, report) for g in root.findall(group)]
    assert rows_of(getattr(J, job)(spark, data_dir)) == sorted_rows(want)
