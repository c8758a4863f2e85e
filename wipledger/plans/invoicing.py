"""Jobs that build event, invoice and override requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wipledger.config import checkpoint
from wipledger.operators import contracts as C, events as E, invoices as I, outbox as O, reconcile as RC, rules as RU
from wipledger.operators.ledger import selected_costs
from wipledger.sources.sinks import write_snapshot
from wipledger.plans.selection_sql import SELECTION_TOKENS_SQL
from wipledger.schema import BILLING_GROUP
from wipledger.sources.tables import read_table


def post_open_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create-or-update requests for every open event in each invoice request's scope."""
    scoped = E.scoped_open_events(read_table(spark, data_dir, "billing_events"),
                                  read_table(spark, data_dir, "invoice_requests"))
    reqs = O.event_requests(scoped)
    if out_dir:
        write_snapshot(O.event_outbox(reqs), out_dir, "outbox")
    return reqs.select("request_id", "session_id", "project_number", "contract_number", "event_id", "event_num",
                       "method", "amount", "wip_category", "task_number")


POST_OPEN_EVENTS_SQL = """
SELECT r.request_id, e.session_id, e.project_number, e.contract_number, e.event_id, e.event_num,
       CASE WHEN e.fusion_flag = 'N' THEN 'POST' ELSE 'PATCH' END AS method, e.bill_trns_amount AS amount,
       e.wip_category, e.task_number
FROM invoice_requests r JOIN billing_events e ON e.session_id = r.session_id
 AND e.project_number IS NOT NULL AND e.contract_number IS NOT NULL
 AND (r.project_number IS NULL OR e.project_number = r.project_number)
 AND (r.contract_number IS NULL OR e.contract_number = r.contract_number)
WHERE e.bill_trns_amount IS NOT NULL AND e.bill_trns_amount <> 0
  AND COALESCE(e.invoicedstatus, 'Uninvoiced') <> 'Fully Invoiced'
"""


def save_billing_overrides(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two requests per selected item: the billable action, then the cost attribute patch."""
    sel = selected_costs(read_table(spark, data_dir, "costs"), read_table(spark, data_dir, "adjustment_requests"))
    reqs = O.billing_override_requests(sel)
    if out_dir:
        write_snapshot(O.billing_override_outbox(reqs), out_dir, "outbox")
    return reqs


SAVE_BILLING_OVERRIDES_SQL = f"""
WITH tok AS ({SELECTION_TOKENS_SQL}),
m AS (SELECT t.request_id, c.* FROM tok t JOIN adjustment_requests r ON r.request_id = t.request_id
      JOIN costs c ON c.session_id = t.session_id AND c.expenditure_item_id = t.item
       AND (r.project_number IS NULL OR c.project_number = r.project_number))
SELECT request_id, session_id, expenditure_item_id, step,
       CASE WHEN billable_flag = 'Y' THEN 'billable' ELSE 'non-billable' END AS billable_action,
       CASE bill_hold_flag WHEN 'Y' THEN 'BILL_HOLD' WHEN 'O' THEN 'ONE_TIME_HOLD' WHEN 'N' THEN 'REMOVE_BILL_HOLD' END
         AS hold_action,
       COALESCE(internal_comment, '') AS internal_comment, COALESCE(narrative_billing_overflow, '') AS narrative,
       COALESCE(event_attr, '') AS event_attr,
       COALESCE(CAST(standard_bill_rate_attr AS VARCHAR), '') AS standard_rate,
       COALESCE(CAST(project_bill_rate_attr AS VARCHAR), '') AS project_rate,
       COALESCE(CAST(realized_bill_rate_attr AS VARCHAR), '') AS realized_rate
FROM m, (VALUES (1), (2)) v(step)
"""


def event_override_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two updates per posted event: description, amount and hold; then the comment."""
    reqs = O.event_override_requests(read_table(spark, data_dir, "billing_events"))
    if out_dir:
        write_snapshot(O.event_override_outbox(reqs), out_dir, "outbox")
    return reqs


EVENT_OVERRIDE_REQUESTS_SQL = """
SELECT session_id, event_id, 1 AS step, COALESCE(event_desc, '') AS description, bill_trns_amount AS amount,
       COALESCE(bill_hold_flag, '') AS hold_flag, CAST(NULL AS VARCHAR) AS comment
FROM billing_events WHERE event_id IS NOT NULL
UNION ALL
SELECT session_id, event_id, 2, NULL, NULL, NULL, COALESCE(event_internal_comment, '')
FROM billing_events WHERE event_id IS NOT NULL
"""


def submit_invoices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One submit action per draft invoice."""
    subs = I.submit_invoices(read_table(spark, data_dir, "invoices"))
    if out_dir:
        write_snapshot(O.submit_outbox(subs), out_dir, "outbox")
    return subs


SUBMIT_INVOICES_SQL = """
SELECT session_id, invoice_id, invoice_line_id, contract_id, invoice_currency_code, line_count, billed_total FROM (
  SELECT session_id, invoice_id, invoice_line_id, contract_id, invoice_currency_code,
         COUNT(*) OVER w AS line_count, CAST(SUM(invoice_curr_billed_amt) OVER w AS DECIMAL(18,6)) AS billed_total,
         ROW_NUMBER() OVER (PARTITION BY session_id, invoice_id ORDER BY invoice_line_id NULLS LAST,
                            contract_id NULLS FIRST, invoice_currency_code NULLS FIRST) AS rn
  FROM invoices WHERE invoice_id IS NOT NULL
  WINDOW w AS (PARTITION BY session_id, invoice_id)) WHERE rn = 1
"""


def update_invoice_headers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One header update per draft invoice: write-off, approval level and category totals (0)."""
    levels = C.approval_level(read_table(spark, data_dir, "costs", ["session_id", "project_number",
                                                                     "job_approval_id"]),
                              read_table(spark, data_dir, "contracts"))
    headers = I.invoice_headers(read_table(spark, data_dir, "invoices"), levels)
    if out_dir:
        write_snapshot(O.header_outbox(headers), out_dir, "outbox")
    return headers


UPDATE_INVOICE_HEADERS_SQL = """
WITH f AS (SELECT session_id, invoice_id, contract_id, COALESCE(write_off_amount, 0) AS write_off,
                  ROW_NUMBER() OVER (PARTITION BY session_id, invoice_id ORDER BY invoice_line_id NULLS LAST,
                                     contract_id NULLS FIRST, write_off_amount NULLS FIRST) AS rn
           FROM invoices WHERE invoice_id IS NOT NULL),
o AS (SELECT DISTINCT session_id, contract_id, project_number FROM contracts WHERE contract_id IS NOT NULL),
l AS (SELECT DISTINCT session_id, project_number, job_approval_id FROM costs WHERE job_approval_id IS NOT NULL),
a AS (SELECT o.session_id, o.contract_id,
             CASE WHEN COUNT(DISTINCT l.job_approval_id) = 1 THEN MAX(l.job_approval_id) END AS approval_level
      FROM o LEFT JOIN l ON l.session_id = o.session_id AND l.project_number = o.project_number GROUP BY 1, 2)
SELECT f.session_id, f.invoice_id, f.contract_id, CAST(f.write_off AS DECIMAL(18,6)) AS write_off, a.approval_level,
       CAST(0 AS DECIMAL(18,6)) AS labor_fees, CAST(0 AS DECIMAL(18,6)) AS hard_costs,
       CAST(0 AS DECIMAL(18,6)) AS soft_costs, CAST(0 AS DECIMAL(18,6)) AS fees
FROM f LEFT JOIN a ON a.session_id = f.session_id AND a.contract_id = f.contract_id WHERE f.rn = 1
"""


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per draft invoice: lines, totals, lowest contract and earliest readable date."""
    return I.invoice_totals(read_table(spark, data_dir, "invoices"))


INVOICE_TOTALS_SQL = """
SELECT session_id, invoice_id, MIN(contract_id) AS contract_id, COUNT(*) AS lines,
       CAST(SUM(invoice_curr_billed_amt) AS DECIMAL(18,6)) AS billed_total,
       CAST(SUM(write_off_amount) AS DECIMAL(18,6)) AS write_off_total,
       MIN(COALESCE(
         CASE WHEN regexp_full_match(TRIM(invoice_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(TRIM(invoice_date), '%Y-%m-%d') AS DATE) END,
         CASE WHEN regexp_full_match(TRIM(invoice_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN CAST(try_strptime(TRIM(invoice_date), '%m-%d-%Y') AS DATE) END)) AS invoice_date
FROM invoices WHERE invoice_id IS NOT NULL GROUP BY session_id, invoice_id
"""


def invoice_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoiced contract: negated billed total and the session's four category event totals."""
    return I.invoice_category_totals(read_table(spark, data_dir, "invoices"),
                                     read_table(spark, data_dir, "billing_events"))


INVOICE_CATEGORY_TOTALS_SQL = """
WITH i AS (SELECT session_id, contract_id, CAST(-SUM(invoice_curr_billed_amt) AS DECIMAL(18,6)) AS write_off
           FROM invoices WHERE contract_id IS NOT NULL GROUP BY ALL),
e AS (SELECT session_id,
        CAST(SUM(bill_trns_amount) FILTER (WHERE wip_category = 'Labor Fees') AS DECIMAL(18,6)) AS labor_fees,
        CAST(SUM(bill_trns_amount) FILTER (WHERE wip_category = 'Hard Costs') AS DECIMAL(18,6)) AS hard_costs,
        CAST(SUM(bill_trns_amount) FILTER (WHERE wip_category = 'Soft Costs') AS DECIMAL(18,6)) AS soft_costs,
        CAST(SUM(bill_trns_amount) FILTER (WHERE wip_category = 'Fees') AS DECIMAL(18,6)) AS fees
      FROM billing_events GROUP BY session_id)
SELECT i.session_id, i.contract_id, i.write_off, e.labor_fees, e.hard_costs, e.soft_costs, e.fees
FROM i LEFT JOIN e ON e.session_id = i.session_id
"""


def committee_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice request: agreed and open event totals and whether the gap needs committee approval."""
    return RU.committee_approval(read_table(spark, data_dir, "invoice_requests"),
                                 read_table(spark, data_dir, "costs", ["session_id", "project_number",
                                                                       "contract_number", "realized_bill_rate_attr",
                                                                       "project_bill_rate_amt"]),
                                 read_table(spark, data_dir, "billing_events"))


COMMITTEE_APPROVAL_SQL = """
WITH b AS (
  SELECT r.request_id, SUM(COALESCE(c.project_bill_rate_amt, 0)) AS v FROM invoice_requests r JOIN costs c
    ON c.session_id = r.session_id AND c.project_number IS NOT NULL AND c.contract_number IS NOT NULL
   AND (r.project_number IS NULL OR c.project_number = r.project_number)
   AND (r.contract_number IS NULL OR c.contract_number = r.contract_number)
  WHERE c.realized_bill_rate_attr <> 0 GROUP BY r.request_id),
e AS (
  SELECT r.request_id, SUM(COALESCE(e.bill_trns_amount, 0)) AS v FROM invoice_requests r JOIN billing_events e
    ON e.session_id = r.session_id AND e.project_number IS NOT NULL AND e.contract_number IS NOT NULL
   AND (r.project_number IS NULL OR e.project_number = r.project_number)
   AND (r.contract_number IS NULL OR e.contract_number = r.contract_number)
  WHERE COALESCE(e.invoicedstatus, 'Uninvoiced') <> 'Fully Invoiced' GROUP BY r.request_id),
t AS (SELECT r.request_id, r.session_id, CAST(COALESCE(b.v, 0) AS DECIMAL(18,6)) AS bt,
             CAST(COALESCE(e.v, 0) AS DECIMAL(18,6)) AS et
      FROM invoice_requests r LEFT JOIN b USING (request_id) LEFT JOIN e USING (request_id))
SELECT request_id, session_id, bt AS agreed_total, et AS event_total,
       CAST(CASE WHEN bt > 0 AND et > 0 THEN bt - et ELSE 0 END AS DECIMAL(18,6)) AS adjustment,
       CASE WHEN bt > 0 AND et > 0 AND ((bt - et) * 100 / bt < -15 OR (bt - et) * 100 / bt > 15) THEN 'Y'
            ELSE 'N' END AS approval_required
FROM t
"""


def answered_event_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event call of the invoice requests, numbered, with its reply."""
    reqs = O.event_requests(E.scoped_open_events(read_table(spark, data_dir, "billing_events"),
                                                 read_table(spark, data_dir, "invoice_requests")))
    return RC.answered_calls(RC.number_calls(reqs), read_table(spark, data_dir, "billing_replies"))


def posting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice request, how posting its open events went."""
    return RC.posting_status(answered_event_calls(spark, data_dir))


def event_attribute_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute patches for the events that the billing service has created."""
    return RC.event_attribute_requests(answered_event_calls(spark, data_dir))


def apply_event_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Billing events after applying the replies; with ``out_dir`` also writes events and retagged costs as snapshots."""
    answered = answered_event_calls(spark, data_dir)
    if out_dir:
        answered = checkpoint(answered)
    events = RC.apply_event_replies(read_table(spark, data_dir, "billing_events"), answered)
    if out_dir:
        write_snapshot(events, out_dir, "billing_events")
        write_snapshot(RC.retag_costs(read_table(spark, data_dir, "costs"), answered).drop("retagged"), out_dir, "costs")
    return events.select("session_id", "project_number", "contract_number", "contract_line_number", "wip_category",
                         "task_number", "event_id", "event_num", "fusion_flag", "bill_trns_amount")


# Event calls of the invoice requests (e), accepted replies (ok) and the calls whose events are posted.
_POSTED_EVENTS_SQL = """
WITH e AS (
  SELECT r.request_id, e.*, ROW_NUMBER() OVER (PARTITION BY r.request_id ORDER BY
           COALESCE(e.fusion_flag, '') <> 'N', e.event_id NULLS FIRST, e.project_number NULLS FIRST, e.contract_number NULLS FIRST,
           e.contract_line_number NULLS FIRST, e.wip_category NULLS FIRST, e.task_number NULLS FIRST, e.exp_bu_id NULLS FIRST,
           e.exp_org_id NULLS FIRST, e.dept_name NULLS FIRST, e.bill_trns_amount) AS call_no
  FROM invoice_requests r JOIN billing_events e ON e.session_id = r.session_id
   AND e.project_number IS NOT NULL AND e.contract_number IS NOT NULL
   AND (r.project_number IS NULL OR e.project_number = r.project_number)
   AND (r.contract_number IS NULL OR e.contract_number = r.contract_number)
  WHERE e.bill_trns_amount <> 0 AND COALESCE(e.invoicedstatus, 'Uninvoiced') <> 'Fully Invoiced'),
ok AS (SELECT request_id, step, call_no, MAX(struct_pack(t := received_ts, i := reply_id, b := body)).b AS body
       FROM billing_replies WHERE status IN (200, 201) GROUP BY ALL),
posted AS (
  SELECT e.*, CASE WHEN e.fusion_flag = 'N' THEN CAST(json_extract(o.body, '$.EventNumber') AS BIGINT) ELSE e.event_num END AS n
  FROM e JOIN ok o ON o.request_id = e.request_id AND o.call_no = e.call_no AND o.step = 'event'
  WHERE COALESCE(e.fusion_flag, '') <> 'N' OR EXISTS (
    SELECT 1 FROM ok a WHERE a.request_id = e.request_id AND a.call_no = e.call_no AND a.step = 'attributes')),
"""


def retag_posted_costs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Costs with the contract and number of the posted event they belong to; with ``out_dir`` writes the snapshot."""
    columns = ["session_id", "expenditure_item_id", "event_attr", *BILLING_GROUP]
    costs = RC.retag_costs(read_table(spark, data_dir, "costs", None if out_dir else columns), answered_event_calls(spark, data_dir))
    if out_dir:
        write_snapshot(costs.drop("retagged"), out_dir, "costs")
    return costs.select("session_id", "expenditure_item_id", "project_number", "contract_number", "event_attr", "retagged")


RETAG_POSTED_COSTS_SQL = f"""
{_POSTED_EVENTS_SQL}tags AS (
  SELECT session_id, project_number, contract_number, contract_line_number, wip_category, task_number, exp_bu_id, exp_org_id,
         dept_name, MAX(struct_pack(r := request_id, c := call_no, n := n)).n AS n
  FROM posted WHERE n IS NOT NULL GROUP BY ALL)
SELECT c.session_id, c.expenditure_item_id, c.project_number, c.contract_number,
       CASE WHEN t.n IS NULL THEN c.event_attr ELSE c.contract_number || ' - ' || t.n END AS event_attr,
       t.n IS NOT NULL AS retagged
FROM costs c LEFT JOIN tags t ON c.event_attr IS NOT NULL AND t.session_id = c.session_id
 AND t.project_number = c.project_number AND t.contract_number = c.contract_number
 AND t.contract_line_number IS NOT DISTINCT FROM c.contract_line_num AND t.wip_category IS NOT DISTINCT FROM c.wip_category
 AND t.task_number IS NOT DISTINCT FROM c.task_number AND t.exp_bu_id IS NOT DISTINCT FROM c.exp_bu_id
 AND t.exp_org_id IS NOT DISTINCT FROM c.exp_org_id AND t.dept_name IS NOT DISTINCT FROM c.dept_name
"""


def _clean_runs(requests: DataFrame, answered: DataFrame, replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Invoice requests without an open event call, and the replies to their runs."""
    open_ = answered.filter(~F.col("posted")).select("request_id").distinct()
    clean = requests.join(open_, "request_id", "left_anti")
    runs = RC.counted_replies(replies).filter("step = 'run'").select("request_id", "accepted", "status", "body")
    return clean, clean.select("request_id", "session_id").join(runs, "request_id")


def link_invoice_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft invoice lines tied to the invoice run whose reply names their job id."""
    _, runs = _clean_runs(read_table(spark, data_dir, "invoice_requests"), answered_event_calls(spark, data_dir),
                          read_table(spark, data_dir, "billing_replies"))
    return I.link_invoice_runs(runs.filter("accepted"), read_table(spark, data_dir, "invoices"))


def proforma_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each invoice request would bill if it ran now: costs, open events and the total."""
    return I.proforma_lines(*[read_table(spark, data_dir, t) for t in ("invoice_requests", "costs", "billing_events")])


PROFORMA_INVOICE_SQL = """
WITH l AS (
  SELECT r.request_id, r.session_id, 'cost' AS line, c.project_number, c.task_number, c.wip_category, c.incurred_by_person_id,
         COALESCE(SUM(c.quantity), 0) AS quantity, COALESCE(SUM(c.project_bill_rate_amt), 0) AS amount
  FROM invoice_requests r JOIN (SELECT DISTINCT * FROM costs) c ON c.session_id = r.session_id
   AND c.project_number IS NOT NULL AND c.contract_number IS NOT NULL
   AND (r.project_number IS NULL OR c.project_number = r.project_number)
   AND (r.contract_number IS NULL OR c.contract_number = r.contract_number)
   AND c.expenditure_item_date BETWEEN COALESCE(r.bill_from, DATE '1997-01-01') AND r.bill_thru
  WHERE c.invoiced_flag IS DISTINCT FROM 'Y' AND c.billable_flag IS DISTINCT FROM 'N'
   AND COALESCE(c.bill_hold_flag, 'N') NOT IN ('Y', 'O')
  GROUP BY ALL
  UNION ALL
  SELECT r.request_id, r.session_id, 'event', e.project_number, e.task_number, e.wip_category, NULL, NULL, SUM(e.bill_trns_amount)
  FROM invoice_requests r JOIN billing_events e ON e.session_id = r.session_id
   AND e.project_number IS NOT NULL AND e.contract_number IS NOT NULL
   AND (r.project_number IS NULL OR e.project_number = r.project_number)
   AND (r.contract_number IS NULL OR e.contract_number = r.contract_number)
  WHERE e.bill_trns_amount <> 0 AND COALESCE(e.invoicedstatus, 'Uninvoiced') <> 'Fully Invoiced'
  GROUP BY ALL)
SELECT * FROM l
UNION ALL
SELECT r.request_id, r.session_id, 'total', NULL, NULL, NULL, NULL, NULL, COALESCE(SUM(l.amount), 0)
FROM invoice_requests r LEFT JOIN l ON l.request_id = r.request_id GROUP BY r.request_id, r.session_id
"""


def invoice_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted invoice run, the billed amount of its draft invoices against the request's proforma total."""
    requests = read_table(spark, data_dir, "invoice_requests")
    clean, replies = _clean_runs(requests, answered_event_calls(spark, data_dir), read_table(spark, data_dir, "billing_replies"))
    sent = C.invoice_run_contracts(clean, read_table(spark, data_dir, "contracts")).select("request_id")
    runs = replies.filter("accepted").join(sent, "request_id", "left_semi")
    return I.reconcile_runs(runs, read_table(spark, data_dir, "invoices"), proforma_invoice(spark, data_dir).filter("line = 'total'"))


INVOICE_RUN_RECONCILIATION_SQL = f"""
{_POSTED_EVENTS_SQL}runs AS (
  SELECT r.request_id, r.session_id,
         TRY_CAST(regexp_extract(o.body, '<(?:\\w+:)?result>\\s*(\\d+)\\s*</(?:\\w+:)?result>', 1) AS BIGINT) AS job_id
  FROM invoice_requests r JOIN ok o ON o.request_id = r.request_id AND o.step = 'run'
  WHERE (SELECT COUNT(*) FROM e WHERE e.request_id = r.request_id) = (SELECT COUNT(*) FROM posted p WHERE p.request_id = r.request_id)
   AND EXISTS (SELECT 1 FROM contracts c WHERE c.session_id = r.session_id AND c.contract_number = r.contract_number
               AND (r.project_number IS NULL OR c.project_number = r.project_number))),
billed AS (
  SELECT u.request_id, COUNT(*) FILTER (WHERE i.session_id IS NOT NULL) AS lines, COUNT(DISTINCT i.invoice_id) AS invoices,
         COALESCE(SUM(i.invoice_curr_billed_amt), 0) AS amount
  FROM runs u LEFT JOIN (SELECT DISTINCT * FROM invoices) i ON i.session_id = u.session_id AND i.request_id = u.job_id
  GROUP BY u.request_id),
expected AS (SELECT request_id, amount FROM ({PROFORMA_INVOICE_SQL}) WHERE line = 'total')
SELECT u.request_id, u.session_id, u.job_id, b.invoices, x.amount AS expected_amount, b.amount AS billed_amount,
       b.amount - x.amount AS difference,
       CASE WHEN b.lines = 0 THEN 'no invoice' WHEN ABS(b.amount - x.amount) <= 0.01 THEN 'match'
            WHEN b.amount < x.amount THEN 'under' ELSE 'over' END AS status
FROM runs u JOIN billed b USING (request_id) JOIN expected x USING (request_id)
"""


def draft_invoice(spark: SparkSession, data_dir: str, post_only: bool = False) -> DataFrame:
    """Every call of the draft invoice runs that is due by now, in rounds, with the status of its reply.

    Round 1: create or update every open event of each invoice request's scope.
    Round 2: for created events, the patch of their attributes; for requests
    whose events are all posted, the invoice run. Round 3: once a run's reply
    names its job, a header update and a submit action for each draft invoice
    of the job. Calls with a NULL status are still to be sent, and those that
    failed to be sent again. ``post_only`` stops before the invoice runs.
    """
    requests = read_table(spark, data_dir, "invoice_requests")
    answered = checkpoint(answered_event_calls(spark, data_dir))
    posts = (O.event_outbox(answered.drop(*RC.REPLY_COLUMNS))
             .join(answered.select("request_key", "status"), "request_key").withColumn("round", F.lit(1)))
    patches = RC.event_attribute_requests(answered).select(*O.OUTBOX_COLUMNS, "status").withColumn("round", F.lit(2))
    if post_only:
        return posts.unionByName(patches)
    clean, replies = _clean_runs(requests, answered, read_table(spark, data_dir, "billing_replies"))
    runs = O.invoice_run_outbox(C.invoice_run_contracts(clean, read_table(spark, data_dir, "contracts")), ("request_id",))
    runs = runs.join(replies.select("request_id", "status"), "request_id", "left").drop("request_id")
    linked = I.link_invoice_runs(replies.filter("accepted"), read_table(spark, data_dir, "invoices"))
    invoices = read_table(spark, data_dir, "invoices").join(
        linked.filter(F.col("invoice_id").isNotNull()).select("session_id", "invoice_id").distinct(),
        ["session_id", "invoice_id"], "left_semi")
    levels = C.approval_level(read_table(spark, data_dir, "costs", ["session_id", "project_number",
                                                                     "job_approval_id"]),
                              read_table(spark, data_dir, "contracts"))
    headers = O.header_outbox(I.invoice_headers(invoices, levels))
    submits = O.submit_outbox(I.submit_invoices(invoices)).withColumn("step", F.lit(2))
    last = headers.unionByName(submits).withColumns({"status": F.lit(None).cast("int"), "round": F.lit(3)})
    return posts.unionByName(patches).unionByName(runs.withColumn("round", F.lit(2))).unionByName(last)
