"""Jobs over costs, contracts and requests: selections, repricing, deltas and adjustment events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wipledger.operators import contracts as C, events as E, pricing as P, selection as S
from wipledger.operators.categories import wip_category_rows as category_rows
from wipledger.operators.outbox import invoice_run_outbox, rates_only_requests
from wipledger.sources.sinks import write_snapshot
from wipledger.plans.selection_sql import SELECTION_TOKENS_SQL
from wipledger.config import checkpoint
from wipledger.sources.tables import read_table

DELTA_COSTS = ["session_id", "project_number", "contract_number", "contract_line_num", "wip_category",
               "task_number", "exp_bu_id", "exp_org_id", "dept_name", "project_bill_rate_amt",
               "realized_bill_rate_amt"]


def wip_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and billing group of changed costs, the agreed minus realized total."""
    return E.wip_deltas(read_table(spark, data_dir, "costs", DELTA_COSTS))


WIP_DELTAS_SQL = """
SELECT session_id, project_number, contract_number, contract_line_num, wip_category, task_number,
       exp_bu_id, exp_org_id, dept_name,
       CAST(SUM(project_bill_rate_amt) - SUM(realized_bill_rate_amt) AS DECIMAL(18,6)) AS delta,
       COUNT(*) AS row_count
FROM costs
WHERE project_number IS NOT NULL AND contract_number IS NOT NULL
  AND COALESCE(project_bill_rate_amt, 0) <> COALESCE(realized_bill_rate_amt, 0)
GROUP BY ALL
HAVING SUM(project_bill_rate_amt) - SUM(realized_bill_rate_amt) <> 0
"""


def generate_wip_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New local 'WIP Adjustment' events per invoice request scope.

    With ``out_dir``, also writes the events table (earlier adjustment events
    of each scope replaced) and the costs with tagged event attributes.
    """
    costs = read_table(spark, data_dir, "costs")
    contracts = read_table(spark, data_dir, "contracts",
                           ["session_id", "project_id", "project_number", "contract_number", "contract_id",
                            "currency_code", "bu_name", "contract_type_name"])
    requests = read_table(spark, data_dir, "invoice_requests")
    new_events = E.generate_events(E.wip_deltas(costs.select(*DELTA_COSTS)), contracts, requests)
    if out_dir:
        new_events = checkpoint(new_events)
        events = read_table(spark, data_dir, "billing_events")
        write_snapshot(E.replace_adjustment_events(events, new_events, requests), out_dir, "billing_events")
        write_snapshot(E.tag_adjusted_costs(costs, new_events), out_dir, "costs")
    return new_events


GENERATE_WIP_EVENTS_SQL = """
WITH d AS (
  SELECT r.request_id, c.session_id, c.project_number, c.contract_number, c.contract_line_num, c.wip_category,
         c.task_number, c.exp_bu_id, c.exp_org_id, c.dept_name, r.bill_thru,
         SUM(c.project_bill_rate_amt) - SUM(c.realized_bill_rate_amt) AS delta
  FROM invoice_requests r JOIN costs c ON c.session_id = r.session_id
   AND c.project_number IS NOT NULL AND c.contract_number IS NOT NULL
   AND (r.project_number IS NULL OR c.project_number = r.project_number)
   AND (r.contract_number IS NULL OR c.contract_number = r.contract_number)
  WHERE COALESCE(c.project_bill_rate_amt, 0) <> COALESCE(c.realized_bill_rate_amt, 0)
  GROUP BY ALL
), k AS (
  SELECT session_id, project_number, contract_number, currency_code, bu_name, contract_type_name,
         ROW_NUMBER() OVER (PARTITION BY session_id, project_number, contract_number
                            ORDER BY contract_id NULLS LAST, project_id, currency_code NULLS FIRST,
                                     bu_name NULLS FIRST, contract_type_name NULLS FIRST) AS rn
  FROM contracts
)
SELECT d.request_id, d.session_id, d.project_number, d.contract_number, d.contract_line_num AS contract_line_number,
       d.wip_category, d.task_number, d.exp_bu_id, d.exp_org_id, d.dept_name, d.dept_name AS organization_name,
       CAST(ROUND(-d.delta, 2) AS DECIMAL(18,2)) AS bill_trns_amount, k.currency_code AS bill_trns_currency_code,
       k.bu_name AS business_unit_name, k.contract_type_name, d.bill_thru AS evnt_completion_date,
       'N' AS fusion_flag, 'WIP Adjustment' AS event_type_name, 'Adjustment created via APEX form' AS event_desc
FROM d JOIN k ON k.rn = 1 AND k.session_id = d.session_id AND k.project_number = d.project_number
 AND k.contract_number = d.contract_number
WHERE d.delta <> 0
"""

ADJUSTMENT_REQUEST_VALIDATION_SQL = f"""
WITH req AS (
  SELECT *, CASE WHEN adj_pct IS NOT NULL AND adj_pct <> 0 THEN 'percent'
                 WHEN billable_flag = 'N' THEN 'nonbillable' ELSE 'amount' END AS kind
  FROM adjustment_requests),
tok AS ({SELECTION_TOKENS_SQL}),
n AS (SELECT request_id, COUNT(*) AS selected FROM tok GROUP BY 1),
conf AS (SELECT DISTINCT t.request_id FROM tok t
         JOIN (SELECT session_id, item FROM tok GROUP BY 1, 2 HAVING COUNT(*) > 1) s USING (session_id, item)),
m AS (SELECT t.request_id, c.expenditure_item_id, c.quantity, c.project_bill_rate_amt FROM tok t
      JOIN req r ON r.request_id = t.request_id
      JOIN costs c ON c.session_id = t.session_id AND c.expenditure_item_id = t.item
       AND (r.project_number IS NULL OR c.project_number = r.project_number)),
tot AS (SELECT request_id, COUNT(*) AS rows_, COUNT(DISTINCT expenditure_item_id) AS items,
               SUM(CASE WHEN COALESCE(quantity, 0) = 0 THEN 1 ELSE 0 END) AS zq,
               SUM(project_bill_rate_amt) AS sa FROM m GROUP BY 1)
SELECT r.request_id, r.session_id, COALESCE(n.selected, 0) AS selected_items, COALESCE(tot.rows_, 0) AS matched_rows,
  CASE WHEN COALESCE(n.selected, 0) = 0 THEN 'no selection'
       WHEN COALESCE(tot.items, 0) < n.selected THEN 'unknown item'
       WHEN r.request_id IN (SELECT request_id FROM conf) THEN 'conflict'
       WHEN r.kind IN ('percent', 'amount') AND tot.zq > 0 THEN 'zero quantity'
       WHEN r.kind = 'amount' AND COALESCE(COALESCE(r.sel_amt, tot.sa) = 0, TRUE) THEN 'zero selection amount'
       ELSE 'ok' END AS status
FROM req r LEFT JOIN n USING (request_id) LEFT JOIN tot USING (request_id)
"""

REPRICE_COLUMNS = ["session_id", "expenditure_item_id", "project_number", "quantity", "billable_flag",
                   "bill_hold_flag", "internal_comment", "standard_bill_rate_attr", "project_bill_rate_attr",
                   "realized_bill_rate_attr", "project_bill_rate_amt", "realized_bill_rate_amt"]


def reprice_selected_costs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Costs after applying all repricing requests; with ``out_dir`` writes the full snapshot and the rejects."""
    costs = read_table(spark, data_dir, "costs")
    requests = read_table(spark, data_dir, "adjustment_requests")
    repriced = P.reprice(costs if out_dir else costs.select(*REPRICE_COLUMNS), requests)
    if out_dir:
        write_snapshot(repriced.drop("request_id"), out_dir, "costs")
        rejected = P.validate_requests(costs, requests).filter(F.col("status") != "ok")
        write_snapshot(rejected, out_dir, "rejected_requests")
    return repriced.select(*REPRICE_COLUMNS)


# The comment before the last FROM is where further columns of the costs go.
REPRICED_SQL = f"""
WITH req AS (
  SELECT *, CASE WHEN adj_pct IS NOT NULL AND adj_pct <> 0 THEN 'percent'
                 WHEN billable_flag = 'N' THEN 'nonbillable' ELSE 'amount' END AS kind
  FROM adjustment_requests),
tok AS ({SELECTION_TOKENS_SQL}),
verdict AS ({ADJUSTMENT_REQUEST_VALIDATION_SQL}),
tot AS (SELECT r.request_id, SUM(c.project_bill_rate_amt) AS sa FROM costs c
        JOIN tok t ON c.session_id = t.session_id AND c.expenditure_item_id = t.item
        JOIN req r ON r.request_id = t.request_id AND (r.project_number IS NULL OR c.project_number = r.project_number)
        GROUP BY 1),
acc AS (SELECT r.*, COALESCE(r.sel_amt, tot.sa) AS eff FROM req r LEFT JOIN tot USING (request_id)
        WHERE r.request_id IN (SELECT request_id FROM verdict WHERE status = 'ok')),
x AS (
  SELECT c.* REPLACE (CAST(c.quantity AS DECIMAL(38,12)) AS quantity,
                      CAST(c.project_bill_rate_attr AS DECIMAL(38,12)) AS project_bill_rate_attr,
                      CAST(c.project_bill_rate_amt AS DECIMAL(38,12)) AS project_bill_rate_amt), a.kind, a.adj_pct, a.adj_amt, a.eff, a.billable_flag AS req_billable, a.justification,
         a.bill_hold_flag AS req_hold
  FROM costs c LEFT JOIN (SELECT t.session_id, t.item, a.* EXCLUDE (session_id)
                          FROM tok t JOIN acc a USING (request_id)) a
    ON a.session_id = c.session_id AND a.item = c.expenditure_item_id
   AND (a.project_number IS NULL OR c.project_number = a.project_number))
SELECT session_id, expenditure_item_id, project_number, CAST(quantity AS DECIMAL(18,6)) AS quantity,
  CASE WHEN kind IS NOT NULL THEN COALESCE(req_billable, billable_flag) ELSE billable_flag END
    AS billable_flag,
  CASE WHEN expenditure_item_id IS NOT NULL AND EXISTS (
         SELECT 1 FROM acc b WHERE b.bill_hold_flag = 'BO' AND b.project_number IS NOT NULL
            AND b.session_id = x.session_id AND b.project_number = x.project_number
            AND NOT EXISTS (SELECT 1 FROM tok t WHERE t.request_id = b.request_id
                               AND t.item = x.expenditure_item_id)) THEN 'O'
       WHEN kind IN ('percent', 'amount') THEN CASE WHEN req_hold <> 'BO' THEN req_hold END
       ELSE bill_hold_flag END AS bill_hold_flag,
  CASE WHEN kind IS NOT NULL THEN regexp_replace(justification, '^:+', '') ELSE internal_comment END
    AS internal_comment,
  CASE WHEN kind = 'nonbillable' THEN 0 ELSE standard_bill_rate_attr END AS standard_bill_rate_attr,
  CAST(CASE WHEN kind = 'nonbillable' THEN 0 ELSE project_bill_rate_attr END AS DECIMAL(18,6)) AS project_bill_rate_attr,
  CAST(CASE WHEN kind = 'percent' THEN project_bill_rate_attr * (100 - adj_pct) * 0.01
            WHEN kind = 'amount' THEN project_bill_rate_amt * adj_amt / (eff * quantity)
            WHEN kind = 'nonbillable' THEN 0 ELSE realized_bill_rate_attr END AS DECIMAL(18,6))
    AS realized_bill_rate_attr,
  CAST(CASE WHEN kind IN ('percent', 'amount') THEN quantity * project_bill_rate_attr
            ELSE project_bill_rate_amt END AS DECIMAL(18,6)) AS project_bill_rate_amt,
  CAST(CASE WHEN kind = 'percent' THEN quantity * project_bill_rate_attr * (100 - adj_pct) * 0.01
            WHEN kind = 'amount' THEN project_bill_rate_amt * adj_amt / eff
            ELSE realized_bill_rate_amt END AS DECIMAL(18,6)) AS realized_bill_rate_amt /* further columns */
FROM x
"""
REPRICE_SELECTED_COSTS_SQL = REPRICED_SQL


def bill_repriced_costs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How repricing changes each invoice request's write-down events, by billing group.

    With ``out_dir``, also writes the repriced costs and the events table that follows from them.
    """
    costs = read_table(spark, data_dir, "costs")
    if not out_dir:
        costs = costs.select(*dict.fromkeys(REPRICE_COLUMNS + DELTA_COSTS))
    both = costs.withColumns({"old_agreed": F.col("project_bill_rate_amt"), "old_realized": F.col("realized_bill_rate_amt")})
    repriced = P.reprice(both, read_table(spark, data_dir, "adjustment_requests"))
    contracts = read_table(spark, data_dir, "contracts")
    requests = read_table(spark, data_dir, "invoice_requests")
    if out_dir:
        repriced = checkpoint(repriced)
        write_snapshot(repriced.drop("request_id", "old_agreed", "old_realized"), out_dir, "costs")
        events = E.generate_events(E.wip_deltas(repriced), contracts, requests)
        write_snapshot(E.replace_adjustment_events(read_table(spark, data_dir, "billing_events"), events, requests), out_dir,
                       "billing_events")
    return E.repricing_effects(repriced, contracts, requests)


def _events_sql(costs: str) -> str:
    """The write-down events' groups and amounts, from the named costs."""
    return f"""
  SELECT r.request_id, c.session_id, c.project_number, c.contract_number, c.contract_line_num AS contract_line_number,
         c.wip_category, c.task_number, c.exp_bu_id, c.exp_org_id, c.dept_name,
         CAST(ROUND(SUM(c.realized_bill_rate_amt) - SUM(c.project_bill_rate_amt), 2) AS DECIMAL(18,2)) AS amount
  FROM invoice_requests r JOIN {costs} c ON c.session_id = r.session_id
   AND (r.project_number IS NULL OR c.project_number = r.project_number)
   AND (r.contract_number IS NULL OR c.contract_number = r.contract_number)
  WHERE COALESCE(c.project_bill_rate_amt, 0) <> COALESCE(c.realized_bill_rate_amt, 0)
    AND EXISTS (SELECT 1 FROM contracts k WHERE k.session_id = c.session_id AND k.project_number = c.project_number
                 AND k.contract_number = c.contract_number)
  GROUP BY ALL"""


GROUP_COLUMNS_SQL = ", contract_number, contract_line_num, wip_category, task_number, exp_bu_id, exp_org_id, dept_name"

BILL_REPRICED_COSTS_SQL = f"""
WITH after AS ({REPRICED_SQL.replace("/* further columns */", GROUP_COLUMNS_SQL)}),
e AS (SELECT *, 'before' AS side FROM ({_events_sql("costs")}) UNION ALL SELECT *, 'after' FROM ({_events_sql("after")}))
SELECT request_id, session_id, project_number, contract_number, contract_line_number, wip_category, task_number, exp_bu_id,
       exp_org_id, dept_name, CAST(COALESCE(SUM(amount) FILTER (side = 'before'), 0) AS DECIMAL(18,2)) AS amount_before,
       CAST(COALESCE(SUM(amount) FILTER (side = 'after'), 0) AS DECIMAL(18,2)) AS amount_after
FROM e GROUP BY ALL HAVING amount_before <> 0 OR amount_after <> 0
"""


def tag_costs_to_event(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Costs after tying the requested selections to their billing events; with ``out_dir`` writes the snapshot."""
    columns = [*REPRICE_COLUMNS, "event_attr"]
    costs = read_table(spark, data_dir, "costs", None if out_dir else columns)
    tagged = P.tag_to_event(costs, read_table(spark, data_dir, "billing_events"),
                            read_table(spark, data_dir, "event_tag_requests"))
    if out_dir:
        write_snapshot(tagged.drop("request_id"), out_dir, "costs")
    return tagged.select("session_id", "expenditure_item_id", "project_number", "quantity", "billable_flag", "bill_hold_flag",
                         "project_bill_rate_amt", "realized_bill_rate_attr", "realized_bill_rate_amt", "event_attr")


def legacy_wip_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costs after the older reduction-based repricing rule."""
    costs = read_table(spark, data_dir, "costs", ["session_id", "expenditure_item_id", "project_number",
                                                  "quantity", "project_bill_rate_attr", "project_bill_rate_amt",
                                                  "realized_bill_rate_attr", "realized_bill_rate_amt"])
    out = P.legacy_reprice(costs, read_table(spark, data_dir, "adjustment_requests"))
    return out.select("session_id", "expenditure_item_id", "project_bill_rate_amt", "realized_bill_rate_attr",
                      "realized_bill_rate_amt")


LEGACY_WIP_TAG_SQL = f"""
WITH req AS (
  SELECT *, CASE WHEN adj_pct IS NOT NULL AND adj_pct <> 0 THEN 'percent'
                 WHEN adj_amt IS NOT NULL THEN 'reduction' END AS kind
  FROM adjustment_requests),
tok AS ({SELECTION_TOKENS_SQL}),
conf AS (SELECT DISTINCT t.request_id FROM tok t
         JOIN (SELECT session_id, item FROM tok GROUP BY 1, 2 HAVING COUNT(*) > 1) s USING (session_id, item)),
ok_tok AS (SELECT t.* FROM tok t WHERE t.request_id NOT IN (SELECT request_id FROM conf)),
m AS (SELECT r.request_id, c.quantity, c.project_bill_rate_amt FROM costs c
      JOIN ok_tok t ON c.session_id = t.session_id AND c.expenditure_item_id = t.item
      JOIN req r ON r.request_id = t.request_id AND (r.project_number IS NULL OR c.project_number = r.project_number)),
tot AS (SELECT request_id, SUM(CASE WHEN COALESCE(quantity, 0) = 0 THEN 1 ELSE 0 END) AS zq,
               SUM(project_bill_rate_amt) AS sa FROM m GROUP BY 1),
acc AS (SELECT r.*, COALESCE(r.sel_amt, tot.sa) AS eff FROM req r LEFT JOIN tot USING (request_id)
        WHERE r.kind IS NOT NULL AND r.request_id NOT IN (SELECT request_id FROM conf)
          AND NOT (COALESCE(tot.zq, 0) > 0)
          AND NOT (r.kind = 'reduction' AND COALESCE(COALESCE(r.sel_amt, tot.sa) = 0, TRUE))),
x AS (
  SELECT c.* REPLACE (CAST(c.quantity AS DECIMAL(38,12)) AS quantity,
                      CAST(c.project_bill_rate_attr AS DECIMAL(38,12)) AS project_bill_rate_attr,
                      CAST(c.project_bill_rate_amt AS DECIMAL(38,12)) AS project_bill_rate_amt), a.kind, a.adj_pct, a.adj_amt, a.eff
  FROM costs c LEFT JOIN (SELECT t.session_id, t.item, a.* EXCLUDE (session_id)
                          FROM ok_tok t JOIN acc a USING (request_id)) a
    ON a.session_id = c.session_id AND a.item = c.expenditure_item_id
   AND (a.project_number IS NULL OR c.project_number = a.project_number))
SELECT session_id, expenditure_item_id, CAST(project_bill_rate_amt AS DECIMAL(18,6)) AS project_bill_rate_amt,
  CAST(CASE WHEN kind = 'percent' THEN project_bill_rate_attr * (100 - adj_pct) * 0.01
            WHEN kind = 'reduction' THEN project_bill_rate_amt * (eff - adj_amt) / (eff * quantity)
            ELSE realized_bill_rate_attr END AS DECIMAL(18,6)) AS realized_bill_rate_attr,
  CAST(CASE WHEN kind = 'percent' THEN quantity * project_bill_rate_attr * (100 - adj_pct) * 0.01
            WHEN kind = 'reduction' THEN project_bill_rate_amt * (eff - adj_amt) / eff
            ELSE realized_bill_rate_amt END AS DECIMAL(18,6)) AS realized_bill_rate_amt
FROM x
"""


def adjustment_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each repricing request's first rejection reason, or 'ok'."""
    costs = read_table(spark, data_dir, "costs", ["session_id", "expenditure_item_id", "project_number",
                                                  "quantity", "project_bill_rate_amt"])
    return P.validate_requests(costs, read_table(spark, data_dir, "adjustment_requests"))


def explode_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request and selected item."""
    req = read_table(spark, data_dir, "adjustment_requests", ["request_id", "session_id", "item_list"])
    return S.explode_selections(req).select("request_id", "session_id", "expenditure_item_id", "form")


EXPLODE_SELECTIONS_SQL = """
SELECT DISTINCT request_id, session_id, TRY_CAST(TRIM(tok) AS BIGINT) AS expenditure_item_id, form
FROM (SELECT request_id, session_id,
             CASE WHEN item_list LIKE '{%' THEN 'json' WHEN item_list IS NOT NULL THEN 'dash' END AS form,
             UNNEST(CASE WHEN item_list LIKE '{%'
                         THEN CASE WHEN json_valid(item_list)
                                   THEN json_extract_string(item_list, '$.expids[*].EXP_ID') END
                         ELSE string_split(item_list, '-') END) AS tok
      FROM adjustment_requests)
WHERE regexp_full_match(TRIM(tok), '[+-]?[0-9]+') AND TRY_CAST(TRIM(tok) AS BIGINT) IS NOT NULL
"""


def populate_rates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unrated cost rows with rates and amounts filled from the session's rate lookups.

    With ``out_dir``, also writes the costs with them filled in, and the rates update of each item to the outbox.
    """
    cols = ["session_id", "expenditure_item_id", "quantity", "standard_bill_rate_attr", "project_bill_rate_attr"]
    costs = read_table(spark, data_dir, "costs", None if out_dir else cols)
    rates = read_table(spark, data_dir, "rates")
    if out_dir:
        rated = checkpoint(P.apply_rates(costs, rates))
        write_snapshot(rated.drop("match_count").select(*costs.columns), out_dir, "costs")
        filled = rated.filter("match_count is not null")
        write_snapshot(rates_only_requests(filled), out_dir, "outbox")
    else:
        filled = P.backfill_rates(costs, rates)
    return filled.select("session_id", "expenditure_item_id", "match_count", "standard_bill_rate_attr",
                         "project_bill_rate_attr", "realized_bill_rate_attr", "standard_bill_rate_amt",
                         "project_bill_rate_amt", "realized_bill_rate_amt")


POPULATE_RATES_SQL = """
WITH m AS (
  SELECT session_id, expenditure_item_id, COUNT(*) AS n, MAX(standard_rate) AS s, MAX(agreement_rate) AS a
  FROM (SELECT DISTINCT * FROM rates) GROUP BY ALL
), u AS (
  SELECT c.session_id, c.expenditure_item_id, c.quantity, COALESCE(m.n, 0) AS match_count,
         CASE WHEN m.n = 1 THEN COALESCE(m.s, 0) ELSE 0 END AS std,
         CASE WHEN m.n = 1 THEN COALESCE(m.a, 0) ELSE 0 END AS agr
  FROM costs c LEFT JOIN m ON m.session_id = c.session_id AND m.expenditure_item_id = c.expenditure_item_id
  WHERE COALESCE(c.standard_bill_rate_attr, 0) = 0 OR COALESCE(c.project_bill_rate_attr, 0) = 0
)
SELECT session_id, expenditure_item_id, match_count,
       CAST(std AS DECIMAL(18,6)) AS standard_bill_rate_attr, CAST(agr AS DECIMAL(18,6)) AS project_bill_rate_attr,
       CAST(agr AS DECIMAL(18,6)) AS realized_bill_rate_attr,
       CAST(ROUND(std * quantity, 2) AS DECIMAL(18,6)) AS standard_bill_rate_amt,
       CAST(ROUND(agr * quantity, 2) AS DECIMAL(18,6)) AS project_bill_rate_amt,
       CAST(ROUND(agr * quantity, 2) AS DECIMAL(18,6)) AS realized_bill_rate_amt
FROM u
"""


def unrated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items per session whose standard or project rate is missing or zero."""
    return P.unrated_items(read_table(spark, data_dir, "costs", ["session_id", "project_id", "expenditure_item_id",
                                                                  "standard_bill_rate_attr",
                                                                  "project_bill_rate_attr"]))


UNRATED_ITEMS_SQL = """
SELECT DISTINCT session_id, project_id, expenditure_item_id FROM costs
WHERE expenditure_item_id IS NOT NULL
  AND (COALESCE(standard_bill_rate_attr, 0) = 0 OR COALESCE(project_bill_rate_attr, 0) = 0)
"""


def billing_window(spark: SparkSession, data_dir: str, thru: str = "2024-06-30", from_: str = "1997-01-01",
                   unbilled_only: bool = True) -> DataFrame:
    """Cost rows dated inside the billing window and, by default, not yet invoiced."""
    costs = read_table(spark, data_dir, "costs", ["session_id", "expenditure_item_id", "project_number",
                                                  "expenditure_item_date", "invoiced_flag"])
    return S.billing_window(costs, thru, from_, unbilled_only)


BILLING_WINDOW_SQL = """
SELECT session_id, expenditure_item_id, project_number, expenditure_item_date, invoiced_flag FROM costs
WHERE expenditure_item_date BETWEEN DATE '1997-01-01' AND DATE '2024-06-30'
  AND invoiced_flag IS DISTINCT FROM 'Y'
"""


def first_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One deterministic contract per session and project."""
    return C.first_contract(read_table(spark, data_dir, "contracts"))


FIRST_CONTRACT_SQL = """
SELECT session_id, project_number, contract_id, contract_number, currency_code, bu_name, contract_type_name,
       candidates FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY session_id, project_number) AS candidates,
         ROW_NUMBER() OVER (PARTITION BY session_id, project_number
                            ORDER BY contract_id NULLS LAST, project_id, contract_number NULLS FIRST,
                                     currency_code NULLS FIRST, bu_name NULLS FIRST,
                                     contract_type_name NULLS FIRST) AS rn
  FROM contracts WHERE project_number IS NOT NULL) WHERE rn = 1
"""


def project_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project name, business unit, legal entity, currency, customer, retainer and contract per invoice request."""
    return C.project_details(read_table(spark, data_dir, "invoice_requests"),
                             read_table(spark, data_dir, "contracts"))


PROJECT_DETAILS_SQL = """
WITH c AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id, project_number
            ORDER BY contract_id NULLS LAST, project_id, project_name NULLS FIRST, bu_name NULLS FIRST,
                     legal_entity_name NULLS FIRST, currency_code NULLS FIRST, customer_name NULLS FIRST,
                     retainer_balance NULLS FIRST) AS rn
  FROM contracts)
SELECT r.request_id, r.session_id, r.project_number, CAST(CASE WHEN c.rn IS NULL THEN 1 ELSE 0 END AS INTEGER)
       AS return_code, c.project_name, c.bu_name, c.legal_entity_name, c.currency_code, c.customer_name,
       CASE WHEN c.rn IS NOT NULL THEN COALESCE(c.retainer_balance, 0) END AS retainer_balance, c.contract_id
FROM invoice_requests r LEFT JOIN c ON c.rn = 1 AND c.session_id = r.session_id
 AND c.project_number = r.project_number
"""


def approval_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract's single approval level across its projects' costs."""
    return C.approval_level(read_table(spark, data_dir, "costs", ["session_id", "project_number", "job_approval_id"]),
                            read_table(spark, data_dir, "contracts"))


APPROVAL_LEVEL_SQL = """
WITH o AS (SELECT DISTINCT session_id, contract_id, project_number FROM contracts WHERE contract_id IS NOT NULL),
l AS (SELECT DISTINCT session_id, project_number, job_approval_id FROM costs WHERE job_approval_id IS NOT NULL)
SELECT o.session_id, o.contract_id, COUNT(DISTINCT l.job_approval_id) AS level_count,
       CASE WHEN COUNT(DISTINCT l.job_approval_id) = 1 THEN MAX(l.job_approval_id) END AS approval_level
FROM o LEFT JOIN l ON l.session_id = o.session_id AND l.project_number = o.project_number
GROUP BY o.session_id, o.contract_id
"""


def invoice_run_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One invoice generation request per invoice request that has a matching contract."""
    runs = C.invoice_run_contracts(read_table(spark, data_dir, "invoice_requests"),
                                   read_table(spark, data_dir, "contracts"))
    if out_dir:
        write_snapshot(invoice_run_outbox(runs), out_dir, "outbox")
    return runs


INVOICE_RUN_REQUESTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT r.request_id, r.session_id, k.business_unit_id, k.bu_name, k.contract_id, r.contract_number,
         COALESCE(r.bill_from, DATE '1997-01-01') AS bill_from, r.bill_thru, r.bill_thru AS invoice_date,
         CASE WHEN r.project_number IS NOT NULL THEN k.project_id END AS project_id,
         CASE WHEN r.project_number IS NOT NULL THEN k.project_name END AS project_name,
         ROW_NUMBER() OVER (PARTITION BY r.request_id ORDER BY k.contract_id NULLS LAST, k.project_id NULLS FIRST,
                            k.business_unit_id NULLS FIRST, k.bu_name NULLS FIRST, k.project_name NULLS FIRST) AS rn
  FROM invoice_requests r JOIN contracts k ON k.session_id = r.session_id AND k.contract_number = r.contract_number
   AND (r.project_number IS NULL OR k.project_number = r.project_number)) WHERE rn = 1
"""


def pending_request_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that several pending requests would change, to settle before one batch applies them all."""
    return S.request_conflicts(
        read_table(spark, data_dir, "costs", ["session_id", "expenditure_item_id", "project_number"]),
        {"repricing": read_table(spark, data_dir, "adjustment_requests"), "hours": read_table(spark, data_dir, "hours_requests"),
         "tagging": read_table(spark, data_dir, "event_tag_requests"), "action": read_table(spark, data_dir, "cost_action_requests")})


PENDING_REQUEST_CONFLICTS_SQL = f"""
WITH named AS (
  SELECT 'repricing' AS kind, t.*, r.project_number FROM ({SELECTION_TOKENS_SQL}) t JOIN adjustment_requests r USING (request_id)
  UNION ALL
  SELECT 'tagging', t.*, r.project_number
  FROM ({SELECTION_TOKENS_SQL.replace("adjustment_requests", "event_tag_requests")}) t JOIN event_tag_requests r USING (request_id)
  UNION ALL
  SELECT 'action', t.*, NULL FROM ({SELECTION_TOKENS_SQL.replace("adjustment_requests", "cost_action_requests")}) t
  UNION ALL
  SELECT 'hours', request_id, session_id, expenditure_item_id, NULL FROM hours_requests),
touching AS (
  SELECT DISTINCT n.session_id, n.item, n.kind, n.request_id FROM named n JOIN costs c
    ON c.session_id = n.session_id AND c.expenditure_item_id = n.item
   AND (n.project_number IS NULL OR c.project_number = n.project_number))
SELECT session_id, item AS expenditure_item_id, CAST(COUNT(DISTINCT kind) AS INTEGER) AS kinds,
       list(kind || ' ' || request_id ORDER BY kind, request_id) AS requests
FROM touching GROUP BY session_id, item HAVING COUNT(*) > 1
"""


def open_events(spark: SparkSession, data_dir: str, unposted_only: bool = False) -> DataFrame:
    """Billing events still open for invoicing."""
    ev = read_table(spark, data_dir, "billing_events", ["session_id", "project_number", "contract_number",
                                                        "event_id", "event_num", "bill_trns_amount",
                                                        "invoicedstatus", "fusion_flag"])
    return E.open_events(ev, unposted_only)


OPEN_EVENTS_SQL = """
SELECT session_id, project_number, contract_number, event_id, event_num, bill_trns_amount, invoicedstatus,
       fusion_flag FROM billing_events
WHERE bill_trns_amount IS NOT NULL AND bill_trns_amount <> 0
  AND COALESCE(invoicedstatus, 'Uninvoiced') <> 'Fully Invoiced'
"""


def event_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, contract and status: event counts and amounts, local events apart."""
    return E.event_status_summary(read_table(spark, data_dir, "billing_events"))


EVENT_STATUS_SUMMARY_SQL = """
SELECT session_id, contract_number, COALESCE(invoicedstatus, 'Uninvoiced') AS status, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE fusion_flag = 'N') AS local_events,
       CAST(SUM(bill_trns_amount) AS DECIMAL(18,6)) AS amount
FROM billing_events GROUP BY ALL
"""


def wip_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category row the refresh stores for each cost row."""
    return category_rows(read_table(spark, data_dir, "costs", ["wip_category", "contract_number", "project_number",
                                                      "session_id"]))


WIP_CATEGORY_ROWS_SQL = """
SELECT wip_category, CAST(NULL AS VARCHAR) AS draft_number, contract_number AS agreement_number, project_number,
       session_id FROM costs
"""
