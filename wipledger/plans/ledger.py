"""Jobs that plan ledger transactions and cost adjustment actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wipledger.config import checkpoint
from wipledger.operators import ledger as G
from wipledger.operators.selection import explode_selections
from wipledger.operators.outbox import cost_action_outbox, justification_requests, transaction_outbox
from wipledger.plans.selection_sql import SELECTION_TOKENS_SQL
from wipledger.sources.sinks import write_snapshot
from wipledger.sources.tables import read_table

TRANSFER_ORDER = ["session_id", "expenditure_item_id", "request_id", "kind", "project_number", "task_number",
                  "quantity"]


def transfer_split_costs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reversals and multi-split re-creations of selected items, each with a unique reference."""
    txns = G.split_transfer(read_table(spark, data_dir, "costs"),
                            read_table(spark, data_dir, "adjustment_requests"),
                            read_table(spark, data_dir, "splits"))
    refd = G.assign_references(txns, TRANSFER_ORDER)
    if out_dir:
        write_snapshot(transaction_outbox(refd), out_dir, "outbox")
        write_snapshot(G.import_batches(refd), out_dir, "import_batches")
    return refd.select("session_id", "expenditure_item_id", "kind", "project_number", "task_number", "quantity",
                       "reference", "status", "batch_name")


def adjust_item_hours(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reversal, adjusted hours and remainder rows for each hours request."""
    rows = G.adjust_hours(read_table(spark, data_dir, "costs"), read_table(spark, data_dir, "hours_requests"))
    if out_dir:
        refd = G.assign_references(G.pending(rows), TRANSFER_ORDER)
        write_snapshot(transaction_outbox(refd), out_dir, "outbox")
        write_snapshot(G.import_batches(refd), out_dir, "import_batches")
    return rows.select("request_id", "session_id", "expenditure_item_id", "kind", "quantity", "standard_rate",
                       "project_rate", "realized_rate", "justification")


ADJUST_ITEM_HOURS_SQL = """
WITH r AS (SELECT DISTINCT * FROM hours_requests WHERE adjusted_hours IS NOT NULL)
SELECT r.request_id, c.session_id, c.expenditure_item_id, k.kind, CAST(k.qty AS DECIMAL(18,6)) AS quantity,
       c.standard_bill_rate_attr AS standard_rate, c.project_bill_rate_attr AS project_rate,
       CAST(k.rr AS DECIMAL(18,6)) AS realized_rate,
       regexp_replace(r.justification, '^:+|:+$', '', 'g') AS justification
FROM r JOIN costs c ON c.session_id = r.session_id AND c.expenditure_item_id = r.expenditure_item_id,
LATERAL (VALUES ('reversal', -c.quantity, c.realized_bill_rate_attr), ('hours', r.adjusted_hours, c.realized_bill_rate_attr),
                ('remainder', c.quantity - r.adjusted_hours, 0)) k(kind, qty, rr)
"""


def split_transfer_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One adjust action per selected item and single split or transfer destination."""
    plans = G.plan_splits(read_table(spark, data_dir, "costs"), read_table(spark, data_dir, "adjustment_requests"),
                          read_table(spark, data_dir, "splits"))
    if out_dir:
        write_snapshot(cost_action_outbox(plans, "split_action"), out_dir, "outbox")
    return plans


SPLIT_TRANSFER_ACTIONS_SQL = """
WITH r AS (
  SELECT DISTINCT r.request_id, r.session_id, r.project_number AS req_project, r.justification,
         TRY_CAST(TRIM(t) AS BIGINT) AS item
  FROM adjustment_requests r,
       UNNEST(CASE WHEN r.item_list LIKE '{%'
                   THEN json_extract_string(r.item_list, '$.expids[*].EXP_ID')
                   ELSE string_split(r.item_list, '-') END) AS u(t)
  WHERE regexp_full_match(TRIM(t), '[+-]?[0-9]+') AND TRY_CAST(TRIM(t) AS BIGINT) IS NOT NULL
)
SELECT r.request_id, r.session_id, c.expenditure_item_id, s.action, s.project_number,
       CASE WHEN s.action = 'SPLIT' AND s.task_number IS NULL THEN c.task_number ELSE s.task_number END AS task_number,
       CAST(COALESCE(s.quantity, c.quantity * s.percentage / 100) AS DECIMAL(18,6)) AS quantity,
       CASE c.billable_flag WHEN 'Y' THEN 'Set to Billable' WHEN 'N' THEN 'Set to nonbillable' END AS billable_label,
       regexp_replace(r.justification, '^:+|:+$', '', 'g') AS justification
FROM r JOIN costs c ON c.session_id = r.session_id AND c.expenditure_item_id = r.item
 AND (r.req_project IS NULL OR c.project_number = r.req_project)
JOIN splits s ON s.session_id = r.session_id AND s.action IN ('SPLIT', 'TRANSFER')
"""


def adjust_cost_actions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One adjust action per request and costs row that it selects; with ``out_dir`` writes the calls to the outbox."""
    requests = read_table(spark, data_dir, "cost_action_requests").withColumnRenamed("expenditure_type", "expenditure_type_name")
    details = ["adjustment_type_code", "justification", "quantity", "expenditure_type_name"]
    plans = G.plan_cost_adjustments(read_table(spark, data_dir, "costs"), explode_selections(requests, details))
    if out_dir:
        write_snapshot(cost_action_outbox(plans, "cost_adjustment"), out_dir, "outbox")
    return plans


ADJUST_COST_ACTIONS_SQL = """
WITH r AS (SELECT DISTINCT a.* EXCLUDE (item_list), TRY_CAST(TRIM(t) AS BIGINT) AS item
           FROM cost_action_requests a, UNNEST(string_split(a.item_list, '-')) AS u(t)
           WHERE regexp_full_match(TRIM(t), '[+-]?[0-9]+'))
SELECT r.request_id, r.session_id, c.expenditure_item_id, r.adjustment_type_code, c.project_number, c.task_number,
       regexp_replace(r.justification, '^:+|:+$', '', 'g') AS justification,
       CAST(COALESCE(r.quantity, c.quantity) AS DECIMAL(18,6)) AS quantity, r.expenditure_type AS expenditure_type_name
FROM r JOIN costs c ON c.session_id = r.session_id AND c.expenditure_item_id = r.item
"""


def cost_import_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All requests that hours adjustments and split transfers send: new transactions, and comments on transferred items.

    With ``out_dir``, writes them to the outbox, the transactions with unique references, and the import runs they need.
    """
    costs, requests = read_table(spark, data_dir, "costs"), read_table(spark, data_dir, "adjustment_requests")
    hours = G.adjust_hours(costs, read_table(spark, data_dir, "hours_requests"))
    transfers = G.split_transfer(costs, requests, read_table(spark, data_dir, "splits"))
    transferred = G.selected_costs(costs, requests)
    if out_dir:
        new = G.pending(hours.withColumn("source", F.lit("hours"))).unionByName(
            transfers.withColumn("source", F.lit("transfer")), allowMissingColumns=True)
        refd = checkpoint(G.assign_references(new, [*TRANSFER_ORDER, "source"]))
        rates = ["standard_rate", "project_rate", "realized_rate"]
        outbox = (transaction_outbox(refd.filter("source = 'hours'"))
                  .unionByName(transaction_outbox(refd.filter("source = 'transfer'").drop(*rates)))
                  .unionByName(justification_requests(transferred)))
        write_snapshot(outbox, out_dir, "outbox")
        write_snapshot(G.import_batches(refd), out_dir, "import_batches")
    return G.cost_imports(hours, transfers, transferred)


COST_IMPORT_REQUESTS_SQL = f"""
WITH hc AS (SELECT DISTINCT request_id, session_id, expenditure_item_id FROM hours_requests WHERE adjusted_hours IS NOT NULL),
hk AS (SELECT r.request_id, c.*, k.kind, k.qty, k.rr, x.adjusted_hours, x.justification
       FROM hc r JOIN (SELECT DISTINCT * FROM hours_requests) x USING (request_id)
       JOIN costs c ON c.session_id = r.session_id AND c.expenditure_item_id = r.expenditure_item_id,
       LATERAL (VALUES ('reversal', -c.quantity, c.realized_bill_rate_attr), ('hours', x.adjusted_hours, c.realized_bill_rate_attr),
                       ('remainder', c.quantity - x.adjusted_hours, 0)) k(kind, qty, rr)),
s AS (SELECT t.request_id, r.justification, c.* FROM ({SELECTION_TOKENS_SQL}) t
      JOIN adjustment_requests r ON r.request_id = t.request_id
      JOIN costs c ON c.session_id = t.session_id AND c.expenditure_item_id = t.item
       AND (r.project_number IS NULL OR c.project_number = r.project_number))
SELECT 'hours' AS source, request_id, session_id, expenditure_item_id, kind, project_number, task_number,
       CAST(qty AS DECIMAL(18,6)) AS quantity,
       CASE kind WHEN 'reversal' THEN COALESCE(orig_transaction_reference, '') ELSE '' END AS reversed_reference,
       COALESCE(regexp_replace(justification, '^:+|:+$', '', 'g'), '') AS internal_comment,
       standard_bill_rate_attr AS standard_rate, project_bill_rate_attr AS project_rate, CAST(rr AS DECIMAL(18,6)) AS realized_rate
FROM hk
UNION ALL
SELECT 'transfer', request_id, session_id, expenditure_item_id, 'reversal', project_number, task_number, -quantity,
       COALESCE(orig_transaction_reference, ''), '', NULL, NULL, NULL FROM s
UNION ALL
SELECT 'transfer', s.request_id, s.session_id, s.expenditure_item_id, 'split', p.project_number, p.task_number,
       CAST(COALESCE(p.quantity, s.quantity * p.percentage / 100) AS DECIMAL(18,6)), '', '', NULL, NULL, NULL
FROM s JOIN splits p ON p.session_id = s.session_id AND p.action = 'MULTI_SPLIT_TRANS'
UNION ALL
SELECT 'transfer', request_id, session_id, expenditure_item_id, 'comment', NULL, NULL, NULL, '',
       COALESCE(justification, ''), NULL, NULL, NULL FROM s
"""
