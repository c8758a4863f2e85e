"""Jobs over invoice approval decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wipledger.functions.text import EDGE_WHITESPACE
from wipledger.operators import approvals as A
from wipledger.operators.outbox import bulk_decision_outbox
from wipledger.sources.sinks import write_snapshot
from wipledger.sources.tables import read_table


def mass_approve_invoices(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          max_tasks: int = 500) -> DataFrame:
    """Bulk approve and bulk reject groups of approval tasks.

    With ``out_dir``, the requests to send are written there as an outbox,
    each carrying at most about ``max_tasks`` tasks.
    """
    decisions = read_table(spark, data_dir, "approval_decisions")
    if out_dir:
        write_snapshot(bulk_decision_outbox(A.bulk_decision_requests(decisions, max_tasks)), out_dir, "outbox")
    return A.bulk_decision_groups(decisions).select("action", "justification", "task_count", "task_numbers")


MASS_APPROVE_INVOICES_SQL = f"""
WITH d AS (SELECT regexp_replace(tasknumber, '{EDGE_WHITESPACE}', '', 'g') AS t, request_id, approve, justification FROM approval_decisions
           WHERE approve IS NOT NULL),
c AS (SELECT t, approve, justification FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY t ORDER BY request_id DESC) AS rn FROM d) WHERE rn = 1)
SELECT CASE WHEN approve THEN 'APPROVE' ELSE 'REJECT' END AS action,
       CASE WHEN NOT approve THEN regexp_replace(justification, '{EDGE_WHITESPACE}', '', 'g') END AS justification,
       COUNT(DISTINCT t) AS task_count, string_agg(DISTINCT t, ',' ORDER BY t) AS task_numbers
FROM c GROUP BY 1, 2
"""


def approval_decision_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks that got both approvals and rejections, with the decision that counts."""
    return A.decision_conflicts(read_table(spark, data_dir, "approval_decisions"))


APPROVAL_DECISION_CONFLICTS_SQL = f"""
SELECT regexp_replace(tasknumber, '{EDGE_WHITESPACE}', '', 'g') AS tasknumber, COUNT(*) AS decisions, COUNT(*) FILTER (WHERE approve) AS approvals,
       COUNT(*) FILTER (WHERE NOT approve) AS rejections,
       arg_max(approve, request_id) FILTER (WHERE approve IS NOT NULL) AS final_approve
FROM approval_decisions GROUP BY 1
HAVING COUNT(*) FILTER (WHERE approve) > 0 AND COUNT(*) FILTER (WHERE NOT approve) > 0
"""
