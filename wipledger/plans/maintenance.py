"""Jobs for working-set upkeep: uploads, purges, rule checks, split counts and currency labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wipledger.functions.currency import CURRENCY_SYMBOLS, currency_symbol
from wipledger.functions.text import EDGE_WHITESPACE
from wipledger.operators import maintenance as M
from wipledger.operators.ledger import MULTI_SPLIT
from wipledger.operators.outbox import narrative_outbox
from wipledger.schema import MONEY
from wipledger.sources.sinks import write_snapshot
from wipledger.config import checkpoint
from wipledger.sources.tables import read_table
from wipledger.sources.uploads import quarantine_rows, validate_narratives

WORKING_SET = ["costs", "contracts", "billing_events", "rates", "splits"]


def upload_narratives(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated narrative upload: one row per upload id, bad rows with their reason."""
    uploads = read_table(spark, data_dir, "narrative_uploads")
    checked = validate_narratives(uploads)
    if out_dir:
        checked = checkpoint(checked)
        write_snapshot(quarantine_rows(uploads, checked), out_dir, "narrative_rejects")
        write_snapshot(narrative_outbox(checked.filter(F.col("status") == "ok")), out_dir, "outbox")
    return checked


UPLOAD_NARRATIVES_SQL = f"""
WITH u AS (SELECT DISTINCT ON (upload_id) upload_id,
                  NULLIF(regexp_replace(expenditure_item_id, '{EDGE_WHITESPACE}', '', 'g'), '') AS item,
                  NULLIF(regexp_replace(expenditure_item_date, '{EDGE_WHITESPACE}', '', 'g'), '') AS dt,
                  NULLIF(regexp_replace(quantity, '{EDGE_WHITESPACE}', '', 'g'), '') AS qty,
                  NULLIF(regexp_replace(invoice_narrative, '{EDGE_WHITESPACE}', '', 'g'), '') AS nar
           FROM narrative_uploads),
v AS (SELECT *, CASE WHEN regexp_full_match(item, '[+-]?[0-9]+') THEN TRY_CAST(item AS BIGINT) END AS item_id,
             CASE WHEN regexp_full_match(dt, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                  THEN CAST(try_strptime(dt, '%m-%d-%Y') AS DATE) END AS d,
             CASE WHEN regexp_full_match(qty, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(qty AS DECIMAL(18,6)) END AS q
      FROM u),
e AS (SELECT *, CASE WHEN item_id IS NULL THEN 'bad item id' WHEN dt IS NOT NULL AND d IS NULL THEN 'bad date'
                     WHEN qty IS NOT NULL AND q IS NULL THEN 'bad quantity'
                     WHEN length(nar) > 255 THEN 'narrative too long' END AS error FROM v)
SELECT upload_id, CASE WHEN error IS NULL THEN 'ok' ELSE 'rejected' END AS status, error,
       CASE WHEN error IS NULL THEN item_id END AS expenditure_item_id,
       CASE WHEN error IS NULL THEN d END AS expenditure_item_date,
       CASE WHEN error IS NULL THEN q END AS quantity,
       CASE WHEN error IS NULL THEN nar END AS invoice_narrative
FROM e
"""


def purge_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purge the sessions named by invoice requests from the working set and report what remains."""
    tables = {t: read_table(spark, data_dir, t) for t in WORKING_SET}
    sessions = read_table(spark, data_dir, "invoice_requests", ["session_id"])
    purged, summary = M.purge_sessions(tables, sessions)
    if out_dir:
        for name, df in purged.items():
            write_snapshot(df, out_dir, name)
    return summary


PURGE_SESSIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_before, "
    f"COUNT(*) FILTER (WHERE session_id IN (SELECT session_id FROM invoice_requests)) AS rows_removed, "
    f"COUNT(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM invoice_requests)) AS rows_after FROM {t}"
    for t in WORKING_SET)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost rows breaking the unenforced key, not-null and contract reference rules."""
    return M.constraint_violations(read_table(spark, data_dir, "costs"), read_table(spark, data_dir, "contracts"))


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'duplicate key' AS rule, session_id, expenditure_item_id, CAST(NULL AS VARCHAR) AS project_number,
       CAST(NULL AS VARCHAR) AS contract_number, COUNT(*) AS row_count
FROM costs WHERE session_id IS NOT NULL AND expenditure_item_id IS NOT NULL GROUP BY 2, 3 HAVING COUNT(*) > 1
UNION ALL
SELECT 'null key', session_id, expenditure_item_id, project_number, contract_number, 1 FROM costs
WHERE expenditure_item_id IS NULL
UNION ALL
SELECT 'missing contract', c.session_id, c.expenditure_item_id, c.project_number, c.contract_number, COUNT(*)
FROM costs c WHERE c.contract_number IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM contracts k WHERE k.session_id = c.session_id AND k.project_number = c.project_number
     AND k.contract_number = c.contract_number)
GROUP BY 2, 3, 4, 5
"""


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending split rows per session, multi-split rows and their percentage total."""
    s = read_table(spark, data_dir, "splits", ["session_id", "action", "percentage"])
    multi = F.col("action") == MULTI_SPLIT
    return s.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("split_rows"), F.count(F.when(multi, 1)).alias("multi_split_rows"),
        F.sum(F.when(multi, F.col("percentage"))).cast(MONEY).alias("multi_percent_total"))


SPLIT_COUNTS_SQL = """
SELECT session_id, COUNT(*) AS split_rows, COUNT(*) FILTER (WHERE action = 'MULTI_SPLIT_TRANS') AS multi_split_rows,
       CAST(SUM(percentage) FILTER (WHERE action = 'MULTI_SPLIT_TRANS') AS DECIMAL(18,6)) AS multi_percent_total
FROM splits GROUP BY session_id
"""


def currency_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts' currency codes with their display symbols and row counts."""
    c = read_table(spark, data_dir, "contracts", ["currency_code"])
    return (c.groupBy("currency_code").agg(F.count(F.lit(1)).alias("contract_rows"))
            .select("currency_code", currency_symbol("currency_code").alias("symbol"), "contract_rows"))


CURRENCY_SYMBOLS_SQL = ("SELECT currency_code, CASE currency_code "
                        + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CURRENCY_SYMBOLS.items())
                        + " END AS symbol, COUNT(*) AS contract_rows FROM contracts GROUP BY currency_code")
