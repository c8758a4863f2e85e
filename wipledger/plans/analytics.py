"""Reporting jobs over the working set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wipledger.operators import analytics as AN
from wipledger.sources.tables import read_table

LATEST_ROW = ["expenditure_item_id", "session_id", "last_update_date", "realized_bill_rate_amt"]


def wip_realization_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and contract: standard, agreed and realized totals and the realization percentage."""
    return AN.realization_by_contract(read_table(spark, data_dir, "costs", [
        "session_id", "contract_number", "standard_bill_rate_amt", "project_bill_rate_amt",
        "realized_bill_rate_amt"])).select("session_id", "contract_number", "row_count", "standard_total",
                                           "agreed_total", "realized_total", "realization_pct")


WIP_REALIZATION_BY_CONTRACT_SQL = """
WITH a AS (SELECT session_id, contract_number, COUNT(*) AS row_count,
                  CAST(SUM(standard_bill_rate_amt) AS DECIMAL(18,6)) AS standard_total,
                  CAST(SUM(project_bill_rate_amt) AS DECIMAL(18,6)) AS agreed_total,
                  CAST(SUM(realized_bill_rate_amt) AS DECIMAL(18,6)) AS realized_total
           FROM costs WHERE contract_number IS NOT NULL GROUP BY ALL)
SELECT *, CAST(CASE WHEN agreed_total <> 0 THEN ROUND(realized_total * 100 / agreed_total, 2) END
               AS DECIMAL(18,2)) AS realization_pct FROM a
"""

def _latest_sql(fields: list[str]) -> str:
    """Reference SQL for one row per item: latest update, then lowest session and realized amount, then fields."""
    ties = "".join(f", {f} NULLS FIRST" for f in fields)
    return f"""
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY expenditure_item_id
         ORDER BY last_update_date DESC NULLS LAST, session_id, realized_bill_rate_amt NULLS LAST{ties}) AS rn
  FROM costs WHERE expenditure_item_id IS NOT NULL) WHERE rn = 1
"""


AGING_FIELDS = ["project_number", "invoiced_flag", "expenditure_item_date"]
TIMEKEEPER_FIELDS = ["project_number", "unit_of_measure", "incurred_by_person_id", "quantity", "standard_bill_rate_amt"]
CATEGORY_FIELDS = ["project_number", "invoiced_flag", "wip_category"]


def unbilled_wip_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matter and age bucket: unbilled items, each counted once across sessions, and their amount."""
    return AN.unbilled_aging(read_table(spark, data_dir, "costs", [*LATEST_ROW, *AGING_FIELDS]))


UNBILLED_WIP_AGING_SQL = f"""
WITH l AS ({_latest_sql(AGING_FIELDS)}), a AS (
  SELECT *, DATE '2026-01-01' - expenditure_item_date AS age FROM l
  WHERE invoiced_flag IS DISTINCT FROM 'Y' AND expenditure_item_date IS NOT NULL)
SELECT project_number, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
                            WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365' ELSE 'over 365' END AS bucket,
       COUNT(*) AS items, CAST(SUM(realized_bill_rate_amt) AS DECIMAL(18,6)) AS unbilled_amount
FROM a GROUP BY ALL
"""


def item_session_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items in several sessions whose realized rates disagree."""
    return AN.item_session_conflicts(read_table(spark, data_dir, "costs", [
        "expenditure_item_id", "session_id", "realized_bill_rate_attr"]))


ITEM_SESSION_CONFLICTS_SQL = """
SELECT expenditure_item_id, COUNT(DISTINCT session_id) AS sessions,
       COUNT(DISTINCT realized_bill_rate_attr) + MAX(CASE WHEN realized_bill_rate_attr IS NULL THEN 1 ELSE 0 END)
         AS rate_values,
       MIN(realized_bill_rate_attr) AS min_rate, MAX(realized_bill_rate_attr) AS max_rate
FROM costs WHERE expenditure_item_id IS NOT NULL GROUP BY 1
HAVING COUNT(DISTINCT session_id) >= 2
   AND COUNT(DISTINCT realized_bill_rate_attr) + MAX(CASE WHEN realized_bill_rate_attr IS NULL THEN 1 ELSE 0 END) >= 2
"""


def rate_match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: distinct items with no, one or several distinct rate lookups."""
    return AN.rate_match_summary(read_table(spark, data_dir, "costs", ["session_id", "expenditure_item_id"]),
                                 read_table(spark, data_dir, "rates"))


RATE_MATCH_SUMMARY_SQL = """
WITH i AS (SELECT DISTINCT session_id, expenditure_item_id FROM costs WHERE expenditure_item_id IS NOT NULL),
m AS (SELECT session_id, expenditure_item_id, COUNT(*) AS m FROM (SELECT DISTINCT * FROM rates) GROUP BY ALL)
SELECT i.session_id, CASE WHEN m.m IS NULL THEN 'none' WHEN m.m = 1 THEN 'one' ELSE 'several' END AS match_class,
       COUNT(*) AS items
FROM i LEFT JOIN m USING (session_id, expenditure_item_id) GROUP BY ALL
"""


def timekeeper_hours_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matter and timekeeper: items, hours and their standard and realized value, each item once."""
    return AN.timekeeper_hours(read_table(spark, data_dir, "costs", [*LATEST_ROW, *TIMEKEEPER_FIELDS]))


TIMEKEEPER_HOURS_SUMMARY_SQL = f"""
WITH l AS ({_latest_sql(TIMEKEEPER_FIELDS)})
SELECT project_number, incurred_by_person_id, COUNT(*) AS items, CAST(SUM(quantity) AS DECIMAL(18,6)) AS hours,
       CAST(SUM(standard_bill_rate_amt) AS DECIMAL(18,6)) AS standard_amount,
       CAST(SUM(realized_bill_rate_amt) AS DECIMAL(18,6)) AS realized_amount
FROM l WHERE unit_of_measure = 'HOURS' AND incurred_by_person_id IS NOT NULL GROUP BY ALL
"""


def hold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, matter and hold flag: rows, items and agreed amount."""
    return AN.hold_summary(read_table(spark, data_dir, "costs", [
        "session_id", "project_number", "bill_hold_flag", "expenditure_item_id", "project_bill_rate_amt"]))


HOLD_SUMMARY_SQL = """
SELECT session_id, project_number, bill_hold_flag, COUNT(*) AS rows, COUNT(DISTINCT expenditure_item_id) AS items,
       CAST(SUM(project_bill_rate_amt) AS DECIMAL(18,6)) AS agreed_amount
FROM costs GROUP BY ALL
"""


def late_cost_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per invoice request: costs of its period entered after its bill-through date."""
    return AN.late_arrivals(read_table(spark, data_dir, "invoice_requests"), read_table(spark, data_dir, "costs"))


LATE_COST_ARRIVALS_SQL = """
SELECT r.request_id, r.session_id, COUNT(*) AS late_rows, COUNT(DISTINCT c.expenditure_item_id) AS late_items,
       CAST(SUM(c.realized_bill_rate_amt) AS DECIMAL(18,6)) AS late_amount,
       CAST(MAX(CAST(c.creation_date AS DATE) - c.expenditure_item_date) AS INTEGER) AS max_lag_days
FROM invoice_requests r JOIN costs c ON c.session_id = r.session_id AND c.contract_number = r.contract_number
 AND (r.project_number IS NULL OR c.project_number = r.project_number)
 AND c.expenditure_item_date BETWEEN COALESCE(r.bill_from, DATE '1997-01-01') AND r.bill_thru
 AND c.creation_date >= CAST(r.bill_thru + 1 AS TIMESTAMP)
GROUP BY r.request_id, r.session_id
"""


def matter_wip_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matter: unbilled realized amount by category, each item once."""
    return AN.matter_wip_by_category(read_table(spark, data_dir, "costs", [*LATEST_ROW, *CATEGORY_FIELDS]))


MATTER_WIP_BY_CATEGORY_SQL = f"""
WITH l AS ({_latest_sql(CATEGORY_FIELDS)})
SELECT project_number,
  CAST(COALESCE(SUM(realized_bill_rate_amt) FILTER (WHERE wip_category = 'Labor Fees'), 0) AS DECIMAL(18,6)) AS labor_wip,
  CAST(COALESCE(SUM(realized_bill_rate_amt) FILTER (WHERE wip_category = 'Fees'), 0) AS DECIMAL(18,6)) AS fees_wip,
  CAST(COALESCE(SUM(realized_bill_rate_amt) FILTER (WHERE wip_category = 'Hard Costs'), 0) AS DECIMAL(18,6)) AS hard_wip,
  CAST(COALESCE(SUM(realized_bill_rate_amt) FILTER (WHERE wip_category = 'Soft Costs'), 0) AS DECIMAL(18,6)) AS soft_wip,
  CAST(COALESCE(SUM(realized_bill_rate_amt) FILTER (WHERE wip_category IS NULL OR wip_category NOT IN
       ('Labor Fees', 'Fees', 'Hard Costs', 'Soft Costs')), 0) AS DECIMAL(18,6)) AS other_wip
FROM l WHERE invoiced_flag IS DISTINCT FROM 'Y' GROUP BY ALL
"""


def approx_realization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of realized-to-agreed rate per category."""
    return AN.realization_quantiles(read_table(spark, data_dir, "costs", [
        "wip_category", "realized_bill_rate_attr", "project_bill_rate_attr"]))


def approx_distinct_items_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matter: exact rows and approximate distinct items."""
    return AN.distinct_items_per_project(read_table(spark, data_dir, "costs", ["project_number",
                                                                               "expenditure_item_id"]))


WRITE_DOWN_FIELDS = ["project_number", "project_bill_rate_amt"]


def write_down_by_matter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matter: agreed and realized totals with write-downs and write-ups, each item once."""
    return AN.write_down_by_matter(read_table(spark, data_dir, "costs", [*LATEST_ROW, *WRITE_DOWN_FIELDS]))


WRITE_DOWN_BY_MATTER_SQL = f"""
WITH l AS ({_latest_sql(WRITE_DOWN_FIELDS)}),
g AS (SELECT *, COALESCE(project_bill_rate_amt, 0) - COALESCE(realized_bill_rate_amt, 0) AS gap FROM l)
SELECT project_number, COUNT(*) AS items, CAST(SUM(project_bill_rate_amt) AS DECIMAL(18,6)) AS agreed_amount,
       CAST(SUM(realized_bill_rate_amt) AS DECIMAL(18,6)) AS realized_amount,
       CAST(SUM(GREATEST(gap, 0)) AS DECIMAL(18,6)) AS write_down,
       CAST(SUM(GREATEST(-gap, 0)) AS DECIMAL(18,6)) AS write_up
FROM g GROUP BY project_number
"""
