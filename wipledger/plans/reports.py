"""Jobs that load working-set tables from report responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wipledger.config import checkpoint
from wipledger.operators.categories import wip_category_rows
from wipledger.sources import loaders as L
from wipledger.sources import reports as R
from wipledger.sources.sinks import replace_sessions, write_snapshot
from wipledger.streaming.catalogue import run_catalogue_stream
from wipledger.sources.tables import read_table

RATES_LOADER = "rates.loader@firm.example"
RATES_AS_OF = "2026-01-01 00:00:00"


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_responses")


def load_cost_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each session's latest cost report as typed, valued cost rows.

    With ``out_dir``, the responses are decoded once (checkpointed) and the
    full cost rows and one category row per cost row are written there.
    """
    responses = _responses(spark, data_dir)
    if out_dir:
        decoded = checkpoint(R.decode_reports(responses.filter(F.col("report") == "project_costs"))
                             .filter(F.col("xml").isNotNull()))
        full = checkpoint(L.load_costs(decoded))
        write_snapshot(full, out_dir, "costs")
        write_snapshot(wip_category_rows(full), out_dir, "wip_categories")
        costs = full
    else:
        costs = L.load_costs(responses)
    return costs.select("session_id", "expenditure_item_id", "project_number", "task_number", "contract_number",
                        "expenditure_item_date", "quantity", "person_name", "wip_category",
                        "standard_bill_rate_attr", "project_bill_rate_attr", "realized_bill_rate_attr",
                        "standard_bill_rate_amt", "project_bill_rate_amt", "realized_bill_rate_amt", "total_amount")


def load_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's latest contract report as typed contract rows."""
    return L.load_contracts(_responses(spark, data_dir)).select(
        "session_id", "project_id", "project_number", "contract_number", "contract_id", "bu_name", "currency_code",
        "contract_type_name", "customer_name", "retainer_balance", "business_unit_id", "ebill_matter_id",
        "contract_office", "client_number")


def load_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's latest event report as event rows that exist in the ERP."""
    return L.load_events(_responses(spark, data_dir)).select(
        "session_id", "project_id", "project_number", "event_id", "event_num", "bill_trns_amount", "invoicedstatus",
        "contract_number", "contract_line_number", "wip_category", "expenditure_type", "task_number",
        "event_type_name", "evnt_completion_date", "draft_invoice_number", "fusion_flag")


def load_rate_report(spark: SparkSession, data_dir: str, user: str = RATES_LOADER,
                     as_of: str = RATES_AS_OF) -> DataFrame:
    """Per-item rate lookups, later loads replacing earlier rows of the same items."""
    return L.load_rates(_responses(spark, data_dir), user, as_of).select(
        "session_id", "expenditure_item_id", "project_id", "project_number", "person_id", "expenditure_item_date",
        "standard_rate", "agreement_rate", "user_email", "created_date")


def sessions_with_report(responses: DataFrame, report: str, group: str) -> DataFrame:
    """Sessions that have a decodable response of a report kind (even one without rows)."""
    parsed = R.parse_group(R.decode_reports(R.responses_of(responses, report)), group, [])
    return parsed.filter("decodable").select("session_id").distinct()


def _replace_into(spark: SparkSession, fresh: DataFrame, responses: DataFrame, report: str, group: str,
                  name: str, current_dir: str | None, out_dir: str | None) -> DataFrame:
    """Write ``current_dir``'s table with the reported sessions replaced by ``fresh`` rows to ``out_dir``."""
    if out_dir and current_dir:
        current = read_table(spark, current_dir, name)
        write_snapshot(replace_sessions(current, fresh, sessions_with_report(responses, report, group)),
                       out_dir, name)
    return fresh


def load_invoice_headers(spark: SparkSession, data_dir: str, current_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Each session's draft invoice lines from its latest invoice header report.

    Given the folder of the current ``invoices`` table and ``out_dir``, writes that table with only the
    sessions that have a decodable report replaced.
    """
    responses = _responses(spark, data_dir)
    return _replace_into(spark, L.load_invoices(responses), responses, "invoice_headers", "G_INVOICE_HEADERS",
                         "invoices", current_dir, out_dir)


def load_invoice_history(spark: SparkSession, data_dir: str, current_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Each session's past invoices for its contract; optionally merged into a current table as above."""
    responses = _responses(spark, data_dir)
    return _replace_into(spark, L.load_invoice_history(responses), responses, "invoice_history",
                         "G_INVOICE_HISTORY", "invoice_history", current_dir, out_dir)


def load_matter_credits(spark: SparkSession, data_dir: str, current_dir: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Each session's matter credit balances per credit type; optionally merged into a current table."""
    responses = _responses(spark, data_dir)
    return _replace_into(spark, L.load_matter_credits(responses), responses, "matter_credits",
                         "G_MATTER_CREDITS", "matter_credits", current_dir, out_dir)


def load_interprojects(spark: SparkSession, data_dir: str, current_dir: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Each session's four work-in-progress totals per related project; optionally merged into a current table."""
    responses = _responses(spark, data_dir)
    return _replace_into(spark, L.load_interprojects(responses), responses, "interprojects", "G_INTERPROJECT",
                         "interprojects", current_dir, out_dir)


def load_expenditure_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenditure types of every successful type report, appended."""
    return L.load_expenditure_types(_responses(spark, data_dir))


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User directory rows of every successful user report, appended."""
    return L.load_users(_responses(spark, data_dir))


def load_user_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """User role rows of every successful role report, appended."""
    return L.load_user_roles(_responses(spark, data_dir))


def fetch_approval_queue(spark: SparkSession, data_dir: str, current_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """The invoice approval queue from the latest successful approval report.

    Given the folder of the current ``approval_queue`` table and ``out_dir``, writes the queue to keep:
    the new one when a decodable approval report exists, else the current one unchanged.
    """
    responses = _responses(spark, data_dir)
    if out_dir and current_dir:
        current = read_table(spark, current_dir, "approval_queue")
        write_snapshot(L.replace_approval_queue(current, responses), out_dir, "approval_queue")
    return L.load_approval_queue(responses)


def load_all_matters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project-task catalogue merged from every catalogue report, with each pair's first arrival."""
    return run_catalogue_stream(spark, data_dir)


def report_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report and status: responses, distinct responses, decodable ones and the group rows they carry."""
    decoded = R.decode_reports(_responses(spark, data_dir))
    doc = F.from_xml(F.col("xml"), f"`{R.CORRUPT}` STRING", {"mode": "PERMISSIVE"})
    ok = F.col("xml").isNotNull() & doc.getField(R.CORRUPT).isNull()
    groups = F.expr("xpath_int(xml, 'count(/DATA_DS/*[starts-with(name(), \"G_\")])')")
    flagged = decoded.withColumn("_ok", ok).withColumn("_rows", F.when(F.col("_ok"), groups).otherwise(0))
    return (flagged.groupBy("report", "status")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("response_id").alias("distinct_responses"),
                 F.count(F.when(F.col("_ok"), 1)).alias("decoded"),
                 F.sum("_rows").cast("bigint").alias("group_rows")))
