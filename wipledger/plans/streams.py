"""Streaming jobs, each run over everything available and returning its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wipledger.streaming import approvals, catalogue, deltas, narratives, reports


def stream_cost_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Costs working set loaded from streamed cost report responses."""
    return reports.stream_cost_reports(spark, data_dir).select(
        "session_id", "expenditure_item_id", "project_number", "quantity", "standard_bill_rate_attr",
        "project_bill_rate_attr", "realized_bill_rate_attr", "project_bill_rate_amt", "realized_bill_rate_amt",
        "total_amount", "response_id")


def stream_wip_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing-group deltas maintained over streamed costs."""
    return deltas.stream_wip_deltas(spark, data_dir)


def stream_approval_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current decision per approval task over streamed decisions."""
    return approvals.stream_approval_decisions(spark, data_dir)


def stream_narrative_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrative uploads validated on a stream."""
    return narratives.stream_narrative_quarantine(spark, data_dir)


def load_all_matters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project-task catalogue merged incrementally from catalogue reports."""
    return catalogue.run_catalogue_stream(spark, data_dir)
