"""Refreshing working sets from report responses, one snapshot per table."""

from __future__ import annotations

from functools import reduce

from wipledger.config import checkpoint
from pyspark.sql import DataFrame, SparkSession, functions as F

from wipledger.operators.categories import wip_category_rows
from wipledger.sources import loaders as L
from wipledger.sources import reports as R
from wipledger.sources.sinks import replace_sessions, write_snapshot
from wipledger.schema import MONEY
from wipledger.sources.tables import read_table

REFRESHED_REPORTS = ["project_costs", "project_contracts", "project_events", "invoice_history", "matter_credits",
                     "interprojects"]


def fresh_tables(decoded: DataFrame) -> dict[str, DataFrame]:
    """Every working-set table a refresh rebuilds, from already-decoded responses."""
    costs = L.load_costs(decoded)
    return {
        "costs": costs,
        "wip_categories": wip_category_rows(costs),
        "contracts": L.load_contracts(decoded),
        "billing_events": L.load_events(decoded),
        "invoice_history": L.load_invoice_history(decoded),
        "matter_credits": L.load_matter_credits(decoded),
        "interprojects": L.load_interprojects(decoded),
    }


def refreshed_sessions(decoded: DataFrame) -> DataFrame:
    """Sessions with a decodable cost report: the sessions a refresh replaces."""
    costs = decoded.filter(F.col("report") == "project_costs")
    parsed = R.parse_group(costs, "G_PROJECT_COST", ["EXPENDITURE_ITEM_ID"])
    return parsed.filter("decodable").select("session_id").distinct()


def refresh(current: dict[str, DataFrame], responses: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Replace each refreshed session's rows in every working-set table; other sessions stay as they are.

    Responses are decoded once; the decoded text is checkpointed to the
    shared folder and read by every report kind's loader. A refreshed session's splits and rates are cleared, since they
    belong to the previous load. A table absent from ``current`` starts empty.
    """
    decoded = checkpoint(R.decode_reports(responses.filter(F.col("report").isin(*REFRESHED_REPORTS)))
                         .filter(F.col("xml").isNotNull())
                         .select("response_id", "session_id", "contract_id", "report", "status", "received_ts",
                                 "xml"))
    sessions = refreshed_sessions(decoded)
    fresh = fresh_tables(decoded)
    out = {}
    for name, rows in fresh.items():
        scoped = rows.join(sessions, "session_id", "left_semi")
        base = current.get(name)
        out[name] = scoped if base is None else replace_sessions(base, scoped, sessions)
    for name in ("splits", "rates"):
        if name in current:
            out[name] = current[name].join(sessions, "session_id", "left_anti")
    summary = reduce(DataFrame.unionByName, [
        df.groupBy().agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("session_id").alias("sessions"))
        .select(F.lit(name).alias("table_name"), "rows", "sessions") for name, df in out.items()])
    return out, summary


def refresh_working_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the working set from all report responses; returns rows and sessions per rebuilt table.

    With ``out_dir`` each rebuilt table is written there as a new snapshot.
    """
    current = {t: read_table(spark, data_dir, t) for t in ("costs", "contracts", "billing_events", "splits", "rates")}
    current["wip_categories"] = wip_category_rows(current["costs"])
    tables, summary = refresh(current, read_table(spark, data_dir, "report_responses"))
    if out_dir:
        for name, df in tables.items():
            write_snapshot(df, out_dir, name)
    return summary


AMOUNT = "realized_bill_rate_amt"


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that a refresh of the costs would add, drop or change, for each session with a readable cost report.

    Stored and reported rows are put below each other and summed per item in
    one aggregation, so NULL item ids meet as one group. An item is 'changed'
    when its realized amounts differ. Right after a refresh nothing is left.
    """
    decoded = checkpoint(R.decode_reports(read_table(spark, data_dir, "report_responses")
                                          .filter(F.col("report") == "project_costs")).filter(F.col("xml").isNotNull()))
    key = ["session_id", "expenditure_item_id"]
    sessions = refreshed_sessions(decoded)
    stored = read_table(spark, data_dir, "costs", [*key, AMOUNT]).join(sessions, "session_id", "left_semi")
    return compare_items(stored, L.load_costs(decoded).select(*key, AMOUNT))


def compare_items(stored: DataFrame, reported: DataFrame) -> DataFrame:
    """Per (session, item), rows and realized amounts on both sides where the item's amounts or presence differ."""
    both = stored.withColumn("_new", F.lit(False)).unionByName(reported.withColumn("_new", F.lit(True)))
    old, new = F.when(~F.col("_new"), F.col(AMOUNT)), F.when(F.col("_new"), F.col(AMOUNT))
    items = both.groupBy("session_id", "expenditure_item_id").agg(
        F.count(F.when(~F.col("_new"), 1)).alias("stored_rows"), F.count(F.when(F.col("_new"), 1)).alias("report_rows"),
        F.sum(old).cast(MONEY).alias("stored_amount"), F.sum(new).cast(MONEY).alias("report_amount"))
    change = (F.when(F.col("stored_rows") == 0, F.lit("added")).when(F.col("report_rows") == 0, F.lit("dropped"))
              .when(~F.col("stored_amount").eqNullSafe(F.col("report_amount")), F.lit("changed")))
    return items.select("session_id", "expenditure_item_id", change.alias("change"), "stored_rows", "report_rows",
                        "stored_amount", "report_amount").filter(F.col("change").isNotNull())


def session_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: which report kinds a refresh needs arrived decodable, the latest arrival, and what is missing.

    ``complete`` is 'Y' when every kind of :data:`REFRESHED_REPORTS` has a
    decodable response; sessions with a cost report but a missing kind would
    be refreshed with empty tables for that kind.
    """
    responses = read_table(spark, data_dir, "report_responses")
    decoded = R.decode_reports(responses.filter(F.col("report").isin(*REFRESHED_REPORTS)))
    doc = F.from_xml(F.col("xml"), f"`{R.CORRUPT}` STRING", {"mode": "PERMISSIVE"})
    ok = decoded.filter(F.col("xml").isNotNull() & doc.getField(R.CORRUPT).isNull())
    per = ok.groupBy("session_id").agg(F.collect_set("report").alias("_kinds"),
                                        F.max("received_ts").alias("latest_received"))
    sessions = responses.select("session_id").distinct()
    wanted = F.array(*[F.lit(k) for k in REFRESHED_REPORTS])
    j = sessions.join(per, "session_id", "left")
    kinds = F.coalesce(F.col("_kinds"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(wanted, kinds))
    return j.select("session_id", F.size(F.array_intersect(wanted, kinds)).alias("kinds_loaded"),
                    F.array_join(missing, ",").alias("missing_kinds"), "latest_received",
                    F.when(F.size(missing) == 0, F.lit("Y")).otherwise(F.lit("N")).alias("complete"))
