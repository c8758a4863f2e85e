"""Jobs that write their side outputs: snapshots, outboxes and reject tables agree with the returned rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from wipledger.plans import billing, invoicing, ledger, maintenance, reports


def written(spark, out, name):
    return spark.read.parquet(os.path.join(out, f"{name}.parquet"))


def test_side_outputs(spark, small_dir):
    out = tempfile.mkdtemp(prefix="outputs-")
    def d(name):
        return os.path.join(out, name)
    costs = reports.load_cost_report(spark, small_dir, d("costs"))
    assert written(spark, d("costs"), "wip_categories").count() == written(spark, d("costs"), "costs").count() \
        == costs.count()
    hours = ledger.adjust_item_hours(spark, small_dir, d("hours"))
    box = written(spark, d("hours"), "outbox")
    assert box.count() == hours.count() == box.select("request_key").distinct().count()
    summary = {r["table_name"]: r for r in maintenance.purge_sessions(spark, small_dir, d("purge")).collect()}
    for name, row in summary.items():
        assert written(spark, d("purge"), name).count() == row["rows_after"]
    checked = maintenance.upload_narratives(spark, small_dir, d("uploads"))
    rejected = checked.filter(F.col("status") == "rejected").count()
    assert written(spark, d("uploads"), "narrative_rejects").count() == rejected
    assert written(spark, d("uploads"), "outbox").count() == checked.count() - rejected
    events = billing.generate_wip_events(spark, small_dir, d("events"))
    new = written(spark, d("events"), "billing_events").filter(F.col("event_type_name") == "WIP Adjustment")
    assert new.filter(F.col("fusion_flag") == "N").count() >= events.count()
    subs = invoicing.submit_invoices(spark, small_dir, d("submit"))
    assert written(spark, d("submit"), "outbox").select("request_key").distinct().count() == subs.count()


def test_rate_backfill_writes_every_costs_row(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="rates-")
    filled = billing.populate_rates(spark, odd_dir, out)
    before = spark.read.parquet(os.path.join(odd_dir, "costs.parquet"))
    after = written(spark, out, "costs")
    rated = "coalesce(standard_bill_rate_attr, 0) <> 0 and coalesce(project_bill_rate_attr, 0) <> 0"
    assert after.columns == before.columns and after.count() == before.count()
    # Rows with rates stay as they are; the others are those that the job returns.
    assert before.filter(rated).exceptAll(after).count() == 0
    assert filled.drop("match_count").exceptAll(after.select(*filled.drop("match_count").columns)).count() == 0


def test_cost_imports_have_unique_keys_and_references(spark, small_dir):
    out = tempfile.mkdtemp(prefix="imports-")
    rows = ledger.cost_import_requests(spark, small_dir, out)
    box = written(spark, out, "outbox")
    comments = rows.filter("kind = 'comment'").select("request_id", "expenditure_item_id").distinct().count()
    assert box.count() == box.select("request_key").distinct().count() == rows.filter("kind <> 'comment'").count() + comments
    references = box.select(F.get_json_object("body", "$.OriginalTransactionReference").alias("r")).filter("r is not null")
    assert references.count() == references.distinct().count() == rows.filter("kind <> 'comment'").count()
    totals = rows.filter("source = 'hours'").groupBy("request_id", "expenditure_item_id").agg(F.sum("quantity").alias("q"))
    assert totals.count() > 0 and totals.filter("q <> 0").count() == 0
    assert written(spark, out, "import_batches").count() > 0


def test_a_hot_session_is_split_over_tasks(spark):
    """One session has nine tenths of the selected items, and its destinations meet them in tasks of about equal size."""
    from wipledger.operators.ledger import with_destinations
    items = spark.range(40_000).select(F.lit(1).alias("request_id"), F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).alias("session_id"),
                                       F.col("id").alias("expenditure_item_id"))
    splits = spark.createDataFrame([(7, "P1", None, None, None, "SPLIT"), (7, "P2", None, None, None, "SPLIT"), (7, "P3", None, None, None, "X")],
                                   "session_id long, project_number string, task_number string, quantity int, percentage int, action string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = with_destinations(items, splits, ("SPLIT",)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    sizes = [r["count"] for r in tasks]
    assert sum(sizes) == 72_000 and len(sizes) == 8 and max(sizes) < 2 * 72_000 / 8


def test_bulk_requests_cover_each_task_once(spark, small_dir):
    out = tempfile.mkdtemp(prefix="bulk-")
    from wipledger.plans import approvals
    groups = approvals.mass_approve_invoices(spark, small_dir, out, max_tasks=3)
    box = written(spark, out, "outbox")
    sent = box.select(F.explode(F.split(F.get_json_object("body", "$.TaskNumbers"), ",")).alias("t"))
    assert sent.count() == sent.distinct().count() == groups.agg(F.sum("task_count")).first()[0]
    sizes = box.select(F.size(F.split(F.get_json_object("body", "$.TaskNumbers"), ",")).alias("n"))
    assert sizes.agg(F.max("n")).first()[0] <= 12


def test_loader_replaces_only_reported_sessions(spark, small_dir):
    from wipledger.plans.reports import load_invoice_headers, sessions_with_report
    out = tempfile.mkdtemp(prefix="replace-")
    current = spark.read.parquet(os.path.join(small_dir, "invoices.parquet"))
    fresh = load_invoice_headers(spark, small_dir, small_dir, out)
    merged = written(spark, out, "invoices")
    reported = sessions_with_report(spark.read.parquet(os.path.join(small_dir, "report_responses.parquet")),
                                    "invoice_headers", "G_INVOICE_HEADERS")
    kept = current.join(reported, "session_id", "left_anti")
    assert merged.join(reported, "session_id", "left_anti").exceptAll(kept).count() == 0
    assert merged.join(reported, "session_id", "left_semi").count() == fresh.count()


def test_approval_queue_kept_without_a_new_report(spark, small_dir):
    from wipledger.plans.reports import fetch_approval_queue
    base = tempfile.mkdtemp(prefix="queue-")
    old = fetch_approval_queue(spark, small_dir).withColumn("title", F.lit("earlier queue"))
    old.write.parquet(os.path.join(base, "approval_queue.parquet"))
    without = os.path.join(base, "no-reports")
    spark.read.parquet(os.path.join(small_dir, "report_responses.parquet")).filter("report <> 'inv_approval'") \
        .write.parquet(os.path.join(without, "report_responses.parquet"))
    kept, replaced = os.path.join(base, "kept"), os.path.join(base, "replaced")
    fetch_approval_queue(spark, without, base, kept)
    fetch_approval_queue(spark, small_dir, base, replaced)
    assert written(spark, kept, "approval_queue").filter(F.col("title") == "earlier queue").count() == old.count()
    assert written(spark, replaced, "approval_queue").filter(F.col("title") == "earlier queue").count() == 0


def test_rejected_list_matches_unchanged_requests(spark, odd_dir):
    from wipledger.operators import pricing as P
    out = tempfile.mkdtemp(prefix="rejects-")
    billing.reprice_selected_costs(spark, odd_dir, out)
    rejected = {r["request_id"] for r in written(spark, out, "rejected_requests").collect()}
    costs = spark.read.parquet(os.path.join(odd_dir, "costs.parquet"))
    requests = spark.read.parquet(os.path.join(odd_dir, "adjustment_requests.parquet"))
    applied = {r["request_id"] for r in P.reprice(costs, requests).filter("request_id is not null")
               .select("request_id").distinct().collect()}
    assert rejected and applied and not rejected & applied
