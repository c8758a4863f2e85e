"""Streaming jobs end equal to their batch counterparts, also when stopped and restarted between files."""

from __future__ import annotations

import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from comparing import rows_of
from wipledger.plans import approvals as JA, billing as JB, maintenance as JM, reports as JR
from wipledger.streaming import approvals, catalogue, common, deltas, narratives, reports


def split_table(src_dir: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into a folder as ``parts`` files; returns the data folder and the file paths."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(out, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return out, paths


def staged(src_dir: str, name: str, parts: int = 3):
    """A folder receiving a table's files one at a time, as an upstream writer would."""
    out, paths = split_table(src_dir, name, parts)
    hidden = tempfile.mkdtemp(prefix="stream-later-")
    for p in paths[1:]:
        os.rename(p, os.path.join(hidden, os.path.basename(p)))
    later = [os.path.join(hidden, os.path.basename(p)) for p in paths[1:]]
    return out, later, os.path.join(out, f"{name}.parquet")


def release(later, folder):
    for p in later:
        os.rename(p, os.path.join(folder, os.path.basename(p)))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stream_deltas_equal_batch_after_restart(spark, request, folder):
    src = request.getfixturevalue(folder)
    data_dir, later, table_dir = staged(src, "costs")
    work = tempfile.mkdtemp(prefix="stream-work-")
    first = deltas.stream_wip_deltas(spark, data_dir, work).count()
    release(later, table_dir)
    final = deltas.stream_wip_deltas(spark, data_dir, work)
    want = JB.wip_deltas(spark, src).drop("row_count")
    assert first <= want.count()
    assert rows_of(final) == rows_of(want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stream_cost_reports_equal_batch_after_restart(spark, request, folder):
    src = request.getfixturevalue(folder)
    data_dir, later, table_dir = staged(src, "report_responses")
    work = tempfile.mkdtemp(prefix="stream-work-")
    reports.stream_cost_reports(spark, data_dir, work).count()
    release(later, table_dir)
    cols = ["session_id", "expenditure_item_id", "project_number", "quantity", "project_bill_rate_amt",
            "realized_bill_rate_amt", "total_amount"]
    final = reports.stream_cost_reports(spark, data_dir, work).select(*cols)
    assert rows_of(final) == rows_of(JR.load_cost_report(spark, src).select(*cols))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stream_quarantine_counts_each_upload_once(spark, request, folder):
    src = request.getfixturevalue(folder)
    data_dir, later, table_dir = staged(src, "narrative_uploads")
    work = tempfile.mkdtemp(prefix="stream-work-")
    narratives.stream_narrative_quarantine(spark, data_dir, work).count()
    release(later, table_dir)
    final = narratives.stream_narrative_quarantine(spark, data_dir, work)
    assert rows_of(final) == rows_of(JM.upload_narratives(spark, src))
    q = narratives.quarantined(spark, work)
    assert q.count() == q.select("upload_id").distinct().count()


def test_stream_decisions_match_batch(spark, odd_dir):
    data_dir, later, table_dir = staged(odd_dir, "approval_decisions")
    work = tempfile.mkdtemp(prefix="stream-work-")
    approvals.stream_approval_decisions(spark, data_dir, work).count()
    release(later, table_dir)
    final = approvals.stream_approval_decisions(spark, data_dir, work)
    from wipledger.operators.approvals import current_decisions
    from wipledger.sources.tables import read_table
    want = current_decisions(read_table(spark, odd_dir, "approval_decisions")).drop("justification")
    assert rows_of(final) == rows_of(want)


def test_catalogue_stream_advances_mark_and_keeps_pairs(spark, odd_dir):
    data_dir, later, table_dir = staged(odd_dir, "report_responses")
    work = tempfile.mkdtemp(prefix="stream-work-")
    catalogue.run_catalogue_stream(spark, data_dir, work).count()
    release(later, table_dir)
    final = catalogue.run_catalogue_stream(spark, data_dir, work)
    assert catalogue.load_mark(spark, os.path.join(work, "job_log")) is not None
    from wipledger.sources import loaders as L
    from wipledger.sources.tables import read_table
    pairs = L.load_project_tasks(read_table(spark, odd_dir, "report_responses")).filter("project_number is not null")
    want = pairs.groupBy("project_number", "task_number").agg({"received_ts": "min"})
    assert rows_of(final) == rows_of(want)


def test_replayed_batch_counts_once(spark):
    from wipledger.streaming.common import batch_path, read_batches
    out = tempfile.mkdtemp(prefix="attempts-")
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "k bigint, v string")
    rows.write.parquet(batch_path(out, 0, "a1"))
    rows.write.parquet(batch_path(out, 0, "a2"))
    rows.filter("k = 1").write.parquet(batch_path(out, 1, "a3"))
    got = sorted((r["batch_id"], r["k"]) for r in read_batches(spark, out).collect())
    assert got == [(0, 1), (0, 2), (1, 1)]
    assert read_batches(spark, os.path.join(out, "nothing-yet")) is None


def test_compacted_cost_stream_keeps_its_result(spark, odd_dir):
    data_dir, later, table_dir = staged(odd_dir, "report_responses")
    work = tempfile.mkdtemp(prefix="stream-work-")
    cols = ["session_id", "expenditure_item_id", "quantity", "project_bill_rate_amt", "response_id"]
    before = rows_of(reports.stream_cost_reports(spark, data_dir, work).select(*cols))
    assert reports.compact_cost_stream(spark, work) is not None
    assert rows_of(reports.current_costs(spark, work).select(*cols)) == before
    release(later, table_dir)
    final = reports.stream_cost_reports(spark, data_dir, work).select(*cols)
    assert rows_of(final) == rows_of(JR.load_cost_report(spark, odd_dir).join(
        reports.current_costs(spark, work).select("session_id", "response_id").distinct(),
        "session_id").select(*cols))


@pytest.mark.parametrize("job,table", [(deltas.stream_wip_deltas, "costs"), (approvals.stream_approval_decisions, "approval_decisions"),
                                       (reports.stream_cost_reports, "report_responses")])
def test_streams_fold_their_history(spark, odd_dir, monkeypatch, capsys, job, table):
    """A stream that folds after every batch ends like one that never does, and reads no batch that a base covers."""
    plain = rows_of(job(spark, odd_dir))
    monkeypatch.setattr(common, "FOLD_EVERY", 1)
    data_dir, later, table_dir = staged(odd_dir, table)
    work = tempfile.mkdtemp(prefix="stream-work-")
    job(spark, data_dir, work).count()
    out = os.path.join(work, "marks" if table == "report_responses" else "updates")
    # An interrupted base: its rows exist, but not the entry that makes it count.
    first = common.newest_base(spark, out)
    spark.read.parquet(common.batch_path(f"{out}-base", *first)).limit(1).write.parquet(common.batch_path(f"{out}-base", 99, "a0"))
    assert common.newest_base(spark, out) == first
    release(later, table_dir)
    final = job(spark, data_dir, work)
    assert rows_of(final) == plain
    assert common.newest_base(spark, out)[0] > first[0]
    common.read_attempts(spark, out, common.newest_base(spark, out)).explain()
    assert re.search(r"PartitionFilters: \[[^\]]*batch_id#\d+ > \d+", capsys.readouterr().out)
