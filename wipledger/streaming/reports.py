"""Cost report responses loaded into the costs working set as they arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from wipledger.config import run_dir
from wipledger.sources import loaders as L
from wipledger.sources import reports as R
from wipledger.streaming.common import (batch_path, fold_due, new_attempt, newest_base, read_attempts, read_stream,
                                        run_to_end, with_base, write_base)

MARK = ["session_id", "received_ts", "response_id"]


def _dirs(work: str) -> dict[str, str]:
    return {k: os.path.join(work, k) for k in ("rows", "marks")}


def stream_state(spark: SparkSession, work: str) -> tuple[DataFrame | None, DataFrame | None]:
    """(marks, rows) of a cost stream: the latest compacted base plus every batch written after it."""
    d = _dirs(work)
    base = newest_base(spark, d["marks"])
    marks, rows = read_attempts(spark, d["marks"], base), read_attempts(spark, d["rows"], base)
    return (None, None) if marks is None else (with_base(marks, d["marks"], base), with_base(rows, d["rows"], base))


def _latest_marks(marks: DataFrame | None) -> DataFrame | None:
    if marks is None:
        return None
    return marks.groupBy("session_id").agg(F.max(F.struct("received_ts", "response_id")).alias("_m"))


def stream_cost_reports(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream cost report responses; each session's latest decodable response supplies its cost rows.

    A batch keeps, per session, its latest decodable response, and only when
    that is later than the session's current mark (received time, then
    response id) does it write the response's rows and a new mark. Rows and
    marks are appended per batch, so replacing a session never rewrites
    other sessions. The working set is the rows of each session's latest
    mark. Re-delivered responses repeat the same key and change nothing.
    """
    work = work or run_dir(spark, "stream_cost_reports")
    d = _dirs(work)
    stream = read_stream(spark, data_dir, "report_responses").filter(F.col("report") == "project_costs")

    def write(df: DataFrame, batch_id: int) -> None:
        decoded = R.parse_group(R.decode_reports(df), "G_PROJECT_COST", L.COST_FIELDS)
        best = R.latest_per_session(decoded, [*MARK, "rows"])
        current = _latest_marks(stream_state(spark, work)[0])
        if current is not None:
            best = best.join(current, "session_id", "left").filter(
                F.col("_m").isNull() | (F.struct("received_ts", "response_id") > F.col("_m"))).drop("_m")
        best = best.persist()
        rows = L.value_costs(R.explode_rows(best, MARK), ("response_id", "received_ts"))
        attempt = new_attempt()
        rows.write.mode("error").parquet(batch_path(d["rows"], batch_id, attempt))
        best.select(*MARK).write.mode("error").parquet(batch_path(d["marks"], batch_id, attempt))
        best.unpersist()
        if fold_due(batch_id):
            compact_cost_stream(df.sparkSession, work)

    run_to_end(stream.writeStream.foreachBatch(write), os.path.join(work, "checkpoint"))
    return current_costs(spark, work)


def current_costs(spark: SparkSession, work: str) -> DataFrame:
    """The streamed working set: rows of each session's latest mark."""
    marks, rows = stream_state(spark, work)
    latest = _latest_marks(marks)
    if latest is None:
        return spark.createDataFrame([], "session_id bigint, response_id bigint")
    winners = latest.select("session_id", F.col("_m.response_id").alias("response_id"))
    return rows.join(winners, ["session_id", "response_id"], "left_semi").drop("batch_id", "received_ts")


def compact_cost_stream(spark: SparkSession, work: str) -> int | None:
    """Fold everything written so far into a new base: the current rows and each session's latest mark.

    The stream does so itself every so many batches. Later reads combine the
    base with only the batches after it, so the cost of reading the working
    set stops growing with the stream's history. Files are only added, never
    removed. Returns the base's batch id.
    """
    d = _dirs(work)
    marks, rows = stream_state(spark, work)
    if marks is None:
        return None
    version = marks.agg(F.max("batch_id")).first()[0]
    marks, rows = marks.filter(F.col("batch_id") <= version), rows.filter(F.col("batch_id") <= version)
    latest = _latest_marks(marks)
    winners = latest.select("session_id", F.col("_m.response_id").alias("response_id"))
    current = rows.join(winners, ["session_id", "response_id"], "left_semi").drop("batch_id")
    marks = latest.select("session_id", F.col("_m.received_ts").alias("received_ts"), F.col("_m.response_id").alias("response_id"))
    write_base(marks, d["marks"], version, (d["rows"], current))
    return version
