"""The decision that counts per approval task, kept current as decisions stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from wipledger.config import run_dir
from wipledger.functions.text import strip_space
from wipledger.streaming.common import batch_writer, read_batches, read_stream, run_to_end


def decision_state(decisions: DataFrame) -> DataFrame:
    """Per trimmed task: the non-NULL decision with the highest request id, and all decisions counted."""
    last = F.max_by(F.struct("request_id", "approve"), F.when(F.col("approve").isNotNull(), F.col("request_id")))
    return (decisions.groupBy(strip_space("tasknumber").alias("tasknumber"))
            .agg(last.alias("_l"), F.count(F.lit(1)).alias("decisions")))


def latest_states(updates: DataFrame) -> DataFrame:
    """The state of each task after its latest update."""
    latest = updates.groupBy("tasknumber").agg(F.max_by(F.struct("_l", "decisions"), "batch_id").alias("_v"))
    return latest.select("tasknumber", "_v.*")


def stream_approval_decisions(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream decisions into per-task state and return the current decision per task."""
    work = work or run_dir(spark, "stream_approval_decisions")
    out = os.path.join(work, "updates")
    state = decision_state(read_stream(spark, data_dir, "approval_decisions"))
    run_to_end(state.writeStream.outputMode("update").foreachBatch(batch_writer(out, fold=latest_states)),
               os.path.join(work, "checkpoint"))
    updates = read_batches(spark, out)
    if updates is None:
        return spark.createDataFrame([], "tasknumber string, request_id bigint, approve boolean, decisions bigint")
    return (latest_states(updates).filter(F.col("_l.request_id").isNotNull())
            .select("tasknumber", "_l.request_id", "_l.approve", "decisions"))
