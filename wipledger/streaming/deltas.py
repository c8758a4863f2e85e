"""Per-session billing-group deltas maintained while cost rows stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from wipledger.config import run_dir
from wipledger.operators.events import changed_rows
from wipledger.schema import BILLING_GROUP, MONEY
from wipledger.streaming.common import batch_writer, read_batches, read_stream, run_to_end

KEY = ["session_id", *BILLING_GROUP]


def delta_aggregate(costs: DataFrame) -> DataFrame:
    """Running sums per billing group; the state lives in the query's checkpoint."""
    rows = costs.filter(F.col("project_number").isNotNull() & F.col("contract_number").isNotNull()
                        & changed_rows(costs))
    return rows.groupBy(*KEY).agg(F.sum("project_bill_rate_amt").alias("agreed"),
                                  F.sum("realized_bill_rate_amt").alias("realized"))


def latest_sums(updates: DataFrame) -> DataFrame:
    """The sums of each group after its latest update."""
    latest = updates.groupBy(*KEY).agg(F.max_by(F.struct("agreed", "realized"), "batch_id").alias("_v"))
    return latest.select(*KEY, "_v.*")


def current_deltas(updates: DataFrame) -> DataFrame:
    """Latest value of each group over all update batches; zero and NULL deltas are left out."""
    delta = (F.col("agreed") - F.col("realized")).cast(MONEY)
    return latest_sums(updates).select(*KEY, delta.alias("delta")).filter(F.col("delta") != 0)


def stream_wip_deltas(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream costs into per-group sums (update mode, only changed groups written) and return the deltas.

    Re-running with the same ``work`` folder resumes from its checkpoint.
    """
    work = work or run_dir(spark, "stream_wip_deltas")
    out = os.path.join(work, "updates")
    agg = delta_aggregate(read_stream(spark, data_dir, "costs"))
    run_to_end(agg.writeStream.outputMode("update").foreachBatch(batch_writer(out, fold=latest_sums)),
               os.path.join(work, "checkpoint"))
    updates = read_batches(spark, out)
    if updates is None:
        return spark.createDataFrame([], agg.schema).select(*KEY, F.lit(None).cast(MONEY).alias("delta"))
    return current_deltas(updates)
