"""Narrative upload validation on a stream, with bad rows quarantined exactly once."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from wipledger.config import run_dir
from wipledger.sources.uploads import validate_narratives
from wipledger.streaming.common import batch_path, new_attempt, read_batches, read_stream, run_to_end


def stream_narrative_quarantine(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Validate uploads as they arrive; a repeated upload id counts once, whenever it arrives.

    De-duplication state is kept in the checkpoint, so an id seen before a
    restart is still dropped after it. Each batch writes its checked rows and
    its quarantined raw rows under its own batch folder.
    """
    work = work or run_dir(spark, "stream_narrative_quarantine")
    checked_dir, quarantine_dir = os.path.join(work, "checked"), os.path.join(work, "quarantine")
    uploads = read_stream(spark, data_dir, "narrative_uploads").dropDuplicates(["upload_id"])

    def write(df: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        df = df.persist()
        checked = validate_narratives(df, dedupe=False)
        checked.write.mode("error").parquet(batch_path(checked_dir, batch_id, attempt))
        bad = checked.filter(F.col("status") == "rejected").select("upload_id", "error")
        df.join(bad, "upload_id").write.mode("error").parquet(batch_path(quarantine_dir, batch_id, attempt))
        df.unpersist()

    run_to_end(uploads.writeStream.foreachBatch(write), os.path.join(work, "checkpoint"))
    checked = read_batches(spark, checked_dir)
    if checked is None:
        return validate_narratives(spark.createDataFrame([], uploads.schema))
    return checked.drop("batch_id")


def quarantined(spark: SparkSession, work: str) -> DataFrame | None:
    """The quarantine table of a run: each rejected upload once, as uploaded, with its error."""
    return read_batches(spark, os.path.join(work, "quarantine"))
