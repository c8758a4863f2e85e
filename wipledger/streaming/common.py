"""Shared helpers for the streaming jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from wipledger.sources.tables import table_path

# Streams fold their history into a new base after this many batches.
FOLD_EVERY = 16


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one table, whether it is stored as a folder of files or as a single file."""
    path = table_path(data_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(os.path.basename(path)):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def new_attempt() -> str:
    """A fresh attempt id for one execution of a micro-batch."""
    return "a" + uuid.uuid4().hex


def batch_path(out: str, batch_id: int, attempt: str) -> str:
    """Where one attempt of one micro-batch writes: ``out/batch_id=N/attempt=...``."""
    return os.path.join(out, f"batch_id={batch_id}", f"attempt={attempt}")


def batch_writer(out: str, prepare=None, fold=None):
    """A foreachBatch function writing each batch attempt to its own new folder.

    Nothing is overwritten: a batch replayed after a failure writes a second
    attempt next to the first, and :func:`read_batches` keeps one attempt per
    batch. A failed write leaves only uncommitted temporary files, which
    readers skip. With ``fold``, every ``FOLD_EVERY``-th batch also writes what
    that function leaves of all batches so far as a new base.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        frame = prepare(df, batch_id) if prepare else df
        frame.write.mode("error").parquet(batch_path(out, batch_id, new_attempt()))
        if fold and fold_due(batch_id):
            write_base(fold(read_batches(df.sparkSession, out).filter(F.col("batch_id") <= batch_id)), out, batch_id)
    return write


def fold_due(batch_id: int) -> bool:
    return batch_id % FOLD_EVERY == FOLD_EVERY - 1


def write_base(df: DataFrame, out: str, version: int, *more: tuple[str, DataFrame]) -> None:
    """Write ``df`` as the state of ``out`` after batch ``version``, and each of ``more`` as that of its own folder.

    A one-row entry written last makes the base count, so one that was interrupted is never read. A batch replayed after folding writes
    the same state again, and readers skip it, as the base covers its number.
    """
    attempt = new_attempt()
    for folder, frame in [(out, df), *more]:
        frame.write.mode("error").parquet(batch_path(f"{folder}-base", version, attempt))
    entry = df.sparkSession.createDataFrame([(version, attempt)], "version int, attempt string")
    entry.coalesce(1).write.mode("append").parquet(f"{out}-bases")


def newest_base(spark: SparkSession, out: str) -> tuple[int, str] | None:
    """Version and attempt of the newest complete base; None before the first."""
    try:
        row = spark.read.parquet(f"{out}-bases").agg(F.max(F.struct("version", "attempt")).alias("_b")).first()
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return tuple(row[0]) if row[0] else None


def with_base(batches: DataFrame, out: str, base: tuple[int, str] | None) -> DataFrame:
    """The base, under its version as ``batch_id``, and the batches after it."""
    if base is None:
        return batches
    state = batches.sparkSession.read.parquet(batch_path(f"{out}-base", *base)).withColumn("batch_id", F.lit(base[0]))
    return state.unionByName(batches.filter(F.col("batch_id") > base[0]))


def run_to_end(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def read_batches(spark: SparkSession, out: str) -> DataFrame | None:
    """The newest base and all batches after it, one attempt per batch (the lowest id); None before the first batch.

    ``batch_id`` is kept as a column. The attempt table has one row per batch.
    """
    batches = read_attempts(spark, out, base := newest_base(spark, out))
    return None if batches is None else with_base(batches, out, base)


def read_attempts(spark: SparkSession, out: str, base: tuple[int, str] | None = None) -> DataFrame | None:
    """Batches after ``base``, one attempt of each. Files of earlier batches are not read."""
    try:
        df = spark.read.parquet(out)
    except AnalysisException:
        return None
    if base:
        df = df.filter(F.col("batch_id") > base[0])
    chosen = df.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return df.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")
