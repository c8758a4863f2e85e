"""The project-task catalogue, merged incrementally from catalogue reports with a load mark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from wipledger.config import run_dir
from wipledger.sources import loaders as L
from wipledger.streaming.common import batch_path, new_attempt, read_batches, read_stream, run_to_end

JOB_NAME = "all_projects"
LOG_SCHEMA = "job_name string, start_ts timestamp, end_ts timestamp, status string, error string"


def load_mark(spark: SparkSession, log_dir: str):
    """The latest end time of a successful load, or None before the first one."""
    log = read_batches(spark, log_dir)
    if log is None:
        return None
    row = log.filter((F.col("job_name") == JOB_NAME) & (F.col("status") == "SUCCESS")).agg(F.max("end_ts")).first()
    return row[0] if row else None


def catalogue(spark: SparkSession, pairs_dir: str) -> DataFrame:
    """One row per (project, task) over all merged batches, with the earliest arrival of the pair."""
    pairs = read_batches(spark, pairs_dir)
    if pairs is None:
        return spark.createDataFrame([], "project_number string, task_number string, first_loaded timestamp")
    return pairs.groupBy("project_number", "task_number").agg(F.min("first_loaded").alias("first_loaded"))


def run_catalogue_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Merge catalogue report responses as a stream.

    Each batch writes its (project, task) pairs (trimmed; NULL projects
    skipped; NULL tasks equal to each other) under its batch folder, and only
    after that write succeeds appends a job-log row that advances the mark to
    the batch's latest response time. The mark only reports progress: the
    checkpoint knows which files were read, so a response that arrives late
    with an older time still counts. Re-read responses change nothing because
    pairs keep their earliest arrival.
    """
    work = work or run_dir(spark, "load_all_matters")
    pairs_dir, log_dir = os.path.join(work, "pairs"), os.path.join(work, "job_log")
    stream = read_stream(spark, data_dir, "report_responses").filter(F.col("report") == JOB_NAME)

    def write(df: DataFrame, batch_id: int) -> None:
        started = spark.sql("select current_timestamp()").first()[0]
        pairs = (L.load_project_tasks(df).filter(F.col("project_number").isNotNull())
                 .groupBy("project_number", "task_number").agg(F.min("received_ts").alias("first_loaded")))
        attempt = new_attempt()
        pairs.write.mode("error").parquet(batch_path(pairs_dir, batch_id, attempt))
        end = df.agg(F.max("received_ts")).first()[0]
        if end is not None:
            spark.createDataFrame([(JOB_NAME, started, end, "SUCCESS", None)], LOG_SCHEMA) \
                .write.mode("error").parquet(batch_path(log_dir, batch_id, attempt))

    run_to_end(stream.writeStream.foreachBatch(write), os.path.join(work, "checkpoint"))
    return catalogue(spark, pairs_dir)
