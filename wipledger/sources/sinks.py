"""Writers: immutable snapshots, session replacement and the request log."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F


def write_snapshot(df: DataFrame, out_dir: str, name: str, mode: str = "error") -> str:
    """Write a table as a new Parquet snapshot under ``out_dir``; an existing one is never overwritten."""
    path = os.path.join(out_dir, f"{name}.parquet")
    df.write.mode(mode).parquet(path)
    return path


def replace_sessions(current: DataFrame, fresh: DataFrame, sessions: DataFrame) -> DataFrame:
    """Drop the listed sessions' rows and add the fresh rows.

    A listed session with no fresh rows ends up empty. ``sessions`` holds one
    ``session_id`` column and is typically small; the anti-join lets adaptive
    execution broadcast it when its measured size allows.
    """
    keep = current.join(sessions.select("session_id").distinct(), "session_id", "left_anti")
    return keep.unionByName(fresh.select(*current.columns))


def call_history(outbox: DataFrame, responses: DataFrame, as_of: str) -> DataFrame:
    """Call history rows: URL, request, response and status of every call, failures included.

    A request without a response is logged with NULL response and status.
    ``call_key`` is the same whenever the same call and outcome are logged again.
    """
    j = outbox.join(responses.select("request_key", F.col("status").cast("bigint").alias("response_code"),
                                     F.col("body").alias("response")), "request_key", "left")
    outcome = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("request_key", "response_code", "response")]
    return j.select(F.sha2(F.concat_ws("|", *outcome), 256).alias("call_key"), "url", F.col("body").alias("request"),
                    "response", "response_code", F.lit(as_of).cast("timestamp_ntz").alias("created"))


def append_once(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows whose key the table at ``path`` doesn't hold yet, and return the table.

    A job that is repeated, after a failure or by mistake, thus adds nothing
    twice. Of rows that two jobs appended at the same time, readers get one.
    """
    spark = rows.sparkSession
    fresh = rows.dropDuplicates([key])
    try:
        fresh = fresh.join(spark.read.parquet(path).select(key), key, "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).dropDuplicates([key])
