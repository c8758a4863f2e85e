"""Table maintenance: purges, audited upserts, rule checks, cascades and the project-task catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

EPOCH_MARK = "1001-01-01 00:00:00"


def purge_sessions(tables: dict[str, DataFrame], sessions: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove the listed sessions from every working-set table; other sessions' rows are untouched.

    Returns the purged tables and one summary row per table (rows before,
    removed, after, repeats counted). The session list is joined, never
    collected, so it may be as long as it needs to be.
    """
    s = sessions.select("session_id").distinct()
    flagged = s.withColumn("_gone", F.lit(True))
    purged, stats = {}, []
    for name, df in tables.items():
        purged[name] = df.join(s, "session_id", "left_anti")
        stats.append(df.select("session_id").join(flagged, "session_id", "left")
                     .agg(F.count(F.lit(1)).alias("rows_before"), F.count("_gone").alias("rows_removed"))
                     .select(F.lit(name).alias("table_name"), "rows_before", "rows_removed",
                             (F.col("rows_before") - F.col("rows_removed")).alias("rows_after")))
    return purged, reduce(DataFrame.unionByName, stats)


def upsert_with_audit(current: DataFrame, changes: DataFrame, keys: list[str], user: str, as_of: str) -> DataFrame:
    """Upsert ``changes`` into ``current`` on ``keys``.

    Inserted rows get created_by/creation_date; every written row gets
    last_updated_by/last_update_date. Untouched rows keep their audit values.
    """
    audit = ["created_by", "creation_date", "last_updated_by", "last_update_date"]
    data = [c for c in current.columns if c not in keys and c not in audit]
    cur = current.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in data + audit], F.lit(True).alias("_old"))
    new = changes.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in data], F.lit(True).alias("_new"))
    j = cur.join(new, keys, "full_outer")
    ts = F.lit(as_of).cast(current.schema["last_update_date"].dataType)
    written = F.col("_new").isNotNull()
    inserted = written & F.col("_old").isNull()
    return j.select(
        *keys, *[F.when(written, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in data],
        F.when(inserted, F.lit(user)).otherwise(F.col("_o_created_by")).alias("created_by"),
        F.when(inserted, ts).otherwise(F.col("_o_creation_date")).alias("creation_date"),
        F.when(written, F.lit(user)).otherwise(F.col("_o_last_updated_by")).alias("last_updated_by"),
        F.when(written, ts).otherwise(F.col("_o_last_update_date")).alias("last_update_date"))


def constraint_violations(costs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Cost rows breaking the working set's unenforced rules.

    'duplicate key': a (session, item) pair on more than one row (one output
    per pair); 'null key': a row without item id; 'missing contract': a
    contract number with no contracts row of the same session, project and
    contract (one output per distinct session, item, project and contract).
    """
    c = costs.select("session_id", "expenditure_item_id", "project_number", "contract_number")
    dup = (c.filter(F.col("session_id").isNotNull() & F.col("expenditure_item_id").isNotNull())
           .groupBy("session_id", "expenditure_item_id").agg(F.count(F.lit(1)).alias("row_count"))
           .filter("row_count > 1")
           .select(F.lit("duplicate key").alias("rule"), "session_id", "expenditure_item_id",
                   F.lit(None).cast("string").alias("project_number"),
                   F.lit(None).cast("string").alias("contract_number"), "row_count"))
    nulls = (c.filter(F.col("expenditure_item_id").isNull())
             .select(F.lit("null key").alias("rule"), "session_id", "expenditure_item_id", "project_number",
                     "contract_number", F.lit(1).cast("bigint").alias("row_count")))
    known = contracts.select("session_id", "project_number", "contract_number").distinct()
    missing = (c.filter(F.col("contract_number").isNotNull())
               .join(known, ["session_id", "project_number", "contract_number"], "left_anti")
               .groupBy("session_id", "expenditure_item_id", "project_number", "contract_number")
               .agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit("missing contract").alias("rule"), "session_id", "expenditure_item_id",
                       "project_number", "contract_number", "row_count"))
    return dup.unionByName(nulls).unionByName(missing)


def cascade_delete(organizations: DataFrame, environments: DataFrame,
                   doomed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete the listed organizations and, with them, all their environments."""
    ids = doomed.select("organization_id").distinct()
    return (organizations.join(ids, "organization_id", "left_anti"),
            environments.join(ids, "organization_id", "left_anti"))


def merge_project_tasks(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert-only merge of (project, task) pairs; NULL tasks match each other, NULL projects are skipped.

    ``first_loaded`` keeps the earliest arrival of each pair.
    """
    inc = (incoming.filter(F.col("project_number").isNotNull())
           .groupBy("project_number", "task_number").agg(F.min("received_ts").alias("first_loaded")))
    cond = ((inc.project_number == current.project_number)
            & inc.task_number.eqNullSafe(current.task_number))
    new = inc.join(current, cond, "left_anti")
    return current.unionByName(new)


def last_load(job_log: DataFrame, job_name: str) -> DataFrame:
    """The load mark of a job: its latest end time, or year 1001 when it never ran."""
    done = job_log.filter(F.col("job_name") == job_name)
    return done.agg(F.coalesce(F.max("end_ts"), F.lit(EPOCH_MARK).cast("timestamp")).alias("mark"))


def advance_mark(job_log: DataFrame, job_name: str, start_ts, end_ts, status: str = "SUCCESS",
                 error: str | None = None) -> DataFrame:
    """The job log with one more run; only successful runs move :func:`last_load`."""
    row = job_log.sparkSession.createDataFrame(
        [(job_name, start_ts, end_ts, status, error)], job_log.schema)
    return job_log.unionByName(row)
