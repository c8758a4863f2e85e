"""Invoice approval decisions: the decision that counts per task, conflicts, and bulk requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wipledger.functions.text import strip_space


def _by_task(decisions: DataFrame) -> DataFrame:
    return decisions.withColumn("tasknumber", strip_space("tasknumber"))


def current_decisions(decisions: DataFrame) -> DataFrame:
    """Per trimmed task: the decision with the highest request_id among non-NULL ones, and all decisions counted.

    Tasks whose decisions are all NULL are left out.
    """
    d = _by_task(decisions)
    last = F.max_by(F.struct("request_id", "approve", "justification"),
                    F.when(F.col("approve").isNotNull(), F.col("request_id")))
    agg = d.groupBy("tasknumber").agg(last.alias("_l"), F.count(F.lit(1)).alias("decisions"),
                                      F.count("approve").alias("_n"))
    return agg.filter("_n > 0").select("tasknumber", F.col("_l.request_id").alias("request_id"),
                                       F.col("_l.approve").alias("approve"),
                                       F.col("_l.justification").alias("justification"), "decisions")


def decision_conflicts(decisions: DataFrame) -> DataFrame:
    """Tasks that got both an approval and a rejection, with counts and the decision that counts."""
    d = _by_task(decisions)
    agg = d.groupBy("tasknumber").agg(
        F.count(F.lit(1)).alias("decisions"), F.count(F.when(F.col("approve"), 1)).alias("approvals"),
        F.count(F.when(~F.col("approve"), 1)).alias("rejections"),
        F.max_by("approve", F.when(F.col("approve").isNotNull(), F.col("request_id"))).alias("final_approve"))
    return agg.filter((F.col("approvals") > 0) & (F.col("rejections") > 0))


def bulk_decision_groups(decisions: DataFrame) -> DataFrame:
    """Bulk approve and reject requests: approvals form one group, rejections one per trimmed justification.

    Task numbers are the group's distinct tasks sorted as text and joined with ','. The whole list of a group
    is one value here; :func:`bulk_decision_requests` splits large groups into bounded requests.
    """
    cur = current_decisions(decisions)
    g = cur.select(F.when(F.col("approve"), F.lit("APPROVE")).otherwise(F.lit("REJECT")).alias("action"),
                   F.when(~F.col("approve"), strip_space("justification")).alias("justification"), "tasknumber")
    return (g.groupBy("action", "justification")
            .agg(F.count_distinct("tasknumber").alias("task_count"),
                 F.array_join(F.array_sort(F.collect_set("tasknumber")), ",").alias("task_numbers")))


def fill_approval_template(groups: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Fill the bulk approve or reject request template of the named endpoint.

    ``endpoints`` holds (name, url, envelope, action); the envelope's
    ``#TASK_NUMBERS#`` and ``#COMMENTS#`` placeholders take the group's
    values. The endpoint table is a handful of rows, so it is broadcast.
    """
    named = groups.withColumn("name", F.when(F.col("action") == "APPROVE", F.lit("MASS_APPROVE"))
                              .otherwise(F.lit("MASS_REJECT")))
    j = named.join(F.broadcast(endpoints), "name", "left")
    body = F.replace(F.replace(F.col("envelope"), F.lit("#TASK_NUMBERS#"), F.col("task_numbers")),
                     F.lit("#COMMENTS#"), F.coalesce(F.col("justification"), F.lit("")))
    return j.select("action", "justification", "task_numbers", "url", body.alias("body"))


def bulk_decision_requests(decisions: DataFrame, max_tasks: int = 500) -> DataFrame:
    """Bulk approve and reject requests of at most about ``max_tasks`` tasks each.

    A group's tasks are spread over ceil(task_count / max_tasks) chunks by a
    hash of the task number, so no request (and no task building it) has to
    hold an unbounded list; chunks are sorted and joined like whole groups.
    """
    cur = current_decisions(decisions)
    g = cur.select(F.when(F.col("approve"), F.lit("APPROVE")).otherwise(F.lit("REJECT")).alias("action"),
                   F.when(~F.col("approve"), strip_space("justification")).alias("justification"), "tasknumber")
    keys = ["action", "justification"]
    sizes = (g.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(max_tasks)).alias("_chunks"))
             .select(*[F.col(k).alias(f"_{k}") for k in keys], "_chunks"))
    chunked = g.join(sizes, [g[k].eqNullSafe(sizes[f"_{k}"]) for k in keys]).select(
        *keys, "tasknumber", F.pmod(F.xxhash64("tasknumber"), F.col("_chunks")).alias("chunk"))
    return (chunked.groupBy(*keys, "chunk")
            .agg(F.count(F.lit(1)).alias("task_count"),
                 F.array_join(F.array_sort(F.collect_list("tasknumber")), ",").alias("task_numbers")))
