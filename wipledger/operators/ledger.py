"""Ledger fan-out: reversals, split transfers, hours adjustments and cost adjustment plans.

New transactions copy the item's source, document, unit, person, date,
organization and type, carry status 'Pending' and use the session as batch
name. Each gets a unique reference number assigned by :func:`number_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wipledger.config import checkpoint
from wipledger.functions.money import money
from wipledger.functions.text import strip_colons
from wipledger.operators.selection import explode_selections, select_items
from wipledger.schema import MONEY

COPIED = ["transaction_source", "document_name", "unit_of_measure", "person_name", "expenditure_item_date",
          "exp_org_id", "expenditure_type_name"]
MULTI_SPLIT = "MULTI_SPLIT_TRANS"
# Items of one session are joined with its destinations in this many parts.
PARTS = 64


def selected_costs(costs: DataFrame, requests: DataFrame, attrs: tuple[str, ...] = ("justification",)) -> DataFrame:
    """Costs rows named by each request's selection (same session; same project when named)."""
    reqs = requests.select("request_id", "session_id", "item_list", F.col("project_number").alias("req_project"),
                           *attrs)
    return select_items(costs, explode_selections(reqs, ["req_project", *attrs]).drop("form"))


def split_quantity(item_qty, split_qty, pct):
    """A split's own quantity when set, else the item quantity × percentage / 100."""
    return money(F.coalesce(split_qty, item_qty * pct / F.lit(100)))


def with_destinations(items: DataFrame, splits: DataFrame, actions: tuple[str, ...]) -> DataFrame:
    """Each selected item beside every destination of its session with one of the actions.

    A session has few destinations but may hold most items, so its items are
    dealt into parts and the destinations repeated for each part.
    """
    dest = splits.filter(F.col("action").isin(*actions)).select(
        F.col("session_id").alias("_s"), "action", F.col("project_number").alias("_p"), F.col("task_number").alias("_t"),
        F.col("quantity").alias("_q"), F.col("percentage").alias("_pct"),
        F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_to"))
    dealt = items.withColumn("_part", F.pmod(F.xxhash64("request_id", "expenditure_item_id"), F.lit(PARTS)).cast("int"))
    return dealt.join(dest, (dealt.session_id == dest._s) & (dealt._part == dest._to), "inner").drop("_part", "_to", "_s")


def _ledger_row(df: DataFrame, kind: str, project, task, quantity, orig) -> DataFrame:
    return df.select("request_id", "session_id", "expenditure_item_id", F.lit(kind).alias("kind"),
                     project.alias("project_number"), task.alias("task_number"), quantity.alias("quantity"),
                     orig.alias("orig_transaction_reference"), *[F.col(c) for c in COPIED], "justification",
                     "bu_name", "document_id", "transaction_source_id")


def reverse_costs(costs: DataFrame, requests: DataFrame) -> DataFrame:
    """One reversal per selected costs row: −quantity on the item's own project and task."""
    sel = selected_costs(costs, requests)
    return pending(_ledger_row(sel, "reversal", F.col("project_number"), F.col("task_number"),
                               money(-F.col("quantity")), F.col("orig_transaction_reference")))



def split_transfer(costs: DataFrame, requests: DataFrame, splits: DataFrame) -> DataFrame:
    """A reversal per selected costs row, plus one row per multi-split destination of its session.

    Shares are not checked to total 100%. ``kind`` is 'reversal' or 'split'.
    """
    sel = selected_costs(costs, requests)
    rev = _ledger_row(sel, "reversal", F.col("project_number"), F.col("task_number"), money(-F.col("quantity")),
                      F.col("orig_transaction_reference"))
    fan = with_destinations(sel, splits, (MULTI_SPLIT,))
    spl = _ledger_row(fan, "split", F.col("_p"), F.col("_t"),
                      split_quantity(F.col("quantity"), F.col("_q"), F.col("_pct")),
                      F.lit(None).cast("string"))
    return pending(rev.unionByName(spl))


def adjust_hours(costs: DataFrame, hours_requests: DataFrame) -> DataFrame:
    """Three ledger rows per matched costs row: reversal, adjusted hours, and the remainder at realized rate 0.

    Re-delivered request rows (same request_id) count once; a NULL hours value
    rejects the request; requests without a matching item give no rows. The
    hours and the remainder add up to the original quantity, and the three
    quantities net to zero.
    """
    req = (hours_requests.dropDuplicates(["request_id"]).filter(F.col("adjusted_hours").isNotNull())
           .select("request_id", F.col("session_id").alias("_s"), F.col("expenditure_item_id").alias("_i"),
                   "adjusted_hours", "justification"))
    j = costs.join(req, (costs.session_id == req._s) & (costs.expenditure_item_id == req._i), "inner")
    q, h = F.col("quantity"), F.col("adjusted_hours")
    std, prj, rlz = F.col("standard_bill_rate_attr"), F.col("project_bill_rate_attr"), F.col("realized_bill_rate_attr")
    three = F.array(
        F.struct(F.lit("reversal").alias("kind"), money(-q).alias("quantity"), std.alias("standard_rate"),
                 prj.alias("project_rate"), rlz.alias("realized_rate")),
        F.struct(F.lit("hours").alias("kind"), money(h).alias("quantity"), std.alias("standard_rate"),
                 prj.alias("project_rate"), rlz.alias("realized_rate")),
        F.struct(F.lit("remainder").alias("kind"), money(q - h).alias("quantity"), std.alias("standard_rate"),
                 prj.alias("project_rate"), F.lit(0).cast("decimal(18,6)").alias("realized_rate")))
    return j.select("request_id", "session_id", "expenditure_item_id", "project_number", "task_number",
                    "orig_transaction_reference", *COPIED, "bu_name", "document_id", "transaction_source_id",
                    strip_colons("justification").alias("justification"), F.inline(three))


def plan_splits(costs: DataFrame, requests: DataFrame, splits: DataFrame, defaults: bool = True) -> DataFrame:
    """One adjustment action per selected costs row and single 'SPLIT' or 'TRANSFER' destination of its session.

    A 'SPLIT' without a task keeps the item's task. The billable label follows
    the item's flag ('Y' or 'N', else NULL). The justification loses colons
    at both ends. ``defaults=False`` is the newer form: no task default and no
    billable label.
    """
    sel = selected_costs(costs, requests)
    j = with_destinations(sel, splits, ("SPLIT", "TRANSFER"))
    task = F.when((F.col("action") == "SPLIT") & F.col("_t").isNull(), F.col("task_number")).otherwise(F.col("_t"))
    label = (F.when(F.col("billable_flag") == "Y", F.lit("Set to Billable"))
             .when(F.col("billable_flag") == "N", F.lit("Set to nonbillable")))
    if not defaults:
        task, label = F.col("_t"), F.lit(None).cast("string")
    return j.select("request_id", "session_id", "expenditure_item_id", "action",
                    F.col("_p").alias("project_number"), task.alias("task_number"),
                    split_quantity(F.col("quantity"), F.col("_q"), F.col("_pct")).alias("quantity"),
                    label.alias("billable_label"), strip_colons("justification").alias("justification"))


def plan_cost_adjustments(costs: DataFrame, actions: DataFrame) -> DataFrame:
    """One adjust action per (action request, item): type code, project, task, justification, quantity, new type.

    ``actions`` holds request_id, session_id, expenditure_item_id,
    adjustment_type_code, justification, and optional quantity and
    expenditure_type_name; a missing quantity keeps the item's own.
    """
    a = actions.select("request_id", F.col("session_id").alias("_s"), F.col("expenditure_item_id").alias("_i"),
                       "adjustment_type_code", F.col("justification").alias("_j"),
                       F.col("quantity").alias("_q"), F.col("expenditure_type_name").alias("_e"))
    j = costs.join(a, (costs.session_id == a._s) & (costs.expenditure_item_id == a._i), "inner")
    return j.select("request_id", "session_id", "expenditure_item_id", "adjustment_type_code", "project_number",
                    "task_number", strip_colons("_j").alias("justification"),
                    money(F.coalesce(F.col("_q"), F.col("quantity"))).alias("quantity"),
                    F.col("_e").alias("expenditure_type_name"))


def number_rows(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``n``: consecutive numbers from 1 in the order of ``order``, the same on every run.

    Rows are range-partitioned on the order (balanced even when one session
    holds most rows) and sorted within partitions; the numbered layout is
    checkpointed to the shared folder so retries see the same positions; a
    per-partition offset table (one row per partition) turns local
    positions into global numbers.
    """
    laid = checkpoint(df.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("_pid", F.spark_partition_id())
                      .withColumn("_pos", F.monotonically_increasing_id()))
    counts = laid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (laid.join(F.broadcast(offsets), "_pid")
            .withColumn("n", F.col("_off") + F.col("_pos") - F.col("_first") + 1)
            .drop("_pid", "_pos", "_cnt", "_first", "_off"))


def assign_references(txns: DataFrame, order: list[str]) -> DataFrame:
    """Give every new transaction a unique reference.

    Reversals replace each '-digits' run of the original reference with '-n'
    (or append '-n' when there is none); other rows get 'WIP-n'.
    """
    numbered = number_rows(txns, order)
    n = F.col("n").cast("string")
    orig = F.coalesce(F.col("orig_transaction_reference"), F.lit(""))
    rev = F.when(orig.rlike(r"-[0-9]+"), F.regexp_replace(orig, r"-[0-9]+", F.concat(F.lit("-"), n))) \
        .otherwise(F.concat(orig, F.lit("-"), n))
    return numbered.withColumn("reference", F.when(F.col("kind") == "reversal", rev)
                               .otherwise(F.concat(F.lit("WIP-"), n)))


def pending(rows: DataFrame) -> DataFrame:
    """New transactions as they wait for their import: status 'Pending', one batch per session."""
    return rows.withColumns({"status": F.lit("Pending"), "batch_name": F.col("session_id").cast("string")})


def cost_imports(hours: DataFrame, transfers: DataFrame, transferred: DataFrame) -> DataFrame:
    """Everything that hours adjustments and split transfers send, one row per request.

    ``hours`` is :func:`adjust_hours` output, ``transfers`` :func:`split_transfer` output and ``transferred`` the selected
    costs rows, whose 'comment' writes the justification back to the item.
    Only reversals name the transaction they reverse. Transfers send no rates.
    """
    none = F.lit(None)
    reversed_ = F.coalesce(F.when(F.col("kind") == "reversal", F.col("orig_transaction_reference")), F.lit(""))
    rates = ["standard_rate", "project_rate", "realized_rate"]
    no_rates = [none.cast(MONEY).alias(c) for c in rates]
    item = ["request_id", "session_id", "expenditure_item_id"]
    said = F.coalesce(F.col("justification"), F.lit("")).alias("internal_comment")
    head = [*item, "kind", "project_number", "task_number", "quantity", reversed_.alias("reversed_reference")]
    adjusted = hours.select(F.lit("hours").alias("source"), *head, said, *rates)
    moved = transfers.select(F.lit("transfer").alias("source"), *head, F.lit("").alias("internal_comment"), *no_rates)
    comments = transferred.select(
        F.lit("transfer").alias("source"), *item, F.lit("comment").alias("kind"), none.cast("string").alias("project_number"),
        none.cast("string").alias("task_number"), none.cast(MONEY).alias("quantity"), F.lit("").alias("reversed_reference"),
        said, *no_rates)
    return adjusted.unionByName(moved).unionByName(comments)


def import_batches(txns: DataFrame) -> DataFrame:
    """The import runs needed for new transactions: one per (business unit, source, document, batch)."""
    return txns.select("bu_name", "transaction_source_id", "document_id", "batch_name").distinct()
