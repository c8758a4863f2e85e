"""Scopes, billing windows and item selections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from wipledger.functions.selection import selection_form, selection_tokens
from wipledger.schema import DEFAULT_BILL_FROM


def scope_match(row_col: Column, arg_col: Column) -> Column:
    """Row value equal to the argument; a NULL argument matches any non-NULL value.

    NULL row values never match, even without an argument.
    """
    return row_col.isNotNull() & (arg_col.isNull() | (row_col == arg_col))


def scope(df: DataFrame, project: str | None = None, contract: str | None = None,
          keep_nulls: bool = False) -> DataFrame:
    """Optional project and contract filters on a working-set table."""
    out = df
    for name, value in (("project_number", project), ("contract_number", contract)):
        if value is not None:
            out = out.filter(F.col(name) == value)
        elif not keep_nulls:
            out = out.filter(F.col(name).isNotNull())
    return out


def billing_window(costs: DataFrame, thru: str, from_: str = DEFAULT_BILL_FROM,
                   unbilled_only: bool = True) -> DataFrame:
    """Costs dated inside [from_, thru] and, if asked, not yet invoiced (a NULL flag counts as not invoiced)."""
    d = F.col("expenditure_item_date")
    out = costs.filter(d.between(F.lit(from_).cast("date"), F.lit(thru).cast("date")))
    if unbilled_only:
        out = out.filter(~F.col("invoiced_flag").eqNullSafe("Y"))
    return out


def explode_selections(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per distinct (request, selected item id), with the selection's form ('dash' or 'json')."""
    keep = keep or []
    return (requests
            .select("request_id", "session_id", *keep, selection_form().alias("form"),
                    F.explode(selection_tokens()).alias("expenditure_item_id")))


def select_items(costs: DataFrame, selections: DataFrame) -> DataFrame:
    """Costs rows named by a selection: same session and item, and same project when the request names one.

    ``selections`` carries request_id, session_id, expenditure_item_id and the
    request's ``req_project``. Each costs row appears once per naming request.
    """
    s = selections.withColumnRenamed("session_id", "_s").withColumnRenamed("expenditure_item_id", "_i")
    cond = ((costs.session_id == s._s) & (costs.expenditure_item_id == s._i)
            & (s.req_project.isNull() | (costs.project_number == s.req_project)))
    # Spark could otherwise broadcast the costs, if only few of their columns are read.
    return costs.join(s.hint("merge"), cond, "inner").drop("_s", "_i")


def request_conflicts(costs: DataFrame, requests: dict[str, DataFrame]) -> DataFrame:
    """Items that two or more pending requests of their session would change.

    ``requests`` maps a kind to its requests. These name items by ``item_list`` or, one each, by ``expenditure_item_id``, and
    may be limited to a ``project_number``. Items that the session's costs lack are ignored, repeated requests count once.
    """
    named = []
    for kind, df in requests.items():
        project = F.col("project_number") if "project_number" in df.columns else F.lit(None).cast("string")
        items = F.explode(selection_tokens()) if "item_list" in df.columns else F.col("expenditure_item_id")
        named.append(df.select("session_id", items.alias("expenditure_item_id"), project.alias("req_project"),
                               F.lit(kind).alias("kind"), "request_id"))
    n = reduce(DataFrame.unionByName, named)
    c = costs.select(F.col("session_id").alias("_s"), F.col("expenditure_item_id").alias("_i"), "project_number")
    found = n.join(c.hint("merge"), (n.session_id == c._s) & (n.expenditure_item_id == c._i)
                   & (n.req_project.isNull() | (n.req_project == c.project_number)), "left_semi")
    touching = found.groupBy("session_id", "expenditure_item_id").agg(
        F.array_sort(F.collect_set(F.struct("kind", "request_id"))).alias("_r"))
    return touching.filter(F.size("_r") > 1).select(
        "session_id", "expenditure_item_id", F.size(F.array_distinct("_r.kind")).alias("kinds"),
        F.transform("_r", lambda r: F.concat_ws(" ", r["kind"], r["request_id"].cast("string"))).alias("requests"))
