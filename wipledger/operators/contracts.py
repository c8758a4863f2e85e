"""Contract lookups: one deterministic contract per key, project details and approval levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wipledger.operators.selection import scope_match
from wipledger.schema import DEFAULT_BILL_FROM, MONEY


def _pick(order: list[Column], fields: list[str]) -> Column:
    """The fields of the row that is lowest in ``order`` (struct order: NULL sorts before a value)."""
    return F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(f).alias(f) for f in fields]))


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def first_contract(contracts: DataFrame) -> DataFrame:
    """One contracts row per (session, project) for lookups needing a single contract.

    Lowest contract_id (NULLs last), then project_id, then contract_number,
    currency_code, bu_name, contract_type_name (NULLs first). ``candidates``
    counts the pair's rows, repeats included. A hash aggregate: partial
    results are combined map-side, so a project with many rows costs no more
    shuffle than one with few.
    """
    fields = ["contract_id", "contract_number", "currency_code", "bu_name", "contract_type_name"]
    order = _nulls_last("contract_id") + [F.col(c) for c in
                                          ["project_id", "contract_number", "currency_code", "bu_name",
                                           "contract_type_name"]]
    return (contracts.filter(F.col("project_number").isNotNull())
            .groupBy("session_id", "project_number")
            .agg(_pick(order, fields).alias("_c"), F.count(F.lit(1)).alias("candidates"))
            .select("session_id", "project_number", *[F.col(f"_c.{f}").alias(f) for f in fields], "candidates"))


DETAIL_FIELDS = ["project_name", "bu_name", "legal_entity_name", "currency_code", "customer_name",
                 "retainer_balance", "contract_id"]


def project_details(requests: DataFrame, contracts: DataFrame) -> DataFrame:
    """Project name, business unit, legal entity, currency, customer, retainer and contract per request.

    The chosen contracts row has the request's session and project, lowest
    contract_id, then project_id, then the other looked-up columns (NULLs
    first). ``return_code`` is 0 when found, else 1 with the looked-up columns
    NULL. A missing retainer becomes 0 when found.
    """
    order = (_nulls_last("contract_id") + [F.col("project_id")]
             + [F.col(c) for c in DETAIL_FIELDS if c != "contract_id"])
    keys = requests.select("session_id", "project_number").filter(F.col("project_number").isNotNull()).distinct()
    chosen = (contracts.join(keys, ["session_id", "project_number"], "left_semi")
              .groupBy("session_id", "project_number")
              .agg(_pick(order, DETAIL_FIELDS).alias("_c"))
              .select("session_id", "project_number", *[F.col(f"_c.{f}").alias(f) for f in DETAIL_FIELDS],
                      F.lit(True).alias("_found")))
    j = requests.select("request_id", "session_id", "project_number").join(
        chosen, ["session_id", "project_number"], "left")
    found = F.coalesce(F.col("_found"), F.lit(False))
    return j.select(
        "request_id", "session_id", "project_number",
        F.when(found, 0).otherwise(1).cast("int").alias("return_code"),
        *[F.col(f) for f in DETAIL_FIELDS if f not in ("retainer_balance", "contract_id")],
        F.when(found, F.coalesce(F.col("retainer_balance"), F.lit(0).cast(MONEY))).alias("retainer_balance"),
        "contract_id")


def approval_level(costs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per (session, contract): the single distinct approval level across its projects' costs.

    ``level_count`` counts distinct non-NULL job_approval_id values; the level
    is that value when the count is 1, else NULL. Costs are reduced to their
    distinct (session, project, level) triples before the join.
    """
    owned = (contracts.filter(F.col("contract_id").isNotNull())
             .select("session_id", "contract_id", "project_number").distinct())
    levels = (costs.filter(F.col("job_approval_id").isNotNull())
              .select("session_id", "project_number", "job_approval_id").distinct())
    j = owned.join(levels, ["session_id", "project_number"], "left")
    agg = j.groupBy("session_id", "contract_id").agg(
        F.count_distinct("job_approval_id").alias("level_count"), F.max("job_approval_id").alias("_max"))
    return agg.select("session_id", "contract_id", F.col("level_count").cast("bigint"),
                      F.when(F.col("level_count") == 1, F.col("_max")).alias("approval_level"))


def invoice_run_contracts(requests: DataFrame, contracts: DataFrame) -> DataFrame:
    """One invoice generation request per invoice request with a matching contract.

    Candidates share the request's session and contract number, and its
    project when one is named. Lowest contract_id, then project_id, then the
    other output columns. The billing range starts at the request's bill_from
    (default 1997-01-01); the invoice date is the bill-through date. Project id
    and name are sent only when the request names a project.
    """
    fields = ["business_unit_id", "bu_name", "contract_id", "project_id", "project_name"]
    order = _nulls_last("contract_id") + [F.col("project_id"), F.col("business_unit_id"), F.col("bu_name"),
                                          F.col("project_name")]
    r = requests.select("request_id", "session_id", F.col("project_number").alias("req_project"),
                        F.col("contract_number").alias("req_contract"), "bill_from", "bill_thru")
    c = contracts.select("session_id", F.col("contract_number").alias("_cn"), F.col("project_number").alias("_pn"),
                         *fields)
    cond = ((r.session_id == c.session_id) & (r.req_contract == c._cn)
            & (r.req_project.isNull() | (r.req_project == c._pn)))
    j = r.join(c, cond, "inner").drop(c.session_id)
    chosen = (j.groupBy("request_id", "session_id", "req_project", "req_contract", "bill_from", "bill_thru")
              .agg(_pick(order, fields).alias("_c")))
    named = F.col("req_project").isNotNull()
    return chosen.select(
        "request_id", "session_id", F.col("_c.business_unit_id").alias("business_unit_id"),
        F.col("_c.bu_name").alias("bu_name"), F.col("_c.contract_id").alias("contract_id"),
        F.col("req_contract").alias("contract_number"),
        F.coalesce(F.col("bill_from"), F.lit(DEFAULT_BILL_FROM).cast("date")).alias("bill_from"),
        "bill_thru", F.col("bill_thru").alias("invoice_date"),
        F.when(named, F.col("_c.project_id")).alias("project_id"),
        F.when(named, F.col("_c.project_name")).alias("project_name"))


def in_request_scope(requests_prefix: str = "req_") -> Column:
    """Row within a request's scope: project and contract equal to the request's, any non-NULL when not given."""
    return (scope_match(F.col("project_number"), F.col(f"{requests_prefix}project"))
            & scope_match(F.col("contract_number"), F.col(f"{requests_prefix}contract")))


def join_request_scope(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Facts within each request's scope, beside the request's columns.

    ``requests`` carries ``_rs`` (session), ``req_project`` and
    ``req_contract``. Requests naming a contract join on (session, contract),
    so one busy session is spread over its contracts; only requests without a
    contract join on the session alone. The two request sets are disjoint, so
    the union holds each match once.
    """
    named = requests.filter(F.col("req_contract").isNotNull())
    open_ = requests.filter(F.col("req_contract").isNull())
    by_contract = facts.join(named, (facts.session_id == named._rs) & (facts.contract_number == named.req_contract)
                             & scope_match(facts.project_number, named.req_project), "inner")
    by_session = facts.join(open_, (facts.session_id == open_._rs) & in_request_scope(), "inner")
    return by_contract.unionByName(by_session)
