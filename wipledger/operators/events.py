"""Billing-group deltas, adjustment events and open-event selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wipledger.functions.money import money
from wipledger.operators.contracts import in_request_scope, join_request_scope
from wipledger.schema import BILLING_GROUP, CENTS, MONEY

ADJUSTMENT_EVENT_TYPE = "WIP Adjustment"
# Description the billing screen gives the events it creates.
ADJUSTMENT_EVENT_DESC = "Adjustment created via APEX form"


def changed_rows(costs: DataFrame) -> Column:
    """Rows whose agreed and realized amounts differ, NULL counting as 0."""
    return (F.coalesce(F.col("project_bill_rate_amt"), F.lit(0))
            != F.coalesce(F.col("realized_bill_rate_amt"), F.lit(0)))


def wip_deltas(costs: DataFrame) -> DataFrame:
    """Per session and billing group of changed rows: delta = Σ agreed − Σ realized.

    Only rows with project and contract numbers count. Sums skip NULLs, so an
    all-NULL side makes the delta NULL; zero and NULL deltas are dropped. NULL
    keys form their own groups and text is grouped exactly. The aggregate is
    computed partially before the shuffle, so a hot matter is pre-summed
    map-side.
    """
    rows = costs.filter(F.col("project_number").isNotNull() & F.col("contract_number").isNotNull()
                        & changed_rows(costs))
    agg = (rows.groupBy("session_id", *BILLING_GROUP)
           .agg((F.sum("project_bill_rate_amt") - F.sum("realized_bill_rate_amt")).alias("delta"),
                F.count(F.lit(1)).alias("row_count")))
    return agg.filter((F.col("delta") != 0)).select(
        "session_id", *BILLING_GROUP, money("delta").alias("delta"), "row_count")


def requested_groups(deltas: DataFrame, contracts: DataFrame, requests: DataFrame) -> DataFrame:
    """Billing groups in each invoice request's scope that have a contract, with its terms in ``_t``."""
    r = requests.select("request_id", F.col("session_id").alias("_rs"), F.col("project_number").alias("req_project"),
                        F.col("contract_number").alias("req_contract"), "bill_thru")
    terms = (contracts.filter(F.col("project_number").isNotNull() & F.col("contract_number").isNotNull())
             .groupBy("session_id", "project_number", "contract_number")
             .agg(F.min(F.struct(F.col("contract_id").isNull().alias("_n"), F.col("contract_id").alias("_c"),
                                 F.col("project_id").alias("_p"), "currency_code", "bu_name",
                                 "contract_type_name")).alias("_t")))
    return join_request_scope(deltas, r).drop("_rs").join(terms, ["session_id", "project_number", "contract_number"], "inner")


def repricing_effects(costs: DataFrame, contracts: DataFrame, requests: DataFrame) -> DataFrame:
    """Per invoice request and billing group, the write-down event's amount before and after repricing.

    ``costs`` carries the agreed and realized amounts twice: as stored, in
    ``old_agreed`` and ``old_realized``, and as repriced. Both sides follow
    :func:`wip_deltas` and :func:`generate_events` and are summed in one
    aggregation. Where a side gives no event, its amount is 0; groups without
    an event on either side are left out.
    """
    def event_amount(agreed: str, realized: str) -> Column:
        zero = F.lit(0)
        differs = F.coalesce(F.col(agreed), zero) != F.coalesce(F.col(realized), zero)
        delta = F.sum(F.when(differs, F.col(agreed))) - F.sum(F.when(differs, F.col(realized)))
        return F.coalesce(money(delta), zero)

    groups = (costs.filter(F.col("project_number").isNotNull() & F.col("contract_number").isNotNull())
              .groupBy("session_id", *BILLING_GROUP)
              .agg(event_amount("old_agreed", "old_realized").alias("_before"),
                   event_amount("project_bill_rate_amt", "realized_bill_rate_amt").alias("_after"))
              .filter("_before <> 0 or _after <> 0"))
    amount = lambda c: F.round(-F.col(c), 2).cast(CENTS)
    return (requested_groups(groups, contracts, requests)
            .select("request_id", "session_id", "project_number", "contract_number",
                    F.col("contract_line_num").alias("contract_line_number"), "wip_category", "task_number", "exp_bu_id",
                    "exp_org_id", "dept_name", amount("_before").alias("amount_before"), amount("_after").alias("amount_after"))
            .filter("amount_before <> 0 or amount_after <> 0"))


def generate_events(deltas: DataFrame, contracts: DataFrame, requests: DataFrame) -> DataFrame:
    """One local 'WIP Adjustment' event per billing group in each invoice request's scope.

    ``deltas`` is :func:`wip_deltas` output; as groups are keyed by project and
    contract, scoping groups equals scoping rows. Groups need a contracts row
    with the same session, project and contract; currency, business unit and
    contract type come from the lowest (contract_id, project_id) such row.
    The amount is −delta rounded to cents, dated on the bill-through date.
    """
    j = requested_groups(deltas, contracts, requests)
    return j.select(
        "request_id", "session_id", "project_number", "contract_number",
        F.col("contract_line_num").alias("contract_line_number"), "wip_category", "task_number", "exp_bu_id",
        "exp_org_id", "dept_name", F.col("dept_name").alias("organization_name"),
        F.round(-F.col("delta"), 2).cast(CENTS).alias("bill_trns_amount"),
        F.col("_t.currency_code").alias("bill_trns_currency_code"),
        F.col("_t.bu_name").alias("business_unit_name"), F.col("_t.contract_type_name").alias("contract_type_name"),
        F.col("bill_thru").alias("evnt_completion_date"), F.lit("N").alias("fusion_flag"),
        F.lit(ADJUSTMENT_EVENT_TYPE).alias("event_type_name"), F.lit(ADJUSTMENT_EVENT_DESC).alias("event_desc"))


def replace_adjustment_events(events: DataFrame, new_events: DataFrame, requests: DataFrame) -> DataFrame:
    """The events table with each request scope's earlier 'WIP Adjustment' events replaced by the new ones.

    Requests of a session may overlap and then each hold an event for the same billing group. The table gets only one, that of
    the request billed through the latest date (then the highest request id), so a write-down is never credited twice.
    Regenerating after posting would post a write-down twice; use
    :func:`wipledger.operators.rules.net_event_deltas` to net it instead.
    """
    r = requests.select(F.col("session_id").alias("_rs"), F.col("project_number").alias("req_project"),
                        F.col("contract_number").alias("req_contract"))
    kept = events.join(r, (events.session_id == r._rs) & (events.event_type_name == ADJUSTMENT_EVENT_TYPE)
                       & in_request_scope(), "left_anti")
    group = ["session_id", "project_number", "contract_number", "contract_line_number", "wip_category", "task_number",
             "exp_bu_id", "exp_org_id", "dept_name"]
    rest = [c for c in new_events.columns if c not in group]
    latest = (new_events.groupBy(*group).agg(F.max(F.struct("evnt_completion_date", "request_id", *[
        c for c in rest if c not in ("evnt_completion_date", "request_id")])).alias("_e")).select(*group, "_e.*"))
    return kept.unionByName(latest.drop("request_id").withColumn(
        "bill_trns_amount", F.col("bill_trns_amount").cast(MONEY)), allowMissingColumns=True)


def tag_adjusted_costs(costs: DataFrame, new_events: DataFrame) -> DataFrame:
    """Set a NULL event_attr to 'WIP' on costs sharing a new event's session, project, contract, category and task.

    Changed or not, every such row is tagged; NULL keys never match.
    """
    keys = ["session_id", "project_number", "contract_number", "wip_category", "task_number"]
    k = new_events.select(*keys).dropna().distinct().withColumn("_hit", F.lit(True))
    j = costs.join(k, keys, "left")
    return j.withColumn("event_attr", F.when(F.col("_hit") & F.col("event_attr").isNull(), F.lit("WIP"))
                        .otherwise(F.col("event_attr"))).drop("_hit")


def open_events(events: DataFrame, unposted_only: bool = False) -> DataFrame:
    """Non-zero events not fully invoiced (a NULL status counts as 'Uninvoiced').

    ``unposted_only`` also requires fusion_flag ≠ 'Y', which drops NULL flags.
    """
    out = events.filter(F.col("bill_trns_amount").isNotNull() & (F.col("bill_trns_amount") != 0)
                        & (F.coalesce(F.col("invoicedstatus"), F.lit("Uninvoiced")) != "Fully Invoiced"))
    if unposted_only:
        out = out.filter(F.col("fusion_flag") != "Y")
    return out


def scoped_open_events(events: DataFrame, requests: DataFrame, unposted_only: bool = False) -> DataFrame:
    """Open events of each invoice request's session and scope, beside the request id."""
    r = requests.select("request_id", F.col("session_id").alias("_rs"), F.col("project_number").alias("req_project"),
                        F.col("contract_number").alias("req_contract"))
    ev = open_events(events, unposted_only)
    return join_request_scope(ev, r).drop("_rs", "req_project", "req_contract")


def event_status_summary(events: DataFrame) -> DataFrame:
    """Per session, contract and invoicing status: events, local unposted events and their amount."""
    status = F.coalesce(F.col("invoicedstatus"), F.lit("Uninvoiced"))
    return (events.groupBy("session_id", "contract_number", status.alias("status"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("fusion_flag") == "N", 1)).alias("local_events"),
                 F.sum("bill_trns_amount").cast(MONEY).alias("amount")))
