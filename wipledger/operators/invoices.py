"""Draft invoices: what a run would bill, submits and header updates, totals, and runs against their invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wipledger.functions.dates import parse_mixed_date
from wipledger.operators.contracts import join_request_scope
from wipledger.operators.events import scoped_open_events
from wipledger.schema import DEFAULT_BILL_FROM, MONEY

CATEGORIES = {"Labor Fees": "labor_fees", "Hard Costs": "hard_costs", "Soft Costs": "soft_costs", "Fees": "fees"}


def _first_line(fields: list[str]):
    """The invoice's line with the lowest line id (NULL ids last), then the lowest contract_id."""
    return F.min(F.struct(F.col("invoice_line_id").isNull().alias("_n"), F.col("invoice_line_id").alias("_l"),
                          F.col("contract_id").alias("_c"), *[F.col(f).alias(f) for f in fields]))


def submit_invoices(invoices: DataFrame) -> DataFrame:
    """One submit per (session, invoice), although the table holds one row per line.

    The line with the lowest line id gives the contract and currency;
    ``line_count`` counts rows with repeats; ``billed_total`` sums the billed
    amounts.
    """
    agg = (invoices.filter(F.col("invoice_id").isNotNull())
           .groupBy("session_id", "invoice_id")
           .agg(_first_line(["invoice_line_id", "contract_id", "invoice_currency_code"]).alias("_f"),
                F.count(F.lit(1)).alias("line_count"),
                F.sum("invoice_curr_billed_amt").cast(MONEY).alias("billed_total")))
    return agg.select("session_id", "invoice_id", F.col("_f.invoice_line_id").alias("invoice_line_id"),
                      F.col("_f.contract_id").alias("contract_id"),
                      F.col("_f.invoice_currency_code").alias("invoice_currency_code"), "line_count", "billed_total")


def invoice_headers(invoices: DataFrame, levels: DataFrame) -> DataFrame:
    """One header update per (session, invoice): write-off of its first line, approval level, category totals.

    ``levels`` is :func:`wipledger.operators.contracts.approval_level` output.
    The four category totals are 0 unless supplied by
    :func:`invoice_category_totals`.
    """
    first = (invoices.filter(F.col("invoice_id").isNotNull())
             .groupBy("session_id", "invoice_id")
             .agg(_first_line(["contract_id", "write_off_amount"]).alias("_f"))
             .select("session_id", "invoice_id", F.col("_f.contract_id").alias("contract_id"),
                     F.coalesce(F.col("_f.write_off_amount"), F.lit(0).cast(MONEY)).alias("write_off")))
    j = first.join(levels.select("session_id", "contract_id", "approval_level"), ["session_id", "contract_id"],
                   "left")
    zero = F.lit(0).cast(MONEY)
    return j.select("session_id", "invoice_id", "contract_id", F.col("write_off").cast(MONEY), "approval_level",
                    *[zero.alias(c) for c in CATEGORIES.values()])


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Per (session, invoice): lines, billed and write-off totals, lowest contract and earliest readable date."""
    return (invoices.filter(F.col("invoice_id").isNotNull())
            .groupBy("session_id", "invoice_id")
            .agg(F.min("contract_id").alias("contract_id"), F.count(F.lit(1)).alias("lines"),
                 F.sum("invoice_curr_billed_amt").cast(MONEY).alias("billed_total"),
                 F.sum("write_off_amount").cast(MONEY).alias("write_off_total"),
                 F.min(parse_mixed_date("invoice_date")).alias("invoice_date")))


def invoice_category_totals(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Per invoiced (session, contract): write-off as the negated billed total, and the session's event
    totals for the four categories (exact names; NULL when the session has no such event)."""
    inv = (invoices.filter(F.col("contract_id").isNotNull())
           .groupBy("session_id", "contract_id")
           .agg((-F.sum("invoice_curr_billed_amt")).cast(MONEY).alias("write_off")))
    cats = (events.filter(F.col("wip_category").isin(*CATEGORIES))
            .groupBy("session_id").pivot("wip_category", list(CATEGORIES)).agg(F.sum("bill_trns_amount")))
    cats = cats.select("session_id", *[F.col(f"`{k}`").cast(MONEY).alias(v) for k, v in CATEGORIES.items()])
    return inv.join(cats, "session_id", "left")


def billable_costs(costs: DataFrame) -> DataFrame:
    """Costs that an invoice run would bill: not yet invoiced, billable and not on hold; NULL flags pass.

    Rows that agree in every column are re-delivered copies and count once. They are told apart by a digest, so that
    the long texts of a cost row don't travel.
    """
    held = F.coalesce(F.col("bill_hold_flag"), F.lit("N")).isin("Y", "O")
    open_ = costs.filter(~F.col("invoiced_flag").eqNullSafe("Y") & ~F.col("billable_flag").eqNullSafe("N") & ~held)
    whole = F.to_json(F.struct(*costs.columns), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    return open_.select("session_id", "project_number", "contract_number", "task_number", "wip_category",
                        "incurred_by_person_id", "expenditure_item_date", "quantity", "project_bill_rate_amt",
                        F.sha2(whole, 256).alias("_row")).dropDuplicates(["_row"]).drop("_row")


def proforma_lines(requests: DataFrame, costs: DataFrame, events: DataFrame) -> DataFrame:
    """What each invoice request would bill: 'cost' lines, 'event' lines and one 'total'.

    Cost lines sum the scope's billable costs of the billing range by project, task, category and timekeeper, event lines its open events by
    project, task and category. Every request has a total, if only of 0. Lines and totals come from one aggregation.
    """
    keys = ["line", "project_number", "task_number", "wip_category", "incurred_by_person_id"]
    r = requests.select("request_id", F.col("session_id").alias("_rs"), F.col("project_number").alias("req_project"),
                        F.col("contract_number").alias("req_contract"), "bill_thru",
                        F.coalesce("bill_from", F.lit(DEFAULT_BILL_FROM).cast("date")).alias("bill_from"))
    cost = (join_request_scope(billable_costs(costs), r)
            .filter(F.col("expenditure_item_date").between(F.col("bill_from"), F.col("bill_thru")))
            .withColumns({"line": F.lit("cost"), "amount": F.col("project_bill_rate_amt")}))
    event = scoped_open_events(events, requests).withColumns(
        {"line": F.lit("event"), "amount": F.col("bill_trns_amount"), "quantity": F.lit(None).cast(MONEY),
         "incurred_by_person_id": F.lit(None).cast("bigint")})
    # A request without costs and events still has a row that its total can stand on.
    none = requests.select("request_id", "session_id", *[F.lit(None).cast("string").alias(k) for k in keys[:4]],
                           F.lit(None).cast("bigint").alias(keys[4]), *[F.lit(None).cast(MONEY).alias(c) for c in ("quantity", "amount")])
    rows = none.unionByName(cost.select(none.columns)).unionByName(event.select(none.columns))
    owner = ["request_id", "session_id"]
    sums = rows.groupingSets([[*owner, *keys], owner], *owner, *keys).agg(
        F.grouping("line").alias("_total"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("_quantity"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,6)").alias("amount"))
    return sums.filter("_total = 1 or line is not null").select(
        *owner, F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.col("line")).alias("line"), *keys[1:],
        F.when(F.col("line") == "cost", F.col("_quantity")).cast("decimal(28,6)").alias("quantity"), "amount")


def reconcile_runs(runs: DataFrame, invoices: DataFrame, totals: DataFrame) -> DataFrame:
    """Per accepted invoice run: what its draft invoices bill against what the request should have billed.

    ``runs`` holds request_id, session_id and the reply's body, ``totals`` request_id and the expected amount. Job numbers only
    count within their session, and repeated invoice rows count once. Differences of up to a cent are a match.
    """
    jobs = runs.select("request_id", "session_id", job_number("body").alias("job_id"))
    lines = (invoices.distinct().groupBy("session_id", F.col("request_id").alias("job_id"))
             .agg(F.count(F.lit(1)).alias("_lines"), F.count_distinct("invoice_id").alias("invoices"),
                  F.sum("invoice_curr_billed_amt").alias("_billed")))
    j = (jobs.join(lines, ["session_id", "job_id"], "left")
         .join(totals.select("request_id", F.col("amount").alias("expected_amount")), "request_id")
         .withColumn("billed_amount", F.coalesce("_billed", F.lit(0)).cast("decimal(28,6)"))
         .withColumn("difference", (F.col("billed_amount") - F.col("expected_amount")).cast("decimal(28,6)")))
    status = (F.when(F.col("_lines").isNull(), F.lit("no invoice")).when(F.abs("difference") <= F.lit("0.01").cast(MONEY), F.lit("match"))
              .when(F.col("difference") < 0, F.lit("under")).otherwise(F.lit("over")))
    return j.select("request_id", "session_id", "job_id", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
                    "expected_amount", "billed_amount", "difference", status.alias("status"))


def job_number(body: str) -> Column:
    """The job number in ``<result>`` of an invoice run's reply; NULL if there is none."""
    return F.regexp_extract(body, r"<(?:\w+:)?result>\s*(\d+)\s*</(?:\w+:)?result>", 1).try_cast("bigint")


def link_invoice_runs(runs: DataFrame, invoices: DataFrame) -> DataFrame:
    """Tie each invoice run's job id, read from ``<result>`` in its reply, to the draft invoices it produced.

    ``runs`` holds request_id, session_id and the reply's body. An invoice
    belongs to the run of its session whose job id equals its ``request_id``.
    """
    jobs = runs.select("request_id", "session_id", job_number("body").alias("job_id")).filter(F.col("job_id").isNotNull())
    inv = invoices.select("session_id", F.col("request_id").alias("job_id"), "invoice_id", "invoice_line_id")
    return jobs.join(inv, ["session_id", "job_id"], "left")
