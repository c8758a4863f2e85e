"""Outgoing requests as rows of an outbox table.

An outbox row is ``(request_key, session_id, step, method, resource, body)``.
Bodies are JSON built with ``to_json`` (so text is escaped) and blanks stand
in for NULL fields, which ``to_json`` would otherwise omit. The key is a hash
of the business key, step and body, so a retried task produces the same keys.
Equal requests, which repeated input rows give, are sent once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wipledger.functions.text import blank

OUTBOX_COLUMNS = ["request_key", "session_id", "step", "method", "resource", "body"]


def request_key(kind: str, *parts) -> Column:
    """Deterministic key of a request: a SHA-256 of its kind, business key and step."""
    cols = [F.coalesce(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"), F.lit("∅"))
            for p in parts]
    return F.sha2(F.concat_ws("|", F.lit(kind), *cols), 256)


def to_outbox(df: DataFrame, kind: str, key_parts: list, method, resource, body: Column,
              step=1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape any request rows into outbox rows, beside the columns in ``keep``."""
    m = F.lit(method) if isinstance(method, str) else method
    r = F.lit(resource) if isinstance(resource, str) else resource
    s = step if isinstance(step, Column) else F.lit(step)
    return df.select(request_key(kind, "session_id", *key_parts, s, m, r, body).alias("request_key"), "session_id",
                     s.cast("int").alias("step"), m.alias("method"), r.alias("resource"), body.alias("body"), *keep
                     ).dropDuplicates(["request_key"])


def billing_override_requests(selected: DataFrame) -> DataFrame:
    """Two requests per selected costs row: set billable or non-billable, then patch cost attributes.

    The billable action is 'billable' only for flag 'Y' (NULL is non-billable).
    The patch sends comment, narrative, event and the three rates as text, NULL
    as ''. ``hold_action`` names the hold the flag stands for; it is derived,
    not sent.
    """
    billable = F.when(F.col("billable_flag") == "Y", F.lit("billable")).otherwise(F.lit("non-billable"))
    hold = (F.when(F.col("bill_hold_flag") == "Y", F.lit("BILL_HOLD"))
            .when(F.col("bill_hold_flag") == "O", F.lit("ONE_TIME_HOLD"))
            .when(F.col("bill_hold_flag") == "N", F.lit("REMOVE_BILL_HOLD")))
    return selected.select(
        "request_id", "session_id", "expenditure_item_id", F.inline(F.array(
            F.struct(F.lit(1).alias("step")), F.struct(F.lit(2).alias("step")))),
        billable.alias("billable_action"), hold.alias("hold_action"),
        blank("internal_comment").alias("internal_comment"), blank("narrative_billing_overflow").alias("narrative"),
        blank("event_attr").alias("event_attr"), blank("standard_bill_rate_attr").alias("standard_rate"),
        blank("project_bill_rate_attr").alias("project_rate"), blank("realized_bill_rate_attr").alias("realized_rate"))


def justification_requests(rows: DataFrame) -> DataFrame:
    """Attribute patch that writes only the justification as the comment; the other five fields go blank.

    Used after transfers and split plans, whose rows carry the item and the
    request's justification.
    """
    body = F.to_json(F.struct(blank("justification").alias("InternalComment"),
                              F.lit("").alias("NarrativeBillingOverflow"), F.lit("").alias("Event"),
                              F.lit("").alias("StandardBillRate"), F.lit("").alias("ProjectBillRate"),
                              F.lit("").alias("RealizedBillRate")))
    return to_outbox(rows.dropDuplicates(["request_id", "expenditure_item_id"]), "justification",
                     ["request_id", "expenditure_item_id"], "PATCH",
                     F.concat(F.lit("projectCosts/"), F.col("expenditure_item_id").cast("string")), body)


def billing_override_outbox(reqs: DataFrame) -> DataFrame:
    """Outbox rows for :func:`billing_override_requests`: an action POST, then an attribute PATCH."""
    action = F.when(F.col("billable_action") == "billable", F.lit("Set to Billable")).otherwise(F.lit("Set to nonbillable"))
    body = F.when(F.col("step") == 1, F.to_json(F.struct(action.alias("ActionName"))))\
        .otherwise(F.to_json(F.struct(
            F.col("internal_comment").alias("InternalComment"), F.col("narrative").alias("NarrativeBillingOverflow"),
            F.col("event_attr").alias("Event"), F.col("standard_rate").alias("StandardBillRate"),
            F.col("project_rate").alias("ProjectBillRate"), F.col("realized_rate").alias("RealizedBillRate"))))
    method = F.when(F.col("step") == 1, F.lit("POST")).otherwise(F.lit("PATCH"))
    resource = F.concat(F.lit("projectCosts/"), F.col("expenditure_item_id").cast("string"),
                        F.when(F.col("step") == 1, F.lit("/action/adjustProjectCosts")).otherwise(F.lit("")))
    return to_outbox(reqs, "cost_override", ["request_id", "expenditure_item_id"], method, resource, body,
                     F.col("step"))


EVENT_FIELDS = ["contract_line_number", "exp_bu_id", "exp_org_id", "dept_name", "event_desc", "evnt_completion_date",
                "bill_trns_currency_code", "event_type_name", "business_unit_name", "organization_name"]


def event_requests(events: DataFrame) -> DataFrame:
    """Create-or-update request per open event: POST the whole event when local ('N'), else PATCH the amount.

    ``request_key`` is derived from all fields of the request, so responses
    can be tied back to local events that have no id yet. Requests that are
    equal in all fields are counted and told apart by a running number.
    """
    reqs = events.select(
        "request_id", "session_id", "project_number", "contract_number", "event_id", "event_num",
        F.when(F.col("fusion_flag") == "N", F.lit("POST")).otherwise(F.lit("PATCH")).alias("method"),
        F.col("bill_trns_amount").alias("amount"), "wip_category", "task_number",
        *[c for c in EVENT_FIELDS if c in events.columns])
    counted = reqs.groupBy(*reqs.columns).agg(F.count(F.lit(1)).cast("int").alias("_equal"))
    each = counted.select(*reqs.columns, F.explode(F.sequence(F.lit(1), F.col("_equal"))).alias("_copy"))
    return each.withColumn("request_key", request_key("event", *reqs.columns, "_copy")).drop("_copy")


def event_outbox(reqs: DataFrame) -> DataFrame:
    """Outbox rows for :func:`event_requests`."""
    full = F.to_json(F.struct(*[blank(c).alias(c) for c in reqs.columns if c not in ("request_id", "session_id", "method",
                                                                           "event_id", "event_num",
                                                                           "request_key")]))
    amount_only = F.to_json(F.struct(F.col("amount").alias("BillTrnsAmount")))
    body = F.when(F.col("method") == "POST", full).otherwise(amount_only)
    resource = F.when(F.col("method") == "POST", F.lit("billingEvents")) \
        .otherwise(F.concat(F.lit("billingEvents/"), F.col("event_id").cast("string")))
    return reqs.select("request_key", "session_id", F.lit(1).alias("step"), "method", resource.alias("resource"),
                       body.alias("body"))


def event_override_requests(events: DataFrame) -> DataFrame:
    """Two updates per posted event: description, amount and hold; then the internal comment (NULL text as '')."""
    posted = events.filter(F.col("event_id").isNotNull())
    one = posted.select("session_id", "event_id", F.lit(1).alias("step"), blank("event_desc").alias("description"),
                        F.col("bill_trns_amount").alias("amount"), blank("bill_hold_flag").alias("hold_flag"),
                        F.lit(None).cast("string").alias("comment"))
    two = posted.select("session_id", "event_id", F.lit(2).alias("step"), F.lit(None).cast("string").alias("description"),
                        F.lit(None).cast("decimal(18,6)").alias("amount"), F.lit(None).cast("string").alias("hold_flag"),
                        blank("event_internal_comment").alias("comment"))
    return one.unionByName(two)


def event_override_outbox(reqs: DataFrame) -> DataFrame:
    body = F.when(F.col("step") == 1, F.to_json(F.struct(F.col("description").alias("EventDescription"),
                                                         F.col("amount").alias("BillTrnsAmount"),
                                                         F.col("hold_flag").alias("BillHoldFlag"))))\
        .otherwise(F.to_json(F.struct(F.col("comment").alias("InternalComment"))))
    return to_outbox(reqs, "event_override", ["event_id"], "PATCH",
                     F.concat(F.lit("billingEvents/"), F.col("event_id").cast("string")), body, F.col("step"))


def transaction_outbox(txns: DataFrame) -> DataFrame:
    """One POST per new transaction; only reversals carry the reversed reference.

    Rows of an hours adjustment also carry their three rates (realized 0 on the remainder) and the justification.
    """
    rates = {"standard_rate": "StandardBillRate", "project_rate": "ProjectBillRate", "realized_rate": "RealizedBillRate"}
    own = [blank(c).alias(name) for c, name in {**rates, "justification": "justification"}.items()] \
        if "realized_rate" in txns.columns else []
    body = F.to_json(F.struct(
        blank("reference").alias("OriginalTransactionReference"), blank("project_number").alias("ProjectNumber"),
        blank("task_number").alias("TaskNumber"), blank("quantity").alias("Quantity"),
        blank("batch_name").alias("BatchName"), blank("status").alias("Status"),
        blank(F.when(F.col("kind") == "reversal", F.col("orig_transaction_reference"))).alias("ReversedReference"),
        blank(F.when(F.col("kind") == "reversal", F.lit("Y"))).alias("UnmatchedNegativeTransactionFlag"), *own,
        *[blank(c).alias(c) for c in ("transaction_source", "document_name", "unit_of_measure", "person_name",
                              "expenditure_item_date", "exp_org_id", "expenditure_type_name")]))
    return to_outbox(txns, "transaction", ["reference"], "POST", "unprocessedProjectCosts", body)


def rates_only_requests(filled: DataFrame) -> DataFrame:
    """The rates-only attribute update sent for each backfilled item."""
    body = F.to_json(F.struct(blank("standard_bill_rate_attr").alias("StandardBillRate"),
                              blank("project_bill_rate_attr").alias("ProjectBillRate"),
                              blank("realized_bill_rate_attr").alias("RealizedBillRate")))
    return to_outbox(filled.dropDuplicates(["session_id", "expenditure_item_id"]), "rates",
                     ["session_id", "expenditure_item_id"], "PATCH",
                     F.concat(F.lit("projectCosts/"), F.col("expenditure_item_id").cast("string")), body)


def invoice_run_outbox(runs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The invoice generation job request of each run, as an XML parameter document."""
    params = F.struct(F.col("business_unit_id").alias("BusinessUnitId"), F.col("bu_name").alias("BusinessUnit"),
                      F.col("contract_id").alias("ContractId"), F.col("contract_number").alias("ContractNumber"),
                      F.col("bill_from").cast("string").alias("FromDate"),
                      F.col("bill_thru").cast("string").alias("ThroughDate"),
                      F.col("invoice_date").cast("string").alias("InvoiceDate"),
                      F.col("project_id").alias("ProjectId"), F.col("project_name").alias("ProjectName"))
    return to_outbox(runs, "invoice_run", ["request_id"], "POST", "invoiceGenerationJob",
                     F.to_xml(params, {"rowTag": "InvoiceRun"}), keep=keep)


def submit_outbox(invoices: DataFrame) -> DataFrame:
    """One submit action per draft invoice."""
    body = F.to_json(F.struct(F.lit("Submit").alias("ActionName")))
    return to_outbox(invoices, "submit", ["session_id", "invoice_id"], "POST",
                     F.concat(F.lit("projectContractInvoices/"), F.col("invoice_id").cast("string"),
                              F.lit("/action/submit")), body)


def header_outbox(headers: DataFrame) -> DataFrame:
    """One header update per draft invoice: write-off, approval level and the four category totals."""
    body = F.to_json(F.struct(blank("write_off").alias("WriteOff"), blank("approval_level").alias("ApprovalLevel"),
                              blank("labor_fees").alias("LaborFees"), blank("hard_costs").alias("HardCosts"),
                              blank("soft_costs").alias("SoftCosts"), blank("fees").alias("Fees")))
    return to_outbox(headers, "header", ["session_id", "invoice_id"], "PATCH",
                     F.concat(F.lit("projectContractInvoices/"), F.col("invoice_id").cast("string")), body)


def narrative_outbox(good: DataFrame) -> DataFrame:
    """One narrative update per accepted upload row."""
    body = F.to_json(F.struct(blank("invoice_narrative").alias("NarrativeBillingOverflow")))
    return to_outbox(good.withColumn("session_id", F.lit(None).cast("bigint")), "narrative", ["upload_id"], "PATCH",
                     F.concat(F.lit("projectCosts/"), F.col("expenditure_item_id").cast("string")), body)


def cost_action_outbox(plans: DataFrame, kind: str) -> DataFrame:
    """One adjust action per planned split, transfer or cost adjustment."""
    fields = [blank(c).alias(c) for c in plans.columns if c not in ("request_id", "session_id")]
    return to_outbox(plans, kind, ["request_id", "expenditure_item_id", *[c for c in plans.columns
                                                                          if c in ("action", "project_number",
                                                                                   "task_number")]],
                     "POST", F.concat(F.lit("projectCosts/"), F.col("expenditure_item_id").cast("string"),
                                      F.lit("/action/adjustProjectCosts")), F.to_json(F.struct(*fields)))


def bulk_decision_outbox(requests: DataFrame) -> DataFrame:
    """One bulk approve or reject call per chunk of :func:`wipledger.operators.approvals.bulk_decision_requests`."""
    body = F.to_json(F.struct(F.col("action").alias("Action"), F.col("task_numbers").alias("TaskNumbers"),
                              blank("justification").alias("Comments")))
    rows = requests.withColumn("session_id", F.lit(None).cast("bigint"))
    return to_outbox(rows, "bulk_decision", ["action", "justification", "chunk"], "PUT", F.lit("tasks"), body)
