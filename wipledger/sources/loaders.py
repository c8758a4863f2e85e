"""Typed loaders for each report kind (costs, contracts, events, rates, invoices and catalogues)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wipledger.schema import (CENTS, CONTRACTS_DDL, COSTS_DDL, EVENTS_DDL, MONEY, RATES_DDL, ddl_fields)
from wipledger.sources import reports as R

# Report element names that differ from the working-set column names.
COST_RENAMES = {
    "standard_bill_rate_attr": "ATTRSTDBILLRATE",
    "project_bill_rate_attr": "ATTRPRJBILLRATE",
    "realized_bill_rate_attr": "ATTRRLZBILLRATE",
    "event_attr": "ATTREVENT",
    "internal_comment": "INTERNALCOMMENT",
    "narrative_billing_overflow": "NARRATIVEBILLINGOVERFLOW",
    "draft_invoice_number": "INVOICE_NUM",
    "nlr_org_id": "NON_LABOR_RESOURCE_ORG_ID",
}
# Columns of costs computed from other fields rather than read.
COST_DERIVED = {"person_name", "total_amount", "standard_bill_rate_amt", "project_bill_rate_amt",
                "realized_bill_rate_amt", "session_id"}

CONTRACT_RENAMES = {
    "ebill_matter_id": "ATTRIBUTE4",
    "contract_office": "ATTRIBUTE16",
    "client_number": "PARTY_NUMBER",
    "bill_customer_acct": "BILL_CUST_ACCT_NAME",
    "bill_customer_site": "BILL_CUST_SITE",
}

EVENT_RENAMES = {
    "project_number": "SEGMENT1",
    "wip_category": "ATTRIBUTE2",
    "expenditure_type": "ATTRIBUTE3",
    "draft_invoice_number": "INVOICE_NUM",
}

# A raw rate or quantity before rounding; wide enough that a product keeps 9 decimals.
_RAW = "decimal(24,10)"


def _typed(field: str, typ: str) -> Column:
    if typ == "string":
        return R.text(field)
    if typ in ("bigint", "int"):
        return R.text(field).try_cast(typ)
    if typ.startswith("decimal"):
        return R.text(field).try_cast("decimal(38,10)").try_cast(typ)
    if typ == "date":
        return R.as_date(field)
    if typ.startswith("timestamp"):
        return R.as_timestamp(field).cast(typ)
    raise ValueError(typ)


def _mapping(ddl: str, renames: dict[str, str], skip: set[str]) -> list[tuple[str, str, str]]:
    return [(name, renames.get(name, name.upper()), typ) for name, typ in ddl_fields(ddl) if name not in skip]


def _typed_select(rows: DataFrame, mapping: list[tuple[str, str, str]], extra: dict[str, Column],
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns in ``mapping`` order (``extra`` overrides a column's expression), then ``carry`` as is."""
    return rows.select(*[(extra[n] if n in extra else _typed(src, typ)).alias(n) for n, src, typ in mapping],
                       *carry)


def value_costs(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rates rounded to cents; each amount is the unrounded rate × quantity, rounded to cents.

    ``total_amount`` values the external bill rate (NULL as 0). ``person_name``
    is first and last name joined by a space, a missing part read as empty.
    Rounding is half away from zero. Columns named in ``carry`` are kept as they are.
    """
    qty = R.text("QUANTITY").try_cast(_RAW)
    out: dict[str, Column] = {}
    for col, src in (("standard", "ATTRSTDBILLRATE"), ("project", "ATTRPRJBILLRATE"),
                     ("realized", "ATTRRLZBILLRATE")):
        rate = R.text(src).try_cast(_RAW)
        out[f"{col}_bill_rate_attr"] = F.round(rate, 2).try_cast(MONEY)
        out[f"{col}_bill_rate_amt"] = F.round(F.try_multiply(rate, qty), 2).try_cast(MONEY)
    ext = F.coalesce(R.text("EXTERNAL_BILL_RATE").try_cast(_RAW), F.lit(0).cast(_RAW))
    out["total_amount"] = F.round(F.try_multiply(ext, qty), 2).try_cast(CENTS)
    out["person_name"] = F.concat(F.coalesce(R.text("FIRST_NAME"), F.lit("")), F.lit(" "),
                                  F.coalesce(R.text("LAST_NAME"), F.lit("")))
    out["session_id"] = F.col("session_id")
    return raw.select(*[(out[n] if n in out else _typed(src, typ)).alias(n)
                        for n, src, typ in _mapping(COSTS_DDL, COST_RENAMES, set())], *carry)


COST_FIELDS = sorted({src for _, src, _ in _mapping(COSTS_DDL, COST_RENAMES, COST_DERIVED)}
                     | {"ATTRSTDBILLRATE", "ATTRPRJBILLRATE", "ATTRRLZBILLRATE", "EXTERNAL_BILL_RATE",
                        "FIRST_NAME", "LAST_NAME", "QUANTITY"})


def load_costs(responses: DataFrame) -> DataFrame:
    """Each session's latest decodable cost report as typed, valued cost rows (81 columns)."""
    rows = R.shred(responses, "project_costs", "G_PROJECT_COST", COST_FIELDS, latest=True)
    return value_costs(rows)


def load_contracts(responses: DataFrame) -> DataFrame:
    """Each session's latest decodable contract report as contract rows."""
    mapping = _mapping(CONTRACTS_DDL, CONTRACT_RENAMES, {"session_id"})
    rows = R.shred(responses, "project_contracts", "G_PROJECT_CONTRACTS", sorted({m[1] for m in mapping}), latest=True)
    return _typed_select(rows, _mapping(CONTRACTS_DDL, CONTRACT_RENAMES, set()), {"session_id": F.col("session_id")})


def load_events(responses: DataFrame) -> DataFrame:
    """Each session's latest decodable event report; these events exist in the ERP (fusion_flag 'Y')."""
    mapping = _mapping(EVENTS_DDL, EVENT_RENAMES, {"session_id", "fusion_flag"})
    rows = R.shred(responses, "project_events", "G_PROJECT_EVENTS", sorted({m[1] for m in mapping}), latest=True)
    return _typed_select(rows, _mapping(EVENTS_DDL, EVENT_RENAMES, set()),
                         {"session_id": F.col("session_id"), "fusion_flag": F.lit("Y")})


def load_rates(responses: DataFrame, user: str, as_of: str) -> DataFrame:
    """Rate lookups stamped with the loading user and time.

    For each (session, item) only the latest decodable response holding the
    item counts, and all its rows for the item are kept, so a later load
    replaces earlier rows of the same items instead of piling up beside them.
    A re-delivered response repeats each row at the same position in its
    document; rows are de-duplicated on (response, position) after shredding,
    so report bodies themselves are never shuffled.
    """
    mapping = _mapping(RATES_DDL, {}, {"session_id", "user_email", "created_date"})
    decoded = R.decode_reports(R.responses_of(responses, "rates"))
    parsed = R.parse_group(decoded, "G_RATES", sorted({m[1] for m in mapping})).filter("decodable")
    keep = ["session_id", "received_ts", "response_id"]
    rows = parsed.select(*keep, F.posexplode("rows").alias("_pos", "r")).select(*keep, "_pos", "r.*")
    typed = _typed_select(rows, _mapping(RATES_DDL, {}, set()),
                          {"session_id": F.col("session_id"), "user_email": F.lit(user),
                           "created_date": F.lit(as_of).cast("timestamp_ntz")},
                          carry=("received_ts", "response_id", "_pos"))
    latest = (typed.groupBy("session_id", "expenditure_item_id")
              .agg(F.max(F.struct("received_ts", "response_id")).alias("_w")))
    chosen = (typed.join(latest, ["session_id", "expenditure_item_id"])
              .filter((F.col("_w.received_ts") == F.col("received_ts"))
                      & (F.col("_w.response_id") == F.col("response_id"))))
    return chosen.dropDuplicates(["response_id", "_pos"]).drop("_w", "received_ts", "response_id", "_pos")


def load_invoices(responses: DataFrame) -> DataFrame:
    """Each session's latest decodable invoice header report as draft invoice lines."""
    fields = ["INVOICE_ID", "CONTRACT_ID", "INVOICE_CURRENCY_CODE", "REQUEST_ID", "PC", "CREATION_DATE",
              "INVOICE_LINE_ID", "INVOICE_CURR_BILLED_AMT", "INVOICE_DATE", "ORG_ID", "WRITE_OFF_AMOUNT"]
    rows = R.shred(responses, "invoice_headers", "G_INVOICE_HEADERS", fields, latest=True)
    return rows.select(
        "session_id", R.as_long("INVOICE_ID").alias("invoice_id"), R.as_long("CONTRACT_ID").alias("contract_id"),
        R.text("INVOICE_CURRENCY_CODE").alias("invoice_currency_code"), R.as_long("REQUEST_ID").alias("request_id"),
        R.text("PC").alias("created_by"), R.text("CREATION_DATE").alias("creation_date"),
        R.as_long("INVOICE_LINE_ID").alias("invoice_line_id"),
        R.as_money("INVOICE_CURR_BILLED_AMT").alias("invoice_curr_billed_amt"),
        R.text("INVOICE_DATE").alias("invoice_date"), R.as_long("ORG_ID").alias("org_id"),
        R.as_money("WRITE_OFF_AMOUNT").alias("write_off_amount"))


def load_invoice_history(responses: DataFrame) -> DataFrame:
    """Each session's past invoices for the contract its latest history report was requested for."""
    fields = ["TRX_DATE", "TRX_NUMBER", "ADJUSTED_AMOUNT", "INVOICE_AMOUNT", "TAX_AMOUNT", "TOTAL_INVOICE_AMOUNT",
              "AMOUNT_DUE_REMAINING", "LAST_RCPT_DATE", "PROJECT_INVOICE_ID"]
    rows = R.shred(responses, "invoice_history", "G_INVOICE_HISTORY", fields, latest=True, keep=("contract_id",))
    return rows.select(
        "session_id", "contract_id", R.as_long("PROJECT_INVOICE_ID").alias("invoice_id"),
        R.text("TRX_NUMBER").alias("invoice_number"), R.as_date("TRX_DATE").alias("invoice_date"),
        F.coalesce(R.as_money("ADJUSTED_AMOUNT"), F.lit(0).cast(MONEY)).alias("adjustments"),
        R.as_money("INVOICE_AMOUNT").alias("invoice_amount"), R.as_money("TAX_AMOUNT").alias("tax"),
        R.as_money("TOTAL_INVOICE_AMOUNT").alias("total_invoice_amount"),
        R.as_money("AMOUNT_DUE_REMAINING").alias("open_balance"),
        R.as_date("LAST_RCPT_DATE").alias("last_receipt_date"))


def load_matter_credits(responses: DataFrame) -> DataFrame:
    """Each session's matter credit balances per credit type, copied as reported."""
    fields = ["PROJECT_NUMBER", "EXPENDITURE_TYPE_NAME", "BILLED_AMOUNT", "PAID_AMOUNT", "APPLIED_AMOUNT",
              "AVAILABLE_AMOUNT", "INVOICE_CURRENCY_CODE"]
    rows = R.shred(responses, "matter_credits", "G_MATTER_CREDITS", fields, latest=True)
    return rows.select(
        "session_id", R.text("PROJECT_NUMBER").alias("matter_number"),
        R.text("EXPENDITURE_TYPE_NAME").alias("credit_type"), R.as_money("BILLED_AMOUNT").alias("billed"),
        R.as_money("PAID_AMOUNT").alias("paid"), R.as_money("APPLIED_AMOUNT").alias("applied"),
        R.as_money("AVAILABLE_AMOUNT").alias("available"),
        R.text("INVOICE_CURRENCY_CODE").alias("invoice_currency_code"))


def load_interprojects(responses: DataFrame) -> DataFrame:
    """Each session's four work-in-progress totals per related project; empty stays NULL."""
    fields = ["PROJECT_NUMBER", "LABOR_WIP", "FEES_WIP", "HARD_WIP", "SOFT_WIP"]
    rows = R.shred(responses, "interprojects", "G_INTERPROJECT", fields, latest=True)
    return rows.select(
        "session_id", R.text("PROJECT_NUMBER").alias("project_number"),
        *[R.as_money(f).alias(f.lower()) for f in fields[1:]])


def load_expenditure_types(responses: DataFrame) -> DataFrame:
    """Expenditure types of every successful type report, appended without de-duplication."""
    rows = R.shred(responses, "exp_types", "G_EXP_TYPES", ["EXPENDITURE_TYPE_NAME", "EXPENDITURE_TYPE_ID"],
                   latest=False)
    return rows.select(R.text("EXPENDITURE_TYPE_NAME").alias("expenditure_type_name"),
                       R.as_long("EXPENDITURE_TYPE_ID").alias("expenditure_type_id"), "session_id")


USER_FIELDS = ["USER_ID", "BUSINESS_GROUP_ID", "ACTIVE_FLAG", "USER_GUID", "USERNAME", "MULTITENANCY_USERNAME",
               "PERSON_ID", "PARTY_ID", "OBJECT_VERSION_NUMBER"]
USER_INTEGERS = {"USER_ID", "BUSINESS_GROUP_ID", "PERSON_ID", "PARTY_ID", "OBJECT_VERSION_NUMBER"}


def load_users(responses: DataFrame) -> DataFrame:
    """User directory rows of every successful user report, appended without de-duplication."""
    rows = R.shred(responses, "users", "G_USERS", USER_FIELDS, latest=False)
    return rows.select(*[(R.as_long(f) if f in USER_INTEGERS else R.text(f)).alias(f.lower()) for f in USER_FIELDS])


ROLE_FIELDS = ["USER_LOGIN", "USER_ID", "ROLE_NAME", "FIRST_NAME", "LAST_NAME", "COUNTRY", "DEPARTMENT",
               "USERNAME", "ACTIVE_FLAG"]


def load_user_roles(responses: DataFrame) -> DataFrame:
    """User role rows of every successful role report, appended without de-duplication."""
    rows = R.shred(responses, "user_roles", "G_USER_ROLES", ROLE_FIELDS, latest=False)
    return rows.select(*[(R.as_long(f) if f == "USER_ID" else R.text(f)).alias(f.lower()) for f in ROLE_FIELDS])


APPROVAL_FIELDS = {
    "TASKID": ("taskid", "string"), "TASKNUMBER": ("tasknumber", "string"),
    "TASKDEFINITIONNAME": ("task_definition_name", "string"), "PRIORITY": ("priority", "bigint"),
    "TITLE": ("title", "string"), "IDENTIFICATIONKEY": ("identification_key", "bigint"),
    "CONTRACT_NUMBER": ("contract_number", "string"), "INVOICE_NUM": ("invoice_num", "bigint"),
    "ASSIGNEE": ("assignee", "string"), "ASSIGNEESDISPLAYNAME": ("assignee_display_name", "string"),
    "INVOICE_AMOUNT": ("invoice_amount", "decimal(18,6)"),
}


def load_approval_queue(responses: DataFrame) -> DataFrame:
    """Rows of the latest decodable approval report over all sessions (empty when there is none)."""
    decoded = R.decode_reports(R.responses_of(responses, "inv_approval"))
    parsed = R.parse_group(decoded, "G_INV_APPROVAL", list(APPROVAL_FIELDS)).filter("decodable")
    latest = parsed.groupBy().agg(F.max_by("rows", F.struct("received_ts", "response_id")).alias("rows"))
    rows = latest.select(F.explode("rows").alias("r")).select("r.*")
    return rows.select(*[_typed(src, typ).alias(name) for src, (name, typ) in APPROVAL_FIELDS.items()])


def replace_approval_queue(current: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest approval report's rows when a decodable one exists; otherwise the current queue stays.

    The presence test is a one-row frame, broadcast to the current queue, so
    neither side is shuffled.
    """
    decoded = R.decode_reports(R.responses_of(responses, "inv_approval"))
    present = (R.parse_group(decoded, "G_INV_APPROVAL", list(APPROVAL_FIELDS)).filter("decodable")
               .select(F.lit(1).alias("_k")).limit(1))
    kept = current.withColumn("_k", F.lit(1)).join(F.broadcast(present), "_k", "left_anti").drop("_k")
    return load_approval_queue(responses).unionByName(kept.select(*load_approval_queue(responses).columns))


def load_project_tasks(responses: DataFrame) -> DataFrame:
    """(project, task) pairs of every successful catalogue report, with the response's arrival time."""
    rows = R.shred(responses, "all_projects", "G_ALL_PROJECTS", ["PROJECT_NUMBER", "TASK_NUMBER"], latest=False)
    return rows.select(R.text("PROJECT_NUMBER").alias("project_number"), R.text("TASK_NUMBER").alias("task_number"),
                       "received_ts", "response_id", "session_id")
