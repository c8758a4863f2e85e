"""Column types shared by the working-set tables."""

from pyspark.sql.types import DecimalType

# Quantities, rates and money are exact decimals; never doubles.
MONEY = DecimalType(18, 6)
CENTS = DecimalType(18, 2)
MONEY_SQL = "decimal(18,6)"

# Default start of a billing window when a request gives none.
DEFAULT_BILL_FROM = "1997-01-01"

# Grouping key of a billing group: the costs that roll into one adjustment event.
BILLING_GROUP = ["project_number", "contract_number", "contract_line_num", "wip_category",
                 "task_number", "exp_bu_id", "exp_org_id", "dept_name"]

# Statuses a remote service uses for success.
SUCCESS_STATUSES = (200, 201)

# Working-set table layouts. Money, rates and quantities are DECIMAL(18,6).
COSTS_DDL = (
    "project_id BIGINT, project_number STRING, billable_flag STRING, task_id BIGINT, task_number STRING, "
    "project_status_code STRING, project_name STRING, expenditure_item_id BIGINT, expenditure_item_date DATE, "
    "revenue_recognized_flag STRING, bill_hold_flag STRING, quantity DECIMAL(18,6), projfunc_raw_cost DECIMAL(18,6), "
    "raw_cost_rate DECIMAL(18,6), projfunc_burdened_cost DECIMAL(18,6), burden_cost_rate DECIMAL(18,6), "
    "invoiced_flag STRING, revenue_hold_flag STRING, acct_currency_code STRING, acct_raw_cost DECIMAL(18,6), "
    "acct_burdened_cost DECIMAL(18,6), task_billable_flag STRING, task_start_date DATE, task_completion_date DATE, "
    "project_start_date DATE, task_name STRING, session_id BIGINT, external_bill_rate DECIMAL(18,6), "
    "internal_comment STRING, narrative_billing_overflow STRING, total_amount DECIMAL(18,2), expenditure_comment STRING, "
    "unit_of_measure STRING, first_name STRING, last_name STRING, person_name STRING, expenditure_type_name STRING, "
    "expenditure_category_name STRING, project_bill_rate_attr DECIMAL(18,6), realized_bill_rate_attr DECIMAL(18,6), "
    "standard_bill_rate_attr DECIMAL(18,6), event_attr STRING, project_bill_rate_amt DECIMAL(18,6), "
    "realized_bill_rate_amt DECIMAL(18,6), standard_bill_rate_amt DECIMAL(18,6), bu_name STRING, bu_id BIGINT, "
    "job_name STRING, job_id BIGINT, system_linkage_function STRING, cst_invoice_submitted_count BIGINT, "
    "orig_transaction_reference STRING, document_name STRING, doc_entry_name STRING, creation_date TIMESTAMP_NTZ, "
    "created_by STRING, last_update_date TIMESTAMP_NTZ, last_updated_by STRING, contract_number STRING, "
    "line_number STRING, billing_instructions STRING, draft_invoice_number BIGINT, invoice_status_code STRING, "
    "transfer_status_code STRING, nlr_org_id STRING, wip_category STRING, non_labour_resource_name STRING, "
    "project_currency_code STRING, write_up_down_value STRING, incurred_by_person_id BIGINT, job_approval_id BIGINT, "
    "top_task_number STRING, description STRING, bill_set_num BIGINT, contract_line_num STRING, exp_bu_id BIGINT, "
    "exp_org_id BIGINT, dept_name STRING, transaction_source STRING, document_id BIGINT, transaction_source_id BIGINT"
)

CONTRACTS_DDL = (
    "project_id BIGINT, project_number STRING, contract_number STRING, bu_name STRING, currency_code STRING, "
    "contract_type_name STRING, session_id BIGINT, organization_name STRING, project_name STRING, "
    "legal_entity_name STRING, contract_id BIGINT, customer_name STRING, retainer_balance DECIMAL(18,6), "
    "business_unit_id BIGINT, user_transaction_source STRING, transaction_source_id BIGINT, trust_balance DECIMAL(18,6), "
    "creation_date TIMESTAMP_NTZ, created_by STRING, last_update_date TIMESTAMP_NTZ, last_updated_by STRING, "
    "contract_type_id BIGINT, ebill_matter_id STRING, tax_registration_type STRING, tax_registration_number STRING, "
    "tax_registration_country STRING, contract_office STRING, bill_customer_name STRING, bill_customer_acct STRING, "
    "bill_customer_site STRING, client_number STRING"
)

EVENTS_DDL = (
    "project_id BIGINT, project_number STRING, project_status_code STRING, project_name STRING, event_id BIGINT, "
    "event_num BIGINT, event_type_code STRING, bill_trns_amount DECIMAL(18,6), bill_trns_currency_code STRING, "
    "bill_hold_flag STRING, revenue_hold_flag STRING, invoice_currency_code STRING, task_billable_flag STRING, "
    "task_start_date DATE, task_completion_date DATE, task_number STRING, invoicedstatus STRING, task_name STRING, "
    "project_start_date DATE, evnt_completion_date DATE, session_id BIGINT, event_desc STRING, "
    "event_internal_comment STRING, contract_number STRING, contract_line_number STRING, business_unit_name STRING, "
    "organization_name STRING, contract_type_name STRING, event_type_name STRING, fusion_flag STRING, "
    "evnt_invoice_submitted_count BIGINT, committee_approval_required STRING, creation_date TIMESTAMP_NTZ, "
    "created_by STRING, last_update_date TIMESTAMP_NTZ, last_updated_by STRING, wip_event_tag STRING, "
    "draft_invoice_number BIGINT, invoice_status_code STRING, transfer_status_code STRING, wip_category STRING, "
    "expenditure_type STRING, bill_set_num BIGINT, exp_bu_id BIGINT, exp_org_id BIGINT, dept_name STRING"
)

RATES_DDL = (
    "project_id STRING, project_number STRING, task_id BIGINT, proj_element_id BIGINT, "
    "carrying_out_organization_id BIGINT, attribute_number1 BIGINT, attribute_number2 BIGINT, attribute_number3 BIGINT, "
    "person_id BIGINT, start_date_active DATE, incurred_by_person_id BIGINT, end_date_active DATE, rate_unit STRING, "
    "rate DECIMAL(18,6), rate_schedule_id BIGINT, expenditure_type_id BIGINT, person_job_id BIGINT, "
    "raw_cost_rate DECIMAL(18,6), expenditure_item_date DATE, markup_percentage DECIMAL(18,6), job_id BIGINT, "
    "standard_rate DECIMAL(18,6), agreement_rate DECIMAL(18,6), expenditure_item_id BIGINT, session_id BIGINT, "
    "user_email STRING, created_date TIMESTAMP_NTZ"
)


def ddl_fields(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a DDL column list."""
    out = []
    for part in ddl.split(", "):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.lower()))
    return out
