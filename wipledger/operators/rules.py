"""Optional billing rules outside the default flow: rate schedules, committee approval and event netting."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wipledger.operators.contracts import join_request_scope
from wipledger.schema import MONEY

COMMITTEE_THRESHOLD_PCT = 15


def _scope_sum(facts: DataFrame, requests: DataFrame, amount, alias: str) -> DataFrame:
    """Per request, the sum of ``amount`` over facts in its scope; facts are pre-summed per key first."""
    pre = (facts.filter(F.col("project_number").isNotNull() & F.col("contract_number").isNotNull())
           .groupBy("session_id", "project_number", "contract_number").agg(F.sum(amount).alias("_v")))
    r = requests.select("request_id", F.col("session_id").alias("_rs"), F.col("project_number").alias("req_project"),
                        F.col("contract_number").alias("req_contract"))
    j = join_request_scope(pre, r)
    return j.groupBy("request_id").agg(F.sum("_v").alias(alias))


def committee_approval(requests: DataFrame, costs: DataFrame, events: DataFrame) -> DataFrame:
    """Per invoice request: agreed total B, open event total E, and whether B − E needs committee approval.

    B sums agreed amounts of scoped costs with a non-zero realized rate; E sums
    scoped events not fully invoiced. When both are positive the adjustment is
    B − E, flagged 'Y' beyond ±15% of B; otherwise 0 and 'N'.
    """
    b = _scope_sum(costs.filter(F.col("realized_bill_rate_attr") != 0), requests,
                   F.coalesce(F.col("project_bill_rate_amt"), F.lit(0)), "agreed_total")
    e = _scope_sum(events.filter(F.coalesce(F.col("invoicedstatus"), F.lit("Uninvoiced")) != "Fully Invoiced"),
                   requests, F.coalesce(F.col("bill_trns_amount"), F.lit(0)), "event_total")
    j = requests.select("request_id", "session_id").join(b, "request_id", "left").join(e, "request_id", "left")
    zero = F.lit(0).cast(MONEY)
    B = F.coalesce(F.col("agreed_total"), zero).cast(MONEY)
    E = F.coalesce(F.col("event_total"), zero).cast(MONEY)
    both = (B > 0) & (E > 0)
    gap = F.try_divide((B - E) * 100, B)
    return j.select("request_id", "session_id", B.alias("agreed_total"), E.alias("event_total"),
                    F.when(both, B - E).otherwise(zero).cast(MONEY).alias("adjustment"),
                    F.when(both & ((gap < -COMMITTEE_THRESHOLD_PCT) | (gap > COMMITTEE_THRESHOLD_PCT)), F.lit("Y"))
                    .otherwise(F.lit("N")).alias("approval_required"))


def _keyed(df: DataFrame, keys: list[str], value, alias: str) -> DataFrame:
    """One row per key: how many rows carry it and their (largest) value, so joins on it never fan out."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(value).alias(alias))


def resolve_rate_schedule(costs: DataFrame, rates: DataFrame, labor_category: str = "Labor Fees") -> DataFrame:
    """Bill rate of each item from the rate schedules active on its date.

    Labor items use the person's schedule (``attribute_number1`` of the
    person's row active on the item date), else the job's
    (``attribute_number2`` of the job's row); other items use the schedule in
    ``attribute_number3``. The value is the schedule row's rate, else
    markup × raw cost rate. No match or an ambiguous one (several rows) gives
    NULL. Each rate side is first reduced to one row per join key with its
    row count, so no item is paired with more than one row per lookup. Copies of
    an item that differ, say in their date, are looked up apart.
    """
    r = rates.withColumn("project_id", F.col("project_id").try_cast("bigint"))
    c = costs.select("session_id", "expenditure_item_id", "project_id", "task_id", "incurred_by_person_id",
                     "job_id", "expenditure_item_date", "wip_category").distinct()
    c = c.withColumn("_copy", F.sha2(F.to_json(F.struct(*c.columns)), 256))
    key = ["session_id", "project_id", "task_id"]
    item = ["session_id", "_copy"]
    value = F.coalesce(F.col("rate"), F.col("markup_percentage") * F.col("raw_cost_rate"))
    no_person = F.lit(-999).cast("bigint")

    periods = r.select(*key, "incurred_by_person_id", "start_date_active", "end_date_active", "attribute_number1")
    active = (c.join(periods, [*key, "incurred_by_person_id"])
              .filter(F.col("expenditure_item_date").between(F.col("start_date_active"), F.col("end_date_active")))
              .groupBy(*item).agg(F.count(F.lit(1)).alias("_n1"), F.max("attribute_number1").alias("attr1")))
    by_job_key = r.drop("job_id").withColumnRenamed("person_job_id", "job_id")
    jobs = _keyed(by_job_key, [*key, "job_id"], "attribute_number2", "attr2")
    c2 = (c.join(active, item, "left")
          .join(jobs.withColumnRenamed("_n", "_n2"), [*key, "job_id"], "left")
          .withColumn("attr1", F.when(F.col("_n1") == 1, F.col("attr1")))
          .withColumn("attr2", F.when(F.col("_n2") == 1, F.col("attr2"))))
    labor = F.col("wip_category") == labor_category
    c2 = c2.withColumn("schedule_rule", F.when(labor & F.col("attr1").isNotNull(), F.lit("person"))
                       .when(labor & F.col("attr2").isNotNull(), F.lit("job"))
                       .when(~labor, F.lit("other")))
    by_person = c2.filter(F.col("schedule_rule") == "person").join(
        _keyed(r.withColumnRenamed("rate_schedule_id", "attr1"), [*key, "attr1", "incurred_by_person_id"],
               value, "_v"), [*key, "attr1", "incurred_by_person_id"])
    by_job = c2.filter(F.col("schedule_rule") == "job").join(
        _keyed(by_job_key.withColumnRenamed("rate_schedule_id", "attr2"), [*key, "attr2", "job_id"], value, "_v"),
        [*key, "attr2", "job_id"])
    third = r.filter(F.col("rate_schedule_id") == F.col("attribute_number3")).withColumn(
        "_pk", F.coalesce(F.col("incurred_by_person_id"), no_person))
    by_other = c2.filter(F.col("schedule_rule") == "other").withColumn(
        "_pk", F.coalesce(F.col("incurred_by_person_id"), no_person)).join(
        _keyed(third, [*key, "_pk"], value, "_v"), [*key, "_pk"])
    matches = (by_person.select(*item, "_n", "_v").unionByName(by_job.select(*item, "_n", "_v"))
               .unionByName(by_other.select(*item, "_n", "_v")))
    resolved = matches.filter(F.col("_n") == 1).select(*item, F.col("_v").alias("bill_rate"))
    return (c2.join(resolved, item, "left")
            .select("session_id", "expenditure_item_id", "wip_category", "schedule_rule", F.col("bill_rate").cast(MONEY).alias("bill_rate")))


def net_event_deltas(deltas: DataFrame, events: DataFrame) -> DataFrame:
    """Net new write-downs against existing open events instead of adding a second event.

    Deltas are summed per (session, project, contract, category, task). Where
    a posted event in that key is still open, it is updated (lowest event id)
    to −(delta − already invoiced), the already invoiced part being the
    negated total of the key's fully invoiced events; otherwise a new event of
    −delta is inserted.
    """
    key = ["session_id", "project_number", "contract_number", "wip_category", "task_number"]
    d = deltas.groupBy(*key).agg(F.sum("delta").alias("delta"))
    status = F.coalesce(F.col("invoicedstatus"), F.lit("Uninvoiced"))
    open_ev = (events.filter((status != "Fully Invoiced") & F.col("event_id").isNotNull())
               .groupBy(*key).agg(F.min("event_id").alias("event_id")))
    invoiced = (events.filter(status == "Fully Invoiced").groupBy(*key)
                .agg(F.sum(-F.coalesce(F.col("bill_trns_amount"), F.lit(0))).alias("invoiced")))
    j = d.join(open_ev, key, "left").join(invoiced, key, "left")
    found = F.col("event_id").isNotNull()
    amount = F.when(found, -(F.col("delta") - F.coalesce(F.col("invoiced"), F.lit(0)))).otherwise(-F.col("delta"))
    return j.select(*key, F.when(found, F.lit("UPDATE")).otherwise(F.lit("INSERT")).alias("action"), "event_id",
                    F.col("delta").cast(MONEY).alias("delta"), F.round(amount, 2).cast(MONEY).alias("bill_trns_amount"))
