"""Reconciling outgoing calls with the billing service's replies: posted events, posting status, follow-up calls, routing.

Replies are rows ``(reply_id, request_id, step, call_no, status, received_ts,
body)``. ``step`` is 'event' for creating or updating an event, 'attributes'
for the patch that follows a creation, and 'run' for the invoice run. Status
200 or 201 means success; a call without a reply counts as failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wipledger.operators.ledger import number_rows
from wipledger.operators.outbox import EVENT_FIELDS, request_key
from wipledger.schema import BILLING_GROUP, SUCCESS_STATUSES

EVENT_REPLY_SCHEMA = "EventId BIGINT, EventNumber BIGINT"
EVENT_KEY = ["session_id", "project_number", "contract_number", "contract_line_number", "wip_category",
             "task_number", "exp_bu_id", "exp_org_id", "dept_name"]
# What answered_calls adds to the requests.
REPLY_COLUMNS = ["call_no", "accepted", "status", "body", "patch_status", "posted", "new_event_id", "new_event_num"]


def number_calls(event_reqs: DataFrame) -> DataFrame:
    """Add ``call_no``: each invoice request's event calls numbered from 1, creations before updates.

    Within each kind, calls follow the event id and then the billing group.
    Numbers come from one global order, so a request with very many events is
    numbered by many tasks.
    """
    order = ["request_id", "_update", "event_id", *[c for c in EVENT_KEY if c != "session_id"], "amount", "request_key"]
    numbered = number_rows(event_reqs.withColumn("_update", F.col("method") != "POST"), order).drop("_update")
    first = numbered.groupBy("request_id").agg(F.min("n").alias("_first"))
    return (numbered.join(first, "request_id")
            .withColumn("call_no", F.col("n") - F.col("_first") + 1).drop("n", "_first"))


def counted_replies(replies: DataFrame) -> DataFrame:
    """One reply per call: an accepted one if there is any, else the latest.

    A call that failed and was answered again later thus succeeded, and
    re-delivered replies change nothing.
    """
    order = F.struct(F.coalesce(F.col("status").isin(*SUCCESS_STATUSES), F.lit(False)).alias("accepted"),
                     "received_ts", "reply_id", "status", "body")
    return (replies.groupBy("request_id", "step", "call_no").agg(F.max(order).alias("_r"))
            .select("request_id", "step", "call_no", "_r.accepted", "_r.status", "_r.body"))


def answered_calls(calls: DataFrame, replies: DataFrame) -> DataFrame:
    """Event calls with the status and body of their reply, and the event id and number that are theirs.

    ``posted`` tells whether the event is in the ERP as it should be: its call
    succeeded and, for a creation, the attributes patch after it too.
    """
    counted = counted_replies(replies)
    own = counted.filter("step = 'event'").select("request_id", "call_no", "accepted", "status", "body")
    patch = counted.filter("step = 'attributes'").select(
        "request_id", "call_no", F.col("accepted").alias("_patched"), F.col("status").alias("patch_status"))
    j = calls.join(own, ["request_id", "call_no"], "left").join(patch, ["request_id", "call_no"], "left")
    accepted, created = F.coalesce(F.col("accepted"), F.lit(False)), F.col("method") == "POST"
    made = F.when(accepted & created, F.from_json("body", EVENT_REPLY_SCHEMA))
    return (j.withColumn("_made", made).withColumns({
        "accepted": accepted,
        "posted": accepted & (~created | F.coalesce(F.col("_patched"), F.lit(False))),
        "new_event_id": F.when(created, F.col("_made.EventId")).otherwise(F.col("event_id")),
        "new_event_num": F.when(created, F.col("_made.EventNumber")).otherwise(F.col("event_num"))})
        .drop("_made", "_patched"))


def posting_status(answered: DataFrame) -> DataFrame:
    """Per invoice request: how its event calls went, the first failure, an overall flag and a message.

    A call without a reply failed if it is the first to fail, and otherwise was
    skipped. The first failure comes from a grouped minimum (partial
    aggregation, no window), so one very large request never sorts in one task.
    """
    failure = F.when(~F.col("accepted"), F.struct("call_no", "request_key", "status", "body"))
    agg = answered.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("accepted"), 1)).alias("succeeded"),
        F.count(F.when(~F.col("accepted") & F.col("status").isNotNull(), 1)).alias("_refused"),
        F.min(failure).alias("_f"), F.count(F.when(~F.col("posted"), 1)).alias("_open"))
    ok = F.col("_f").isNull()
    failed = F.col("_refused") + F.when(~ok & F.col("_f.status").isNull(), 1).otherwise(0)
    message = (F.when(F.col("_open") == 0, F.lit("All requests succeeded"))
               .when(ok, F.lit("All events are accepted, but not all attributes are set"))
               .otherwise(F.concat(F.lit("Call "), F.col("_f.call_no").cast("string"), F.lit(" failed with status "),
                                   F.coalesce(F.col("_f.status").cast("string"), F.lit("none")), F.lit(": "),
                                   F.coalesce(F.col("_f.body"), F.lit("no reply")))))
    return agg.select("request_id", "requests", "succeeded", failed.alias("failed"),
                      (F.col("requests") - F.col("succeeded") - failed).alias("skipped"),
                      F.col("_f.request_key").alias("first_failure"), F.col("_f.call_no").alias("failed_call"),
                      F.when(F.col("_open") == 0, F.lit("Y")).otherwise(F.lit("N")).alias("posted"),
                      message.alias("message"))


def event_attribute_requests(answered: DataFrame) -> DataFrame:
    """After each accepted creation, a PATCH of category, revenue office and organization on the new event."""
    body = F.to_json(F.struct(F.col("wip_category").alias("WipCategory"),
                              F.col("exp_bu_id").alias("RevenueOffice"), F.col("exp_org_id").alias("Organization")))
    rows = answered.filter((F.col("method") == "POST") & F.col("new_event_id").isNotNull()).select(
        "request_id", "session_id", F.col("new_event_id").alias("event_id"), "wip_category", "exp_bu_id", "exp_org_id",
        F.col("patch_status").alias("status"))
    return rows.select("*", request_key("event_attributes", "request_id", "event_id").alias("request_key"),
                       F.lit(1).alias("step"), F.lit("PATCH").alias("method"),
                       F.concat(F.lit("billingEvents/"), F.col("event_id").cast("string"),
                                F.lit("/child/eventDFF")).alias("resource"), body.alias("body"))


def apply_event_replies(events: DataFrame, answered: DataFrame) -> DataFrame:
    """Mark posted local events with fusion_flag 'Y' and their new id and number.

    A created event is matched to local events on the full billing-group key
    (NULLs equal) and amount. Events that agree in all of it each take an id of
    their own, those of the latest request first.
    """
    made = answered.filter((F.col("method") == "POST") & F.col("posted") & F.col("new_event_id").isNotNull()).select(
        *EVENT_KEY, "amount", "request_id", "new_event_id", "new_event_num")
    latest = Window.partitionBy(*EVENT_KEY, "amount").orderBy(F.desc("request_id"), "new_event_id")
    ids = made.withColumn("_nth", F.row_number().over(latest))
    siblings = Window.partitionBy(*EVENT_KEY, "bill_trns_amount", "fusion_flag").orderBy(
        *[c for c in EVENT_FIELDS if c in events.columns], "fusion_flag")
    local = events.withColumn("_place", F.row_number().over(siblings))
    ev = local.join(ids, [local[k].eqNullSafe(ids[k]) for k in EVENT_KEY]
                    + [local["bill_trns_amount"].eqNullSafe(ids["amount"]), local["_place"] == ids["_nth"],
                       local["fusion_flag"] == "N"], "left")
    hit = F.col("new_event_id").isNotNull()
    new = {"fusion_flag": F.when(hit, F.lit("Y")).otherwise(local["fusion_flag"]),
           "event_id": F.when(hit, F.col("new_event_id")).otherwise(local["event_id"]),
           "event_num": F.when(hit, F.col("new_event_num")).otherwise(local["event_num"])}
    return ev.select(*[new[c].alias(c) if c in new else local[c] for c in events.columns])


def retag_costs(costs: DataFrame, answered: DataFrame) -> DataFrame:
    """Costs already tagged to an event get 'contract - number' of the posted event of their billing group.

    All keys of the group must agree, NULLs with NULLs. If several posted
    events fit, the highest request counts, then the highest call; an event
    without a number tags nothing. Costs without a tag stay as they are.
    ``retagged`` tells whether an event fitted.
    """
    posted = answered.filter(F.col("posted") & F.col("new_event_num").isNotNull())
    tags = (posted.groupBy(*EVENT_KEY)
            .agg(F.max_by("new_event_num", F.struct("request_id", "call_no")).alias("_number"))
            .withColumnRenamed("contract_line_number", "contract_line_num"))
    hit = F.col("_number").isNotNull()
    j = costs.join(tags, [costs[k].eqNullSafe(tags[k]) for k in ("session_id", *BILLING_GROUP)]
                   + [costs["event_attr"].isNotNull()], "left")
    tag = F.concat(costs["contract_number"], F.lit(" - "), F.col("_number").cast("string"))
    return j.select(*[F.when(hit, tag).otherwise(costs[c]).alias(c) if c == "event_attr" else costs[c]
                      for c in costs.columns], hit.alias("retagged"))


def route_requests(outbox: DataFrame, organizations: DataFrame, environments: DataFrame, endpoints: DataFrame,
                   tenant: str, environment: str) -> DataFrame:
    """Attach base URL, path and method to each outgoing request.

    The tenant and environment match when the upper-cased stored names equal
    the given ones exactly; enabled flags are ignored. ``route_error`` is set
    when no environment or several match, or the endpoint is unknown. The
    settings tables are a few rows, so the match is broadcast.
    """
    env = (organizations.filter(F.upper("organization_name") == tenant).select("organization_id")
           .join(environments.filter(F.upper("environment_name") == environment), "organization_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.min("base_url").alias("base_url")))
    ep = endpoints.select(F.col("name").alias("endpoint"), F.col("url").alias("path"),
                          F.col("action").alias("endpoint_method"))
    j = outbox.withColumn("_k", F.lit(1)).join(F.broadcast(env.withColumn("_k", F.lit(1))), "_k", "left")
    j = j.join(F.broadcast(ep), "endpoint", "left")
    err = (F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit("no environment"))
           .when(F.col("_n") > 1, F.lit("several environments"))
           .when(F.col("path").isNull(), F.lit("unknown endpoint")))
    return j.withColumn("route_error", err).withColumn(
        "url", F.when(err.isNull(), F.concat(F.col("base_url"), F.col("path"), F.coalesce(F.col("resource"), F.lit("")))))\
        .drop("_n", "_k")
