"""Repricing of selected cost rows, rate backfill and request checks.

A repricing request selects items of one session (optionally of one
project) and either cuts the rate by a percentage, prorates the selection to
a target amount, or marks it non-billable. Requests are applied together in
one join: costs are joined once to the selected items, per-request totals
come from a partial aggregate, and the request-level verdicts are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wipledger.config import checkpoint
from wipledger.functions.money import money, round_money
from wipledger.functions.selection import selection_tokens
from wipledger.functions.text import strip_leading_colons
from wipledger.operators.selection import explode_selections
from wipledger.schema import MONEY, SUCCESS_STATUSES

REQUEST_ATTRS = ["req_project", "adj_pct", "adj_amt", "sel_amt", "req_billable", "justification", "req_hold"]


def repricing_kind(requests: DataFrame) -> Column:
    """'percent' for a non-zero percentage, else 'nonbillable' for billable 'N', else 'amount'."""
    return (F.when(F.col("adj_pct").isNotNull() & (F.col("adj_pct") != 0), F.lit("percent"))
            .when(F.col("req_billable") == "N", F.lit("nonbillable"))
            .otherwise(F.lit("amount")))


def legacy_kind(requests: DataFrame) -> Column:
    """Older rule: 'percent' for a non-zero percentage, else 'reduction' when an amount is given."""
    return (F.when(F.col("adj_pct").isNotNull() & (F.col("adj_pct") != 0), F.lit("percent"))
            .when(F.col("adj_amt").isNotNull(), F.lit("reduction")))


def _requests(requests: DataFrame, kind, keep: tuple[str, ...] = ()) -> DataFrame:
    r = requests.select(
        "request_id", "session_id", F.col("project_number").alias("req_project"), "item_list", "adj_pct",
        "adj_amt", "sel_amt", F.col("billable_flag").alias("req_billable"), "justification",
        F.col("bill_hold_flag").alias("req_hold"), *keep)
    return r.withColumn("kind", kind(r))


def conflicting_requests(tokens: DataFrame) -> DataFrame:
    """Requests naming an item that another request of the same session also names.

    Tokens are distinct per (request, item), so a plain row count per item
    counts its requests; no distinct-count shuffle is needed.
    """
    shared = (tokens.groupBy("session_id", "expenditure_item_id")
              .agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    return tokens.join(shared, ["session_id", "expenditure_item_id"], "left_semi").select("request_id").distinct()


def _flag_conflicts(tokens: DataFrame) -> DataFrame:
    """Selected items with ``conflict`` set on every token of a request that shares an item with another request.

    The result is checkpointed to the shared folder: every later branch of the
    plan reads it back instead of re-parsing the selections.
    """
    shared = (tokens.groupBy("session_id", "expenditure_item_id")
              .agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    hit = tokens.join(shared, ["session_id", "expenditure_item_id"], "left_semi").select("request_id").distinct()
    return checkpoint(tokens.join(hit.withColumn("conflict", F.lit(True)), "request_id", "left")
                      .withColumn("conflict", F.coalesce(F.col("conflict"), F.lit(False))))


def _match(costs: DataFrame, tokens: DataFrame, how: str) -> DataFrame:
    t = tokens.select(F.col("session_id").alias("_s"), F.col("expenditure_item_id").alias("_i"),
                      *[c for c in tokens.columns if c not in ("session_id", "expenditure_item_id")])
    cond = ((costs.session_id == t._s) & (costs.expenditure_item_id == t._i)
            & (t.req_project.isNull() | (costs.project_number == t.req_project)))
    # An inner join could broadcast the costs, whose few columns here seem small to Spark.
    return costs.join(t if how == "left" else t.hint("merge"), cond, how).drop("_s", "_i")


def _request_totals(matched: DataFrame) -> DataFrame:
    """Per request: matched rows, rows with zero or NULL quantity, and the selection's agreed amount."""
    return (matched.filter(F.col("request_id").isNotNull())
            .groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("matched_rows"),
                 F.sum(F.when(F.coalesce(F.col("quantity"), F.lit(0)) == 0, 1).otherwise(0)).alias("zero_qty_rows"),
                 F.sum("project_bill_rate_amt").alias("selection_amt")))


def _effective_sel_amt() -> Column:
    return F.coalesce(F.col("sel_amt"), F.col("selection_amt"))


def _plan(costs: DataFrame, requests: DataFrame, kind, divides: tuple[str, ...], prorated: tuple[str, ...]):
    """Accepted requests, and the selected items that no other request of the session names.

    A request is rejected when one of its items is named by another request of
    the session, when a request of a kind in ``divides`` matches a row with zero
    or NULL quantity, or when a request of a kind in ``prorated`` has a zero or
    NULL selection amount.
    """
    reqs = _requests(requests, kind)
    tokens = _flag_conflicts(explode_selections(reqs, ["req_project"]))
    clean_tokens = tokens.filter(~F.col("conflict")).select("session_id", "expenditure_item_id", "request_id", "req_project")
    totals = _request_totals(_match(costs.select("session_id", "expenditure_item_id", "project_number", "quantity",
                                                 "project_bill_rate_amt"), clean_tokens, "inner"))
    conflicts = tokens.filter("conflict").select("request_id", "conflict").distinct()
    verdict = reqs.join(conflicts, "request_id", "left").join(totals, "request_id", "left")
    rejected = (F.coalesce(F.col("conflict"), F.lit(False))
                | (F.col("kind").isin(*divides) & (F.coalesce(F.col("zero_qty_rows"), F.lit(0)) > 0))
                | (F.col("kind").isin(*prorated) & F.coalesce(_effective_sel_amt() == 0, F.lit(True))))
    accepted = verdict.filter(~rejected & F.col("kind").isNotNull())
    return clean_tokens, accepted


def reprice(costs: DataFrame, requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply percent, target-amount and non-billable requests; hold unselected items for 'BO'.

    Percent: realized rate = project rate × (1 − pct/100), realized amount =
    quantity × realized rate. Target amount: realized amount = old agreed
    amount × adj_amt / sel_amt (sel_amt NULL: the selection's agreed total),
    realized rate = realized amount / quantity. Non-billable zeroes the three
    rates and leaves amounts and hold. All set the billable flag (request
    value, else the old one) and the comment (justification without leading
    colons); all but non-billable also set the agreed amount to quantity ×
    project rate and the hold flag (the request's, NULL for 'BO' or none). 'BO'
    puts a one-time hold ('O') on the session's other items of the request's
    project. Requests that :func:`validate_requests` rejects change nothing.
    Nothing is rounded. Returns every costs row, with the applied
    ``request_id`` and the request's columns named in ``keep`` (NULL when none).
    """
    accepted = request_verdicts(costs, requests, keep).filter("status = 'ok'").select(
        "request_id", "session_id", "item_list", "kind", "adj_pct", "adj_amt", _effective_sel_amt().alias("_sel"),
        "req_billable", "justification", "req_hold", "req_project", *keep)
    # An accepted request shares no item with another one, so a costs row meets one of them at most.
    tokens = explode_selections(accepted, [c for c in accepted.columns if c not in ("request_id", "session_id", "item_list")])
    rows = _match(costs, tokens.drop("form"), "left")
    k = F.col("kind")
    q, prate, pamt = F.col("quantity"), F.col("project_bill_rate_attr"), F.col("project_bill_rate_amt")
    pct_rate = prate * (F.lit(100) - F.col("adj_pct")) / F.lit(100)
    tgt_amt = F.try_divide(pamt * F.col("adj_amt"), F.col("_sel"))
    tgt_rate = F.try_divide(pamt * F.col("adj_amt"), F.col("_sel") * q)
    priced = k.isin("percent", "amount")
    zero = F.lit(0).cast(MONEY)
    out = rows.withColumns({
        "realized_bill_rate_attr": money(F.when(k == "percent", pct_rate).when(k == "amount", tgt_rate)
                                         .when(k == "nonbillable", zero).otherwise(F.col("realized_bill_rate_attr"))),
        "realized_bill_rate_amt": money(F.when(k == "percent", q * pct_rate).when(k == "amount", tgt_amt)
                                        .otherwise(F.col("realized_bill_rate_amt"))),
        "standard_bill_rate_attr": F.when(k == "nonbillable", zero).otherwise(F.col("standard_bill_rate_attr")),
        "project_bill_rate_attr": F.when(k == "nonbillable", zero).otherwise(prate),
        "project_bill_rate_amt": money(F.when(priced, q * prate).otherwise(pamt)),
        "billable_flag": F.when(k.isNotNull(), F.coalesce(F.col("req_billable"), F.col("billable_flag")))
                          .otherwise(F.col("billable_flag")),
        "internal_comment": F.when(k.isNotNull(), strip_leading_colons("justification"))
                             .otherwise(F.col("internal_comment")),
        "bill_hold_flag": F.when(priced, F.when(F.col("req_hold") != "BO", F.col("req_hold")))
                           .otherwise(F.col("bill_hold_flag")),
    })
    return hold_unselected(out, accepted).drop("kind", "adj_pct", "adj_amt", "_sel", "req_billable", "justification",
                                               "req_hold", "req_project")


def hold_unselected(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """For each accepted 'BO' request, hold ('O') the session's items of its project that it did not select.

    A row is held when its (session, project) has more 'BO' requests than the
    one (if any) that selected it; this avoids pairing rows with requests.
    """
    bo = accepted.filter((F.col("req_hold") == "BO") & F.col("req_project").isNotNull())
    per_project = (bo.groupBy("session_id", F.col("req_project").alias("project_number"))
                   .agg(F.count(F.lit(1)).alias("_bo_requests")))
    own = F.when((F.col("req_hold") == "BO") & F.col("req_project").isNotNull(), 1).otherwise(0)
    held = rows.join(per_project, ["session_id", "project_number"], "left")
    return (held.withColumn("bill_hold_flag",
                            F.when(F.col("expenditure_item_id").isNotNull()
                                   & (F.coalesce(F.col("_bo_requests"), F.lit(0)) > own), F.lit("O"))
                            .otherwise(F.col("bill_hold_flag")))
            .drop("_bo_requests"))


def legacy_reprice(costs: DataFrame, requests: DataFrame) -> DataFrame:
    """Older rule where the amount is the reduction to spread over the selection.

    Percent as in :func:`reprice`; otherwise realized amount = agreed amount ×
    (1 − adj_amt / sel_amt) and realized rate = realized amount / quantity.
    Only realized rate and amount change. Nothing is rounded.
    """
    tokens, accepted = _plan(costs, requests, legacy_kind, ("percent", "reduction"), ("reduction",))
    acc = accepted.select("request_id", "kind", "adj_pct", "adj_amt", F.col("sel_amt").alias("_sel"),
                          "selection_amt")
    # Most costs rows have no request. Joined by request, they would all meet in one task.
    rows = _match(costs, tokens.join(acc, "request_id"), "left").drop("req_project")
    k = F.col("kind")
    q, prate, pamt = F.col("quantity"), F.col("project_bill_rate_attr"), F.col("project_bill_rate_amt")
    sel = F.coalesce(F.col("_sel"), F.col("selection_amt"))
    pct_rate = prate * (F.lit(100) - F.col("adj_pct")) / F.lit(100)
    red_amt = F.try_divide(pamt * (sel - F.col("adj_amt")), sel)
    red_rate = F.try_divide(pamt * (sel - F.col("adj_amt")), sel * q)
    return rows.withColumns({
        "realized_bill_rate_attr": money(F.when(k == "percent", pct_rate).when(k == "reduction", red_rate)
                                         .otherwise(F.col("realized_bill_rate_attr"))),
        "realized_bill_rate_amt": money(F.when(k == "percent", q * pct_rate).when(k == "reduction", red_amt)
                                        .otherwise(F.col("realized_bill_rate_amt"))),
    }).drop("kind", "adj_pct", "adj_amt", "_sel", "selection_amt")


def request_verdicts(costs: DataFrame, requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each repricing request with its kind, the totals of its selection and a ``status``.

    The status is the first that applies: 'no selection', 'unknown item' (a
    selected id matches no row), 'conflict' (an item also named by another
    request of the session), 'zero quantity' (percent or amount request
    matching a zero or NULL quantity), 'zero selection amount' (amount request
    whose sel_amt, or the matched agreed total when NULL, is zero or NULL),
    else 'ok'.
    """
    toks = selection_tokens()
    reqs = _requests(requests, repricing_kind, keep).withColumn(
        "selected_items", F.when(toks.isNull(), F.lit(0)).otherwise(F.size(toks)))
    tokens = explode_selections(reqs, ["req_project"])
    matched = _match(costs.select("session_id", "expenditure_item_id", "project_number", "quantity",
                                  "project_bill_rate_amt"), tokens, "inner")
    per_req = (matched.groupBy("request_id")
               .agg(F.count(F.lit(1)).alias("matched_rows"),
                    F.count_distinct("expenditure_item_id").alias("matched_items"),
                    F.sum(F.when(F.coalesce(F.col("quantity"), F.lit(0)) == 0, 1).otherwise(0)).alias("zero_qty_rows"),
                    F.sum("project_bill_rate_amt").alias("selection_amt")))
    conflicts = conflicting_requests(tokens).withColumn("conflict", F.lit(True))
    v = reqs.join(per_req, "request_id", "left").join(conflicts, "request_id", "left")
    k = F.col("kind")
    return v.withColumn("status", (
        F.when(F.col("selected_items") == 0, "no selection")
        .when(F.coalesce(F.col("matched_items"), F.lit(0)) < F.col("selected_items"), "unknown item")
        .when(F.col("conflict"), "conflict")
        .when(k.isin("percent", "amount") & (F.col("zero_qty_rows") > 0), "zero quantity")
        .when((k == "amount") & F.coalesce(_effective_sel_amt() == 0, F.lit(True)), "zero selection amount")
        .otherwise("ok")))


def validate_requests(costs: DataFrame, requests: DataFrame) -> DataFrame:
    """The first reason each repricing request would be rejected, or 'ok'; see :func:`request_verdicts`."""
    return request_verdicts(costs, requests).select(
        "request_id", "session_id", F.col("selected_items").cast("bigint"),
        F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint").alias("matched_rows"), "status")


def _unrated() -> Column:
    """Standard or project rate missing or zero."""
    return ((F.coalesce(F.col("standard_bill_rate_attr"), F.lit(0)) == 0)
            | (F.coalesce(F.col("project_bill_rate_attr"), F.lit(0)) == 0))


def unrated_items(costs: DataFrame) -> DataFrame:
    """Distinct (session, project, item) whose standard or project rate is NULL or zero."""
    return (costs.filter(F.col("expenditure_item_id").isNotNull() & _unrated())
            .select("session_id", "project_id", "expenditure_item_id").distinct())


def apply_rates(costs: DataFrame, rates: DataFrame) -> DataFrame:
    """All costs rows, the unrated ones with rates from the session's rate lookups.

    Exactly one distinct matching rate row gives the standard and agreement
    rates (NULL as 0); none or several give 0 and 0. The project and realized
    rates take the agreement rate; each amount is rate × the row's own
    quantity, rounded half away from zero to cents. ``match_count`` counts the
    rate rows of unrated rows and is NULL on all others.
    """
    lookups = (rates.distinct()
               .groupBy("session_id", "expenditure_item_id")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.max(F.struct("standard_rate", "agreement_rate")).alias("_r")))
    j = costs.join(lookups, ["session_id", "expenditure_item_id"], "left")
    one, q, zero = F.col("_n") == 1, F.col("quantity"), F.lit(0).cast(MONEY)
    std = F.when(one, F.coalesce(F.col("_r.standard_rate"), zero)).otherwise(zero)
    agr = F.when(one, F.coalesce(F.col("_r.agreement_rate"), zero)).otherwise(zero)
    new = {"standard_bill_rate_attr": money(std), "project_bill_rate_attr": money(agr), "realized_bill_rate_attr": money(agr),
           "standard_bill_rate_amt": round_money(std * q), "project_bill_rate_amt": round_money(agr * q),
           "realized_bill_rate_amt": round_money(agr * q),
           "match_count": F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")}
    old = {c: F.col(c) if c in costs.columns else F.lit(None) for c in new}
    return j.withColumns({c: F.when(_unrated(), v).otherwise(old[c]) for c, v in new.items()}).drop("_n", "_r")


def backfill_rates(costs: DataFrame, rates: DataFrame) -> DataFrame:
    """The unrated rows only, with their new rates; see :func:`apply_rates`."""
    return apply_rates(costs.filter(_unrated()), rates)


def tag_to_event(costs: DataFrame, events: DataFrame, tag_requests: DataFrame) -> DataFrame:
    """Prorate selected items to a posted event's amount and tag them with the event.

    ``tag_requests`` holds request_id, session_id, project_number, item_list,
    event_num and sel_amt. The event must be the only one of the session
    with that number; otherwise the request changes nothing. The selection
    is then repriced as a target-amount request (billable 'Y', comment and
    hold cleared) with the event's amount as target, and each selected row's
    event_attr becomes 'contract-line-number' of the event.
    """
    unique = (events.filter(F.col("event_num").isNotNull())
              .groupBy("session_id", "event_num")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.max(F.struct("contract_number", "contract_line_number", "bill_trns_amount")).alias("_e"))
              .filter("_n = 1").drop("_n"))
    matched = tag_requests.join(unique, ["session_id", "event_num"], "inner")
    tag = F.concat_ws("-", F.col("_e.contract_number"), F.col("_e.contract_line_number"), F.col("event_num").cast("string"))
    as_repricing = checkpoint(matched.select(
        "request_id", "session_id", "project_number", "item_list", F.lit(None).cast(MONEY).alias("adj_pct"),
        F.col("_e.bill_trns_amount").cast(MONEY).alias("adj_amt"), F.col("sel_amt").cast(MONEY).alias("sel_amt"),
        F.lit("Y").alias("billable_flag"), F.lit(None).cast("string").alias("justification"),
        F.lit(None).cast("string").alias("bill_hold_flag"), tag.alias("_tag")))
    repriced = reprice(costs, as_repricing, ("_tag",))
    return repriced.withColumn("event_attr", F.coalesce(F.col("_tag"), F.col("event_attr"))).drop("_tag")


def accepted_backfill(costs: DataFrame, rates: DataFrame, outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """All costs rows, with rates filled in only for items whose rates update was accepted (status 200 or 201).

    ``outbox`` holds the rates-only requests sent for the unrated items
    (:func:`wipledger.operators.outbox.rates_only_requests`), keyed by session
    and item. Every row of an accepted item gets its own amounts.
    """
    ok = (outbox.join(responses.filter(F.col("status").isin(*SUCCESS_STATUSES)).select("request_key"),
                      "request_key", "left_semi")
          .select("session_id", F.regexp_extract("resource", r"projectCosts/(\d+)", 1).cast("bigint")
                  .alias("expenditure_item_id")).distinct().withColumn("_ok", F.lit(True)))
    key = ["session_id", "expenditure_item_id"]
    marked = costs.join(ok, key, "left")
    filled = apply_rates(marked.filter("_ok"), rates).drop("match_count")
    return marked.filter("_ok is null").unionByName(filled).drop("_ok")
