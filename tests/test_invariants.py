"""Properties that hold for any input: prorating hits its target, other sessions stay untouched,
full splits net to zero, and replacing sessions twice changes nothing more."""

from __future__ import annotations

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from wipledger.operators import ledger as G, pricing as P
from wipledger.sources.sinks import replace_sessions

REQ = ("request_id bigint, session_id bigint, project_number string, item_list string, adj_pct decimal(18,6), "
       "adj_amt decimal(18,6), sel_amt decimal(18,6), billable_flag string, justification string, "
       "bill_hold_flag string")
COSTS = ("session_id bigint, expenditure_item_id bigint, project_number string, task_number string, "
         "quantity decimal(18,6), project_bill_rate_attr decimal(18,6), project_bill_rate_amt decimal(18,6), "
         "realized_bill_rate_attr decimal(18,6), realized_bill_rate_amt decimal(18,6), "
         "standard_bill_rate_attr decimal(18,6), billable_flag string, bill_hold_flag string, "
         "internal_comment string")

money = st.decimals(min_value=D("0.5"), max_value=D("500"), places=2)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def costs_of(spark, items, session=1):
    rows = [(session, i + 1, "P1", "T1", q, r, q * r, r, q * r, r, "Y", "N", None) for i, (q, r) in enumerate(items)]
    return spark.createDataFrame(rows, COSTS)


@SLOW
@given(items=st.lists(st.tuples(money, money), min_size=1, max_size=6), target=money)
def test_prorating_totals_the_target(spark, items, target):
    costs = costs_of(spark, items).unionByName(costs_of(spark, items, session=2))
    sel = "-" + "-".join(str(i + 1) for i in range(len(items))) + "-"
    out = P.reprice(costs, spark.createDataFrame([(1, 1, None, sel, None, target, None, None, None, None)], REQ))
    total = out.filter("session_id = 1").agg(F.sum("realized_bill_rate_amt")).first()[0]
    assert abs(total - target) <= D("0.000001") * len(items)
    other = out.filter("session_id = 2").select(*costs.columns).exceptAll(costs.filter("session_id = 2"))
    assert other.count() == 0


@SLOW
@given(items=st.lists(st.tuples(money, money), min_size=1, max_size=4),
       shares=st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=4))
def test_full_multi_split_nets_to_zero(spark, items, shares):
    pct = [D(s) for s in shares]
    pct[-1] += D(100) - sum(pct)
    costs = costs_of(spark, items)
    for c in G.COPIED + ["orig_transaction_reference", "bu_name"]:
        costs = costs.withColumn(c, F.lit(None).cast("string"))
    costs = costs.withColumn("document_id", F.lit(None).cast("bigint")) \
        .withColumn("transaction_source_id", F.lit(None).cast("bigint"))
    splits = spark.createDataFrame([(1, f"D{i}", "T1", None, p, "MULTI_SPLIT_TRANS") for i, p in enumerate(pct)],
                                   "session_id bigint, project_number string, task_number string, "
                                   "quantity decimal(18,6), percentage decimal(18,6), action string")
    sel = "-" + "-".join(str(i + 1) for i in range(len(items))) + "-"
    req = spark.createDataFrame([(1, 1, None, sel, None, None, None, None, "move", None)], REQ)
    txns = G.split_transfer(costs, req, splits)
    per = txns.groupBy("expenditure_item_id").agg(F.sum("quantity").alias("q")).collect()
    assert all(abs(r["q"]) <= D("0.000001") * len(pct) for r in per)


@SLOW
@given(keep=st.lists(st.integers(min_value=1, max_value=4), min_size=1, max_size=8),
       fresh=st.lists(st.integers(min_value=1, max_value=4), max_size=8))
def test_replacing_sessions_is_idempotent(spark, keep, fresh):
    current = spark.createDataFrame([(s, f"old{i}") for i, s in enumerate(keep)], "session_id bigint, v string")
    new = spark.createDataFrame([(s, f"new{i}") for i, s in enumerate(fresh)], "session_id bigint, v string")
    sessions = spark.createDataFrame([(1,), (2,)], "session_id bigint")
    once = replace_sessions(current, new.filter("session_id in (1, 2)"), sessions)
    twice = replace_sessions(once, new.filter("session_id in (1, 2)"), sessions)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(once.filter("session_id > 2").collect()) == sorted(current.filter("session_id > 2").collect())
