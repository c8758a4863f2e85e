"""Upkeep operators: typed loads with rejects, gated rate backfill, purges, audited upserts and the catalogue."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from wipledger.operators import maintenance as M, outbox as O, pricing as P
from wipledger.sources.uploads import load_with_rejects


def test_load_with_rejects_routes_bad_rows(spark):
    raw = spark.createDataFrame([("1", " 2024-01-31 ", "5.5", "ok"), ("x", "2024-01-31", "1", "ok"),
                                 ("3", "2024-02-30", "1", "ok"), ("4", "", "", "far too long")],
                                "id string, day string, qty string, note string")
    good, bad = load_with_rejects(raw, "id BIGINT, day DATE, qty DECIMAL(18,6), note STRING",
                                  max_lengths={"note": 5})
    assert [tuple(r) for r in good.collect()] == [(1, __import__("datetime").date(2024, 1, 31), D("5.5"), "ok")]
    assert sorted((r["id"], r["error"]) for r in bad.collect()) == [
        ("3", "bad day"), ("4", "note too long"), ("x", "bad id")]


def test_backfill_applies_only_accepted_items(spark):
    # Item 1 has two unrated rows of different quantity and one that has its rates.
    costs = spark.createDataFrame([(1, 1, D(2), None, None), (1, 1, D(5), D(9), None), (1, 1, D(7), D(9), D(9)), (1, 2, D(3), None, None)],
                                  "session_id bigint, expenditure_item_id bigint, quantity decimal(18,6), "
                                  "standard_bill_rate_attr decimal(18,6), project_bill_rate_attr decimal(18,6)")
    for c in ("realized_bill_rate_attr", "standard_bill_rate_amt", "project_bill_rate_amt", "realized_bill_rate_amt"):
        costs = costs.withColumn(c, F.lit(None).cast("decimal(18,6)"))
    rates = spark.createDataFrame([(1, 1, D(10), D(8)), (1, 2, D(20), D(16))],
                                  "session_id bigint, expenditure_item_id bigint, standard_rate decimal(18,6), "
                                  "agreement_rate decimal(18,6)")
    out = O.rates_only_requests(P.backfill_rates(costs, rates))
    keys = {r["resource"]: r["request_key"] for r in out.collect()}
    made_up = [(keys["projectCosts/1"], 200, "{}"), (keys["projectCosts/2"], 500, "error")]  # invented responses
    resp = spark.createDataFrame(made_up, "request_key string, status int, body string")
    snapshot = P.accepted_backfill(costs, rates, out, resp)
    assert snapshot.columns == costs.columns
    got = {(r["expenditure_item_id"], int(r["quantity"])): r["project_bill_rate_amt"] for r in snapshot.collect()}
    assert got == {(1, 2): D(16), (1, 5): D(40), (1, 7): None, (2, 3): None}


def test_purge_leaves_other_sessions(spark):
    t = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c")], "session_id bigint, v string")
    purged, summary = M.purge_sessions({"t": t}, spark.createDataFrame([(1,), (9,)], "session_id bigint"))
    assert sorted(r["session_id"] for r in purged["t"].collect()) == [2, 3]
    assert [tuple(r) for r in summary.collect()] == [("t", 4, 2, 2)]


def test_upsert_stamps_audit_columns(spark):
    cur = spark.createDataFrame([(1, "old", "u0", "2020-01-01 00:00:00", "u0", "2020-01-01 00:00:00"),
                                 (2, "keep", "u0", "2020-01-01 00:00:00", "u0", "2020-01-01 00:00:00")],
                                "id bigint, name string, created_by string, creation_date string, "
                                "last_updated_by string, last_update_date string") \
        .withColumn("creation_date", F.col("creation_date").cast("timestamp")) \
        .withColumn("last_update_date", F.col("last_update_date").cast("timestamp"))
    changes = spark.createDataFrame([(1, "new"), (3, "added")], "id bigint, name string")
    rows = {r["id"]: r for r in M.upsert_with_audit(cur, changes, ["id"], "me", "2026-01-01 00:00:00").collect()}
    assert (rows[1]["name"], rows[1]["created_by"], rows[1]["last_updated_by"]) == ("new", "u0", "me")
    assert (rows[2]["name"], rows[2]["last_updated_by"]) == ("keep", "u0")
    assert (rows[3]["created_by"], rows[3]["last_updated_by"]) == ("me", "me")


def test_catalogue_merge_is_insert_only_and_null_safe(spark):
    cur = spark.createDataFrame([("P1", None, None)], "project_number string, task_number string, "
                                                      "first_loaded timestamp")
    inc = spark.createDataFrame([("P1", None), ("P1", "1"), ("P1", "1"), (None, "2")],
                                "project_number string, task_number string").withColumn(
        "received_ts", F.current_timestamp())
    merged = M.merge_project_tasks(cur, inc)
    assert sorted((r["project_number"], r["task_number"] or "") for r in merged.collect()) == [("P1", ""), ("P1", "1")]
