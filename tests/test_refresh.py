"""Refreshing working sets: refreshed sessions get exactly the reloaded rows, other sessions stay as they were."""

from __future__ import annotations

from pyspark.sql import functions as F

from comparing import rows_of
from wipledger.operators.categories import wip_category_rows
from wipledger.plans.refresh import refresh, refreshed_sessions
from wipledger.sources import loaders as L
from wipledger.sources import reports as R
from wipledger.sources.tables import read_table


def test_refresh_replaces_only_refreshed_sessions(spark, odd_dir):
    current = {t: read_table(spark, odd_dir, t) for t in ("costs", "contracts", "billing_events", "splits", "rates")}
    current["wip_categories"] = wip_category_rows(current["costs"])
    responses = read_table(spark, odd_dir, "report_responses")
    tables, summary = refresh(current, responses)
    sessions = refreshed_sessions(R.decode_reports(responses).filter(F.col("xml").isNotNull()))
    ids = {r["session_id"] for r in sessions.collect()}
    assert ids
    for name in ("costs", "contracts", "billing_events"):
        untouched = current[name].join(sessions, "session_id", "left_anti")
        assert rows_of(tables[name].join(sessions, "session_id", "left_anti")) == rows_of(untouched)
    fresh_costs = L.load_costs(responses).join(sessions, "session_id", "left_semi")
    assert rows_of(tables["costs"].join(sessions, "session_id", "left_semi")) == rows_of(fresh_costs)
    for name in ("splits", "rates"):
        assert tables[name].join(sessions, "session_id", "left_semi").count() == 0
    counts = {r["table_name"]: r["rows"] for r in summary.collect()}
    assert counts["wip_categories"] == counts["costs"]
