"""Ledger rows: transfers against reference SQL (references aside), unique references and netting laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import duck, rows_of, sorted_rows
from wipledger.plans import ledger as J
from wipledger.plans.selection_sql import SELECTION_TOKENS_SQL

TRANSFER_SQL = f"""
WITH tok AS ({SELECTION_TOKENS_SQL}),
m AS (SELECT t.request_id, c.* FROM tok t JOIN adjustment_requests r ON r.request_id = t.request_id
      JOIN costs c ON c.session_id = t.session_id AND c.expenditure_item_id = t.item
       AND (r.project_number IS NULL OR c.project_number = r.project_number))
SELECT session_id, expenditure_item_id, 'reversal' AS kind, project_number, task_number,
       CAST(-quantity AS DECIMAL(18,6)) AS quantity, 'Pending' AS status, CAST(session_id AS VARCHAR) AS batch_name
FROM m
UNION ALL
SELECT m.session_id, m.expenditure_item_id, 'split', s.project_number, s.task_number,
       CAST(COALESCE(s.quantity, m.quantity * s.percentage / 100) AS DECIMAL(18,6)), 'Pending',
       CAST(m.session_id AS VARCHAR)
FROM m JOIN splits s ON s.session_id = m.session_id AND s.action = 'MULTI_SPLIT_TRANS'
"""


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_transfers_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = J.transfer_split_costs(spark, data_dir)
    assert got.select("reference").distinct().count() == got.count()
    bad = got.filter(((F.col("kind") == "split") & ~F.col("reference").rlike(r"^WIP-\d+$"))
                     | ((F.col("kind") == "reversal") & ~F.col("reference").rlike(r"-\d+$")))
    assert bad.count() == 0
    want = duck(data_dir).execute(TRANSFER_SQL).fetchall()
    assert rows_of(got.drop("reference")) == sorted_rows(want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_hours_rows_net_to_zero(spark, request, folder):
    rows = J.adjust_item_hours(spark, request.getfixturevalue(folder))
    per = rows.groupBy("request_id", "session_id", "expenditure_item_id").agg(
        F.sum("quantity").alias("q"), F.count(F.lit(1)).alias("n"), F.count("quantity").alias("known"))
    assert per.filter(F.col("n") % 3 != 0).count() == 0
    assert per.filter((F.col("known") == F.col("n")) & (F.col("q") != 0)).count() == 0
