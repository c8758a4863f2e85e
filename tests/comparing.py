"""Reading and comparing rows: reference SQL in DuckDB, and rows in a form that both sides share."""

from __future__ import annotations

from decimal import Decimal

TABLES = ["costs", "contracts", "billing_events", "rates", "splits", "adjustment_requests", "hours_requests",
          "invoice_requests", "invoices", "approval_decisions", "narrative_uploads", "report_responses",
          "event_tag_requests", "cost_action_requests", "billing_replies"]


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of a value: decimals and floats to 5 places, dates and times as text."""
    if v is None:
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 5)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)
