"""Work-in-progress billing on Spark.

Turns report extracts into typed working-set tables (costs, contracts, events,
rates, invoices), reprices and re-ledgers cost lines in bulk, rolls the gap
between agreed and realized amounts into billing events, and builds the
outgoing request tables (the outbox) that post events, request invoices and
approve them. Every operator takes and returns DataFrames and handles many
billing sessions in one job.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
