"""Jobs for the optional billing rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wipledger.operators import events as E, rules as RU
from wipledger.sources.tables import read_table


def resolve_rate_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cost item's bill rate from the person, job or non-labor schedule active on its date."""
    return RU.resolve_rate_schedule(read_table(spark, data_dir, "costs"), read_table(spark, data_dir, "rates"))


def net_event_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """New write-downs netted against open posted events: updates where one exists, inserts elsewhere."""
    deltas = E.wip_deltas(read_table(spark, data_dir, "costs"))
    return RU.net_event_deltas(deltas, read_table(spark, data_dir, "billing_events"))
