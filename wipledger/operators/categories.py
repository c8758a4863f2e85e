"""Work-in-progress category rows kept beside the costs of a working set."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def wip_category_rows(costs: DataFrame) -> DataFrame:
    """One category row per cost row (not distinct), values copied as stored; the draft number starts NULL."""
    return costs.select("wip_category", F.lit(None).cast("string").alias("draft_number"),
                        F.col("contract_number").alias("agreement_number"), "project_number", "session_id")
