"""Work-in-progress reports over the working set: realization, aging, holds, hours and rate coverage.

Items loaded into several sessions count once where a report says so: the
row with the latest update wins (ties: lowest session, then lowest realized
amount with NULLs last), chosen by a hash aggregate rather than a window, so
one heavily repeated item never lands in a single sorted partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wipledger.schema import MONEY

AS_OF = "2026-01-01"
AGE_BUCKETS = [(30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180"), (365, "181-365")]
OLDEST_BUCKET = "over 365"
WIP_CATEGORIES = {"Labor Fees": "labor_wip", "Fees": "fees_wip", "Hard Costs": "hard_wip", "Soft Costs": "soft_wip"}


def latest_item_rows(costs: DataFrame, fields: list[str]) -> DataFrame:
    """One row per non-NULL item id: its most recently updated row across sessions.

    Ties after (latest update, lowest session, lowest realized amount with
    NULLs last) go to the lowest ``fields`` values in order, NULLs first, so
    the choice never depends on row order.
    """
    keep = list(dict.fromkeys([*fields, "session_id", "realized_bill_rate_amt"]))
    order = F.struct(F.col("last_update_date").isNull().alias("_u0"),
                     (-F.unix_micros(F.col("last_update_date").cast("timestamp"))).alias("_u"),
                     F.col("session_id").alias("_s"),
                     F.col("realized_bill_rate_amt").isNull().alias("_rn"),
                     F.col("realized_bill_rate_amt").alias("_r"),
                     *[F.col(f).alias(f"_t{i}") for i, f in enumerate(fields)])
    return (costs.filter(F.col("expenditure_item_id").isNotNull())
            .groupBy("expenditure_item_id")
            .agg(F.min_by(F.struct(*keep), order).alias("_w"))
            .select("expenditure_item_id", *[F.col(f"_w.{f}").alias(f) for f in keep]))


def realization_by_contract(costs: DataFrame) -> DataFrame:
    """Per session and contract: standard, agreed and realized totals and realized as a percentage of agreed."""
    agg = (costs.filter(F.col("contract_number").isNotNull())
           .groupBy("session_id", "contract_number")
           .agg(F.count(F.lit(1)).alias("row_count"),
                F.sum("standard_bill_rate_amt").cast(MONEY).alias("standard_total"),
                F.sum("project_bill_rate_amt").cast(MONEY).alias("agreed_total"),
                F.sum("realized_bill_rate_amt").cast(MONEY).alias("realized_total")))
    pct = F.when(F.col("agreed_total") != 0,
                 F.round(F.try_divide(F.col("realized_total") * 100, F.col("agreed_total")), 2)).cast("decimal(18,2)")
    return agg.withColumn("realization_pct", pct)


def unbilled_aging(costs: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per matter and age bucket: unbilled items (each once across sessions) and their realized amount."""
    rows = latest_item_rows(costs, ["project_number", "invoiced_flag", "expenditure_item_date"])
    rows = rows.filter(~F.col("invoiced_flag").eqNullSafe("Y") & F.col("expenditure_item_date").isNotNull())
    age = F.datediff(F.lit(as_of).cast("date"), F.col("expenditure_item_date"))
    bucket = F.lit(OLDEST_BUCKET)
    for limit, name in reversed(AGE_BUCKETS):
        bucket = F.when(age <= limit, F.lit(name)).otherwise(bucket)
    return (rows.groupBy("project_number", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("items"), F.sum("realized_bill_rate_amt").cast(MONEY).alias("unbilled_amount")))


def item_session_conflicts(costs: DataFrame) -> DataFrame:
    """Items in two or more sessions whose realized rates disagree (NULL counted as a value)."""
    rate = F.col("realized_bill_rate_attr")
    per = (costs.filter(F.col("expenditure_item_id").isNotNull())
           .groupBy("expenditure_item_id")
           .agg(F.count_distinct("session_id").alias("sessions"),
                (F.count_distinct(rate) + F.max(F.when(rate.isNull(), 1).otherwise(0))).alias("rate_values"),
                F.min(rate).alias("min_rate"), F.max(rate).alias("max_rate")))
    return per.filter((F.col("sessions") >= 2) & (F.col("rate_values") >= 2)).select(
        "expenditure_item_id", "sessions", F.col("rate_values").cast("bigint"), "min_rate", "max_rate")


def rate_match_summary(costs: DataFrame, rates: DataFrame) -> DataFrame:
    """Per session: how many distinct items have no, one or several distinct rate lookups."""
    items = costs.filter(F.col("expenditure_item_id").isNotNull()).select("session_id", "expenditure_item_id").distinct()
    matches = rates.distinct().groupBy("session_id", "expenditure_item_id").agg(F.count(F.lit(1)).alias("m"))
    j = items.join(matches, ["session_id", "expenditure_item_id"], "left")
    cls = F.when(F.col("m").isNull(), "none").when(F.col("m") == 1, "one").otherwise("several")
    return j.groupBy("session_id", cls.alias("match_class")).agg(F.count(F.lit(1)).alias("items"))


def timekeeper_hours(costs: DataFrame) -> DataFrame:
    """Per matter and timekeeper: items, hours and their standard and realized value, each item once."""
    rows = latest_item_rows(costs, ["project_number", "unit_of_measure", "incurred_by_person_id", "quantity",
                                    "standard_bill_rate_amt"])
    rows = rows.filter((F.col("unit_of_measure") == "HOURS") & F.col("incurred_by_person_id").isNotNull())
    return (rows.groupBy("project_number", "incurred_by_person_id")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("quantity").cast(MONEY).alias("hours"),
                 F.sum("standard_bill_rate_amt").cast(MONEY).alias("standard_amount"),
                 F.sum("realized_bill_rate_amt").cast(MONEY).alias("realized_amount")))


def hold_summary(costs: DataFrame) -> DataFrame:
    """Per session, matter and hold flag as stored: rows, distinct items and agreed amount."""
    return (costs.groupBy("session_id", "project_number", "bill_hold_flag")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("expenditure_item_id").alias("items"),
                 F.sum("project_bill_rate_amt").cast(MONEY).alias("agreed_amount")))


def late_arrivals(requests: DataFrame, costs: DataFrame) -> DataFrame:
    """Per invoice request: costs dated in its period but entered after its bill-through date."""
    r = requests.select("request_id", F.col("session_id").alias("_rs"), F.col("project_number").alias("_rp"),
                        F.col("contract_number").alias("_rc"),
                        F.coalesce(F.col("bill_from"), F.lit("1997-01-01").cast("date")).alias("_from"),
                        F.col("bill_thru").alias("_thru"))
    c = costs.select("session_id", "project_number", "contract_number", "expenditure_item_id",
                     "expenditure_item_date", "creation_date", "realized_bill_rate_amt")
    cond = ((c.session_id == r._rs) & (c.contract_number == r._rc)
            & (r._rp.isNull() | (c.project_number == r._rp))
            & c.expenditure_item_date.between(r._from, r._thru)
            & (c.creation_date >= F.date_add(r._thru, 1).cast("timestamp_ntz")))
    j = c.join(r, cond, "inner")
    return (j.groupBy("request_id", "session_id")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.count_distinct("expenditure_item_id").alias("late_items"),
                 F.sum("realized_bill_rate_amt").cast(MONEY).alias("late_amount"),
                 F.max(F.datediff(F.to_date("creation_date"), F.col("expenditure_item_date"))).cast("int")
                 .alias("max_lag_days")))


def matter_wip_by_category(costs: DataFrame) -> DataFrame:
    """Per matter: unbilled realized amount by category (exact names), each item once; the rest as other."""
    rows = latest_item_rows(costs, ["project_number", "invoiced_flag", "wip_category"])
    rows = rows.filter(~F.col("invoiced_flag").eqNullSafe("Y"))
    amt = F.col("realized_bill_rate_amt")
    zero = F.lit(0).cast(MONEY)
    sums = [F.coalesce(F.sum(F.when(F.col("wip_category") == k, amt)), zero).cast(MONEY).alias(v)
            for k, v in WIP_CATEGORIES.items()]
    other = F.coalesce(F.sum(F.when(~F.coalesce(F.col("wip_category").isin(*WIP_CATEGORIES), F.lit(False)), amt)),
                       zero).cast(MONEY).alias("other_wip")
    return rows.groupBy("project_number").agg(*sums, other)


def realization_quantiles(costs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category as stored: exact row count and approximate median and 90th percentile of realized/agreed rate.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; with accuracy 10000 the rank error is at most n/10000.
    """
    ratio = (F.col("realized_bill_rate_attr") / F.col("project_bill_rate_attr")).cast("double")
    rows = costs.filter(F.col("realized_bill_rate_attr").isNotNull() & (F.col("project_bill_rate_attr") != 0))
    q = F.percentile_approx(ratio, [0.5, 0.9], accuracy)
    return (rows.groupBy("wip_category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("wip_category", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def distinct_items_per_project(costs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per matter: exact rows and a HyperLogLog++ estimate of distinct items (relative error about ``rsd``)."""
    return (costs.groupBy("project_number")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("expenditure_item_id", rsd).alias("items")))


def write_down_by_matter(costs: DataFrame) -> DataFrame:
    """Per matter, each item once: agreed and realized totals, and how much was written down or up.

    A row's write-down is agreed − realized where that is positive, its
    write-up the opposite; NULL amounts count as 0 in the difference.
    """
    rows = latest_item_rows(costs, ["project_number", "project_bill_rate_amt"])
    gap = F.coalesce(F.col("project_bill_rate_amt"), F.lit(0)) - F.coalesce(F.col("realized_bill_rate_amt"), F.lit(0))
    return (rows.groupBy("project_number")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum("project_bill_rate_amt").cast(MONEY).alias("agreed_amount"),
                 F.sum("realized_bill_rate_amt").cast(MONEY).alias("realized_amount"),
                 F.sum(F.greatest(gap, F.lit(0))).cast(MONEY).alias("write_down"),
                 F.sum(F.greatest(-gap, F.lit(0))).cast(MONEY).alias("write_up")))
