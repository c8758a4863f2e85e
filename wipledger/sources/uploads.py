"""Validation of all-text spreadsheet uploads: good rows typed, bad rows quarantined with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wipledger.functions.dates import parse_us_date
from wipledger.functions.money import money
from wipledger.functions.text import clean_text

NARRATIVE_LIMIT = 255
INTEGER = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def validate_narratives(uploads: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per upload_id with status 'ok' or 'rejected' and the first failing reason.

    Values are trimmed and empty text is NULL. Reasons, in order: 'bad item id'
    (missing or not an integer), 'bad date' (not a valid MM-dd-yyyy date),
    'bad quantity' (not a plain decimal with '.'), 'narrative too long' (over
    255 characters). Accepted rows carry typed item id, date, quantity and
    narrative. Re-uploaded copies of a row count once (``dedupe``; a stream
    de-duplicates before calling this).
    """
    u = uploads.dropDuplicates(["upload_id"]) if dedupe else uploads
    item, dt, qty, nar = (clean_text(c) for c in ("expenditure_item_id", "expenditure_item_date", "quantity",
                                                   "invoice_narrative"))
    item_id = F.when(item.rlike(INTEGER), item.try_cast("bigint"))
    date = parse_us_date(dt)
    quantity = F.when(qty.rlike(PLAIN_DECIMAL), money(qty.try_cast("decimal(38,10)")))
    error = (F.when(item_id.isNull(), F.lit("bad item id"))
             .when(dt.isNotNull() & date.isNull(), F.lit("bad date"))
             .when(qty.isNotNull() & quantity.isNull(), F.lit("bad quantity"))
             .when(F.length(nar) > NARRATIVE_LIMIT, F.lit("narrative too long")))
    checked = u.withColumn("error", error)
    ok = F.col("error").isNull()
    return checked.select(
        "upload_id", F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"), "error",
        F.when(ok, item_id).alias("expenditure_item_id"), F.when(ok, date).alias("expenditure_item_date"),
        F.when(ok, quantity).alias("quantity"), F.when(ok, nar).alias("invoice_narrative"))


def quarantine_rows(uploads: DataFrame, checked: DataFrame) -> DataFrame:
    """Rejected rows as uploaded (all text) with their error, for the reject table."""
    bad = checked.filter(F.col("status") == "rejected").select("upload_id", "error")
    return uploads.dropDuplicates(["upload_id"]).join(bad, "upload_id", "inner")


def load_with_rejects(raw: DataFrame, ddl: str, formats: dict[str, str] | None = None,
                      max_lengths: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Cast an all-text table to ``ddl``; rows that do not fit go to a reject table with a reason.

    Each value is stripped and empty text is NULL. A non-NULL value that does
    not cast (dates use ``formats[column]``, default yyyy-MM-dd) or is longer
    than ``max_lengths[column]`` rejects the row with 'bad <column>' or
    '<column> too long', the first failing column in ``ddl`` order. Returns
    (typed good rows, rejected rows as text plus ``error``).
    """
    from wipledger.schema import ddl_fields
    formats, max_lengths = formats or {}, max_lengths or {}
    typed, checks = {}, []
    for name, typ in ddl_fields(ddl):
        v = clean_text(name)
        if typ == "date":
            t = F.try_to_date(v, formats.get(name, "yyyy-MM-dd"))
        elif typ.startswith("timestamp"):
            t = F.try_to_timestamp(v).cast(typ)
        elif typ == "string":
            t = v
        else:
            t = v.try_cast(typ)
        typed[name] = t
        checks.append(F.when(v.isNotNull() & t.isNull(), F.lit(f"bad {name}")))
        if name in max_lengths:
            checks.append(F.when(F.length(v) > max_lengths[name], F.lit(f"{name} too long")))
    checked = raw.withColumn("error", F.coalesce(*checks))
    good = checked.filter(F.col("error").isNull()).select(*[typed[n].alias(n) for n, _ in ddl_fields(ddl)])
    rejects = checked.filter(F.col("error").isNotNull()).select(*[F.col(c).cast("string") for c in raw.columns],
                                                                "error")
    return good, rejects
