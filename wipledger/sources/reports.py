"""Report documents: SOAP responses carrying base64 XML, shredded into typed rows.

A response body holds ``reportBytes`` with base64 text (possibly wrapped in
CR/LF lines) of ``<DATA_DS><G_x>...</G_x>...</DATA_DS>``: one ``G_x`` element
per row with upper-case field elements. Decoding and shredding use built-in
expressions (``try_to_binary``, ``from_xml``, ``inline``) so each document is
parsed inside whole-stage code, in parallel over responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType

from wipledger.functions.dates import parse_report_date
from wipledger.schema import MONEY, SUCCESS_STATUSES

_NS = r"(?:[A-Za-z_][\w.-]*:)?"
REPORT_BYTES_PATTERN = rf"<{_NS}reportBytes(?:\s[^>]*)?>([^<]*)</{_NS}reportBytes>"
DATA_DS_ROOT_PATTERN = r"^\s*(<\?xml[^>]*\?>\s*)?<DATA_DS[\s/>]"
CORRUPT = "_corrupt_record"


def decode_reports(responses: DataFrame) -> DataFrame:
    """Add ``xml``: the decoded report text of each successful response.

    Only statuses 200 and 201 are decoded. ``xml`` is NULL when the bytes are
    missing, empty, not valid base64, or do not start a ``DATA_DS`` document.
    """
    b64 = F.regexp_replace(F.regexp_extract("body", REPORT_BYTES_PATTERN, 1), r"[\r\n]", "")
    text = F.try_to_binary(b64, F.lit("base64")).cast(StringType())
    ok = F.col("status").isin(*SUCCESS_STATUSES) & (b64 != "") & text.rlike(DATA_DS_ROOT_PATTERN)
    return responses.withColumn("xml", F.when(ok, text))


def group_schema(group: str, fields: list[str]) -> str:
    cols = ", ".join(f"`{f}`: STRING" for f in fields)
    return f"`{group}` ARRAY<STRUCT<{cols}>>, `{CORRUPT}` STRING"


def parse_group(decoded: DataFrame, group: str, fields: list[str]) -> DataFrame:
    """Add ``rows`` (the group's elements as structs of text) and ``decodable``.

    ``decodable`` is true for a well-formed document; a document without the
    group has ``rows`` NULL, which yields no rows.
    """
    parsed = F.from_xml(F.col("xml"), group_schema(group, fields), {"mode": "PERMISSIVE"})
    return (decoded
            .withColumn("_doc", parsed)
            .withColumn("decodable", F.col("xml").isNotNull() & F.col(f"_doc.{CORRUPT}").isNull())
            .withColumn("rows", F.when(F.col("decodable"), F.col(f"_doc.`{group}`")))
            .drop("_doc"))


def latest_per_session(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Keep, per session, the latest decodable response (latest received_ts, then highest response_id).

    A hash aggregate with map-side partial aggregation: only one candidate per
    session and input partition crosses the shuffle, whatever a session's size.
    Re-delivered copies of a response are identical, so either copy may win.
    """
    order = F.struct("received_ts", "response_id")
    best = F.max_by(F.struct(*keep), order)
    return (parsed.filter("decodable")
            .groupBy("session_id")
            .agg(best.alias("_best"))
            .select("session_id", *[F.col(f"_best.`{k}`").alias(k) for k in keep if k != "session_id"]))


def explode_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per group element, beside the response columns in ``keep``."""
    return parsed.select(*keep, F.explode("rows").alias("r")).select(*keep, "r.*")


def text(field: str) -> Column:
    """A reported text field: trimmed; empty is NULL."""
    t = F.trim(F.col(field))
    return F.when(t != "", t)


def as_long(field: str) -> Column:
    return text(field).try_cast("bigint")


def as_int(field: str) -> Column:
    return text(field).try_cast("int")


def as_money(field: str) -> Column:
    return text(field).try_cast("decimal(38,10)").try_cast(MONEY)


def as_date(field: str) -> Column:
    return parse_report_date(text(field))


def as_timestamp(field: str) -> Column:
    return F.try_to_timestamp(text(field))


def responses_of(responses: DataFrame, report: str) -> DataFrame:
    """Successful responses of one report kind; both filters reach the Parquet scan."""
    return responses.filter((F.col("report") == report) & F.col("status").isin(*SUCCESS_STATUSES))


def shred(responses: DataFrame, report: str, group: str, fields: list[str], *, latest: bool,
          keep: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """Decode one report kind and return one row of text fields per group element.

    ``responses`` may already carry the decoded ``xml`` (see
    :func:`decode_reports`); then nothing is decoded twice.

    ``latest`` keeps only each session's latest decodable response; otherwise
    every successful response counts, re-deliveries included.
    """
    kind = responses_of(responses, report)
    decoded = kind if "xml" in responses.columns else decode_reports(kind)
    parsed = parse_group(decoded, group, fields)
    cols = list(dict.fromkeys([*keep, "session_id", "received_ts", "response_id"]))
    if latest:
        chosen = latest_per_session(parsed, [*cols, "rows"])
        return explode_rows(chosen, cols)
    return explode_rows(parsed.filter("decodable"), cols)
