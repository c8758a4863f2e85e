"""Selections of cost items, sent either as a dash list or as a JSON item list."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# JSON form: {"expids":[{"EXP_ID":"1"},...]}
SELECTION_JSON_SCHEMA = "expids ARRAY<STRUCT<EXP_ID: STRING>>"


def selection_form(item_list: str = "item_list") -> Column:
    """'json' for text starting with '{', 'dash' for any other non-NULL text."""
    c = F.col(item_list)
    return F.when(c.startswith("{"), F.lit("json")).when(c.isNotNull(), F.lit("dash"))


def selection_tokens(item_list: str = "item_list") -> Column:
    """Distinct item ids named by a selection, as ARRAY<BIGINT>.

    Tokens are trimmed; empty and non-integer tokens are dropped, so a list
    such as ``-1--2-`` names items 1 and 2 only.
    """
    c = F.col(item_list)
    raw = F.when(
        c.startswith("{"),
        F.transform(F.from_json(c, SELECTION_JSON_SCHEMA).getField("expids"), lambda e: e.getField("EXP_ID")),
    ).otherwise(F.split(c, "-"))
    trimmed = F.transform(raw, lambda t: F.trim(t))
    ids = F.transform(
        F.filter(trimmed, lambda t: t.rlike(r"^[+-]?[0-9]+$")),
        lambda t: t.try_cast("bigint"),
    )
    return F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))
