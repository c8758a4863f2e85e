"""Exact decimal arithmetic for quantities, rates and amounts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from wipledger.schema import CENTS, MONEY


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Cast to DECIMAL(18,6); a product or quotient is rounded half up to 6 places."""
    return _col(c).cast(MONEY)


def cents(c) -> Column:
    """Cast to DECIMAL(18,2)."""
    return _col(c).cast(CENTS)


def round_money(c, places: int = 2) -> Column:
    """Round half away from zero (decimal ``round``), kept as DECIMAL(18,6)."""
    return F.round(_col(c), places).cast(MONEY)


def sum_money(c) -> Column:
    """Sum that skips NULLs and is NULL when every value is NULL, as DECIMAL(18,6)."""
    return F.sum(_col(c)).cast(MONEY)
