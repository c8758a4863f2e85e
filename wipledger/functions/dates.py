"""Date parsing for mixed text formats."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_date(c) -> Column:
    """Report dates carry a time part; the first 10 characters are read as yyyy-MM-dd."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def parse_mixed_date(c) -> Column:
    """Trimmed text read as yyyy-MM-dd or MM-dd-yyyy; anything else is NULL."""
    t = F.trim(_col(c))
    return F.coalesce(
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(r"^\d{2}-\d{2}-\d{4}$"), F.try_to_date(t, "MM-dd-yyyy")),
    )


def parse_us_date(c) -> Column:
    """Text read strictly as MM-dd-yyyy; impossible dates are NULL."""
    t = _col(c)
    return F.when(t.rlike(r"^\d{2}-\d{2}-\d{4}$"), F.try_to_date(t, "MM-dd-yyyy"))
