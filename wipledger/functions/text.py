"""Text clean-up used on uploaded and reported values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space as Unicode defines it (what str.isspace accepts): ASCII blanks, tabs and line breaks,
# information separators, next line, no-break and typographic spaces, line and paragraph separators.
WHITESPACE = (r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}"
              r"\x{3000}]")
EDGE_WHITESPACE = rf"^{WHITESPACE}+|{WHITESPACE}+$"


def strip_space(c) -> Column:
    """Remove white space (tabs and line breaks included) at both ends."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def blank_to_null(c) -> Column:
    """Empty text becomes NULL; other text is kept as is."""
    return F.when(_col(c) != "", _col(c))


def clean_text(c) -> Column:
    """Strip surrounding white space; empty text becomes NULL."""
    t = strip_space(c)
    return F.when(t != "", t)


def strip_leading_colons(c) -> Column:
    """Drop colons at the start, as a justification prefix ``::`` is not part of the comment."""
    return F.regexp_replace(_col(c), r"^:+", "")


def strip_colons(c) -> Column:
    """Drop colons at both ends."""
    return F.regexp_replace(_col(c), r"^:+|:+$", "")


def blank(c) -> Column:
    """NULL sent as empty text in outgoing request fields."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))
