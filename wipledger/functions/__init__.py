"""Column expressions shared by the operators; all are built-in Spark functions."""

from wipledger.functions.money import money, cents, round_money, sum_money
from wipledger.functions.text import blank_to_null, clean_text, strip_colons, strip_leading_colons, blank
from wipledger.functions.dates import parse_mixed_date, parse_report_date
from wipledger.functions.selection import selection_tokens
from wipledger.functions.currency import CURRENCY_SYMBOLS, currency_symbol

__all__ = ["money", "cents", "round_money", "sum_money", "blank_to_null", "clean_text", "strip_colons",
           "strip_leading_colons", "blank", "parse_mixed_date", "parse_report_date", "selection_tokens",
           "CURRENCY_SYMBOLS", "currency_symbol"]
