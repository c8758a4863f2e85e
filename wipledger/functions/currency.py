"""Display symbols of currency codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, functions as F

# ISO currency code to display symbol; codes are matched exactly (case-sensitive, untrimmed).
CURRENCY_SYMBOLS = {
    "USD": "$", "EUR": "€", "CRC": "₡", "GBP": "£", "ILS": "₪", "INR": "₹", "JPY": "¥", "KRW": "₩",
    "NGN": "₦", "PHP": "₱", "PLN": "zł", "PYG": "₲", "THB": "฿", "UAH": "₴", "VND": "₫",
}


def currency_symbol(code) -> Column:
    """Symbol for a currency code column, NULL for anything not in the table."""
    c = F.col(code) if isinstance(code, str) else code
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(CURRENCY_SYMBOLS.items())])
    return F.try_element_at(table, c)
