"""Repair rules for sales amounts and unit prices.

Both rules read the original amount, quantity and price of the line; the
repaired amount is never fed into the price rule.  Integer arithmetic keeps
the source's int type: division truncates toward zero and an overflow raises
under ANSI mode rather than wrapping silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repaired_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Amount of a line: ``quantity * |price|`` when the amount is missing, not positive or
    inconsistent; otherwise the amount.  A positive amount stays when the product is NULL."""
    product = quantity * F.abs(price)
    bad = sales.isNull() | (sales <= 0) | (sales != product)
    return F.when(bad, product).otherwise(sales)


def repaired_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Unit price of a line: the price when positive, else the original amount divided by
    the quantity, truncated toward zero; NULL when the quantity is 0 or a value is missing."""
    derived = F.call_function("div", sales, F.nullif(quantity, F.lit(0))).cast("int")
    return F.when(price > 0, price).otherwise(derived)
