"""Exact money arithmetic.

Prices are stored as doubles, but every total is computed on prices taken as
decimals to four places, multiplied by whole quantities and summed exactly;
rounding (half away from zero) happens once, at the point each report names,
and only the rounded value is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
QUANTITY = T.DecimalType(18, 0)


def as_price(price: Column | str) -> Column:
    """A price as an exact decimal with four places."""
    return F.col(price).cast(PRICE) if isinstance(price, str) else price.cast(PRICE)


def line_amount(price: Column | str = "product_unit_price", quantity: Column | str = "quantity_ordered") -> Column:
    """Exact line amount: price (decimal, 4 places) times quantity; null if either is null."""
    qty = F.col(quantity) if isinstance(quantity, str) else quantity
    return as_price(price) * qty.cast(QUANTITY)


def rounded(amount: Column | str, places: int) -> Column:
    """Round an exact amount half away from zero and return it as a double."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.round(col, places).cast(T.DoubleType())
