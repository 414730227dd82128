"""Exact money arithmetic for order lines.

Line sales are ``unit_price x quantity x (1 - discount)``.  Prices are decimals
and discounts doubles; summing doubles depends on the order of the rows, so the
product is computed in decimals (the discount converted through its shortest
decimal form), summed exactly and rounded or cast to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price x quantity has 2 places and 1 - discount has 10, so their product keeps every digit in 12 places.
AMOUNT, FACTOR = "decimal(22,2)", "decimal(15,10)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_line_sales(price: Column | str = "unit_price", quantity: Column | str = "quantity",
                     discount: Column | str = "discount") -> Column:
    """Exact decimal line sales; null when a factor is null, a discount beyond 99999 or an amount beyond 10^20.

    Discounts count to 10 decimal places.
    """
    factor = (F.lit(1).cast("decimal(1,0)") - _c(discount).try_cast("decimal(14,10)")).cast(FACTOR)
    amount = _c(price).cast("decimal(18,2)") * _c(quantity).cast("decimal(19,0)")
    return amount.try_cast(AMOUNT) * factor


def line_sales_double(price="unit_price", quantity="quantity", discount="discount") -> Column:
    """Line sales as a double, the nearest double to the exact value."""
    return exact_line_sales(price, quantity, discount).cast("double")


def round_half_up(c: Column, scale: int = 2, dtype: str | None = None) -> Column:
    """Decimal rounding with ties away from zero (SQL ROUND)."""
    out = F.round(c, scale)
    return out.cast(dtype) if dtype else out


def round_half_even(c: Column, scale: int = 2, dtype: str | None = None) -> Column:
    """Banker's rounding, as .NET ``Math.Round`` does."""
    out = F.bround(c, scale)
    return out.cast(dtype) if dtype else out
