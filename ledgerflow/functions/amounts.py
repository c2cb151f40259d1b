"""Quantities and money: thousandths of a unit and hundredths of currency.

The return amount is computed exactly on integers and divided once, then rounded to
cents half-to-even on the scaled double, which is how the spreadsheet export rounds:
neither Spark's ``round`` (half-up on decimals) nor ``bround`` (half-even on
decimals) gives the same cents for values such as 0.125 or 1.015.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.columns import col_of

# Any 64-bit integer as an exact decimal; the product of two fits in 38 digits.
_WIDE = "decimal(19,0)"


def scale_quantity(qtty: Column | str) -> Column:
    """Thousandths to units."""
    return col_of(qtty) / F.lit(1000)


def scale_unit_price(price: Column | str) -> Column:
    """Hundredths to currency: the sales record's unit price."""
    return col_of(price) / F.lit(100)


def no_negative_zero(x: Column) -> Column:
    """Write -0.0 as 0.0; other values, and null, pass through."""
    return F.when(x == 0, F.lit(0.0)).otherwise(x)


def round_cents_half_even(x: Column | str) -> Column:
    """Round a double to 2 decimals, halves to even on ``100 * x``, without -0."""
    return no_negative_zero(F.rint(col_of(x) * 100) / 100)


def return_amount_exact(
    qtty: Column | str, price: Column | str, discount: Column | str
) -> Column:
    """``(qtty * price - 1000 * |discount|) / 100000`` as the nearest double.

    The numerator is exact (38-digit decimal), so overflow cannot raise and the one
    division rounds once. Units times unit price minus the absolute discount: for a
    return (negative quantity) the discount enlarges the refund.
    """
    q = col_of(qtty).cast(_WIDE)
    p = col_of(price).cast(_WIDE)
    d = F.abs(col_of(discount).cast(_WIDE))
    numerator = q * p - d * F.lit(1000)
    return numerator.cast("double") / F.lit(100000.0)


def return_amount_signed(
    qtty: Column | str, price: Column | str, discount: Column | str
) -> Column:
    """The incremental feed's return amount: normally negative, rounded to cents."""
    return round_cents_half_even(return_amount_exact(qtty, price, discount))


def return_amount_negated(
    qtty: Column | str, price: Column | str, discount: Column | str
) -> Column:
    """The backfill's return amount: the signed amount times -1, normally positive."""
    return no_negative_zero(-return_amount_signed(qtty, price, discount))
