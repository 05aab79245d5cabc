"""Money arithmetic. Amounts arrive as doubles with two decimals; sums are taken in decimal so
that they are exact to the cent, and only the result is turned back into a double."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pathwright.functions._util import as_col

# Dollar-to-euro rate used by the sales reports unless the caller passes another.
DEFAULT_EURO_RATE = Decimal("1.19")

CENTS = DecimalType(18, 2)
MONEY = DecimalType(18, 2)


def cents(c) -> Column:
    """A two-decimal amount as an exact decimal."""
    return as_col(c).cast(CENTS)


def convert(c, rate: Decimal | float = DEFAULT_EURO_RATE) -> Column:
    """Row-level conversion, unrounded, in double (the amount column's own type)."""
    return as_col(c) * F.lit(float(rate))


def exact_sum(c) -> Column:
    """Sum of two-decimal amounts computed in decimal, returned as double. NULLs are ignored;
    all-NULL gives NULL."""
    return F.sum(cents(c)).cast("double")


def exact_converted_sum(c, rate: Decimal | float = DEFAULT_EURO_RATE) -> Column:
    """Sum of ``amount * rate`` computed exactly in decimal, returned as double."""
    r = Decimal(str(rate))
    _, digits, exponent = r.as_tuple()
    scale = max(0, -exponent)
    precision = max(len(digits), scale) + 1
    return F.sum(cents(c) * F.lit(r).cast(DecimalType(precision, scale))).cast("double")
