"""Money arithmetic and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency sign shown in front of money labels (Nigerian naira).
CURRENCY_SIGN = "₦"


def money_label(amount: Column) -> Column:
    """``₦1,234.50``: comma thousands separators, two decimals, sign after ``₦``."""
    return F.concat(F.lit(CURRENCY_SIGN), F.format_number(amount, 2))


def safe_ratio(numerator: Column, divisor: Column) -> Column:
    """Double division where a divisor equal to 0 is replaced by 1."""
    d = divisor.cast("double")
    return numerator.cast("double") / F.when(d == 0, F.lit(1.0)).otherwise(d)
