"""Monetary arithmetic. Uses decimals so that results do not depend on partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, signum, try_divide, when
from pyspark.sql.types import DecimalType

from tallystar.model import LIST_PRICE, MONEY_TOTAL

CENT = Decimal("0.01")
INTEGER_DECIMAL = DecimalType(38, 0)


def list_price(unit_cost: Column, markup_pct: Column) -> Column:
    """Compute the exact cost plus a percentage markup. Multiplying by 0.01 avoids rounding from division."""
    return (unit_cost * (1 + markup_pct * lit(CENT))).cast(LIST_PRICE)


def total(amount: Column | str, result_type: DecimalType = MONEY_TOTAL) -> Column:
    """Sum an amount over a group, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(result_type)


def sum_columns(*columns: str) -> list[Column]:
    """Aggregate each column with `total`, keeping its original name."""
    return [total(column).alias(column) for column in columns]


def to_cents(amount: Column) -> Column:
    """Convert an amount to an integer number of cents."""
    return (amount * 100).cast(INTEGER_DECIMAL)


def prorate(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Compute `amount * weight / total_weight` to the cent, rounding half away from zero; null if `total_weight` is 0.

    Both weights must be integers. Spark's division keeps only six decimal places, so double rounding can
    round up a quotient that is just below a half. Multiplying back by the divisor detects that case exactly.
    """
    dividend = to_cents(amount) * weight.cast(INTEGER_DECIMAL)
    divisor = total_weight.cast(INTEGER_DECIMAL)
    quotient = try_divide(dividend, divisor).cast(INTEGER_DECIMAL)
    needs_correction = F.abs(quotient * divisor - dividend) * 2 > F.abs(divisor)
    correction = when(needs_correction, signum(dividend).cast("int")).otherwise(0)
    return ((quotient - correction) * lit(CENT)).cast(MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
