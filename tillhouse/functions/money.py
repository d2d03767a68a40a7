"""Decimal arithmetic for monetary amounts, stored with nine decimal places and reported with two.

Ties always round away from zero. Amounts are rounded to cents only once, after aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,9)"
CENTS_TYPE = "decimal(38,2)"


def cents(amount: Column | str) -> Column:
    """Round a decimal amount to cents."""
    return F.round(amount, 2).cast(CENTS_TYPE)


def cents_or_zero(amount: Column | str) -> Column:
    """Round to cents, replacing null with 0."""
    return F.coalesce(cents(amount), F.lit(0).cast(CENTS_TYPE))


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0).cast(MONEY_TYPE))


def difference(amount: Column, deduction: Column) -> Column:
    """Subtract without losing scale. At precision 38, Spark drops a decimal place for the carry."""
    return amount.cast("decimal(37,9)") - deduction.cast("decimal(37,9)")


def mean_cents_sql(total: str, count: str) -> str:
    """Build SQL for ``total / count`` rounded to cents. Both arguments are SQL expressions.

    Decimal division rounds, and double rounding can push a mean across a half-cent boundary.
    Subtracting the remainder first makes the quotient exact at three decimal places.
    """
    divisor = f"nullif({count}, 0)"
    return f"cast(round(({total} - {total} % ({divisor} * 0.001)) / {divisor}, 2) as {CENTS_TYPE})"


def mean_cents(total: str, count: str) -> Column:
    """Divide the ``total`` column by the ``count`` column and round to cents."""
    return F.expr(mean_cents_sql(total, count))


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return ``dividend / divisor`` as a double, or null when ``divisor`` is 0."""
    dividend, divisor = (
        F.col(c) if isinstance(c, str) else c for c in (dividend, divisor)
    )
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
