"""Column expressions for monetary amounts, balances and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnan, isnull, lit, rint, when

from tallyhouse.schemas import MONEY, MONEY_TOTAL

# A balance matches when it is within one naira, plus a billionth of the expected value.
ABSOLUTE_TOLERANCE = 1.0
RELATIVE_TOLERANCE = 1e-9

# The smallest magnitude that overflows DECIMAL(14, 2) after rounding.
MONEY_OVERFLOW_THRESHOLD = 999_999_999_999.995

# SQL for the log-amount model feature. Infinity maps to just above the log of the largest double.
LOG_AMOUNT = "IF(amount_ngn = double('inf'), 710, log1p(amount_ngn))"


def is_finite(column: Column | str) -> Column:
    """Check whether a value is finite. False for NaN too, which Spark orders above infinity."""
    return F.abs(column) < float("inf")


def is_missing(column: str) -> Column:
    return isnull(column) | isnan(column)


def signed_amount() -> Column:
    """Return the expected balance change: credits add and all other types subtract."""
    return expr("IF(transaction_type = 'CREDIT', amount_ngn, -amount_ngn)")


def is_close(actual: Column, expected: Column) -> Column:
    """Compare balances within tolerance. Infinity matches only itself; NaN and null never match."""
    is_near = F.abs(
        actual - expected
    ) <= ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * F.abs(expected)
    is_equal = (actual == expected) & ~isnan(actual)
    return coalesce(when(is_finite(expected), is_near).otherwise(is_equal), lit(False))


def as_money(column: str) -> Column:
    """Cast to two decimal places, rounding half away from zero. NaN becomes null."""
    return col(column).try_cast(MONEY)


def money_total(column: Column | str) -> Column:
    """Return the exact sum of decimal amounts, or 0 if there are none."""
    return coalesce(F.sum(column), lit(0)).cast(MONEY_TOTAL)


def stable_sum(column: str) -> Column:
    """Sum doubles accurately to the cent in any summation order, treating null and NaN as 0.

    Integer parts sum exactly up to 2**53 and fractional parts are summed separately, so a few very
    large amounts can't cause the cents of the others to be lost to rounding.
    """
    integer = f"rint({column})"
    fraction = f"{column} - rint({column})"
    return expr(f"coalesce(sum(nanvl({integer}, 0)) + sum(nanvl({fraction}, 0)), 0)")


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round the double half to even, and scale back: 1/32 to four places is 0.0312."""
    scale = 10.0**decimals
    return rint(value * scale) / scale
