"""Column expressions for integer counting, safe division and deterministic random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    raise_error,
    try_divide,
    when,
    xxhash64,
)

Operand = Column | str | int | float
WIDE_INTEGER = "decimal(38,0)"


def as_column(value: Operand) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    return col(value) if isinstance(value, str) else lit(value)


def integer_divide(dividend: Operand, divisor: Operand) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return call_function("div", as_column(dividend), as_column(divisor))


def pair_count(n: Operand) -> Column:
    """Return the number of unordered pairs among ``n`` items (n choose 2)."""
    count = as_column(n)
    return integer_divide(count * (count - 1), 2)


def ratio_or_null(numerator: Operand, denominator: Operand) -> Column:
    """Return the ratio, or null if the denominator is zero."""
    return try_divide(as_column(numerator), as_column(denominator))


def ratio_or_zero(numerator: Operand, denominator: Operand) -> Column:
    """Return the ratio, or 0 if the denominator is zero or either operand is null."""
    return coalesce(ratio_or_null(numerator, denominator), lit(0.0))


def total(value: Operand) -> Column:
    """Sum the values, returning 0 instead of null for empty input."""
    return coalesce(F.sum(as_column(value)), lit(0))


def decimal_sum(value: Operand) -> Column:
    """Sum 64-bit integers as decimals so partial sums cannot overflow, regardless of aggregation order."""
    return F.sum(as_column(value).cast(WIDE_INTEGER))


def to_long_checked(value: Operand) -> Column:
    """Cast a decimal integer to long, raising an error on overflow."""
    column = as_column(value)
    return coalesce(
        column.try_cast("long"),
        raise_error(concat(column, lit(" does not fit into 64 bits"))),
    )


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def deterministic_randint(
    bound: Operand, seed: int, *key_columns: Column | str
) -> Column:
    """Hash the seed and key columns to a uniformly distributed integer in ``[0, bound)``.

    Unlike ``rand``, the result is the same across task retries, duplicate rows and reruns.
    """
    return pmod(xxhash64(lit(seed), *key_columns), as_column(bound))
