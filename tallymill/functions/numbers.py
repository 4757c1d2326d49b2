"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, try_multiply


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative integer, rounding down, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Like :func:`floor_div`, but round up."""
    return floor_div(dividend + divisor - 1, divisor)


def doubled(number: Column | str) -> Column:
    """Multiply an integer by two, returning null on overflow."""
    return try_multiply(number, lit(2))
