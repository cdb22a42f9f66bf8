"""Exact arithmetic, and expressions that are deterministic across task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)


def to_wide_decimal(count: Column | str) -> Column:
    """Cast a count to decimal(38, 0) so products of counts don't overflow or lose precision."""
    return (col(count) if isinstance(count, str) else count).cast("decimal(38, 0)")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without using floating point."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def deterministic_uniform(*values: Column | str) -> Column:
    """Hash `values` to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(2**52)


def most_frequent(value: str, count: str) -> Column:
    """Aggregate to the non-null `value` with the largest `count`; ties go to the smallest value."""
    candidate = struct(-col(count), col(value))
    return F.min(when(col(value).isNotNull(), candidate))[value]
