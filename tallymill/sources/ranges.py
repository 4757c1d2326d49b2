"""Generate integer ranges on the executors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    when,
)

from tallymill.functions.numbers import ceil_div
from tallymill.operators.chunks import split_into_chunks

_CHUNK_ELEMENTS = 65_536
# Keeps the difference between a chunk's bounds within 64 bits for any step size.
_CHUNK_SPAN = 2**62


def number_range(
    spark: SparkSession, start: int, end: int, step: int = 1, slices: int | None = None
) -> DataFrame:
    """Return the integers from ``start`` to ``end`` (exclusive) in an ``element`` column."""
    if step == 0:
        raise ValueError("the step of a range cannot be zero")
    return spark.range(
        start, end, step, slices if slices and slices > 0 else None
    ).toDF("element")


def expand_ranges(
    ranges: DataFrame,
    start: Column,
    end: Column,
    step: Column | int = 1,
    slices: Column | int = 1,
) -> DataFrame:
    """Explode each row into one row per integer in its range, added as ``element``.

    ``end`` is exclusive. A step that is zero or has the wrong sign produces no rows. Long ranges
    are always split across tasks; use ``slices`` to split short ones as well.
    """
    step = lit(step).cast("bigint")
    abs_step = nullif(F.abs(_widen_integer(step)), lit(0))
    distance = when(step > 0, _widen_integer(end) - _widen_integer(start)).otherwise(
        _widen_integer(start) - _widen_integer(end)
    )
    n_elements = ceil_div(greatest(distance, lit(0)), abs_step)
    chunk_size = least(
        lit(_CHUNK_ELEMENTS),
        ceil_div(_widen_integer(lit(_CHUNK_SPAN)), abs_step),
        ceil_div(n_elements, greatest(lit(slices), lit(1))),
    )

    def element_at(index: Column) -> Column:
        return (
            _widen_integer(start) + _widen_integer(index) * _widen_integer(step)
        ).cast("bigint")

    first_idx = col("chunk_start")
    last_idx = first_idx + col("chunk_length") - 1
    return split_into_chunks(ranges, n_elements, chunk_size).select(
        *ranges.columns,
        explode(sequence(element_at(first_idx), element_at(last_idx), step)).alias(
            "element"
        ),
    )


def _widen_integer(value: Column) -> Column:
    """Cast to a wider decimal so that subtracting 64-bit integers cannot overflow."""
    return value.cast("decimal(20,0)")
