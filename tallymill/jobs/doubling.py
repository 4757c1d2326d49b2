"""Double ranges of integers and pass each result to a callback on the executors."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tallymill.functions.numbers import doubled
from tallymill.runtime.scratch import materialize
from tallymill.runtime.tasks import for_each, map_partitions
from tallymill.sources.ranges import expand_ranges, number_range

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DoublingResult:
    """The records returned by the callback, one per element, and the rejected ranges."""

    recorded: DataFrame
    rejected: DataFrame


def double_range(
    spark: SparkSession,
    action: Callable[[int | None], object] = print,
    start: int = 1,
    end: int = 100_000,
    step: int = 1,
    slices: int | None = 10,
) -> None:
    """Double each integer in a range and call ``action`` with the result (``None`` on overflow)."""
    numbers = number_range(spark, start, end, step, slices)
    for_each(numbers.select(doubled("element").alias("doubled")), action)


def double_ranges(
    ranges: DataFrame,
    action: Callable[[int, int, int | None], tuple],
    schema: StructType | str,
) -> DoublingResult:
    """Eagerly call ``action(range_id, element, doubled)`` for every element of every range.

    ``action`` must return a record matching ``schema``. Records are checkpointed, so reading them
    does not rerun it. A null ``range_step`` defaults to 1; ranges with a zero step are rejected.
    """
    step = coalesce("range_step", lit(1))
    rejected = ranges.where(step == 0).withColumn("reason", lit("zero_step"))
    if n_rejected := rejected.count():
        log.warning("rejected %d range(s) with a step of zero", n_rejected)

    elements = expand_ranges(
        ranges, col("range_start"), col("range_end"), step, col("n_slices")
    ).select("range_id", "element", doubled("element").alias("doubled"))
    records = map_partitions(
        elements, lambda rows: (action(*row) for row in rows), schema
    )
    return DoublingResult(materialize(records), rejected)
