"""Run user-defined Python per element or per key, for logic beyond column expressions."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, islice, starmap
from operator import itemgetter
from typing import Any, NamedTuple, Protocol

from pyspark import AccumulatorParam, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, udf
from pyspark.sql.types import DataType, StructType

from tallymill.operators.aggregates import salt_bucket
from tallymill.runtime.scratch import materialize
from tallymill.runtime.tasks import to_struct_type, map_partitions

# A task flushes its accumulators after this many rows to bound memory usage.
_ROWS_PER_FLUSH = 500_000


class Aggregate(Protocol):
    """A mergeable aggregate. Its result must not depend on input order or partitioning."""

    def start(self) -> Any:
        """Return an empty accumulator. It must be picklable."""

    def add(self, accumulator: Any, value: Any) -> Any:
        """Add a value and return the updated accumulator."""

    def merge(self, left: Any, right: Any) -> Any:
        """Merge two accumulators and return the result."""

    def finish(self, accumulator: Any) -> tuple:
        """Return the output column values."""


class Step(NamedTuple):
    """A flat-map step: ``function`` maps a row's values to zero or more tuples of ``schema``."""

    function: Callable[..., Iterable[tuple]]
    schema: StructType | str


def chain_steps(df: DataFrame, *steps: Step) -> DataFrame:
    """Apply the steps to each row in order, feeding each step's output into the next.

    Evaluation is lazy. The steps are fused into a single pass per task, so no output is
    materialized and only the last step's output leaves Python.
    """

    def apply_steps(elements: Iterator[tuple]) -> Iterator[tuple]:
        for step in steps:
            elements = chain.from_iterable(starmap(step.function, elements))
        return elements

    schemas = [to_struct_type(step.schema) for step in steps]
    return map_partitions(df, apply_steps, schemas[-1]) if steps else df


def map_elements(
    function: Callable[..., Any], return_type: DataType | str, *columns: Column | str
) -> Column:
    """Apply a function as a scalar UDF, with one output per row. Nulls are passed as ``None``."""
    return udf(function, return_type, useArrow=True)(*columns)


def flat_map(
    df: DataFrame,
    column: str,
    function: Callable[[Any, Counter], Iterable[tuple]],
    schema: StructType | str,
    *,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, Counter]:
    """Eagerly apply a function that yields zero or more outputs per element.

    ``function(element, counters)`` yields tuples matching ``schema`` and may increment named
    counters. Returns the output rows, prefixed with the ``keep`` columns and a 1-based
    ``output_no``, and the counter totals, which count retried tasks only once. The output is
    materialized to compute the totals; use :func:`chain_steps` to avoid this when no counters are
    needed.
    """
    partition_counters = df.sparkSession.sparkContext.accumulator(
        {}, _LatestPerPartitionParam()
    )

    def process_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        counters = Counter()
        for *passthrough, element in partition:
            for output_no, output in enumerate(function(element, counters), 1):
                yield *passthrough, output_no, *output
        partition_counters.add({TaskContext.get().partitionId(): counters})

    prefix_schema = df.select(*keep, lit(0).cast("bigint").alias("output_no")).schema
    input_df = df.select(*keep, col(column).alias("_element"))
    output_df = materialize(
        map_partitions(
            input_df,
            process_partition,
            StructType([*prefix_schema, *to_struct_type(schema)]),
        )
    )
    totals = Counter()
    for counters in partition_counters.value.values():
        totals.update(counters)
    return output_df, totals


def aggregate_per_key(
    df: DataFrame,
    key_col: str,
    value_col: str,
    aggregate: Aggregate,
    schema: StructType | str,
    *,
    fanout: Column | int | None = None,
) -> DataFrame:
    """Apply a user-defined aggregate per key, returning the key and the columns of ``schema``.

    Values are combined map-side, so only accumulators are shuffled. ``fanout``, which may be an
    expression over the key, merges them in that many salt buckets before the final merge.
    """
    partial_schema = StructType([df.schema[key_col]]).add("_state", "binary")

    def partial_aggregate(partition: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in partition:
            states = {}
            for key, value in chain([first_row], islice(partition, _ROWS_PER_FLUSH)):
                state = states[key] if key in states else aggregate.start()
                states[key] = aggregate.add(state, value)
            yield from (
                (key, cloudpickle.dumps(state)) for key, state in states.items()
            )

    def merge_states(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(partition, itemgetter(0)):
            yield key, reduce(
                aggregate.merge, (cloudpickle.loads(state) for _, state in group)
            )

    def partial_merge(partition: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, cloudpickle.dumps(state)) for key, state in merge_states(partition)
        )

    def final_merge(partition: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, *aggregate.finish(state)) for key, state in merge_states(partition)
        )

    partials = map_partitions(
        df.select(key_col, value_col), partial_aggregate, partial_schema
    )
    if fanout is not None:
        salted = partials.withColumn(
            "_group", salt_bucket(spark_partition_id(), fanout)
        )
        salted = (
            salted.repartition(key_col, "_group")
            .drop("_group")
            .sortWithinPartitions(key_col)
        )
        partials = map_partitions(salted, partial_merge, partial_schema)
    return map_partitions(
        partials.repartition(key_col).sortWithinPartitions(key_col),
        final_merge,
        StructType([df.schema[key_col], *to_struct_type(schema)]),
    )


class _LatestPerPartitionParam(AccumulatorParam):
    """Keeps the latest value per partition, so recomputed partitions are not double-counted."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        value1.update(value2)
        return value1
