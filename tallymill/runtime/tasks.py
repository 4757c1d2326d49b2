"""Running Python inside tasks, with rows passed in Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 10_000


def to_struct_type(schema: StructType | str) -> StructType:
    """Accept a schema as a ``StructType`` or as DDL text."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def values_of(column: pa.Array) -> list:
    """A column as Python objects. Going through NumPy is many times faster where it is lossless."""
    is_number = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if pa.types.is_string(column.type) or (is_number and column.null_count == 0):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Stream the rows of Arrow batches."""
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_rows: int = BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of rows into Arrow batches."""
    for batch in batched(rows, batch_rows):
        columns = zip(zip(*batch, strict=True), schema.types, strict=True)
        yield pa.record_batch(
            [pa.array(values, kind) for values, kind in columns], schema=schema
        )


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Stream each partition through ``function``; no partition is ever held in memory."""
    struct = to_struct_type(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            function(batches_to_rows(batches)), arrow_schema, batch_rows
        )

    return rows.mapInArrow(run, struct)


def for_each(rows: DataFrame, action: Callable[..., object]) -> None:
    """Call ``action`` on the executors for every row, with one argument per column.

    A retried task repeats its calls, so the action should be safe to repeat.
    """

    def run(partition: Iterator[tuple]) -> Iterable[tuple]:
        for row in partition:
            action(*row)
        return ()

    map_partitions(rows, run, "done boolean").write.format("noop").mode("append").save()


def spread(scan: DataFrame) -> DataFrame:
    """Give every core a share of a scan that has too few splits. Large scans stay unshuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan
