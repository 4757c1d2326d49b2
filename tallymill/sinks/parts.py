"""The first phase of an export, in which tasks write part files to a staging folder.

A *part* holds the lines that one task writes for one output file. Most files have a single part. A
hot key has many, written in parallel and then concatenated by :mod:`tallymill.sinks.assembly`.
"""

import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.operators.ordering import Order, range_partition
from tallymill.runtime import storage
from tallymill.runtime.scratch import materialize
from tallymill.runtime.tasks import to_struct_type, rows_to_batches
from tallymill.sinks.frame import NO_FRAMING, FileFraming

_PART_COLUMNS = (
    "part_no int, part_path string, n_lines bigint, n_bytes bigint, crc32 bigint"
)


def partition_for_write(
    df: DataFrame, keys: Sequence[str], order_by: Order = ()
) -> DataFrame:
    """Repartition and sort by ``keys`` and any ``order_by``, splitting hot keys across tasks."""
    if order_by:
        shuffled_df = range_partition(df, [*keys, *order_by])
    else:
        shuffled_df = df.hint("rebalance", *keys)
    return shuffled_df.sortWithinPartitions(*keys, *order_by)


def write_parts(
    sorted_df: DataFrame,
    keys: Sequence[str],
    text: Column | str,
    staging: str,
    frame: FileFraming = NO_FRAMING,
) -> DataFrame:
    """Write each run of equal, non-null ``keys`` as a framed part file. Return a row per part.

    ``n_lines``, ``n_bytes`` and ``crc32`` exclude the header and footer. Task attempts use unique
    paths and only successful ones are checkpointed, so output of failed ones is never published.
    """
    schema = StructType(
        [*sorted_df.select(*keys).schema, *to_struct_type(_PART_COLUMNS)]
    )
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, chunks in groupby(_iter_joined_runs(batches), itemgetter(0)):
            path = f"{staging}/{uuid.uuid4().hex}"
            n_lines = 0
            n_bytes = 0
            checksum = 0
            with storage.create_file(path) as file:
                file.write(frame.head)
                for _, chunk in chunks:
                    n_lines += chunk.count(b"\n")
                    n_bytes += file.write(chunk)
                    checksum = zlib.crc32(chunk, checksum)
                file.write(frame.tail)
            yield *key, TaskContext.get().partitionId(), path, n_lines, n_bytes, checksum

    lines = sorted_df.select(
        *keys, concat(text, lit("\n")).cast("binary").alias("_line")
    )
    return materialize(
        lines.mapInArrow(
            lambda batches: rows_to_batches(write_partition(batches), arrow_schema),
            schema,
        )
    )


def _iter_joined_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    """Yield the keys and concatenated lines of each equal-key run, using vectorized operations."""
    for batch in filter(len, batches):
        *keys, lines = batch.columns
        key_changed = np.any(
            [pc.not_equal(key[1:], key[:-1]).to_numpy(False) for key in keys], axis=0
        )
        run_starts = np.append(0, np.flatnonzero(key_changed) + 1)
        runs = pa.ListArray.from_arrays(
            np.append(run_starts, len(lines)), lines.cast(pa.binary())
        )
        run_keys = zip(*(key.take(run_starts).to_pylist() for key in keys))
        yield from zip(run_keys, pc.binary_join(runs, b"").to_pylist())
