"""Group-by-key operators for groups that may be too large for a single executor."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice, repeat, starmap
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.functions.numbers import floor_div
from tallymill.operators.ordering import add_row_numbers
from tallymill.runtime import storage
from tallymill.runtime.scratch import materialize, get_shared_root, temporary_folder
from tallymill.runtime.session import parallelism
from tallymill.runtime.tasks import (
    to_struct_type,
    rows_to_batches,
    map_partitions,
    batches_to_rows,
)

_BUFFERED_VALUES = 10_000


def group_in_blocks(
    df: DataFrame, key: str, columns: Sequence[str], size: int
) -> DataFrame:
    """Collect each key's rows, sorted by ``columns``, into arrays of ``size`` structs.

    Returns the key, a 0-based ``block_no`` and ``block``. Only a key's last block may be shorter.
    """
    numbered = add_row_numbers(df.select(key, *columns), [key], columns)
    block_no = floor_div(col("place") - 1, size).alias("block_no")
    return numbered.groupBy(key, block_no).agg(
        sort_array(collect_list(struct(*columns))).alias("block")
    )


def reduce_sorted_groups(
    df: DataFrame,
    key: str,
    value: str,
    reducer: Callable[[Iterator], tuple],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``reducer`` to an iterator over each key's values in ascending order.

    The reducer returns a tuple matching ``schema``; the result has the key and those columns.
    Duplicates are shuffled as one (value, count) pair, and large groups are sorted across tasks.
    Groups known to lie within one partition are reduced in place. The rest are spilled to shared
    storage as sorted runs and streamed to the reducer, so no task holds such a group in memory.
    """
    spark = df.sparkSession
    value_counts = df.groupBy(key, value).agg(count("*").alias("_n"))
    sorted_counts = value_counts.repartitionByRange(key, value).sortWithinPartitions(
        key, value
    )
    spill_schema = to_arrow_schema(value_counts.drop(key).schema)
    result_schema = StructType([df.schema[key]]).add("_answer", to_struct_type(schema))

    def reduce_entries(entries: Iterable[tuple]) -> tuple:
        return reducer(chain.from_iterable(starmap(repeat, entries)))

    def reduce_spilled_groups(spills: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, group_spills in groupby(spills, itemgetter(0)):
            yield group_key, reduce_entries(
                chain.from_iterable(_read_spill_file(uri) for _, uri in group_spills)
            )

    with temporary_folder(get_shared_root(spark), "groups") as folder:

        def reduce_or_spill(partition: Iterator[tuple]) -> Iterator[tuple]:
            for group_key, entries, is_complete in _runs(partition):
                if is_complete:
                    yield group_key, reduce_entries(entries), None
                else:
                    yield group_key, None, _write_spill_file(
                        entries, spill_schema, folder
                    )

        first_pass_schema = StructType([*result_schema]).add("_piece", "string")
        first_pass = materialize(
            map_partitions(
                sorted_counts, reduce_or_spill, first_pass_schema
            ).withColumn("_slice", spark_partition_id())
        )
        spills = (
            first_pass.where(col("_piece").isNotNull())
            .repartition(parallelism(spark), key)
            .sortWithinPartitions(key, "_slice")
            .select(key, "_piece")
        )
        second_pass = materialize(
            map_partitions(spills, reduce_spilled_groups, result_schema)
        )

    complete_groups = first_pass.where(col("_piece").isNull()).select(key, "_answer")
    return complete_groups.unionByName(second_pass).select(key, "_answer.*")


def _runs(partition: Iterator[tuple]) -> Iterator[tuple[object, Iterable[tuple], bool]]:
    """Yield ``(key, entries, is_complete)`` for each key in a sorted partition.

    A run is only known to be complete if it has other keys on both sides, so short runs are
    buffered until the next key is seen. Runs that fill the buffer are reported as incomplete.
    """
    pending_run = None
    for index, (group_key, run) in enumerate(groupby(partition, itemgetter(0))):
        if pending_run:
            yield *pending_run, True
            pending_run = None
        entries = map(itemgetter(1, 2), run)
        buffer = list(islice(entries, _BUFFERED_VALUES))
        if index == 0 or len(buffer) == _BUFFERED_VALUES:
            yield group_key, chain(buffer, entries), False
        else:
            pending_run = group_key, buffer
    if pending_run:
        yield *pending_run, False


def _write_spill_file(entries: Iterable[tuple], schema: pa.Schema, folder: str) -> str:
    uri = f"{folder}/{uuid.uuid4().hex}.arrow"
    with storage.create_file(uri) as file, pa.ipc.new_stream(file, schema) as writer:
        for batch in rows_to_batches(entries, schema):
            writer.write_batch(batch)
    return uri


def _read_spill_file(uri: str) -> Iterator[tuple]:
    with storage.open_file(uri) as file:
        yield from batches_to_rows(pa.ipc.open_stream(file))
