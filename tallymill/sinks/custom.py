"""Support for writing to user-defined sinks."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallymill.functions.file_names import KeyedNames
from tallymill.runtime.scratch import materialize
from tallymill.runtime.session import parallelism
from tallymill.runtime.storage import Location
from tallymill.runtime.tasks import to_struct_type, map_partitions
from tallymill.sinks.quarantine import ExportRun, null_checks, quarantine_invalid_rows


class Writer(ABC):
    """Writes the rows of one task."""

    @abstractmethod
    def write(self, *row) -> None:
        """Write a row, given as one argument per column, or a key and its values."""

    @abstractmethod
    def close(self) -> Iterable[tuple]:
        """Close the writer and return its result as rows matching the sink's ``result_schema``."""

    def abort(self) -> None:
        """Release the writer's resources after a failure. The write will be retried."""


class Sink(ABC):
    """A destination written by parallel writers and committed in a single finalize step.

    The sink is sent to the executors, so it must be picklable.
    """

    result_schema: StructType | str

    def validate(self, schema: StructType) -> None:
        """Raise if rows of this schema cannot be written. Called before any other method."""

    def initialize(self) -> None:
        """Prepare the destination. Called once, before any writer opens."""

    @abstractmethod
    def open(self, uid: str) -> Writer:
        """Return a writer. ``uid`` is unique to each writer, even across task retries."""

    @abstractmethod
    def finalize(self, results: DataFrame) -> None:
        """Commit the write, given all results and their ``writer_uid``. Must be idempotent."""


def write_to_sink(
    df: DataFrame,
    sink: Sink,
    columns: Sequence[str],
    *,
    group_by: str | None = None,
    required: Sequence[str] = (),
    quarantine: Location | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write ``columns`` to ``sink`` and return the results passed to :meth:`Sink.finalize`.

    Each successful writer's results appear exactly once. They are not collected to the driver, so
    they may be as large as the data. Rows with a null in a ``required`` column are quarantined;
    writes that share a ``run_id`` record such a row only once.

    With ``group_by``, exactly one writer is called once per key, with the key and an iterator over
    its values: scalars for one column, or tuples for several. The values are streamed from Spark's
    sorter, so a group need not fit in memory, and the iterator is valid only during that call.
    """
    keys = [] if group_by is None else [group_by]
    sink.validate(df.select(*keys, *columns).schema)
    run = ExportRun(quarantine, KeyedNames(uid=run_id or uuid.uuid4().hex))
    valid_df = (
        quarantine_invalid_rows(df, null_checks(*required), quarantine, run)[0]
        if required
        else df
    )
    valid_df = valid_df.select(*keys, *columns)
    if keys:
        n_writers = parallelism(df.sparkSession)
        valid_df = valid_df.repartition(n_writers, *keys).sortWithinPartitions(*keys)
    sink.initialize()

    def write_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        if keys:
            get_value = itemgetter(*range(1, len(columns) + 1))
            partition = (
                (key, map(get_value, group))
                for key, group in groupby(partition, itemgetter(0))
            )
        first_row = next(partition, None)
        if first_row is None:
            return
        uid = uuid.uuid4().hex
        writer = sink.open(uid)
        try:
            for row in chain([first_row], partition):
                writer.write(*row)
        except BaseException:
            writer.abort()
            raise
        yield from ((uid, *result) for result in writer.close())

    schema = StructType(
        [*to_struct_type("writer_uid string"), *to_struct_type(sink.result_schema)]
    )
    results = materialize(map_partitions(valid_df, write_partition, schema))
    sink.finalize(results)
    return results
