"""Export lines to sharded text files as unescaped UTF-8, each line terminated by LF."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.file_names import ShardNames
from tallymill.functions.numbers import floor_div
from tallymill.operators.ordering import Order, range_partition
from tallymill.runtime import storage
from tallymill.runtime.session import parallelism
from tallymill.sinks.export import ExportResult
from tallymill.sinks.frame import NO_FRAMING, FileFraming
from tallymill.sinks.parts import partition_for_write, write_parts
from tallymill.sinks.publish import publishing
from tallymill.sinks.quarantine import ExportRun, null_checks, quarantine_invalid_rows

SHARD_NAMES = ShardNames()


def write_lines(
    df: DataFrame,
    folder: storage.Location,
    *,
    column: str = "line",
    names: ShardNames = SHARD_NAMES,
    quarantine: storage.Location | None = None,
    staging: storage.Location | None = None,
) -> ExportResult:
    """Write one file per non-empty partition, without a shuffle.

    The file count depends on the data. If a previous export wrote a different number of files under
    these names, this one fails before publishing anything, since stale files would remain.
    """
    valid, rejected = quarantine_invalid_rows(
        df, null_checks(column), quarantine, ExportRun(folder, names)
    )
    sharded = valid.withColumn("_shard", spark_partition_id())
    return ExportResult(
        *_publish_shards(sharded, column, folder, names, NO_FRAMING, staging), rejected
    )


def write_shards(
    df: DataFrame,
    folder: storage.Location,
    n_shards: int,
    *,
    column: str = "line",
    shard_by: Column | str | None = None,
    order_by: Order = (),
    names: ShardNames = SHARD_NAMES,
    frame: FileFraming = NO_FRAMING,
    quarantine: storage.Location | None = None,
    staging: storage.Location | None = None,
) -> ExportResult:
    """Write one file per non-empty shard, numbered consecutively as ``shard_no``.

    A row's shard is the integer ``shard_by`` (by default a hash of the line) modulo ``n_shards``.
    The shard count does not limit write parallelism.
    """
    _validate_file_count(n_shards)
    valid, rejected = quarantine_invalid_rows(
        df, null_checks(column), quarantine, ExportRun(folder, names)
    )
    shard = pmod(xxhash64(column) if shard_by is None else shard_by, lit(n_shards))
    sharded = partition_for_write(
        valid.withColumn("_shard", zeroifnull(shard)), ["_shard"], order_by
    )
    return ExportResult(
        *_publish_shards(sharded, column, folder, names, frame, staging), rejected
    )


def write_sorted(
    df: DataFrame,
    folder: storage.Location,
    max_files: int,
    order_by: Order,
    *,
    column: str = "line",
    names: ShardNames = SHARD_NAMES,
    frame: FileFraming = NO_FRAMING,
    quarantine: storage.Location | None = None,
    staging: storage.Location | None = None,
) -> ExportResult:
    """Write files of roughly equal length, with lines sorted within and across files."""
    _validate_file_count(max_files)
    valid, rejected = quarantine_invalid_rows(
        df, null_checks(column), quarantine, ExportRun(folder, names)
    )
    tasks_per_file = -(-parallelism(df.sparkSession) // max_files)
    sharded = (
        range_partition(valid, order_by, max_files * tasks_per_file)
        .sortWithinPartitions(*order_by)
        .withColumn("_shard", floor_div(spark_partition_id(), tasks_per_file))
    )
    return ExportResult(
        *_publish_shards(sharded, column, folder, names, frame, staging), rejected
    )


def _validate_file_count(n_files: int) -> None:
    if n_files < 1:
        raise ValueError(f"cannot write {n_files} files")


def _publish_shards(
    sharded: DataFrame,
    column: str,
    folder: storage.Location,
    names: ShardNames,
    frame: FileFraming,
    staging: storage.Location | None,
) -> tuple[str, DataFrame]:
    # These unpartitioned windows process only one row per task and shard, not one per line.
    shard_window = Window.orderBy("_shard")
    full_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with publishing(sharded.sparkSession, folder, staging) as publisher:
        parts = (
            write_parts(sharded, ["_shard"], column, publisher.staging, frame)
            .withColumn("shard_no", dense_rank().over(shard_window) - 1)
            .withColumn("n_shards", F.max("shard_no").over(full_window) + 1)
            .withColumn("file_name", names.name(col("shard_no"), col("n_shards")))
            .drop("_shard")
        )
        publisher.refuse_leftovers(parts, names.pattern)
        return publisher.folder, publisher.publish(parts, frame)
