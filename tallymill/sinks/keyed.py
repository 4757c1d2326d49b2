"""Text file exports partitioned by key.

Values are written unescaped in UTF-8, each followed by LF; the key appears only in the file name.
Rerunning an export with the same names overwrites only the files for the keys it contains.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    repeat,
)

from tallymill.functions.file_names import KeyedNames, ShardNames
from tallymill.functions.numbers import floor_div
from tallymill.operators.chunks import split_into_chunks
from tallymill.operators.ordering import Order, add_row_numbers
from tallymill.runtime.storage import Location
from tallymill.sinks.export import ExportResult
from tallymill.sinks.frame import NO_FRAMING, FileFraming
from tallymill.sinks.parts import partition_for_write, write_parts
from tallymill.sinks.publish import publishing
from tallymill.sinks.quarantine import (
    RejectionChecks,
    RejectedRowError,
    ExportRun,
    key_checks,
    quarantine_invalid_rows,
)

KEYED_NAMES = KeyedNames()
ROLLING_NAMES = ShardNames(prefix="key-")
_REPEATED_BYTES = 32 << 10


def write_per_key(
    df: DataFrame,
    key: str,
    value: str,
    folder: Location,
    *,
    names: KeyedNames = KEYED_NAMES,
    frame: FileFraming = NO_FRAMING,
    order_by: Order = (),
    quarantine: Location | None = None,
    strict: bool = False,
    staging: Location | None = None,
) -> ExportResult:
    """Write exactly one file per key. The manifest also includes the key and ``export_uid``.

    Rows with a null value, or with a key that is null, empty or too long for a file name, go to
    ``quarantine``. With ``strict``, a null key fails the export before anything is published.
    """
    valid_df, rejected_df = quarantine_invalid_rows(
        df, key_value_checks(key, value), quarantine, ExportRun(folder, names)
    )
    if strict and not rejected_df.where(col("reason") == "null_key").isEmpty():
        raise RejectedRowError(f"found a row with a null {key}")
    sorted_df = partition_for_write(valid_df, [key], order_by)
    return ExportResult(
        *_publish_keyed_files(sorted_df, key, value, folder, names, frame, staging),
        rejected_df,
    )


def write_groups(
    df: DataFrame, key: str, values: str, folder: Location, **options
) -> ExportResult:
    """Like :func:`write_per_key`, but for an array column. A key may appear in multiple rows.

    Rejected elements are quarantined individually, as ``value`` with a 1-based ``element_no``.
    """
    exploded_df = df.select(
        *df.drop(values).columns, posexplode_outer(values).alias("element_no", "value")
    ).withColumn("element_no", col("element_no") + 1)
    is_invalid_key = greatest(*key_checks(key).values())
    filtered_df = exploded_df.where(col("element_no").isNotNull() | is_invalid_key)
    return write_per_key(filtered_df, key, "value", folder, **options)


def write_repeated(
    counts_df: DataFrame,
    key: str,
    value: str,
    count: str,
    folder: Location,
    *,
    names: KeyedNames = KEYED_NAMES,
    frame: FileFraming = NO_FRAMING,
    staging: Location | None = None,
) -> DataFrame:
    """Write one file per key, repeating each value ``count`` times, and return the manifest.

    Values are replicated in the write tasks, so shuffle size scales with the distinct values
    rather than the output size. Keys must be valid in file names, and values must be non-null.
    """
    line = concat(value, lit("\n"))
    lines_per_chunk = floor_div(lit(_REPEATED_BYTES), octet_length(line)) + 1
    chunks = split_into_chunks(
        counts_df.select(key, value, count), col(count), lines_per_chunk
    )
    text = concat(repeat(line, (col("chunk_length") - 1).cast("int")), value)
    sorted_df = chunks.sortWithinPartitions(key)
    return _publish_keyed_files(sorted_df, key, text, folder, names, frame, staging)[1]


def write_rolling(
    df: DataFrame,
    key: str,
    value: str,
    folder: Location,
    *,
    order_by: Order,
    values_per_file: int | None = None,
    even_parts: int = 64,
    names: ShardNames = ROLLING_NAMES,
    frame: FileFraming = NO_FRAMING,
    quarantine: Location | None = None,
    staging: Location | None = None,
) -> ExportResult:
    """Split each key's ordered values into numbered files; only a key's last file may be partial.

    ``values_per_file`` defaults to the valid row count divided by ``even_parts``, rounded up, so
    only hot keys are split. The manifest also includes the key, ``shard_no`` and ``n_shards``.
    """
    if even_parts < 1 or (values_per_file is not None and values_per_file < 1):
        raise ValueError("a file must hold at least one value")
    valid_df, rejected_df = quarantine_invalid_rows(
        df, key_value_checks(key, value), quarantine, ExportRun(folder, names)
    )
    numbered_df = add_row_numbers(valid_df, [key], order_by)
    shard_size = values_per_file or max(1, -(-numbered_df.count() // even_parts))
    sharded_df = numbered_df.withColumn(
        "shard_no", floor_div(col("place") - 1, shard_size).cast("int")
    )
    file_keys = [key, "shard_no"]

    with publishing(df.sparkSession, folder, staging) as publisher:
        sorted_df = sharded_df.sortWithinPartitions(key, "place")
        parts = (
            write_parts(sorted_df, file_keys, value, publisher.staging, frame)
            .withColumn("n_shards", F.max("shard_no").over(Window.partitionBy(key)) + 1)
            .withColumn(
                "file_name", names.keyed_name(key, col("shard_no"), col("n_shards"))
            )
        )
        escaped_key = regexp_extract("file_name", names.keyed_pattern, 1)
        publisher.refuse_leftovers(parts, names.keyed_pattern, escaped_key)
        return ExportResult(
            publisher.folder, publisher.publish(parts, frame), rejected_df
        )


def key_value_checks(key: str, value: str) -> RejectionChecks:
    """Return the checks that reject invalid keys and null values in a keyed export."""
    return {**key_checks(key), "null_value": col(value).isNull()}


def _publish_keyed_files(
    sorted_df: DataFrame,
    key: str,
    text: Column | str,
    folder: Location,
    names: KeyedNames,
    frame: FileFraming,
    staging: Location | None,
) -> tuple[str, DataFrame]:
    with publishing(sorted_df.sparkSession, folder, staging) as publisher:
        parts = write_parts(sorted_df, [key], text, publisher.staging, frame)
        named_parts = parts.withColumns(
            {"export_uid": lit(names.uid), "file_name": names.name(key)}
        )
        return publisher.folder, publisher.publish(named_parts, frame)
