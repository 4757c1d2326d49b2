"""Exports that pack many small key groups into a few files, with a byte-offset index by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, get, lit, octet_length

from tallymill.functions.file_names import ShardNames
from tallymill.functions.numbers import floor_div
from tallymill.functions.text import format_pair
from tallymill.operators.ordering import add_running_totals
from tallymill.runtime.scratch import (
    materialize,
    require_empty_location,
    write_scratch_table,
    write_table,
)
from tallymill.runtime.storage import Location
from tallymill.sinks.export import ExportResult
from tallymill.sinks.quarantine import ExportRun, null_checks, quarantine_invalid_rows
from tallymill.sinks.sharded import write_shards

PACK_NAMES = ShardNames(prefix="pack-")


def write_packed(
    df: DataFrame,
    key: str,
    value: str,
    folder: Location,
    index_table: Location,
    max_files: int,
    *,
    names: ShardNames = PACK_NAMES,
    quarantine: Location | None = None,
    staging: Location | None = None,
) -> tuple[ExportResult, DataFrame]:
    """Write ``key: value`` lines so that each key forms one contiguous block in a single file.

    Returns the export result and the index, a new table written after the files are published.
    The index holds each key's ``shard_no``, ``start_byte``, ``n_values`` and ``n_bytes``.
    """
    # Overwriting the files behind an existing index would invalidate its byte offsets.
    require_empty_location(df.sparkSession, index_table)
    valid_df, rejected_df = quarantine_invalid_rows(
        df, null_checks(key, value), quarantine, ExportRun(folder, names)
    )
    lines = valid_df.select(key, format_pair(key, value).alias("line"))
    index_df = write_scratch_table(_assign_blocks_to_files(lines, key, max_files))
    sharded_df = lines.join(index_df.select(key, "shard_no"), key)
    export = write_shards(
        sharded_df,
        folder,
        max_files,
        shard_by="shard_no",
        order_by=[key, "line"],
        names=names,
        staging=staging,
    )
    return ExportResult(export.folder, export.manifest, rejected_df), write_table(
        index_df, index_table
    )


def _assign_blocks_to_files(lines: DataFrame, key: str, max_files: int) -> DataFrame:
    """Sort blocks by key and assign them to files by splitting the total bytes into equal ranges.

    A block is assigned to the range containing its start offset, so a file exceeds the target size
    by less than its last block. Ranges entirely covered by a large block produce no file.
    """
    block_sizes = lines.groupBy(key).agg(
        count("*").alias("n_values"), F.sum(octet_length("line") + 1).alias("n_bytes")
    )
    blocks = materialize(
        add_running_totals(block_sizes, [], [key], {"end": col("n_bytes")})
    )
    total_bytes = blocks.agg(F.max("end")).first()[0] or 1
    start = col("end") - col("n_bytes")
    blocks = blocks.withColumn(
        "span", floor_div(start.cast("decimal(20,0)") * max_files, total_bytes)
    )

    # Safe to collect: one row per file, so at most max_files rows.
    files = sorted(blocks.groupBy("span").agg(F.min(start)).collect())
    span_ids, file_offsets = (
        lit([file[i] for file in files]).cast("array<long>") for i in (0, 1)
    )
    shard_no = (array_position(span_ids, col("span")) - 1).cast("int")
    return blocks.select(
        key,
        shard_no.alias("shard_no"),
        (start - get(file_offsets, shard_no)).alias("start_byte"),
        "n_values",
        "n_bytes",
    )
