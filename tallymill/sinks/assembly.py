"""Byte-level concatenation of each file's staged parts, parallelized as far as storage allows.

* With offset writes enabled, each part is copied independently to its offset in the target file.
* With native concatenation, as on HDFS, tasks write segments of a large file in parallel and the
  file system then concatenates them.
* Other file systems support only sequential writes, so one task streams a file's parts in order.
"""

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    format_string,
    lit,
    row_number,
    sha2,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallymill.functions.numbers import floor_div
from tallymill.runtime import storage
from tallymill.runtime.scratch import materialize
from tallymill.runtime.session import parallelism
from tallymill.runtime.tasks import map_partitions
from tallymill.sinks.frame import FileFraming

SEGMENT_BYTES = 1 << 30
_COPY_BUFFER_BYTES = 8 << 20


def assemble_files(
    parts: DataFrame, frame: FileFraming, staging: str, keep_parts: bool
) -> DataFrame:
    """Validate and concatenate parts, returning a row per file with totals and ``staged_path``.

    A single-part file reuses its part instead of copying it, unless ``keep_parts`` is set.
    """
    spark = parts.sparkSession
    use_offsets = storage.supports_offset_writes(spark, staging)
    use_native_concat = not use_offsets and storage.can_concatenate(spark, staging)

    needs_copy = lit(keep_parts) | (col("n_parts") > 1)
    assembled_path = concat(lit(f"{staging}/joined-"), sha2("file_name", 256))
    segment_path = format_string(
        "%s.%09d", assembled_path, floor_div(col("_piece.offset"), SEGMENT_BYTES)
    )
    is_segmented = (
        lit(use_native_concat) & needs_copy & (col("n_bytes") > SEGMENT_BYTES)
    )
    ranges_df = (
        _with_copy_ranges(parts, frame)
        .withColumn(
            "staged_path",
            when(needs_copy, assembled_path).otherwise(col("_piece.path")),
        )
        .withColumn(
            "_target", when(is_segmented, segment_path).otherwise(col("staged_path"))
        )
    )
    files = materialize(_copy_ranges(ranges_df, frame, use_offsets))

    if use_native_concat:
        # One concat call per large file; no file data passes through the driver.
        large_files = ranges_df.where(col("_target") != col("staged_path")).groupBy(
            "staged_path"
        )
        for path, segments in large_files.agg(
            sort_array(collect_set("_target"))
        ).toLocalIterator():
            storage.concatenate(spark, segments, path)
    return files


def require_size(path: str, size: int) -> None:
    """Raise ``FileNotFoundError`` unless the file exists and has the expected size."""
    if storage.file_size(path) != size:
        raise FileNotFoundError(f"{path} is missing or does not have its {size} bytes")


def _with_copy_ranges(parts: DataFrame, frame: FileFraming) -> DataFrame:
    """Add file totals and a ``_piece`` struct (source byte range and target offset) to each part.

    Every part has a header and footer. Only the first header and the last footer are kept.
    """
    file_window = Window.partitionBy("file_name").orderBy("part_no")
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    part_rank = row_number().over(file_window)
    n_parts = count("*").over(full_window)
    header_trim = when(part_rank > 1, len(frame.head)).otherwise(0)
    footer_trim = when(part_rank < n_parts, len(frame.tail)).otherwise(0)
    size = col("n_bytes") + frame.n_bytes
    byte_range = struct(
        part_rank.alias("place"),
        col("part_path").alias("path"),
        size.alias("size"),
        header_trim.alias("start"),
        (size - footer_trim).alias("end"),
        (zeroifnull(F.sum("n_bytes").over(preceding_window)) + header_trim).alias(
            "offset"
        ),
    )
    return parts.select(
        *parts.drop("part_no", "part_path", "n_lines", "n_bytes").columns,
        n_parts.alias("n_parts"),
        (F.sum("n_lines").over(full_window) + frame.n_lines).alias("n_lines"),
        (F.sum("n_bytes").over(full_window) + frame.n_bytes).alias("n_bytes"),
        byte_range.alias("_piece"),
    )


def _copy_ranges(
    ranges_df: DataFrame, frame: FileFraming, use_offsets: bool
) -> DataFrame:
    """Copy each byte range to its ``_target``, unless that is its source. Return a row per file."""
    files = ranges_df.drop("_piece", "_target")
    group_id = col("_piece.place") if use_offsets else lit(0)
    copy_groups = ranges_df.groupBy(
        *files.columns, "_target", group_id.alias("_turn")
    ).agg(sort_array(collect_list("_piece")).alias("_pieces"))

    def copy_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for *file_fields, target, _, byte_ranges in partition:
            first = byte_ranges[0]
            for byte_range in byte_ranges:
                require_size(byte_range["path"], byte_range["size"])
            if target != first["path"]:
                with storage.create_file(
                    target, first["offset"] if use_offsets else None
                ) as output:
                    for byte_range in byte_ranges:
                        _copy_range(byte_range, frame, output)
            if first["place"] == 1:
                yield tuple(file_fields)

    repartitioned_df = copy_groups.repartition(parallelism(ranges_df.sparkSession))
    return map_partitions(repartitioned_df, copy_partition, files.schema)


def _copy_range(byte_range: dict, frame: FileFraming, output: BinaryIO) -> None:
    with storage.open_file(byte_range["path"]) as source:
        if not frame.encloses(source):
            raise ValueError(
                f"{byte_range['path']} lacks its header, its footer or its last line end"
            )
        for offset in range(byte_range["start"], byte_range["end"], _COPY_BUFFER_BYTES):
            output.write(
                source.read_at(
                    min(_COPY_BUFFER_BYTES, byte_range["end"] - offset), offset
                )
            )
