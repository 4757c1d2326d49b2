"""Per-part checksums of published files, so that large files can be verified in parallel."""

import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    inline,
    lit,
    some,
    sort_array,
    struct,
    udf,
)

from tallymill.runtime import storage
from tallymill.runtime.session import parallelism
from tallymill.sinks.frame import FileFraming

_READ_BUFFER_BYTES = 8 << 20


def file_checksums(parts: DataFrame, frame: FileFraming) -> DataFrame:
    """Return the ``start``, ``end`` and ``crc32`` of each file's header, parts and footer."""

    def build_range(end: Column, size: Column | int, checksum: Column | int) -> Column:
        fields = end - size, end, lit(checksum)
        return struct(*fields).cast("struct<start: bigint, end: bigint, crc32: bigint>")

    cumulative_window = Window.partitionBy("file_name").orderBy("part_no")
    end = len(frame.head) + F.sum("n_bytes").over(cumulative_window)
    header = build_range(lit(len(frame.head)), len(frame.head), zlib.crc32(frame.head))
    footer = build_range(
        F.sum("n_bytes") + frame.n_bytes, len(frame.tail), zlib.crc32(frame.tail)
    )
    byte_ranges = sort_array(concat(array(header, footer), collect_list("stretch")))
    return (
        parts.withColumn("stretch", build_range(end, col("n_bytes"), col("crc32")))
        .groupBy("file_name")
        .agg(F.filter(byte_ranges, lambda x: x["start"] < x["end"]).alias("checksums"))
    )


def find_checksum_mismatches(files: DataFrame) -> DataFrame:
    """Return the ``file_name`` of each ``file_path`` that does not match its ``checksums``."""

    @udf("bigint", useArrow=True)
    def compute_crc32(path, start, end):
        checksum = 0
        with storage.open_file(path) as file:
            for offset in range(start, min(end, file.size()), _READ_BUFFER_BYTES):
                checksum = zlib.crc32(
                    file.read_at(min(_READ_BUFFER_BYTES, end - offset), offset),
                    checksum,
                )
        return checksum

    ranges_df = files.select("file_name", "file_path", inline("checksums"))
    is_mismatch = compute_crc32("file_path", "start", "end") != col("crc32")
    return (
        ranges_df.repartition(parallelism(files.sparkSession))
        .select("file_name", is_mismatch.alias("altered"))
        .groupBy("file_name")
        .agg(some("altered").alias("altered"))
        .where("altered")
    )
