"""List files as a DataFrame and read the listed files.

Prefer Spark's text source for plain input. This reader covers what that source cannot do: take
file paths from a DataFrame, number lines, and read an export back byte for byte.
"""

import gzip
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_valid_utf8,
    posexplode,
    split,
    struct,
    udf,
    unix_millis,
    when,
    zeroifnull,
)

from tallymill.functions.file_names import base_name, is_gzip, is_hidden
from tallymill.operators.chunks import split_into_chunks
from tallymill.runtime import storage
from tallymill.runtime.session import listing_settings, parallelism, settings
from tallymill.runtime.tasks import map_partitions
from tallymill.sources.line_chunks import (
    CHUNKS_PER_BATCH,
    first_line_length,
    iter_line_chunks,
)

BLOCK_BYTES = 64 << 20
_BLOCK_COLUMNS = ("file_path", "compressed", "chunk_start", "chunk_length")


def list_files(spark: SparkSession, pattern: storage.Location) -> DataFrame:
    """Recursively list the non-hidden, non-empty files matching a path or glob pattern."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    with settings(spark, listing_settings(spark)):
        files = reader.load(storage.qualify_uri(spark, pattern))
    # Coalesce because Spark plans tasks by file size, even though a listing reads no content.
    return to_file_listing(files).coalesce(parallelism(spark))


def list_folder(spark: SparkSession, folder: storage.Location) -> DataFrame:
    """List the non-hidden, non-empty files directly in a folder, without glob expansion."""
    uri = storage.qualify_uri(spark, folder)
    files = list_files(spark, storage.escape_glob(uri))
    return files.where(
        col("file_path") == concat(lit(uri.rstrip("/") + "/"), "file_name")
    )


def to_file_listing(binary_files: DataFrame) -> DataFrame:
    """Select the metadata of non-hidden files from a ``binaryFile`` source without opening them."""
    return binary_files.where(~is_hidden("path")).select(
        col("path").alias("file_path"),
        base_name("path").alias("file_name"),
        col("length").alias("n_bytes"),
        unix_millis("modificationTime").alias("modified_ms"),
    )


def read_files(
    files: DataFrame,
    *,
    verbatim: bool = False,
    number_by: Sequence[str] | None = None,
    start: Column | int = 0,
    end: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the listed files into one row per ``line``, keeping the listing's columns.

    Uncompressed files are read in blocks, so large files are split across tasks, and lines are
    never shuffled. Invalid UTF-8 becomes U+FFFD. With ``verbatim``, only LF ends a line and nothing
    is decompressed; the byte offsets ``start`` and ``end`` can then select a range of whole lines.

    ``number_by`` adds a 1-based ``line_no`` that continues, in path order, across files with the
    same values in these columns. All but the last of their blocks are then read twice.
    """
    compressed = lit(False) if verbatim else is_gzip("file_path")
    block_size = when(compressed, col("n_bytes")).otherwise(block_bytes)
    blocks = (
        split_into_chunks(
            files, (col("n_bytes") if end is None else end) - start, block_size
        )
        .withColumns(
            {"compressed": compressed, "chunk_start": col("chunk_start") + start}
        )
        .select(struct(*files.columns).alias("file"), *_BLOCK_COLUMNS)
    )
    numbered = number_by is not None
    if numbered:
        blocks = _with_line_offsets(blocks, number_by, verbatim)
    else:
        blocks = blocks.withColumn("lines_before", lit(0).cast("bigint"))

    def read_partition(partition: Iterator[tuple]) -> Iterator[tuple]:
        for file, *block, lines_before in partition:
            for chunk in _read_block(*block, verbatim):
                yield file, lines_before, chunk
                lines_before += chunk.count(b"\n") + 1

    schema = blocks.select("file", "lines_before", lit(b"").alias("chunk")).schema
    text = make_valid_utf8(col("chunk").cast("string"))
    lines = map_partitions(blocks, read_partition, schema, CHUNKS_PER_BATCH).select(
        "file.*", "lines_before", posexplode(split(text, "\n")).alias("place", "line")
    )
    line_no = (col("lines_before") + col("place") + 1).alias("line_no")
    return lines.select(*files.columns, *([line_no] if numbered else []), "line")


def _with_line_offsets(
    blocks: DataFrame, number_by: Sequence[str], verbatim: bool
) -> DataFrame:
    """Add the line count of all preceding blocks. The window processes one small row per block."""

    @udf("bigint", useArrow=True)
    def count_lines(is_last, *block):
        chunks = () if is_last else _read_block(*block, verbatim)
        return sum(chunk.count(b"\n") + 1 for chunk in chunks)

    is_last_block = col("chunk_start") + col("chunk_length") == col("file.n_bytes")
    preceding_window = (
        Window.partitionBy(*(col("file")[name] for name in number_by))
        .orderBy("file_path", "chunk_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks.withColumn(
            "n_lines",
            count_lines(is_last_block & ("file_path" in number_by), *_BLOCK_COLUMNS),
        )
        .withColumn("lines_before", zeroifnull(F.sum("n_lines").over(preceding_window)))
        .drop("n_lines")
        .repartition(parallelism(blocks.sparkSession))
    )


def _read_block(
    path: str, compressed: bool, start: int, length: int, verbatim: bool
) -> Iterator[bytes]:
    """Yield the lines that begin within a block, in chunks."""
    with storage.open_file(path) as file:
        if compressed:
            yield from iter_line_chunks(gzip.open(file))
            return
        file_size = file.size()

        def find_next_line_start(offset: int) -> int:
            if offset in (0, file_size):
                return offset
            remainder = file.get_stream(offset - 1, file_size - offset + 1)
            return offset - 1 + first_line_length(remainder, verbatim=verbatim)

        begin = find_next_line_start(start)
        end = find_next_line_start(start + length)
        content = file.get_stream(begin, end - begin)
        yield from iter_line_chunks(
            content, verbatim=verbatim, at_file_start=begin == 0
        )
