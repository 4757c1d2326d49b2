"""Read plain or gzip-compressed text files.

Lines end at LF, CRLF or CR, and a leading byte-order mark is stripped. Files whose names start with
``_`` or ``.`` are skipped. Only ``.gz`` files are treated as compressed. A corrupt gzip file is
reported and skipped entirely, whereas Spark's ``ignoreCorruptFiles`` would silently keep the lines
read before the error.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_valid_utf8, udf, when

from tallymill.functions.file_names import is_gzip, is_hidden
from tallymill.runtime import storage
from tallymill.runtime.scratch import materialize
from tallymill.runtime.session import listing_settings, parallelism, settings
from tallymill.sources.files import list_files, read_files
from tallymill.sources.line_chunks import detect_gzip_corruption

log = logging.getLogger(__name__)

# Spark's text source decompresses these extensions (case-insensitive) and fails on a colon.
_SPARK_UNSUPPORTED_PATH_PATTERN = (
    r"(?i)\.(gz|gzip|bz2|deflate|lz4|lzo|lzo_deflate|snappy|zst|zstd|xz|br)\z|:|%3A"
)


@dataclass(frozen=True)
class TextInput:
    """Lines from the readable files, plus the ``file_path`` and ``damage`` of corrupt files."""

    lines: DataFrame
    damaged: DataFrame


def read_lines(spark: SparkSession, pattern: storage.Location) -> TextInput:
    """Recursively read the files matching a path or glob pattern into a ``line`` column.

    Uses Spark's text source, falling back to the custom reader for file names it would mishandle.
    """
    # Filtering on this column prunes the listing, so neither reader scans the other's files.
    file_name = col("_metadata.file_name")
    with settings(spark, listing_settings(spark)):
        text = spark.read.text(
            storage.qualify_uri(spark, pattern), recursiveFileLookup=True
        )
    plain_text = text.where(
        ~file_name.rlike(_SPARK_UNSUPPORTED_PATH_PATTERN) & ~is_hidden(file_name)
    )
    fallback = read_listed_files(
        list_files(spark, pattern).where(
            file_name.rlike(_SPARK_UNSUPPORTED_PATH_PATTERN)
        )
    )
    lines = plain_text.select(make_valid_utf8("value").alias("line"))
    return TextInput(lines.unionByName(fallback.lines.select("line")), fallback.damaged)


def read_numbered_lines(spark: SparkSession, pattern: storage.Location) -> TextInput:
    """Like :func:`read_lines`, with each line's ``file_path``, ``file_name`` and ``line_no``."""
    return read_listed_files(list_files(spark, pattern), numbered=True)


def read_listed_files(files: DataFrame, *, numbered: bool = False) -> TextInput:
    """Eagerly validate the gzip files in a listing, then read all files that are not corrupt."""

    @udf("string", useArrow=True)
    def detect_corruption(path):
        if path is None:
            return None
        with storage.open_file(path) as file:
            return detect_gzip_corruption(file)

    gzip_error = detect_corruption(when(is_gzip("file_path"), col("file_path")))
    repartitioned = files.repartition(parallelism(files.sparkSession))
    checked_files = materialize(repartitioned.withColumn("damage", gzip_error))
    corrupt_files = checked_files.where(col("damage").isNotNull()).select(
        "file_path", "damage"
    )
    warn_about_corrupt_files(corrupt_files)
    valid_files = checked_files.where(col("damage").isNull()).drop("damage")
    return TextInput(
        read_files(valid_files, number_by=["file_path"] if numbered else None),
        corrupt_files,
    )


def warn_about_corrupt_files(corrupt_files: DataFrame) -> None:
    """Log the number of corrupt files skipped, with one example path."""
    n_files, example_path = corrupt_files.agg(count("*"), F.min("file_path")).first()
    if n_files:
        log.warning("skipped %d damaged file(s), such as %s", n_files, example_path)
