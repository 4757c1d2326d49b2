"""Read exported files. LF is the only line terminator, so values round-trip byte for byte."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    raise_error,
    replace,
    struct,
    when,
)

from tallymill.functions.file_names import MERGED_SUFFIX, KeyedNames, ShardNames
from tallymill.runtime.storage import Location
from tallymill.sources.files import list_folder, read_files


def list_keyed_files(
    spark: SparkSession, folder: Location, names: KeyedNames
) -> DataFrame:
    """List the files matching ``names``, for any uid, with their ``data_key`` and ``uid``."""
    files = list_folder(spark, folder).where(col("file_name").rlike(names.pattern))
    return files.withColumns(
        {"data_key": names.key_of("file_name"), "uid": names.uid_of("file_name")}
    )


def mark_superseded(keyed_files: DataFrame) -> DataFrame:
    """Add ``superseded``: whether a merged file for the same key already contains these lines.

    Also adds ``generation``, which orders uids by length and then lexicographically, so ``r10``
    follows ``r9``. A merged file supersedes all of its key's files up to its own generation. If one
    of those was written after the merge, the merged file cannot contain it, so an error is raised.
    """
    is_merged = col("uid").endswith(MERGED_SUFFIX)
    uid = replace("uid", lit(MERGED_SUFFIX))
    version = struct("generation", is_merged.alias("merged"), "modified_ms")
    latest_merge = F.max(when(is_merged, version)).over(Window.partitionBy("data_key"))
    is_superseded = coalesce(version < latest_merge, lit(False))
    error_msg = concat(
        "file_path", lit(" was exported after a compaction, under an older uid")
    )
    is_late_write = is_superseded & (col("modified_ms") > latest_merge["modified_ms"])
    return keyed_files.withColumn(
        "generation", struct(length(uid).alias("length"), uid.alias("uid"))
    ).withColumn(
        "superseded",
        when(is_late_write, raise_error(error_msg)).otherwise(is_superseded),
    )


def list_current_keyed_files(
    spark: SparkSession, folder: Location, names: KeyedNames
) -> DataFrame:
    """Like :func:`list_keyed_files`, but exclude files superseded by a compaction."""
    files = mark_superseded(list_keyed_files(spark, folder, names))
    return files.where(~col("superseded")).drop("superseded", "generation")


def read_keyed(
    spark: SparkSession, folder: Location, names: KeyedNames, *, numbered: bool = False
) -> DataFrame:
    """Read each ``line`` of the files from :func:`list_current_keyed_files`, keeping its columns.

    ``n_files`` is the number of files found for the key. ``numbered`` adds ``line_no``, starting
    at 1 within each file.
    """
    files = list_current_keyed_files(spark, folder, names)
    with_counts = files.withColumn(
        "n_files", count("*").over(Window.partitionBy("data_key"))
    )
    return read_files(
        with_counts, verbatim=True, number_by=["file_path"] if numbered else None
    )


def read_shards(
    spark: SparkSession, folder: Location, names: ShardNames, *, numbered: bool = False
) -> DataFrame:
    """Read each ``line`` of the shard files matching ``names``, with its ``file_name``.

    ``numbered`` adds ``line_no``, starting at 1 and continuing across files in file name order.
    """
    files = list_folder(spark, folder).where(col("file_name").rlike(names.pattern))
    return read_files(files, verbatim=True, number_by=[] if numbered else None)


def read_packed(
    index: DataFrame, key: str, folder: Location, names: ShardNames
) -> DataFrame:
    """Read each ``line`` of a packed export for the keys present in ``index``.

    Only those keys' byte ranges are read, so filtering the index makes this a key lookup.
    """
    files = list_folder(index.sparkSession, folder).where(
        col("file_name").rlike(names.pattern)
    )
    start = col("start_byte")
    blocks = index.select(
        key, "shard_no", start, (start + col("n_bytes")).alias("end_byte")
    )
    file_blocks = blocks.join(
        files.withColumn("shard_no", names.index_of("file_name")), "shard_no"
    )
    lines = read_files(file_blocks, verbatim=True, start=start, end=col("end_byte"))
    return lines.select(key, "line")


def add_line_counts(files: DataFrame) -> DataFrame:
    """Add ``n_lines`` to a file listing by reading each file and counting its lines."""
    lines = read_files(files, verbatim=True)
    return lines.groupBy(*files.columns).agg(count("*").alias("n_lines"))
