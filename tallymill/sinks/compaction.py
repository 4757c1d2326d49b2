"""Compaction of the per-key files written by successive exports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, lit

from tallymill.functions.file_names import MERGED_SUFFIX, KeyedNames
from tallymill.runtime.scratch import materialize
from tallymill.runtime.storage import Location
from tallymill.sinks.frame import NO_FRAMING, FileFraming
from tallymill.sinks.keyed import KEYED_NAMES
from tallymill.sinks.publish import publishing
from tallymill.sources.exports import list_keyed_files, mark_superseded


@dataclass(frozen=True)
class CompactionResult:
    """The result of :func:`compact`.

    ``current`` lists the current file for each key, with its source file count in ``n_sources``.
    ``superseded`` lists the files whose replacement has been published.
    """

    current: DataFrame
    superseded: DataFrame


def compact(
    spark: SparkSession,
    folder: Location,
    *,
    names: KeyedNames = KEYED_NAMES,
    frame: FileFraming = NO_FRAMING,
    staging: Location | None = None,
) -> CompactionResult:
    """Publish one merged file for each key with multiple files, concatenating them in uid order.

    Tasks copy the bytes between header and footer; no lines are parsed or shuffled. Source files
    belong to the folder's owner, so they are reported as superseded rather than deleted. Later
    compactions and all readers skip them, so the job is safe to interrupt or rerun at any point.
    """
    key_window = Window.partitionBy("data_key")
    listing = mark_superseded(list_keyed_files(spark, folder, names))
    files = materialize(
        listing.withColumns(
            {
                "n_sources": count_if(~col("superseded")).over(key_window),
                "merged_uid": concat(
                    F.max("generation").over(key_window)["uid"], lit(MERGED_SUFFIX)
                ),
            }
        )
    )
    is_active = ~col("superseded")
    needs_merge = col("n_sources") > 1
    parts = files.where(is_active & needs_merge).select(
        "data_key",
        "n_sources",
        names.name("data_key", col("merged_uid")).alias("file_name"),
        col("generation").alias("part_no"),
        col("file_path").alias("part_path"),
        lit(None).cast("bigint").alias("n_lines"),
        (col("n_bytes") - frame.n_bytes).alias("n_bytes"),
    )
    with publishing(spark, folder, staging) as publisher:
        merged = publisher.publish(parts, frame, keep_parts=True)

    columns = ["data_key", "file_name", "file_path", "n_bytes", "n_sources"]
    return CompactionResult(
        current=merged.select(columns).unionByName(
            files.where(is_active & ~needs_merge).select(columns)
        ),
        superseded=files.where(~is_active | needs_merge).select(
            "data_key", "file_name", "file_path"
        ),
    )
