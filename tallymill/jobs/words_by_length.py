"""Jobs that export every word occurrence to text files, one file per word length.

``output`` is a path prefix: ``out/len`` produces ``out/len3-r1.txt`` and so on. An interrupted job
can be rerun with the same uid, in which case it overwrites its own files.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, split, when, zeroifnull

from tallymill.functions.file_names import KeyedNames
from tallymill.functions.text import PAIR_SEPARATOR
from tallymill.jobs.outputs import WordJobResult, resolve_output, split_output
from tallymill.operators.words import (
    count_words_and_lines,
    format_counts,
    key_by_length,
)
from tallymill.runtime.scratch import materialize
from tallymill.runtime.storage import Location, qualify_uri
from tallymill.sinks.keyed import write_repeated
from tallymill.sinks.sharded import SHARD_NAMES, write_lines
from tallymill.sources.exports import read_keyed, read_shards
from tallymill.sources.text_files import read_lines

log = logging.getLogger(__name__)

LENGTH_NAMES = KeyedNames(prefix="len")


class ReconciliationError(RuntimeError):
    """Raised when two outputs derived from the same input do not match."""


def write_occurrences(
    counts_df: DataFrame,
    output_dir: Location,
    names: KeyedNames = LENGTH_NAMES,
    staging: Location | None = None,
) -> DataFrame:
    """Write each word ``n`` times to the file for its length, and return the manifest.

    Word lengths are heavily skewed. Starting from aggregated counts keeps that skew, and the
    individual occurrences, out of the shuffle.
    """
    keyed_df = key_by_length(counts_df)
    return write_repeated(
        keyed_df, "data_key", "word", "n", output_dir, names=names, staging=staging
    )


def export_lines(
    lines_df: DataFrame,
    output: Location | None = None,
    staging: Location | None = None,
    uid: str = LENGTH_NAMES.uid,
) -> WordJobResult:
    """Export the words in the ``line`` column."""
    output_dir, prefix = split_output(resolve_output(output, staging))
    names = KeyedNames(prefix=prefix, uid=uid)
    counts_df, counters = count_words_and_lines(lines_df)
    manifest_df = write_occurrences(counts_df, output_dir, names, staging)
    log.info("published words by length in %s: %s", output_dir, counters)
    return WordJobResult(
        qualify_uri(lines_df.sparkSession, output_dir), names, manifest_df, counters
    )


def export_files(
    spark: SparkSession,
    pattern: Location,
    output: Location | None = None,
    staging: Location | None = None,
    uid: str = LENGTH_NAMES.uid,
) -> WordJobResult:
    """Export the words in text files. ``output`` defaults to ``counts.txt`` under ``staging``."""
    output = resolve_output(output, staging)
    source = read_lines(spark, pattern)
    return replace(
        export_lines(source.lines, output, staging, uid), damaged=source.damaged
    )


def count_and_export(
    lines_df: DataFrame, counts_dir: Location, export_dir: Location
) -> DataFrame:
    """Publish both the counts and the export in a single pass, then :func:`reconcile` them."""
    counts_df, counters = count_words_and_lines(lines_df)
    write_lines(format_counts(counts_df), counts_dir)
    write_occurrences(counts_df, export_dir)
    log.info("published %s and %s: %s", counts_dir, export_dir, counters)
    return reconcile(lines_df.sparkSession, counts_dir, export_dir)


def reconcile(
    spark: SparkSession, counts_dir: Location, export_dir: Location
) -> DataFrame:
    """Compare the totals of both published outputs per ``word_length`` and raise on a mismatch."""
    fields = split("line", PAIR_SEPARATOR)
    counts_df = read_shards(spark, counts_dir, SHARD_NAMES).select(
        length(fields[0]).alias("word_length"), fields[1].cast("bigint").alias("n")
    )
    export_df = read_keyed(spark, export_dir, LENGTH_NAMES).select(
        col("data_key").cast("int").alias("word_length"), "line"
    )
    summary_df = materialize(
        counts_df.unionByName(export_df, allowMissingColumns=True)
        .groupBy("word_length")
        .agg(
            count("n").alias("n_distinct"),
            zeroifnull(F.sum("n")).alias("n_counted"),
            count("line").alias("n_exported"),
        )
    )
    length_if_mismatched = when(
        col("n_counted") != col("n_exported"), col("word_length")
    )
    total_words, mismatched_length = summary_df.agg(
        F.sum("n_counted"), F.min(length_if_mismatched)
    ).first()
    if mismatched_length is not None:
        raise ReconciliationError(
            f"the counts and the export disagree on words of length {mismatched_length}"
        )
    return summary_df.withColumn("word_share", col("n_counted") / (total_words or 1))
