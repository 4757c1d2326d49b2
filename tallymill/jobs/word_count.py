"""Word count jobs that write ``word: n`` text files.

``output`` is a path prefix: ``out/counts`` produces ``out/counts-00000-of-00002`` and so on, and
``out/`` produces ``out/part-00000-of-00002``. An interrupted job is safe to rerun.
"""

import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.file_names import KeyedNames, ShardNames
from tallymill.jobs.outputs import WordJobResult, resolve_output, split_output
from tallymill.operators.words import count_words, count_words_and_lines, format_counts
from tallymill.runtime.scratch import materialize
from tallymill.runtime.storage import Location
from tallymill.sinks.export import ExportResult
from tallymill.sinks.keyed import write_per_key
from tallymill.sinks.quarantine import ExportRun, key_checks, quarantine_invalid_rows
from tallymill.sinks.sharded import write_lines, write_sorted
from tallymill.sources.inline import from_lines
from tallymill.sources.text_files import read_lines

log = logging.getLogger(__name__)

GROUP_NAMES = KeyedNames(prefix="counts-")
DICTIONARY_NAMES = ShardNames(prefix="counts-")


def count_lines(
    lines_df: DataFrame, output: Location | None = None, staging: Location | None = None
) -> WordJobResult:
    """Count the words in the ``line`` column and publish the counts."""
    output_dir, prefix = split_output(resolve_output(output, staging))
    names = ShardNames(prefix=f"{prefix or 'part'}-", extension=None)
    counts_df, counters = count_words_and_lines(lines_df)
    export = write_lines(
        format_counts(counts_df), output_dir, names=names, staging=staging
    )
    log.info("published word counts in %s: %s", export.folder, counters)
    return WordJobResult(export.folder, names, export.manifest, counters)


def count_inline(
    spark: SparkSession, lines: Iterable[str], output: Location
) -> WordJobResult:
    """Count the words in an in-memory collection of lines."""
    output = resolve_output(output)
    return count_lines(from_lines(spark, lines), output)


def count_files(
    spark: SparkSession,
    pattern: Location,
    output: Location | None = None,
    staging: Location | None = None,
) -> WordJobResult:
    """Count the words in text files. ``output`` defaults to ``counts.txt`` under ``staging``."""
    output = resolve_output(output, staging)
    source = read_lines(spark, pattern)
    return replace(count_lines(source.lines, output, staging), damaged=source.damaged)


def count_per_group(
    lines_df: DataFrame,
    group_col: str,
    output_dir: Location,
    *,
    names: KeyedNames = GROUP_NAMES,
    quarantine: Location | None = None,
) -> ExportResult:
    """Count words per group in a single run and publish one file per group that has words."""
    valid_df, quarantined = quarantine_invalid_rows(
        lines_df, key_checks(group_col), quarantine, ExportRun(output_dir, names)
    )
    counts_df = format_counts(materialize(count_words(valid_df, by=[group_col])))
    return replace(
        write_per_key(counts_df, group_col, "line", output_dir, names=names),
        quarantined=quarantined,
    )


def publish_dictionary(
    lines_df: DataFrame,
    output_dir: Location,
    max_files: int,
    *,
    names: ShardNames = DICTIONARY_NAMES,
) -> ExportResult:
    """Publish counts sorted by word in byte order, to support binary search lookups."""
    counts_df = format_counts(materialize(count_words(lines_df)))
    return write_sorted(counts_df, output_dir, max_files, ["word"], names=names)
