"""Parse and merge the archived ``word: n`` output of earlier word count runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, regexp_extract

from tallymill.functions.text import PAIR_SEPARATOR, WORD_PATTERN
from tallymill.operators.words import format_counts
from tallymill.runtime.scratch import materialize
from tallymill.runtime.storage import Location
from tallymill.sinks.quarantine import ExportRun, null_checks, quarantine_invalid_rows
from tallymill.sinks.sharded import SHARD_NAMES, write_lines

# Anchored with \z because $ would also accept a line terminator after the count.
COUNT_LINE_PATTERN = rf"\A({WORD_PATTERN}){PAIR_SEPARATOR}([0-9]{{1,15}})\r?\z"


def parse_archive(archive: DataFrame) -> DataFrame:
    """Parse valid lines into ``count_run_id``, ``word`` and ``n``, dropping duplicate rows."""
    return (
        archive.where(col("line").rlike(COUNT_LINE_PATTERN))
        .distinct()
        .select(
            "count_run_id",
            regexp_extract("line", COUNT_LINE_PATTERN, 1).alias("word"),
            regexp_extract("line", COUNT_LINE_PATTERN, 2).try_cast("bigint").alias("n"),
        )
    )


def merge_archive(
    archive: DataFrame, folder: Location, quarantine: Location | None = None
) -> DataFrame:
    """Publish each word's total, and return it with ``n_runs``, the number of runs containing it.

    Malformed lines are written to ``quarantine`` with their run, shard and line number.
    """
    is_valid = col("line").rlike(COUNT_LINE_PATTERN)
    invalid_lines = archive.where(~is_valid.eqNullSafe(True)).distinct()
    checks = {**null_checks("line"), "malformed_line": ~is_valid}
    quarantine_invalid_rows(
        invalid_lines, checks, quarantine, ExportRun(folder, SHARD_NAMES)
    )
    merged = materialize(
        parse_archive(archive)
        .groupBy("word")
        .agg(F.sum("n").alias("n"), count_distinct("count_run_id").alias("n_runs"))
    )
    write_lines(format_counts(merged), folder)
    return merged
