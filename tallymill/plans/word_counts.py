"""Queries that count words and publish the result."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.jobs import word_count, words_by_length
from tallymill.jobs.archives import merge_archive
from tallymill.operators.aggregates import count_per_element
from tallymill.operators.word_rules import UNICODE_RULE, count_words_by_rule
from tallymill.operators.words import count_words, format_counts
from tallymill.plans.common_sql import (
    ARCHIVED_COUNTS_CTE,
    WORD_COUNTS_CTE,
    IS_BLANK,
    WORDS_CTE,
)
from tallymill.runtime.scratch import unique_scratch_path
from tallymill.runtime.tasks import spread
from tallymill.sources.exports import read_keyed, read_shards
from tallymill.sources.inline import from_rows
from tallymill.sources.tables import read_table
from tallymill.sources.uploads import restore_uploads

DOCUMENT_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[a-zA-Z'']+')) AS word FROM documents)
GROUP BY word
"""


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the ``documents`` table."""
    return count_words(
        spread(read_table(spark, data_dir, "documents").select("text")), "text"
    )


FORMATTED_WORD_COUNTS_SQL = (
    f"SELECT word || ': ' || n AS line FROM ({DOCUMENT_WORD_COUNTS_SQL})"
)


def formatted_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the document word counts as ``word: n`` lines."""
    return format_counts(document_word_counts(spark, data_dir)).select("line")


INLINE_WORD_COUNTS_SQL = """
SELECT word || ': ' || count(*) AS line
FROM (SELECT unnest(regexp_extract_all(line, '[a-zA-Z'']+')) AS word FROM inline_lines)
GROUP BY word
"""


def word_count_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in a small in-memory list of lines and return the published output."""
    lines = [row.line for row in read_table(spark, data_dir, "inline_lines").collect()]
    result = word_count.count_inline(
        spark, lines, f"{unique_scratch_path(spark, 'inline')}/counts"
    )
    return read_shards(spark, result.folder, result.names).select("line")


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in uploads restored as plain and gzip files and return the published output."""
    work_dir = unique_scratch_path(spark, "word-count")
    input_dir = restore_uploads(
        read_table(spark, data_dir, "text_files"), f"{work_dir}/inbox"
    )
    result = word_count.count_files(spark, input_dir, staging=f"{work_dir}/staging")
    return read_shards(spark, result.folder, result.names).select("line")


def words_by_length_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export words from all uploads to one file per word length and return per-file word counts."""
    work_dir = unique_scratch_path(spark, "words-by-length")
    input_dir = restore_uploads(
        read_table(spark, data_dir, "text_files"), f"{work_dir}/inbox"
    )
    result = words_by_length.export_files(spark, input_dir, f"{work_dir}/out/len")
    words = read_keyed(spark, result.folder, result.names).withColumnRenamed(
        "line", "word"
    )
    return count_per_element(words, "file_name", "data_key", "word")


LINE_COUNTERS_SQL = f"""
WITH {WORDS_CTE}
SELECT count(*) AS total_lines, count(*) FILTER ({IS_BLANK}) AS empty_lines,
       (SELECT count(*) FROM words) AS n_words
FROM text_lines
"""


def blank_line_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line, blank-line and word counters collected during a word count job."""
    lines = read_table(spark, data_dir, "text_lines")
    counters = word_count.count_lines(
        lines, f"{unique_scratch_path(spark, 'counters')}/counts"
    ).counters
    schema = "total_lines bigint, empty_lines bigint, n_words bigint"
    return from_rows(spark, [astuple(counters)], schema)


FOLDER_WORD_COUNTS_SQL = f"""
WITH {WORDS_CTE}
SELECT folder, word || ': ' || count(*) AS line, CAST(1 AS BIGINT) AS n_files
FROM words WHERE strlen(folder) BETWEEN 1 AND 64
GROUP BY folder, word
"""


def folder_word_count_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one word count file per source folder and return the output lines."""
    work_dir = unique_scratch_path(spark, "folder-counts")
    lines = read_table(spark, data_dir, "text_lines")
    word_count.count_per_group(
        lines, "folder", f"{work_dir}/out", quarantine=f"{work_dir}/quarantine"
    )
    output_lines = read_keyed(spark, f"{work_dir}/out", word_count.GROUP_NAMES)
    return output_lines.select(col("data_key").alias("folder"), "line", "n_files")


def sorted_word_count_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sorted word counts to at most 16 files and return the globally numbered lines."""
    lines = read_table(spark, data_dir, "text_lines")
    export = word_count.publish_dictionary(
        lines, unique_scratch_path(spark, "dictionary"), max_files=16
    )
    output_lines = read_shards(
        spark, export.folder, word_count.DICTIONARY_NAMES, numbered=True
    )
    return output_lines.select("line_no", "line", "file_name")


WORDS_PER_LENGTH_SQL = f"""
WITH {WORD_COUNTS_CTE}
SELECT CAST(length(word) AS INTEGER) AS word_length, count(*) AS n_distinct,
       CAST(sum(n) AS BIGINT) AS n_counted, CAST(sum(n) AS BIGINT) AS n_exported,
       sum(n) / (SELECT sum(n) FROM counts) AS word_share
FROM counts GROUP BY 1
"""


def count_and_export_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published word counts with the exported words for each word length."""
    work_dir = unique_scratch_path(spark, "reconciled")
    lines = read_table(spark, data_dir, "text_lines")
    return words_by_length.count_and_export(
        lines, f"{work_dir}/counts", f"{work_dir}/export"
    )


def word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with Unicode-aware tokenization, ignoring case and normalization form."""
    lines = spread(read_table(spark, data_dir, "text_lines").select("line"))
    return count_words_by_rule(lines, UNICODE_RULE)


MERGED_ARCHIVE_SQL = f"""
WITH {ARCHIVED_COUNTS_CTE}
SELECT word, CAST(sum(n) AS BIGINT) AS n, count(DISTINCT count_run_id) AS n_runs
FROM archived GROUP BY word
"""


def merge_archived_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the output of all archived runs into one total count per word."""
    work_dir = unique_scratch_path(spark, "archive")
    archive = read_table(spark, data_dir, "archived_counts")
    return merge_archive(archive, f"{work_dir}/out", f"{work_dir}/quarantine")
