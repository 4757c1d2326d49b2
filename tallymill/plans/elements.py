"""Element-wise read, filter and transform queries."""

import logging
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.text import (
    PAIR_SEPARATOR,
    VISIBLE_PATTERN,
    WORD_PATTERN,
    is_blank,
)
from tallymill.jobs.doubling import double_ranges
from tallymill.operators.aggregates import count_per_element
from tallymill.operators.user_code import Step, chain_steps, flat_map, map_elements
from tallymill.operators.words import drop_empty, key_by_length, tokenize
from tallymill.plans.common_sql import IS_BLANK, WORDS_CTE
from tallymill.runtime.scratch import unique_scratch_path
from tallymill.runtime.tasks import spread
from tallymill.sources.tables import read_table
from tallymill.sources.text_files import read_numbered_lines
from tallymill.sources.uploads import restore_uploads, restored_file_id

log = logging.getLogger(__name__)

_WORD_RE = re.compile(WORD_PATTERN)
_VISIBLE_RE = re.compile(VISIBLE_PATTERN)


def read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore all uploads as plain text and gzip files, then read back their numbered lines."""
    input_dir = restore_uploads(
        read_table(spark, data_dir, "text_files"), unique_scratch_path(spark, "inbox")
    )
    lines = read_numbered_lines(spark, input_dir).lines
    return lines.select(
        restored_file_id("file_name").alias("file_id"), "line_no", "line"
    )


DOCUMENT_WORDS_SQL = """
SELECT doc_id, word_no, word, CAST(length(word) AS VARCHAR) AS data_key
FROM (SELECT doc_id, generate_subscripts(words, 1) AS word_no, unnest(words) AS word
      FROM (SELECT doc_id, regexp_extract_all(text, '[a-zA-Z'']+') AS words FROM documents))
"""


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize documents into one row per word, with its position and length key."""
    documents = spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return key_by_length(tokenize(documents, "text", numbered=True))


NONEMPTY_LINES_SQL = "SELECT line_id, line FROM text_lines WHERE line <> ''"


def nonempty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty lines, including whitespace-only lines."""
    return drop_empty(read_table(spark, data_dir, "text_lines"), "line").select(
        "line_id", "line"
    )


BLANK_LINES_SQL = f"SELECT line_id, line FROM text_lines WHERE {IS_BLANK}"


def blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines counted by ``emptyLines`` so they can be traced to their source."""
    lines = read_table(spark, data_dir, "text_lines")
    return lines.where(is_blank("line")).select("line_id", "line")


WORDS_KEYED_BY_LENGTH_SQL = f"""
WITH {WORDS_CTE}
SELECT CAST(length(word) AS VARCHAR) AS data_key, word AS data_value FROM words
"""


def words_keyed_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a (length, word) key-value pair per word occurrence, ready for a keyed export."""
    words = key_by_length(tokenize(read_table(spark, data_dir, "text_lines")))
    return words.select("data_key", col("word").alias("data_value"))


DOUBLED_RANGES_SQL = """
SELECT range_id, element, TRY_CAST(CAST(element AS HUGEINT) * 2 AS BIGINT) AS doubled
FROM (SELECT range_id, unnest(range(range_start, range_end, coalesce(range_step, 1))) AS element
      FROM number_ranges WHERE range_step IS DISTINCT FROM 0)
"""


def range_double_emit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double each integer in each range and return the arguments the executor-side action got."""
    ranges = read_table(spark, data_dir, "number_ranges")
    schema = "range_id bigint, element bigint, doubled bigint"
    return double_ranges(ranges, lambda *args: args, schema).recorded


LINE_WORDS_SQL = """
SELECT line_id, generate_subscripts(words, 1) AS word_no, unnest(words) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[a-zA-Z'']+') AS words FROM text_lines)
"""


def user_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line with a Python flat-map function that also counts blank lines."""

    def emit_words(line: str | None, counters: Counter) -> Iterable[tuple[str]]:
        if line is None:
            return ()
        counters["emptyLines"] += not _VISIBLE_RE.search(line)
        return zip(_WORD_RE.findall(line))

    lines = spread(read_table(spark, data_dir, "text_lines").select("line_id", "line"))
    words, counters = flat_map(
        lines, "line", emit_words, "word string", keep=["line_id"]
    )
    log.info("emptyLines=%d", counters["emptyLines"])
    return words.withColumnRenamed("output_no", "word_no")


KEYED_WORD_COUNTS_SQL = f"""
WITH {WORDS_CTE}
SELECT CAST(length(word) AS VARCHAR) AS data_key, word, count(*) AS n FROM words GROUP BY word
"""


def user_step_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize lines and key words by length in two chained Python steps, then count the pairs."""
    pairs = chain_steps(
        spread(read_table(spark, data_dir, "text_lines").select("line")),
        Step(lambda line: zip(_WORD_RE.findall(line or "")), "word string"),
        Step(lambda word: [(str(len(word)), word)], "data_key string, word string"),
    )
    return count_per_element(pairs, "data_key", "word")


FORMATTED_PAIRS_SQL = (
    "SELECT pair_id, data_key || ': ' || data_value AS line FROM keyed_pairs"
)


def user_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each pair as ``key: value`` with a Python UDF."""

    def format_line(key: str | None, value: str | None) -> str | None:
        return None if key is None or value is None else key + PAIR_SEPARATOR + value

    line = map_elements(format_line, "string", "data_key", "data_value")
    return read_table(spark, data_dir, "keyed_pairs").select(
        "pair_id", line.alias("line")
    )
