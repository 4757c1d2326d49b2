"""Tokenization and word count operators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    posexplode_outer,
)

from tallymill.functions.text import (
    WORD_PATTERN,
    format_pair,
    is_blank,
    length_key,
    extract_words,
)
from tallymill.operators.aggregates import count_per_element
from tallymill.runtime.scratch import materialize


@dataclass(frozen=True)
class LineCounters:
    """Totals over a job's input. Null lines count toward ``total_lines``, not ``empty_lines``."""

    total_lines: int
    empty_lines: int
    n_words: int

    def __str__(self) -> str:
        return f"totalLines={self.total_lines} emptyLines={self.empty_lines} words={self.n_words}"


def tokenize(
    rows: DataFrame,
    column: str = "line",
    *,
    pattern: str = WORD_PATTERN,
    numbered: bool = False,
) -> DataFrame:
    """Explode a text column into one row per ``word``; ``numbered`` adds a 1-based ``word_no``."""
    other_cols = [name for name in rows.columns if name != column]
    words = extract_words(column, pattern)
    if not numbered:
        return rows.select(*other_cols, explode(words).alias("word"))
    indexed_words = rows.select(*other_cols, posexplode(words).alias("word_no", "word"))
    return indexed_words.withColumn("word_no", col("word_no").cast("bigint") + 1)


def drop_empty(rows: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or an empty string."""
    return rows.where(col(column) != "")


def key_by_length(words: DataFrame, column: str = "word") -> DataFrame:
    """Add ``data_key``, the word's length as a decimal string."""
    return words.withColumn("data_key", length_key(column))


def count_words(
    rows: DataFrame,
    column: str = "line",
    *,
    by: Sequence[str] = (),
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Return the count ``n`` of each ``word``, grouped by the ``by`` columns.

    Words are aggregated map-side before the single shuffle, so frequent words cause no skew.
    """
    return count_per_element(tokenize(rows, column, pattern=pattern), *by, "word")


def count_words_and_lines(
    rows: DataFrame, column: str = "line", *, pattern: str = WORD_PATTERN
) -> tuple[DataFrame, LineCounters]:
    """Eagerly compute word counts and line counters in a single pass over the input.

    The counters are columns of the aggregation: each line is attributed to its first word, or to
    a null word if it has none. Unlike accumulators and observed metrics, they stay exact when a
    lost stage is recomputed and when the input contains no words.
    """
    tokens = rows.select(
        is_blank(column).alias("blank"),
        posexplode_outer(extract_words(column, pattern)).alias("place", "word"),
    )
    is_line_start = coalesce("place", lit(0)) == 0
    word_stats = materialize(
        tokens.groupBy("word").agg(
            count_if(is_line_start).alias("total_lines"),
            count_if(is_line_start & col("blank")).alias("empty_lines"),
            count("word").alias("n"),
        )
    )
    totals = word_stats.agg(
        F.sum("total_lines"), F.sum("empty_lines"), F.sum("n")
    ).first()
    counts = word_stats.where(col("word").isNotNull()).select("word", "n")
    return counts, LineCounters(*(total or 0 for total in totals))


def format_counts(counts: DataFrame) -> DataFrame:
    """Add a ``line`` column formatted as ``word: n``."""
    return counts.withColumn("line", format_pair("word", "n"))


def explode_bigrams(
    rows: DataFrame, column: str = "line", *, keep_last: bool = False
) -> DataFrame:
    """Explode a text column into one row per bigram (``word``, ``next_word``).

    With ``keep_last``, the last word of each text also gets a row, with a null ``next_word``.
    """
    other_cols = [name for name in rows.columns if name != column]
    next_words = F.slice("word", 2, array_size("word")).alias("next_word")
    bigrams = rows.select(*other_cols, extract_words(column).alias("word")).select(
        *other_cols, inline(arrays_zip("word", next_words))
    )
    return bigrams if keep_last else bigrams.where(col("next_word").isNotNull())
