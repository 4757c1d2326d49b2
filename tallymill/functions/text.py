"""Column functions for tokenizing text, detecting blank lines and formatting key-value pairs."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, length, lit, regexp_extract_all

# A word is a maximal run of ASCII letters and apostrophes. Case is preserved.
WORD_PATTERN = "[a-zA-Z']+"
# A line is blank unless it has a character above U+0020.
VISIBLE_PATTERN = r"[^\x00-\x20]"
# Delimiter between a key and its value in text files.
PAIR_SEPARATOR = ": "


def as_column(column: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(column) if isinstance(column, str) else column


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into an ordered array of words; return null for null input."""
    if pattern == WORD_PATTERN:
        # Java matches enumerated letters with one table lookup, which is faster than range checks.
        pattern = pattern.replace("a-zA-Z", string.ascii_letters)
    return regexp_extract_all(text, lit(pattern), 0)


def is_blank(line: Column | str) -> Column:
    """Check whether a line has only spaces and control characters; return null for null input.

    ``trim`` is not sufficient because it strips spaces but not tabs.
    """
    return ~as_column(line).rlike(VISIBLE_PATTERN)


def length_key(word: Column | str) -> Column:
    """Return a word's length as a decimal string, for use as its export key."""
    return length(word).cast("string")


def format_pair(key: Column | str, value: Column | str) -> Column:
    """Format a pair as ``key: value``; return null if either is null."""
    return concat(
        as_column(key).cast("string"),
        lit(PAIR_SEPARATOR),
        as_column(value).cast("string"),
    )
