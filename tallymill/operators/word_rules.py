"""Word counts with configurable tokenization rules."""

import unicodedata
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
    replace,
    when,
)

from tallymill.functions.text import WORD_PATTERN
from tallymill.operators.words import count_words
from tallymill.runtime.tasks import values_of


@dataclass(frozen=True)
class TokenizationRule:
    """Settings for splitting text into tokens and normalizing them into words.

    Text is normalized to the Unicode ``normal_form``, if set, and ``replacements`` are applied.
    Each match of ``pattern``, a Java regular expression, is then a token. With ``ignore_case``,
    tokens are lowercased independently of the locale.
    """

    pattern: str = WORD_PATTERN
    normal_form: str | None = None
    replacements: Mapping[str, str] = field(default_factory=dict)
    ignore_case: bool = False


UNICODE_RULE = TokenizationRule(
    pattern=r"[\p{L}\p{M}']+",
    normal_form="NFC",
    replacements={"\N{RIGHT SINGLE QUOTATION MARK}": "'"},
    ignore_case=True,
)


def count_words_by_rule(
    df: DataFrame, rule: TokenizationRule, column: str = "line"
) -> DataFrame:
    """Return each ``word`` with its count ``n`` and distinct spelling count ``n_spellings``."""
    normal_form = rule.normal_form

    def normalize(text: str) -> str:
        return unicodedata.normalize(normal_form, text) if normal_form else text

    text = col(column)
    if normal_form:
        # ASCII is already normalized, so only non-ASCII text is sent to the Python UDF.
        non_ascii_text = when(octet_length(text) > length(text), text)
        text = coalesce(_make_string_udf(normalize)(non_ascii_text), text)
    for old, new in rule.replacements.items():
        text = replace(text, lit(old), lit(new))
    token_counts = count_words(df.select(text.alias("line")), pattern=rule.pattern)

    word = col("word")
    if rule.ignore_case:
        word = _make_string_udf(lambda token: normalize(token.lower()))(word)
    return (
        token_counts.withColumn("word", word)
        .groupBy("word")
        .agg(F.sum("n").alias("n"), count("*").alias("n_spellings"))
    )


def _make_string_udf(convert: Callable[[str], str]) -> Callable[[Column], Column]:
    """Wrap a string function in an Arrow UDF.

    Needed because Spark lacks Unicode normalization and locale-independent lowercasing.
    """

    @arrow_udf("string")
    def convert_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and convert(text) for text in values_of(texts)], pa.string()
        )

    return convert_batch
