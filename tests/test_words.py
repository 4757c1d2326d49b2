import pytest

from tallymill.functions.text import format_pair, is_blank, extract_words
from tallymill.operators.word_rules import TokenizationRule, count_words_by_rule
from tallymill.operators.words import (
    LineCounters,
    explode_bigrams,
    count_words,
    count_words_and_lines,
    tokenize,
)
from tallymill.sources.inline import from_lines
from tests.support import SAMPLE_LINES

EDGE_CASES = [
    ("", [], True),
    ("   ", [], True),
    ("\t", [], True),
    ("\x01", [], True),
    ("\xa0", [], False),
    ("\N{IDEOGRAPHIC SPACE}", [], False),
    ("\N{LINE SEPARATOR}", [], False),
    ("123 !!", [], False),
    ("'tis don't ''", ["'tis", "don't", "''"], False),
    ("The the THE", ["The", "the", "THE"], False),
    ("café naïve", ["caf", "na", "ve"], False),
    ("a-b_c1d", ["a", "b", "c", "d"], False),
    (", lead trail ,", ["lead", "trail"], False),
    (None, None, None),
]


def test_extract_words_and_is_blank_handle_edge_cases(spark):
    lines_df = from_lines(spark, [line for line, _, _ in EDGE_CASES])
    assert (
        lines_df.select("line", extract_words("line"), is_blank("line")).collect()
        == EDGE_CASES
    )


def test_count_words_on_sample_lines(spark):
    counts = dict(from_lines(spark, SAMPLE_LINES).transform(count_words).collect())
    assert (len(counts), sum(counts.values())) == (29, 34)
    assert {word: count for word, count in counts.items() if count > 1} == {
        "to": 3,
        "be": 2,
        "of": 2,
        "the": 2,
    }
    assert counts.keys() >= {"To", "The", "Or", "'tis"}


@pytest.mark.parametrize(
    ("n_lines", "expected"),
    [
        (14, LineCounters(14, 4, 15)),
        (8, LineCounters(8, 4, 0)),
        (0, LineCounters(0, 0, 0)),
    ],
    ids=["all", "no words", "no lines"],
)
def test_line_counters_do_not_affect_word_counts(spark, n_lines, expected):
    lines_df = from_lines(spark, [line for line, _, _ in EDGE_CASES[:n_lines]])
    counts_df, counters = count_words_and_lines(lines_df)
    assert counters == expected
    assert sorted(counts_df.collect()) == sorted(count_words(lines_df).collect())


def test_count_words_and_lines_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def track_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    counts_df, _ = count_words_and_lines(
        from_lines(spark, SAMPLE_LINES).mapInArrow(track_rows_read, "line string")
    )
    assert counts_df.count() == 29
    assert rows_read.value == len(SAMPLE_LINES)


def test_tokenize_preserves_other_columns_and_accepts_custom_pattern(spark):
    input_df = spark.createDataFrame([(7, "a1 b22")], "id int, text string")
    tokens_df = tokenize(input_df, "text", pattern="[0-9]+", numbered=True)
    assert tokens_df.collect() == [(7, 1, "1"), (7, 2, "22")]


def test_bigrams_do_not_cross_line_boundaries(spark):
    lines_df = from_lines(spark, ["a, b b", "c", "", None])
    assert explode_bigrams(lines_df).collect() == [("a", "b"), ("b", "b")]
    assert explode_bigrams(lines_df, keep_last=True).collect()[2:] == [
        ("b", None),
        ("c", None),
    ]


def test_format_pair_returns_null_when_key_or_value_is_null(spark):
    pairs_df = spark.createDataFrame(
        [("", 1), (None, 1), ("a", None)], "key string, value long"
    )
    assert pairs_df.select(format_pair("key", "value")).collect() == [
        (": 1",),
        (None,),
        (None,),
    ]


def test_count_words_by_rule_applies_custom_tokenization_rule(spark):
    rule = TokenizationRule(
        "[A-Za-z0-9-]+", normal_form="NFKC", replacements={"–": "-"}, ignore_case=True
    )
    lines_df = from_lines(spark, ["ﬁve–a FIVE-A ４２ 42"])
    assert sorted(count_words_by_rule(lines_df, rule).collect()) == [
        ("42", 2, 1),
        ("five-a", 2, 2),
    ]


def test_default_tokenization_rule_matches_count_words(spark):
    lines_df = from_lines(spark, SAMPLE_LINES)
    rule_counts_df = count_words_by_rule(lines_df, TokenizationRule()).drop(
        "n_spellings"
    )
    assert sorted(rule_counts_df.collect()) == sorted(count_words(lines_df).collect())
