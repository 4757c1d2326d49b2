"""Statistical randomness tests for a single string, implemented as column expressions.

A string's encoding is inferred as the smallest alphabet that contains all of its characters. The
string is compared with uniform draws from that alphabet on character class frequencies and symbol
frequencies (chi-squared), the number of character class runs, and serial correlation (Knuth,
TAOCP 2, 3.3.2). The four statistics are summed into one chi-squared value.

These tests have little power on short strings, so the hypotheses are reversed, as in an equivalence
test. The null hypothesis is that the string is *structured*, like an identifier or a path, in which
case its statistic grows with its length. The result is a z-score under that hypothesis. It is very
low only for strings that look random and are long enough to provide significant evidence.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    get,
    length,
    lit,
    octet_length,
    position,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from tallymill.llm.columns import let

_CHAR_CLASSES = {
    "d": string.digits,
    "u": string.ascii_uppercase,
    "l": string.ascii_lowercase,
    "s": "+/_-",
}
_BASE62 = string.ascii_uppercase + string.ascii_lowercase + string.digits
# Alphabets commonly used to encode keys, smallest first.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "hex_upper": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "base36_upper": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
    "mixed": _BASE62 + "+/-_",
}
# Per-character contribution to the statistic for a structured string. Among long identifiers and
# paths in source code, 95% exceed this value and half exceed 1.8.
_STRUCTURE_PER_CHAR = 0.7
# Reject randomness outright above this statistic. Under one in a million random strings exceeds it.
_REJECTION_THRESHOLD = 45.0


def score_randomness(value: Column) -> Column:
    """Return a struct of ``encoding`` and ``z``-score for a string of at least three characters."""
    encodings = array(
        *(
            struct(lit(name).alias("name"), lit(alphabet).alias("alphabet"))
            for name, alphabet in ENCODINGS.items()
        )
    )
    matching_encodings = F.filter(
        encodings, lambda enc: btrim(value, enc["alphabet"]) == ""
    )

    def score_encoding(encoding: Column) -> Column:
        z = _z_score(value, encoding["alphabet"])
        return struct(encoding["name"].alias("encoding"), z.alias("z"))

    return let(get(matching_encodings, 0), score_encoding)


def _z_score(value: Column, alphabet: Column) -> Column:
    n = length(value).cast("double")
    k = length(alphabet).cast("double")
    classes = _to_char_classes(value)
    alphabet_classes = _to_char_classes(alphabet)
    all_class_stats = transform(
        lit(list(_CHAR_CLASSES)),
        lambda code: struct(
            _count_char(classes, code).alias("n"),
            (_count_char(alphabet_classes, code) / k).alias("p"),
        ),
    )

    def combine_tests(class_stats: Column) -> Column:
        class_chi2 = _total(
            class_stats, lambda c: (c["n"] - n * c["p"]) ** 2 / (n * c["p"])
        )
        symbol_chi2 = (
            k
            / n
            * _total(split(alphabet, ""), lambda char: _count_char(value, char) ** 2)
            - n
        )
        within_dof = k - size(class_stats)
        within_chi2 = (symbol_chi2 - class_chi2 - within_dof) ** 2 / (2 * within_dof)
        statistic = (
            class_chi2
            + within_chi2
            + _runs(classes, class_stats) ** 2
            + _serial_correlation(value, alphabet) ** 2
        )
        # The square root of a non-central chi-squared variable is roughly normal with variance 1.
        dof = size(class_stats) - 1 + 3
        expected = sqrt(_STRUCTURE_PER_CHAR * n + dof - 1)
        return let(
            statistic,
            lambda chi2: when(
                chi2 <= _REJECTION_THRESHOLD, sqrt(chi2) - expected
            ).otherwise(float("inf")),
        )

    return let(F.filter(all_class_stats, lambda c: c["p"] > 0), combine_tests)


def _runs(classes: Column, class_stats: Column) -> Column:
    """Return the runs test statistic: the standardized number of character class transitions."""
    n_pairs = length(classes) - 1.0
    p_same_pair = _total(class_stats, lambda c: c["p"] ** 2)
    p_same_triple = _total(class_stats, lambda c: c["p"] ** 3)
    n_transitions = (
        regexp_count(classes, lit("|".join(f"{code}+" for code in _CHAR_CLASSES))) - 1
    )
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return (n_transitions - n_pairs * (1 - p_same_pair)) / sqrt(variance)


def _serial_correlation(value: Column, alphabet: Column) -> Column:
    """Return the standardized lag-1 autocorrelation of the characters' alphabet positions."""
    k = length(alphabet)
    centred = transform(
        split(value, ""), lambda char: position(char, alphabet) - (k + 1) / 2
    )
    products = let(
        centred,
        lambda arr: transform(arr, lambda x, i: x * zeroifnull(get(arr, i + 1))),
    )
    return _total(products, lambda x: x) / ((k * k - 1) / 12 * sqrt(length(value) - 1))


def _to_char_classes(text: Column) -> Column:
    class_codes = "".join(
        code * len(symbols) for code, symbols in _CHAR_CLASSES.items()
    )
    return translate(text, "".join(_CHAR_CLASSES.values()), class_codes)


def _count_char(text: Column, char: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, char))).cast("double")


def _total(items: Column, term_fn: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0.0), lambda acc, x: acc + term_fn(x))
