"""Secret detection and redaction using only DataFrame functions. Document text is never shuffled.

Three regexes detect password assignments, access key ids and long hexadecimal strings. Keys with no
recognizable format are detected by their randomness (:mod:`tallymill.llm.randomness`). A large
corpus produces many false positives by chance, so cutoffs are calibrated with the
Benjamini-Hochberg procedure over all distinct candidates, stratified by encoding and power-of-two
length bucket.

Spans are zero-based code point offsets with an exclusive end.
"""

import codecs
from collections import defaultdict
from collections.abc import Callable, Mapping
from itertools import accumulate
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    encode,
    explode,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tallymill.llm.columns import let, prefix_scan, sanitize_text, expand_struct
from tallymill.llm.randomness import score_randomness

PATTERN_KINDS = ("assign", "access", "hex")
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"

_SYMBOL_PATTERN = "[A-Za-z0-9+/_-]"
_PLAIN_TOKEN_PATTERN = "[A-Z]?[a-z]++|[A-Z]++|[0-9]++"
# Match a maximal run of at least 16 symbols, excluding plain words and numbers.
_CANDIDATE_PATTERN = f"(?<!{_SYMBOL_PATTERN})(?={_SYMBOL_PATTERN}{{16}})(?!(?:{_PLAIN_TOKEN_PATTERN})(?!{_SYMBOL_PATTERN})){_SYMBOL_PATTERN}++"
# Scores are rounded up to discrete levels to bound the size of their histogram.
_LEVELS_PER_UNIT = 50
_MAX_Z = 8.0

Cutoffs = Mapping[str, int]


def calibrate_cutoffs(docs: DataFrame, false_discovery_rate: float = 0.05) -> Cutoffs:
    """Return the highest score level flagged as a secret for each encoding and length bucket.

    Candidates are deduplicated first, so repeated strings do not affect the cutoffs.
    """
    value = explode(
        regexp_extract_all(sanitize_text(), lit(_CANDIDATE_PATTERN), 0)
    ).alias("value")
    scored = expand_struct(docs.select(value), _score_candidate(col("value")))
    distinct = scored.select("stratum", "level", xxhash64("value")).distinct()
    histograms = defaultdict(dict)
    for stratum, level, count in sorted(
        distinct.groupBy("stratum", "level").count().collect()
    ):
        histograms[stratum][level] = count

    cutoffs = {}
    for stratum, histogram in histograms.items():
        n_tests = sum(histogram.values())
        for level, rank in zip(histogram, accumulate(histogram.values()), strict=True):
            if (
                NormalDist().cdf(level / _LEVELS_PER_UNIT)
                <= false_discovery_rate * rank / n_tests
            ):
                cutoffs[stratum] = level
    return cutoffs


def find_secrets(docs: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Add ``secrets``, an array of ``kind, start, end`` structs, empty for null or clean text.

    The kinds are ``assign`` (the name and its value), ``access``, ``hex`` and
    ``random_<encoding>``. Spans are sorted by start, then by kind in that order. Spans of different
    kinds may overlap.
    """
    spans = let(sanitize_text(), lambda text: _find_secret_spans(text, cutoffs))
    return expand_struct(docs, struct(spans.alias("secrets")))


def redact_secrets(
    docs: DataFrame, cutoffs: Cutoffs, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker``, using one marker for overlapping secrets.

    No rows are dropped. Null text and text without secrets are left unchanged.
    """

    def redact(text: Column) -> Column:
        return let(
            _find_secret_spans(text, cutoffs),
            lambda spans: when(
                size(spans) > 0, array_join(_split_around_spans(text, spans), marker)
            ),
        )

    text = coalesce(let(sanitize_text(), redact), "text")
    return expand_struct(docs, struct(text.alias("text")))


def _score_candidate(value: Column) -> Column:
    def quantize_score(score: Column) -> Column:
        length_bucket = log2(length(value) + 0.5).cast("int")
        z = greatest(least(score["z"], lit(_MAX_Z)), lit(-_MAX_Z))
        return struct(
            score["encoding"].alias("encoding"),
            concat_ws("/", score["encoding"], length_bucket).alias("stratum"),
            ceil(z * _LEVELS_PER_UNIT).alias("level"),
        )

    return let(score_randomness(value), quantize_score)


def _find_secret_spans(text: Column, cutoffs: Cutoffs) -> Column:
    entries = (lit(item) for entry in cutoffs.items() for item in entry)
    cutoff_map = create_map(*entries).cast("map<string, int>")

    def classify_assignment(match: Column) -> Column:
        return when(
            length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH,
            "assign",
        )

    def classify_candidate(score: Column) -> Column:
        is_random = score["level"] <= try_element_at(cutoff_map, score["stratum"])
        return when(is_random, concat(lit("random_"), score["encoding"]))

    spans = concat(
        _find_match_spans(text, _ASSIGNMENT_PATTERN, classify_assignment),
        _find_match_spans(text, _ACCESS_KEY_PATTERN, lambda _: lit("access")),
        _find_match_spans(text, _HEX_PATTERN, lambda _: lit("hex")),
        _find_match_spans(
            text,
            _CANDIDATE_PATTERN,
            lambda match: let(_score_candidate(match), classify_candidate),
        ),
    )
    keyed_spans = transform(
        spans, lambda span, i: struct(span["start"], i.alias("at"), span.alias("span"))
    )
    return sort_array(keyed_spans)["span"]


def _find_match_spans(
    text: Column, pattern: str, classify: Callable[[Column], Column]
) -> Column:
    """Return the spans matching ``pattern``, excluding those for which ``classify`` returns null.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        return struct(
            classify(match).alias("kind"), start.alias("start"), end.alias("end")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, prefix_scan(lengths, lambda a, b: a + b), build_span)
        valid_spans = F.filter(spans, lambda span: span["kind"].isNotNull())
        return when(size(matches) > 0, valid_spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the sorted spans."""
    starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
    ends = array_append(spans["start"], length(text))

    def extract_segments(utf32_bytes: Column) -> Column:
        # UTF-32 uses four bytes per character, so slicing needs no scan from the start of the text.
        def extract_segment(start: Column, end: Column) -> Column:
            raw = substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
            with_bom = concat(lit(codecs.BOM_UTF32_BE), raw)
            return when(start <= end, decode(with_bom, "UTF-32"))

        return array_compact(zip_with(starts, ends, extract_segment))

    return let(encode(text, "UTF-32"), extract_segments)
