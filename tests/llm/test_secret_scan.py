"""Tests for secret detection and redaction. All keys and passwords are dummy values."""

import random
import re

import pytest

from tallymill.llm.randomness import ENCODINGS
from tallymill.llm.secret_scan import (
    PATTERN_KINDS,
    calibrate_cutoffs,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    pattern_spans,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

NAME_PARTS = (
    "get set user account name value index buffer request handler table created".split()
)


def scan_texts(spark, texts, cutoffs=None):
    docs = documents(spark, texts)
    secrets_df = find_secrets(
        docs, calibrate_cutoffs(docs) if cutoffs is None else cutoffs
    ).drop("text")
    return [list(map(tuple, spans)) for _, spans in sorted(secrets_df.collect())]


def generate_fuzz_texts():
    rng = random.Random(3)
    fragments = [
        "token",
        "ToKeN",
        "api_key",
        "apikey",
        "ſecret",
        "passwd",
        "=",
        " : ",
        '"',
        "'",
        " ",
    ]
    fragments += [
        "abc",
        "x1y2z3",
        "AKIA",
        "A1B2C3D4E5",
        "0123456789abcdef",
        "😀",
        "é",
        "\n",
        "\ufeff",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]


def test_pattern_spans_match_reference_search(spark):
    texts = [
        *generate_fuzz_texts(),
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        "é token=abcdef " * 20_000,
    ]
    actual = [
        [span for span in spans if span[0] in PATTERN_KINDS]
        for spans in scan_texts(spark, texts)
    ]
    assert actual == list(map(pattern_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(PATTERN_KINDS)


def test_detects_random_keys_with_few_false_positives_on_identifiers(spark):
    rng = random.Random(4)
    keys = [
        "".join(rng.choices(ENCODINGS[encoding], k=rng.choice([32, 40, 64])))
        for encoding in (
            "hex_upper",
            "base32",
            "base36",
            "base62",
            "base64",
            "base64url",
        )
        for _ in range(60)
    ]
    naming_styles = (
        "".join,
        "_".join,
        "/".join,
        lambda parts: "".join(parts).lower() + "2024",
    )
    non_secrets = [
        rng.choice(naming_styles)(
            [part.title() for part in rng.sample(NAME_PARTS, rng.randint(4, 9))]
        )
        for _ in range(1500)
    ]
    non_secrets += [
        "ABCDEF0123456789" * 2,
        "F" * 31 + "0",
        ENCODINGS["base62"],
        "Aa1" * 12,
    ]
    detections = scan_texts(
        spark, [f"é 😀 see {value}." for value in keys + non_secrets]
    )
    true_positives = [(spans, key) for spans, key in zip(detections, keys) if spans]
    assert len(true_positives) >= 0.9 * len(keys)
    assert all(spans[0][1:] == (8, 8 + len(key)) for spans, key in true_positives)
    assert sum(map(bool, detections[len(keys) :])) <= 0.05 * len(true_positives)
    assert not any(detections[-4:])


def test_cutoff_tightens_with_distinct_non_secrets_but_not_with_duplicates(spark):
    rng = random.Random(6)
    keys = ["".join(rng.choices(ENCODINGS["base62"], k=20)) for _ in range(20)]
    non_secrets = [
        "".join(part.title() for part in rng.sample(NAME_PARTS, 4)) for _ in range(3000)
    ]
    baseline = calibrate_cutoffs(documents(spark, keys))
    assert (
        calibrate_cutoffs(documents(spark, keys + non_secrets[:1] * 3000)).keys()
        == baseline.keys()
    )
    assert (
        calibrate_cutoffs(documents(spark, keys + non_secrets)).get("base62/4", -999)
        < baseline["base62/4"]
    )


def test_redaction_replaces_exactly_the_detected_spans(spark):
    texts = [*generate_fuzz_texts(), *EDGE_CASE_TEXTS, "é token=abcdef " * 20_000]
    docs = documents(spark, texts)
    cutoffs = calibrate_cutoffs(docs)
    redacted = [
        text for _, text in sorted(redact_secrets(docs, cutoffs, "█").collect())
    ]
    for text, spans, result in zip(
        texts, scan_texts(spark, texts, cutoffs), redacted, strict=True
    ):
        chars = list(text or "")
        for _, start, end in spans:
            chars[start:end] = "█" * (end - start)
        assert (result is None) == (text is None)
        assert re.sub("█+", "█", result or "") == re.sub("█+", "█", "".join(chars))


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_preserves_rows_and_columns_without_shuffle_or_python_udf(spark, operator):
    rows = [(None, "password: made-up")] * 2
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "secrets"
    )
    result = operator(
        docs, calibrate_cutoffs(with_conflicting_columns(docs, "value", "level"))
    )
    assert result.columns == docs.columns
    first, second = result.collect()
    assert first == second != docs.first()
    assert not re.search("Exchange|Python", get_physical_plan(result))


def test_empty_table_returns_no_rows(spark):
    assert scan_texts(spark, []) == []
