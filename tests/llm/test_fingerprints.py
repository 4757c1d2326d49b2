import math
import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col

from tallymill.llm.fingerprints import (
    add_fingerprints,
    build_lexicon,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_keyed_documents,
    generate_text,
    generate_vocabulary,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

RNG = random.Random(1)
WORDS = generate_vocabulary(RNG, 20_000)
TEXTS = [generate_text(RNG, WORDS, RNG.randint(80, 400)) for _ in range(300)]
DOC_FREQUENCIES = Counter(word for text in TEXTS for word in set(text.split()))
WORDS_IN_IDF_RANGE = {
    w
    for w, n in DOC_FREQUENCIES.items()
    if 0.2 <= math.log(len(TEXTS) / n, len(TEXTS)) <= 0.9
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, TEXTS))


def compute_fingerprints(spark, lexicon, texts):
    df = add_fingerprints(documents(spark, texts), lexicon).select(
        "doc_id", "fingerprint"
    )
    return [fingerprint for _, fingerprint in sorted(df.collect())]


def test_fingerprint_depends_on_exactly_the_distinct_terms_in_idf_range(spark, lexicon):
    assert lexicon.terms.count() == len(WORDS_IN_IDF_RANGE)
    terms_per_doc = [
        sorted(set(text.split()) & WORDS_IN_IDF_RANGE) for text in TEXTS[:40]
    ]
    equivalent_texts = [
        ", ".join(terms * 2).upper() + " neverseenbefore" for terms in terms_per_doc
    ]
    missing_one_term = [" ".join(terms[1:]) for terms in terms_per_doc]
    fingerprints = compute_fingerprints(
        spark, lexicon, TEXTS[:40] + equivalent_texts + missing_one_term
    )
    assert fingerprints[:40] == fingerprints[40:80]
    for original, modified in zip(fingerprints[:40], fingerprints[80:]):
        original = original.split("-")
        modified = modified.split("-")
        assert original[0] != modified[0]
        assert len(set(original) - set(modified)) <= 6


def test_fingerprints_are_independent_of_broadcast_threshold_and_stop_terms(
    spark, lexicon
):
    modified_lexicon = lexicon._replace(frequent_df=5, stop_terms=[])
    assert compute_fingerprints(spark, modified_lexicon, TEXTS) == compute_fingerprints(
        spark, lexicon, TEXTS
    )


def test_similarity_reflects_text_overlap(spark, lexicon):
    mixed_texts = [
        a[: len(a) * 2 // 3] + b[: len(a) // 3] for a, b in zip(TEXTS[:50], TEXTS[50:])
    ]
    fingerprints = compute_fingerprints(spark, lexicon, TEXTS[:100] + mixed_texts)
    triples = spark.createDataFrame(
        zip(fingerprints, fingerprints[100:], fingerprints[50:]),
        ["own", "mixed", "other"],
    )
    scores = triples.select(
        *(fingerprint_similarity("own", column) for column in triples.columns)
    )
    identical, overlapping, unrelated = zip(*scores.collect())
    assert set(identical) == {1}
    assert 1 > mean(overlapping) > 4 * mean(unrelated)


def test_edge_case_texts_get_distinct_fingerprints(spark):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS
    fingerprints = compute_fingerprints(
        spark, build_lexicon(documents(spark, texts)), texts
    )
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 1


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark, lexicon):
    rows = [(1, TEXTS[0]), (1, TEXTS[0]), (1, TEXTS[1]), (None, TEXTS[2])]
    docs = with_conflicting_columns(
        make_keyed_documents(spark, rows), "fingerprint", "term", "df"
    )
    result = add_fingerprints(docs, lexicon)
    assert result.columns == docs.columns
    first, second = compute_fingerprints(spark, lexicon, TEXTS[:2])
    assert Counter(row.fingerprint for row in result.collect()) == {
        first: 2,
        second: 1,
        None: 1,
    }
    assert result.where(col("_outside") != "theirs").isEmpty()
    assert "Python" not in get_physical_plan(result)


def test_handles_empty_input(spark):
    assert compute_fingerprints(spark, build_lexicon(documents(spark, [])), []) == []
