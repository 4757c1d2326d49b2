import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallymill.llm.batches import letter_ngrams
from tallymill.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_filters,
    load_language_filters,
    save_language_filters,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_vocabulary,
    with_conflicting_columns,
)

RNG = random.Random(2)
# More languages than fit in a one-byte bitmask; all but two share the same alphabet.
WORDS = {f"l{i}": generate_vocabulary(RNG, 500) for i in range(8)} | {
    "el": generate_vocabulary(RNG, 500, "αβγδεζηθικλμνξοπρ"),
    "hi": generate_vocabulary(RNG, 500, "कखगघचछािीु"),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(RNG, words, 300))
        for lang, words in WORDS.items()
        for _ in range(20)
    ]
    edge_cases = [
        (None, "unlabelled"),
        ("l0", None),
        ("digits", "123"),
        ("l1", rows[40][1][:60]),
    ]
    return spark.createDataFrame(rows + edge_cases, "lang string, text string")


@pytest.fixture(scope="module")
def filters(labelled):
    return train_language_filters(labelled)


def predictions(spark, filters, texts):
    df = identify_languages(documents(spark, texts), filters).drop("text")
    return [tuple(row[1:]) for row in sorted(df.collect())]


def test_held_out_texts_are_identified(spark, filters):
    assert filters.languages == tuple(sorted(WORDS))
    expected = [*WORDS] * 20
    predicted = predictions(
        spark,
        filters,
        [generate_text(RNG, WORDS[lang], 12).title() for lang in expected],
    )
    assert [lang for lang, _ in predicted] == expected
    assert all(0.5 < score <= 1 for _, score in predicted)


def test_prediction_uses_full_text(spark, filters):
    text = f"{generate_text(RNG, WORDS['l0'], 20_000)} {generate_text(RNG, WORDS['l7'], 40_000)}"
    assert predictions(spark, filters, [text])[0][0] == "l7"


def test_corrects_for_false_positives_in_undersized_filters(labelled):
    undersized_filters = train_language_filters(labelled, bits_per_ngram=1)
    assert undersized_filters.false_positive_rates.max() > 0.05
    unseen_text = " ".join(
        generate_vocabulary(RNG, 5_000, "".join(map(chr, range(0x4E00, 0x6000))))
    )
    assert np.abs(undersized_filters.shares(pa.array([unseen_text]))).max() < 0.02


def test_ngram_counts_match_reference_across_windows():
    words = ["Ab", "a-b", "12", "é́x", "ab" * 200_000, "z"]
    actual = Counter()
    for row_ids, ngrams in letter_ngrams(pa.array(words), 3):
        actual.update(zip(row_ids.tolist(), ngrams.tolist()))
    for word_index, word in enumerate(words):
        padded = f" {word.lower().replace('-', ' ').replace('12', '  ')} "
        grams = (
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        expected = Counter(
            g for g in grams if any(map(str.isalpha, g)) and " " not in g[1:-1]
        )
        counts = [n for (row_id, _), n in actual.items() if row_id == word_index]
        assert sorted(counts) == sorted(expected.values())


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predicted = predictions(spark, filters, EDGE_CASE_TEXTS)
    assert predicted[:4] == [("und", 0.0)] * 4
    assert all(lang in WORDS and 0 <= score <= 1 for lang, score in predicted[4:])


def test_filter_drops_low_scoring_documents_and_leaves_others_unchanged(spark, filters):
    valid_text = generate_text(RNG, WORDS["el"], 50)
    docs = documents(spark, [valid_text, None, "12345", "совсем другой язык"])
    docs = with_conflicting_columns(docs.union(docs), "score", "lang_pred")
    assert (
        filter_by_language_score(docs, filters).collect()
        == docs.where(col("doc_id") == 0).collect()
    )


def test_keys_emails_and_urls_do_not_lower_score(spark, filters):
    # The key, email address and URL are fake test data.
    noise = "9fXq2LbZr7TkWm4PvYc8 ann@example.com https://example.org/some/page"
    text = generate_text(RNG, WORDS["el"], 5)
    unspaced = "1".join(WORDS["hi"][:30])
    texts = [text, f"{text} {noise}", noise, f"{unspaced} {WORDS['l0'][0]}"]
    baseline, with_noise, only_noise, unspaced_prediction = predictions(
        spark, filters, texts
    )
    assert with_noise == baseline
    assert only_noise[0] in WORDS
    assert unspaced_prediction[0] == "hi"


def test_filters_round_trip_through_save_and_load(spark, filters, tmp_path):
    save_language_filters(spark, filters, tmp_path)
    loaded = load_language_filters(spark, tmp_path)
    assert (loaded.languages, loaded.longest) == (filters.languages, filters.longest)
    assert np.array_equal(loaded.cells, filters.cells)


def test_handles_invalid_utf8(spark, filters):
    malformed = spark.range(1).select(
        lit(b"\xff" + "αβγ".encode()).cast("string").alias("text")
    )
    assert identify_languages(malformed, filters).select("lang_pred").collect() == [
        ("el",)
    ]


def test_handles_empty_training_set_and_empty_input(spark, labelled, filters):
    assert predictions(spark, train_language_filters(labelled.limit(0)), ["word"]) == [
        ("und", 0.0)
    ]
    assert predictions(spark, filters, []) == []
