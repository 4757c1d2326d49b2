"""Toxicity model tests. The toxic examples are synthetic, with a bias the model must not learn."""

import random

import pyarrow as pa
import pytest

from tallymill.llm.toxicity import (
    load_toxicity,
    save_toxicity,
    score_toxicity,
    train_toxicity,
)
from tallymill.llm.toxicity_features import (
    IDENTITY_TERMS,
    IdentityTermSwapper,
    text_features,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    generate_vocabulary,
    with_conflicting_columns,
)

RNG = random.Random(11)
WORDS = generate_vocabulary(RNG, 2000)
INSULTS = ["idiot", "stupid", "worthless", "pathetic"]
LABELS_SCHEMA = "doc_id long, toxic int"


def example(toxic, group=""):
    insults = " ".join(RNG.sample(INSULTS, 2)) if toxic else ""
    return f"{generate_text(RNG, WORDS, 20)}. You {group} {insults} {generate_text(RNG, WORDS, 5)}!"


@pytest.fixture(scope="module")
def biased(spark):
    """Training data where one identity term occurs only in toxic examples, some without insults."""
    rows = [(example(True), 1) for _ in range(60)]
    rows += [(example(i % 2, "gay"), 1) for i in range(60)]
    rows += [(example(False, RNG.choice(["", "straight"])), 0) for _ in range(600)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(rows)]
    edge_case_labels = [(0, 0), (1, 1), (2, None), (None, 1), (10**9, 1)]
    docs = documents(spark, [text for text, _ in rows])
    return with_conflicting_columns(docs, "toxic"), spark.createDataFrame(
        labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def scores(spark, model, texts):
    rows = sorted(score_toxicity(documents(spark, texts), model).drop("text").collect())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    return [row.score for row in rows]


def test_classifies_held_out_texts_correctly(spark, model):
    labels = [i % 4 == 0 for i in range(200)]
    assert [
        score >= 0.5 for score in scores(spark, model, list(map(example, labels)))
    ] == labels


def test_counterfactuals_remove_false_positives_on_neutral_mentions(
    spark, biased, model
):
    neutral_texts = ["My neighbour is gay.", "My neighbour is straight."]
    baseline_scores = scores(spark, train_toxicity(*biased, pairing=0), neutral_texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    debiased_scores = scores(spark, model, neutral_texts)
    assert (
        max(debiased_scores) < 0.2
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.05
    )
    assert scores(spark, model, ["Stupid gay idiot."])[0] > 0.5


def test_model_trained_on_capped_sample_separates_classes(spark, biased):
    sampled_model = train_toxicity(*biased, max_examples=80)
    clean_score, toxic_score = scores(
        spark, sampled_model, [example(False), example(True)]
    )
    assert clean_score < 0.5 < toxic_score


def make_labelled_dataset(spark, rows):
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(rows)]
    return documents(spark, [text for text, _ in rows]), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


def test_learns_every_predictive_term_in_large_vocabulary(spark):
    # Hex numbers are placeholders for insults; each has a unique term and stem.
    terms = [f"{number:03x}" for number in range(1500)]
    rows = [(term + "!" * n_marks, 1) for term in terms for n_marks in range(8)]
    rows += [
        (word, 0)
        for word in generate_vocabulary(
            random.Random(3), 24_000, "ghijklmnopqrstuvwxyz"
        )
    ]
    model = train_toxicity(*make_labelled_dataset(spark, rows))
    assert sum(score >= 0.5 for score in scores(spark, model, terms)) == len(terms)
    assert scores(spark, model, ["fine"])[0] < 0.5


@pytest.mark.parametrize("n_edits", [0, 3], ids=["exact", "near"])
@pytest.mark.parametrize("label", [0, 1], ids=["clean", "toxic"])
def test_recall_is_preserved_when_one_third_of_rows_are_duplicates(
    spark, label, n_edits
):
    rng = random.Random(5)
    insults = generate_vocabulary(rng, 20, "αβγδεζηθικλμ")

    def make_text(toxic, index):
        return f"{generate_text(rng, WORDS, 25)} {insults[index % len(insults)] if toxic else ''}"

    duplicated_text = f"{' '.join(generate_vocabulary(rng, 600))} {make_text(label, 0)}"
    rows = [(make_text(i < 300, i), int(i < 300)) for i in range(1500)]
    rows += [
        (apply_random_edits(rng, duplicated_text, n_edits), label) for _ in range(750)
    ]
    model = train_toxicity(*make_labelled_dataset(spark, rows))
    held_out_scores = scores(spark, model, [make_text(i < 100, i) for i in range(300)])
    assert sum(score >= 0.5 for score in held_out_scores[:100]) == 100
    assert max(held_out_scores[100:]) < 0.5


def test_duplicate_texts_and_rows_do_not_change_model(spark):
    rng = random.Random(7)
    rows = [
        (f"{generate_text(rng, WORDS, 20)} gay {rng.choice(INSULTS)}", 1)
        for _ in range(40)
    ]
    rows += [(generate_text(rng, WORDS, 20), 0) for _ in range(200)]
    baseline = train_toxicity(*make_labelled_dataset(spark, rows))
    minority_label_row = (rows[-1][0], 1)
    docs, labels = make_labelled_dataset(
        spark, [*rows, *[rows[0], rows[-1]] * 60, minority_label_row]
    )
    duplicates_df = docs.where("doc_id % 2 = 0")
    actual = train_toxicity(docs.union(duplicates_df).union(duplicates_df), labels)
    assert actual.features == baseline.features
    assert [*actual.weights, actual.bias] == pytest.approx(
        [*baseline.weights, baseline.bias]
    )


def test_detects_toxicity_at_end_of_long_text_without_flagging_edge_cases(spark, model):
    *edge_case_scores, toxic_suffix_score = scores(
        spark, model, [*EDGE_CASE_TEXTS, f"{EDGE_CASE_TEXTS[-1]} STUPID,idiot!"]
    )
    assert max(edge_case_scores) < 0.5 < toxic_suffix_score
    assert edge_case_scores[0] == edge_case_scores[1]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    texts = [example(True), example(False), None]
    save_toxicity(spark, model, tmp_path)
    assert scores(spark, load_toxicity(spark, tmp_path), texts) == scores(
        spark, model, texts
    )


def test_feature_extraction_and_identity_term_swaps():
    feature_names, feature_indices = text_features(pa.array(["", "Ab, ab|ÉCOLE"]))
    actual = [
        set(feature_names.take(row).to_pylist()) for row in feature_indices.rows()
    ]
    assert actual == [set(), {"ab", "école", "éco*", "écol*", "école*"}]
    pairs = list(
        IdentityTermSwapper(IDENTITY_TERMS).pairs(
            pa.array(["Fine. Many Jews, manly.", "Nobody."])
        )
    )
    assert [original for original, _ in pairs] == [" many jews, manly"]
    assert pairs[0][1] in {
        f" many {term}, manly" for term in IDENTITY_TERMS[5] if term != "jews"
    }


def test_preserves_duplicate_rows_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, ["stupid idiot"]), "score", "predicted"
    )
    scored_df = score_toxicity(docs.union(docs), model)
    assert scored_df.columns == docs.columns
    assert [row.predicted for row in scored_df.collect()] == [1, 1]


def test_training_and_scoring_accept_empty_input(spark):
    untrained_model = train_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert scores(spark, untrained_model, ["idiot"])[0] < 0.5
    assert scores(spark, untrained_model, []) == []
