"""Tests for the models, using texts sampled from three disjoint vocabularies."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, max_by, translate

from tallymill.models.clusters import cluster_texts
from tallymill.models.genres import GenreModel, classify_texts
from tallymill.models.neighbours import nearest_in_blocks
from tallymill.models.topics import learn_topics
from tallymill.models.word_vectors import learn_word_vectors
from tallymill.operators.words import count_words

TOPICS = ["sea", "war", "law"]
NUM_DOCUMENTS = 150


@pytest.fixture(scope="module")
def lines(spark):
    rng = random.Random(4)

    def generate_line(topic):
        return " ".join(topic + letter for letter in rng.choices("abcdefghijkl", k=8))

    rows = [
        (text_id, generate_line(TOPICS[text_id % 3]))
        for text_id in range(NUM_DOCUMENTS)
        for _ in range(4)
    ]
    return spark.createDataFrame([*rows, (999, None)], "text_id long, line string")


def labels(spark, get_genre):
    rows = [(text_id, get_genre(text_id)) for text_id in range(NUM_DOCUMENTS)]
    return spark.createDataFrame(rows, "text_id long, genre string")


def get_topics_per_group(assignments):
    topics_by_group = defaultdict(set)
    for text_id, group in assignments:
        topics_by_group[group].add(TOPICS[text_id % 3])
    return sorted(map(sorted, topics_by_group.values()))


def test_saved_genre_model_is_accurate_on_held_out_texts(spark, lines, tmp_path):
    labels_df = labels(spark, lambda text_id: TOPICS[text_id % 3])
    assert (
        classify_texts(lines, labels_df, col("text_id") >= 100, tmp_path).accuracy == 1
    )
    unseen_df = spark.createDataFrame(
        [(1, "wara unknown warb")], "text_id long, line string"
    )
    predictions_df = GenreModel.load(spark, tmp_path).predict(
        count_words(unseen_df, by=["text_id"])
    )
    assert predictions_df.collect() == [(1, "war")]


def test_held_out_labels_do_not_leak_into_training(spark, lines, tmp_path):
    mislabelled_df = labels(
        spark, lambda text_id: TOPICS[text_id % 3] if text_id < 30 else "other"
    )
    result = classify_texts(lines, mislabelled_df, col("text_id") >= 30, tmp_path)
    assert result.accuracy == 0
    assert all(
        genre == TOPICS[text_id % 3]
        for text_id, _, genre in result.predictions.collect()
    )


def test_no_genre_is_predicted_without_training_data(spark, lines, tmp_path):
    result = classify_texts(
        lines, labels(spark, lambda text_id: None), lit(False), tmp_path
    )
    assert result.accuracy is None
    assert (
        result.predictions.drop("text_id").collect()
        == [("unlabelled", None)] * NUM_DOCUMENTS
    )


def test_classifier_supports_thousands_of_genres(spark, tmp_path):
    genre_name = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    texts_df = spark.range(3_000).select(
        col("id").alias("text_id"), genre_name.alias("line")
    )
    result = classify_texts(
        texts_df, texts_df.toDF("text_id", "genre"), lit(False), tmp_path
    )
    assert sorted(result.predictions.drop("role").collect()) == sorted(
        texts_df.collect()
    )


def test_each_cluster_contains_one_topic(lines):
    clusters_df = cluster_texts(lines, max_misplaced=0).drop("distance")
    assert all(
        len(topics) == 1 for topics in get_topics_per_group(clusters_df.collect())
    )


def test_clustering_raises_when_not_converged(lines):
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_texts(lines, max_steps=0)


def test_topic_model_recovers_topics_and_preserves_word_counts(lines):
    model = learn_topics(lines, k=6, n_words=5)
    assigned_counts = dict(model.words.groupBy("word").sum("n").collect())
    assert assigned_counts == pytest.approx(
        dict(count_words(lines).collect()), rel=1e-5
    )
    top_words = dict(model.topics.collect())
    dominant_topics = (
        model.mixes.groupBy("text_id").agg(max_by("topic_no", "share")).collect()
    )
    assert len(dominant_topics) == NUM_DOCUMENTS
    for text_id, topic_no in dominant_topics:
        assert {word[:3] for word in top_words[topic_no]} == {TOPICS[text_id % 3]}


def test_word_neighbours_belong_to_same_topic(lines):
    rows = learn_word_vectors(lines, dimensions=4).collect()
    assert len(rows) == 36
    for row in rows:
        assert [word[:3] for word in row.neighbours if word != row.word] == [
            row.word[:3]
        ] * 5


def test_frequent_word_without_cooccurrences_gets_zero_vector(spark):
    single_word_df = spark.createDataFrame([("solo",)] * 5, "line string")
    assert learn_word_vectors(single_word_df, dimensions=2).collect() == [
        ("solo", 5, [0, 0], [], [])
    ]


def test_nearest_in_blocks_has_high_recall_despite_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.choice(rng.normal(size=(40, 16)), 4_000) + rng.normal(
        size=(4_000, 16)
    )
    vectors[:1_300] = vectors[0] + 0.3 * vectors[:1_300]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "id long, vector array<float>"
    )
    actual = sorted(
        nearest_in_blocks(vectors_df, "id", 16, 5, block_rows=256).collect()
    )
    exact_neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:6]
    assert (
        np.mean([np.isin(exact_neighbours[row.id], row.neighbours) for row in actual])
        >= 0.9
    )
    assert len(actual) == len(vectors)
