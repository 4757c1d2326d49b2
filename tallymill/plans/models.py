"""Queries that train models on the ``text_lines`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tallymill.models.clusters import cluster_texts
from tallymill.models.genres import classify_texts
from tallymill.models.next_word import suggest_next_words
from tallymill.models.topics import learn_topics
from tallymill.models.word_vectors import learn_word_vectors
from tallymill.plans.common_sql import BIGRAMS_CTE
from tallymill.runtime.scratch import unique_scratch_path
from tallymill.sources.tables import read_table, read_text_lines


def _is_holdout() -> Column:
    """Return a predicate that assigns every fifth text to the test set."""
    return col("text_id") % 5 == 0


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a genre classifier, then return its prediction for every text."""
    lines = read_text_lines(spark, data_dir)
    labels = read_table(spark, data_dir, "text_genres")
    return classify_texts(
        lines, labels, _is_holdout(), unique_scratch_path(spark, "genres")
    ).predictions


NEXT_WORDS_SQL = f"""
WITH {BIGRAMS_CTE},
pairs AS (
  SELECT word, next_word, count(*) FILTER (text_id % 5 <> 0) AS n,
         count(*) FILTER (text_id % 5 = 0) AS n_hits
  FROM adjacent GROUP BY word, next_word)
SELECT word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY n DESC, next_word) AS INTEGER) AS place,
       next_word, n / sum(n) OVER (PARTITION BY word) AS probability,
       CAST(sum(n_hits) OVER (PARTITION BY word) AS BIGINT) AS n_trials, n_hits
FROM pairs QUALIFY place <= 3 AND n > 0
"""


def next_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three next-word predictions per word, with hit counts on the holdout set."""
    return suggest_next_words(read_text_lines(spark, data_dir), _is_holdout(), k=3)


def text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts into at most eight clusters by vocabulary similarity."""
    return cluster_texts(read_text_lines(spark, data_dir), k=8, min_texts=5)


def text_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's distribution over eight topics, with the top words of each topic."""
    result = learn_topics(read_text_lines(spark, data_dir), k=8)
    topic_shares = result.mixes.join(broadcast(result.topics), "topic_no")
    return topic_shares.select("text_id", "topic_no", "share", "main_words")


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding and five nearest neighbours of each frequent word."""
    return learn_word_vectors(read_text_lines(spark, data_dir), n_neighbours=5)
