"""Multinomial naive Bayes on word counts.

The model is a table with one row per word, applied by a join. Unlike in MLlib, the vocabulary
therefore does not have to fit on one machine, and no words are dropped or hashed.
"""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_min,
    avg,
    col,
    collect_list,
    from_json,
    inline_outer,
    lit,
    ln,
    log1p,
    map_entries,
    map_from_entries,
    min_by,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from tallymill.operators.words import count_words
from tallymill.runtime.scratch import materialize, write_scratch_table, write_table
from tallymill.runtime.storage import Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GenreModel:
    """A trained naive Bayes genre classifier.

    ``genres`` has one row per ``genre`` with its ``log_prior`` and ``log_floor``, the smoothed
    log-probability of a word unseen in that genre. ``words`` has one row per ``word``, whose
    ``gains`` map each genre it occurs in to its log-probability gain over that floor.
    """

    genres: DataFrame
    words: DataFrame

    @classmethod
    def train(
        cls,
        counts: DataFrame,
        labels: DataFrame,
        location: Location,
        smoothing: float = 0.1,
    ) -> Self:
        """Train on the word counts of texts with a ``genre`` in ``labels``, and save the model.

        ``counts`` has ``text_id``, ``word`` and ``n``. ``location`` must not contain a model yet.
        """
        genre_word_counts = materialize(
            counts.join(labels, "text_id")
            .groupBy("word", "genre")
            .agg(F.sum("n").alias("n"))
        )
        gains = collect_list(struct("genre", log1p(col("n") / smoothing)))
        words = write_table(
            genre_word_counts.groupBy("word").agg(
                map_from_entries(gains).alias("gains")
            ),
            f"{location}/words",
        )

        nonempty_texts = labels.join(counts.select("text_id").distinct(), "text_id")
        class_sizes = materialize(nonempty_texts.groupBy("genre").count())
        prior = col("count") / class_sizes.agg(F.sum("count")).scalar()
        unseen_prob = smoothing / (F.sum("n") + smoothing * words.count())
        genres = class_sizes.select("genre", ln(prior).alias("log_prior")).join(
            genre_word_counts.groupBy("genre").agg(ln(unseen_prob).alias("log_floor")),
            "genre",
        )
        return cls(write_table(genres, f"{location}/genres"), words)

    @classmethod
    def load(cls, spark: SparkSession, location: Location) -> Self:
        """Load a model saved by :meth:`train`."""
        return cls(
            *(spark.read.parquet(f"{location}/{name}") for name in ("genres", "words"))
        )

    def predict(self, counts: DataFrame) -> DataFrame:
        """Return the ``predicted_genre`` of each ``text_id``, ignoring out-of-vocabulary words."""
        # Count in-vocabulary words by giving each an extra gain of 1 under a null genre.
        counter = struct(lit(None).cast("string").alias("key"), lit(1.0).alias("value"))
        gains = write_scratch_table(
            counts.join(self.words, "word", "left")
            .select(
                "text_id",
                "n",
                inline_outer(array_append(map_entries("gains"), counter)),
            )
            .groupBy("text_id", col("key").alias("genre"))
            .agg(zeroifnull(F.sum(col("n") * col("value"))).alias("gain"))
        )
        texts = gains.where(col("genre").isNull()).select(
            "text_id", col("gain").alias("known")
        )

        def cost(genre: Column, gain: Column) -> Column:
            score = genre["log_prior"] + col("known") * genre["log_floor"] + gain
            return struct((-score).alias("cost"), genre["genre"].alias("genre"))

        genre = struct("genre", "log_prior", "log_floor")
        matched = gains.join(self.genres, "genre").join(texts, "text_id")
        # A genre that shares no words with a text can still win if it has the highest floor for
        # its prior. N training texts yield at most sqrt(2N) distinct priors.
        best_floor = min_by(genre, struct(-col("log_floor"), "genre")).alias("genre")
        fallbacks_df = (
            self.genres.groupBy("log_prior").agg(best_floor).agg(collect_list("genre"))
        )
        fallbacks_json = fallbacks_df.select(to_json(fallbacks_df[0])).first()[0]
        fallbacks = from_json(lit(fallbacks_json), fallbacks_df.schema[0].dataType)
        best_fallback = array_min(transform(fallbacks, lambda g: cost(g, lit(0))))
        return (
            matched.select("text_id", cost(genre, col("gain")).alias("option"))
            .union(texts.select("text_id", best_fallback))
            .groupBy("text_id")
            .agg(F.min("option")["genre"].alias("predicted_genre"))
        )


@dataclass(frozen=True)
class Classification:
    """A model, each text's ``role`` and ``predicted_genre``, and the test set accuracy."""

    model: GenreModel
    predictions: DataFrame
    accuracy: float | None


def classify_texts(
    lines: DataFrame, labels: DataFrame, is_test: Column, model_location: Location
) -> Classification:
    """Train on the labelled texts outside the test set, then predict a genre for all texts."""
    counts = write_scratch_table(count_words(lines, by=["text_id"]))
    labelled = labels.where(col("genre").isNotNull())
    model = GenreModel.train(counts, labelled.where(~is_test), model_location)

    role = (
        when(col("genre").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    predictions = materialize(
        model.predict(counts).join(labelled, "text_id", "left").withColumn("role", role)
    )
    is_correct = col("predicted_genre").eqNullSafe(col("genre")).cast("int")
    accuracy = predictions.where(col("role") == "test").agg(avg(is_correct)).first()[0]
    log.info(
        "saved a genre model in %s; accuracy on test texts: %s",
        model_location,
        accuracy,
    )
    return Classification(
        model, predictions.select("text_id", "role", "predicted_genre"), accuracy
    )
