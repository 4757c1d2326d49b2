"""BM25 ranked search over a persisted word index (Robertson and Zaragoza, 2009)."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log1p

from tallymill.operators.ordering import top_per_key
from tallymill.operators.words import count_words, tokenize
from tallymill.runtime import storage
from tallymill.runtime.scratch import release, write_scratch_table, write_table


@dataclass(frozen=True)
class SearchIndex:
    """Persisted, query-independent statistics for a set of texts.

    ``postings`` holds ``word``, ``text_id``, the term frequency ``n`` and the text's ``length``;
    ``words`` holds each word's document frequency ``n_texts``; ``totals`` is a single row with
    ``n_texts`` and ``mean_length``.
    """

    postings: DataFrame
    words: DataFrame
    totals: DataFrame

    @classmethod
    def build(cls, lines: DataFrame, location: storage.Location) -> Self:
        """Count words per ``text_id`` and write the index to a new folder."""
        term_freqs = write_scratch_table(count_words(lines, by=["text_id"]))
        text_lengths = write_scratch_table(
            term_freqs.groupBy("text_id").agg(F.sum("n").alias("length"))
        )
        n_texts = count("*").alias("n_texts")
        tables = {
            "postings": term_freqs.join(text_lengths, "text_id").sortWithinPartitions(
                "word"
            ),
            "words": term_freqs.groupBy("word").agg(n_texts),
            "totals": text_lengths.agg(n_texts, avg("length").alias("mean_length")),
        }
        index = cls(
            *(write_table(df, f"{location}/{name}") for name, df in tables.items())
        )
        release(term_freqs, text_lengths)
        return index

    @classmethod
    def load(cls, spark: SparkSession, location: storage.Location) -> Self:
        """Load an index written by :meth:`build`."""
        root = storage.escape_glob(storage.qualify_uri(spark, location))
        return cls(
            *(spark.read.parquet(f"{root}/{name}") for name in cls.__dataclass_fields__)
        )

    def search(
        self,
        queries: DataFrame,
        key: str,
        k: int = 10,
        *,
        saturation: float = 1.2,
        length_weight: float = 0.75,
    ) -> DataFrame:
        """Return the top ``k`` texts for the distinct words in each query's ``line``.

        The result has the query's ``key``, ``place`` (1-based rank), ``text_id``, ``n_matched`` and
        ``score``. Scores are compared to six decimals, with ties broken by ascending ``text_id``.
        """
        n_texts, mean_length = self.totals.first()
        idf = log1p((n_texts - col("n_texts") + 0.5) / (col("n_texts") + 0.5))
        query_terms = (
            tokenize(queries.select(key, "line")).distinct().join(self.words, "word")
        )
        weighted_terms = write_scratch_table(
            query_terms.select(key, "word", idf.alias("rarity"))
        )

        relative_length = col("length") / (mean_length or 1)
        length_norm = saturation * (1 - length_weight + length_weight * relative_length)
        term_score = (
            col("rarity") * (saturation + 1) * col("n") / (col("n") + length_norm)
        )
        scored = (
            self.postings.join(weighted_terms, "word")
            .groupBy(key, "text_id")
            .agg(count("*").alias("n_matched"), F.sum(term_score).alias("score"))
        )
        top_hits = top_per_key(
            scored, [key], [F.round("score", 6).desc(), "text_id"], k
        )
        return top_hits.select(key, "place", "text_id", "n_matched", "score")
