"""Phrase (n-gram) counts and collocations."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    inline_outer,
    least,
    lit,
    octet_length,
    pmod,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.text import WORD_PATTERN, extract_words
from tallymill.operators.aggregates import count_per_element
from tallymill.operators.ordering import add_lookahead
from tallymill.operators.words import explode_bigrams
from tallymill.runtime.scratch import write_scratch_table
from tallymill.runtime.session import parallelism, settings, task_settings

# Target bytes of text per task for one phrase length; tasks get less text when counting several.
BYTES_PER_TASK = 8 << 20
_PARTS_PER_TASK = 16


def count_phrases(
    lines: DataFrame, max_words: int = 3, min_count: int = 2
) -> DataFrame:
    """Return the count and document frequency of recurring phrases of two to ``max_words`` words.

    Lines within a text are ordered by ``line_no`` and ``line_id``, and redelivered lines are
    deduplicated. Phrases can span line boundaries, but only the first and last few words of each
    line go through the sort that this requires.

    Lines are hashed into small buckets that are aggregated separately, and the number of tasks
    scales with the input size. A short text stays in one bucket. A long text is salted across all
    buckets, and only long texts keep their id until the partial counts are merged.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    order_cols = ["line_no", "line_id"]
    lines_with_words = lines.where(col("line").rlike(WORD_PATTERN)).select(
        "text_id", *order_cols, "line"
    )
    words = col("words")
    n_lookahead = max_words - 1
    ngram_sizes = range(2, max_words + 1)
    last_words = F.slice(
        words, -least(array_size(words), lit(n_lookahead)), n_lookahead
    )
    boundary_words = lines_with_words.withColumn("words", extract_words("line")).select(
        "text_id",
        *order_cols,
        F.slice(words, 1, n_lookahead).alias("head"),
        last_words.alias("tail"),
    )
    spark = lines.sparkSession
    n_bytes = zeroifnull(F.sum(octet_length("line")))
    total_bytes = lines.agg(n_bytes).first()[0]
    n_tasks = max(parallelism(spark), -(-total_bytes * n_lookahead // BYTES_PER_TASK))
    with settings(spark, task_settings(spark, n_tasks)):
        boundary_words = write_scratch_table(boundary_words.distinct())
    line_boundaries = add_lookahead(
        boundary_words, ["text_id"], order_cols, "head", n_lookahead, n_tasks
    )

    def build_cross_line_ngram(n_tail: int, n_next: int) -> Column:
        slices = F.slice("tail", -n_tail, n_tail), F.slice("ahead", 1, n_next)
        has_enough_words = (array_size("tail") >= n_tail) & (
            array_size("ahead") >= n_next
        )
        return when(has_enough_words, concat_ws(" ", *slices))

    cross_line_ngrams = (
        build_cross_line_ngram(n_tail, n - n_tail)
        for n in ngram_sizes
        for n_tail in range(1, n)
    )
    word_cols = [f"word_{offset}" for offset in range(max_words)]
    shifted_words = (
        F.slice(words, start, array_size(words)).alias(name)
        for start, name in enumerate(word_cols, 1)
    )
    within_line_ngrams = (
        when(col(word_cols[n - 1]).isNotNull(), concat_ws(" ", *word_cols[:n]))
        for n in ngram_sizes
    )
    ngram_inputs = lines_with_words.unionByName(
        line_boundaries.select(
            "text_id", *order_cols, array(*cross_line_ngrams).alias("crossing")
        ),
        allowMissingColumns=True,
    )

    # Fewer than n_buckets texts can exceed the average bucket size, so the broadcast stays small.
    n_buckets = n_tasks * _PARTS_PER_TASK
    long_texts = (
        lines.groupBy("text_id")
        .agg(n_bytes.alias("n_bytes"))
        .where(col("n_bytes") > total_bytes / n_buckets)
        .select("text_id", col("text_id").alias("long_text_id"))
    )
    is_long = col("long_text_id").isNotNull()
    bucket_id = pmod(
        xxhash64("text_id", when(is_long, F.hash(*order_cols, "line"))), lit(n_buckets)
    )
    occurrences = (
        ngram_inputs.join(broadcast(long_texts), "text_id", "left")
        .repartition(n_tasks, bucket_id)
        .withColumn("part", bucket_id)
        .distinct()
        .withColumn("words", extract_words("line"))
        .select("*", inline_outer(arrays_zip(*shifted_words)))
        .withColumn("phrase", explode(coalesce("crossing", array(*within_line_ngrams))))
        .where(col("phrase").isNotNull())
        .select("part", "phrase", "long_text_id", "text_id")
    )
    schema = occurrences.select("phrase", "long_text_id").schema
    n_short_texts = F.sum(when(is_long, 0).otherwise(col("n_texts")))
    return (
        occurrences.groupBy("part")
        .applyInArrow(
            _count_partition_phrases, schema.add("n", "long").add("n_texts", "long")
        )
        .repartition(n_tasks, "phrase")
        .groupBy("phrase")
        .agg(
            F.sum("n").alias("n"),
            (n_short_texts + count_distinct("long_text_id")).alias("n_texts"),
        )
        .where(col("n") >= min_count)
        .select(
            "phrase", array_size(split("phrase", " ")).alias("n_words"), "n", "n_texts"
        )
    )


def _count_partition_phrases(occurrences: pa.Table) -> pa.Table:
    """Compute ``n`` and ``n_texts`` per phrase in one bucket, with a separate row per long text."""
    keys = ["phrase", "long_text_id"]
    aggregations = [
        ([], "count_all"),
        ("text_id", "count_distinct", pc.CountOptions("all")),
    ]
    counts = occurrences.group_by(keys, use_threads=False).aggregate(aggregations)
    counts = counts.select([*keys, "count_all", "text_id_count_distinct"])
    return counts.rename_columns([*keys, "n", "n_texts"])


def find_collocations(lines: DataFrame, min_count: int = 5) -> DataFrame:
    """Compute the ``lift`` of each frequent bigram: observed count divided by expected count."""
    bigram_counts = write_scratch_table(
        count_per_element(explode_bigrams(lines), "word", "next_word")
    )
    first_word_counts = write_scratch_table(
        bigram_counts.groupBy("word").agg(F.sum("n").alias("n_first"))
    )
    second_word_counts = write_scratch_table(
        bigram_counts.groupBy("next_word").agg(F.sum("n").alias("n_second"))
    )
    total = first_word_counts.agg(F.sum("n_first")).scalar()
    return (
        bigram_counts.where(col("n") >= min_count)
        .join(first_word_counts.where(col("n_first") >= min_count), "word")
        .join(second_word_counts.where(col("n_second") >= min_count), "next_word")
        .select(
            col("word").alias("first_word"),
            col("next_word").alias("second_word"),
            "n",
            (col("n") / col("n_first") * (total / col("n_second"))).alias("lift"),
        )
    )
