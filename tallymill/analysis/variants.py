"""Clustering of words linked by single-letter substitutions, such as a word and its typos."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    length,
    lit,
    overlay,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from tallymill.operators.components import connected_components
from tallymill.runtime.scratch import write_scratch_table

_SEGMENT_LENGTH = 64


def cluster_word_variants(counts: DataFrame, min_length: int = 6) -> DataFrame:
    """Annotate each word with its cluster's most frequent word, size and total count.

    Words of equal length share an edge if their Hamming distance is 1, and each connected component
    is a cluster. Words shorter than ``min_length`` are excluded because they would form one giant
    component.
    """
    words = write_scratch_table(counts.where(length("word") >= min_length))
    components = connected_components(_build_variant_edges(words.select("word")))
    members = write_scratch_table(
        words.join(
            components.withColumnRenamed("node", "word"), "word", "left"
        ).withColumn("component", coalesce("component", "word"))
    )
    cluster_stats = write_scratch_table(
        members.groupBy("component")
        .agg(
            F.min(struct(-col("n"), "word"))["word"].alias("head_word"),
            count("*").alias("family_size"),
            F.sum("n").alias("family_n"),
        )
        .where(col("family_size") > 1)
    )
    return members.join(cluster_stats, "component", "left").select(
        "word",
        "n",
        coalesce("head_word", "word").alias("head_word"),
        coalesce("family_size", lit(1)).alias("family_size"),
        coalesce("family_n", "n").alias("family_n"),
    )


def _build_variant_edges(words: DataFrame) -> DataFrame:
    """Build edges between words that are equal after masking the same position.

    Each such group has at most one word per letter of the alphabet and is linked as a star graph.
    """
    short_words = words.where(length("word") <= _SEGMENT_LENGTH).withColumn(
        "start", lit(1)
    )
    segments = short_words.unionByName(
        _find_candidate_segments(words.where(length("word") > _SEGMENT_LENGTH))
    )
    segment_end = least(col("start") + _SEGMENT_LENGTH - 1, length("word"))
    masked = overlay("word", lit("?"), col("position"))
    pattern = when(length("word") <= _SEGMENT_LENGTH, masked).otherwise(
        sha2(masked, 256)
    )
    return (
        segments.select(
            "word", explode(sequence("start", segment_end)).alias("position")
        )
        .select(col("word").alias("src"), pattern.alias("pattern"))
        .select("src", F.min("src").over(Window.partitionBy("pattern")).alias("dst"))
    )


def _find_candidate_segments(words: DataFrame) -> DataFrame:
    """Find the segments of long words for which the rest of the word matches another word.

    Only these segments can produce an edge, which avoids copying a very long word once per letter.
    """
    masked = overlay("word", lit("?"), col("start"), _SEGMENT_LENGTH)
    segments = words.select(
        "word",
        explode(sequence(lit(1), length("word"), lit(_SEGMENT_LENGTH))).alias("start"),
    ).select(xxhash64("word").alias("id"), "start", xxhash64(masked).alias("rest"))
    shared_hashes = write_scratch_table(
        segments.groupBy("rest").count().where(col("count") > 1)
    )
    candidates = segments.join(shared_hashes, "rest", "semi")
    return candidates.join(words, col("id") == xxhash64("word")).select("word", "start")
