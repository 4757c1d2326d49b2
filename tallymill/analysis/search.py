"""Inverted indexes, TF-IDF keywords and concordances."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    least,
    length,
    lit,
    ln,
    lower,
    posexplode_outer,
    rint,
    row_number,
    sort_array,
    struct,
    width_bucket,
    zeroifnull,
)

from tallymill.functions.numbers import floor_div, ceil_div
from tallymill.functions.text import extract_words
from tallymill.operators.ordering import top_per_key
from tallymill.operators.words import count_words, tokenize
from tallymill.runtime.scratch import write_scratch_table


@dataclass(frozen=True)
class Corpus:
    """Precomputed word statistics for a set of texts.

    ``counts`` holds term frequencies (``text_id``, ``word``, ``n``); ``words`` holds document
    frequencies (``word``, ``n_texts``); ``size`` is the number of texts with at least one word.
    """

    counts: DataFrame
    words: DataFrame
    size: int


def build_corpus(lines: DataFrame) -> Corpus:
    """Compute term frequencies per ``text_id`` and document frequencies per word."""
    term_freqs = write_scratch_table(count_words(lines, by=["text_id"]))
    doc_freqs = write_scratch_table(
        term_freqs.groupBy("word").agg(count("*").alias("n_texts"))
    )
    return Corpus(
        term_freqs, doc_freqs, term_freqs.select("text_id").distinct().count()
    )


def build_inverted_index(
    lines: DataFrame, block_size: int = 100, range_size: int = 1_000_000
) -> DataFrame:
    """Build each word's posting list as small blocks of ascending ``text_ids`` and ``counts``.

    Postings are numbered with a single window. The few words that occur in more than ``range_size``
    texts are first split into equal-width id ranges. Only their blocks, which can span ranges, need
    another shuffle.
    """
    postings = write_scratch_table(count_words(lines, by=["text_id"]))
    numeric_id = col("text_id").cast("double")
    id_bounds = postings.groupBy("word").agg(
        F.min(numeric_id).alias("low"),
        F.max(numeric_id).alias("high"),
        ceil_div(count("*"), range_size).alias("n_ranges"),
    )
    skewed_words = write_scratch_table(id_bounds.where(col("n_ranges") > 1))
    range_id = zeroifnull(width_bucket(numeric_id, "low", "high", "n_ranges"))
    skewed_postings = postings.join(skewed_words, "word").select(
        *postings.columns, range_id.alias("range")
    )
    range_offset = F.sum("count").over(
        Window.partitionBy("word").orderBy("range")
    ) - col("count")
    offsets = write_scratch_table(
        skewed_postings.groupBy("word", "range")
        .count()
        .withColumn("before", range_offset)
    )

    def build_blocks(df: DataFrame, *partition_cols: str) -> DataFrame:
        position = col("before") + row_number().over(
            Window.partitionBy(*partition_cols).orderBy("text_id")
        )
        numbered = df.withColumn("block_no", floor_div(position - 1, block_size))
        block = collect_list(struct("text_id", "n")).alias("block")
        return numbered.groupBy("word", "block_no").agg(block)

    regular_blocks = build_blocks(
        postings.join(skewed_words, "word", "anti").withColumn("before", lit(0)), "word"
    )
    skewed_blocks = build_blocks(
        skewed_postings.join(offsets, ["word", "range"]), "word", "range"
    )
    block = sort_array("block")
    return regular_blocks.union(skewed_blocks).select(
        "word",
        "block_no",
        block["text_id"].alias("text_ids"),
        block["n"].alias("counts"),
    )


def find_keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` words in each text by TF-IDF ``score``."""
    corpus = build_corpus(lines)
    informative_words = corpus.words.where(col("n_texts") < corpus.size)
    scored = corpus.counts.join(informative_words, "word").withColumn(
        "score", col("n") * ln(corpus.size / col("n_texts"))
    )
    # Treat scores that differ only by floating-point noise as ties.
    order_cols = [rint(col("score") * 1e9).desc(), "word"]
    top_words = top_per_key(scored, ["text_id"], order_cols, k)
    return top_words.select("text_id", "place", "word", "n", "n_texts", "score")


def extract_search_terms(lines: DataFrame, min_length: int = 1) -> DataFrame:
    """Tokenize the lines and return the lowercased words as ``term``."""
    words = tokenize(lines).where(length("word") >= min_length)
    return words.select(lower("word").alias("term"))


def build_concordance(lines: DataFrame, terms: DataFrame, width: int = 3) -> DataFrame:
    """Return every case-insensitive match of a lowercase ``term`` with its left and right context.

    Redelivered lines are deduplicated after the join, when few rows remain. The terms are broadcast
    only if Spark estimates that they are small enough.
    """
    index = col("index")
    left_width = least(index, lit(width))
    occurrences = (
        lines.select("line_id", "text_id", extract_words("line").alias("words"))
        .select("*", posexplode_outer("words").alias("index", "word"))
        .select(
            "line_id",
            (index + 1).cast("bigint").alias("word_no"),
            "text_id",
            lower("word").alias("term"),
            array_join(F.slice("words", index - left_width + 1, left_width), " ").alias(
                "left_context"
            ),
            array_join(F.slice("words", index + 2, width), " ").alias("right_context"),
        )
    )
    matches = occurrences.join(
        write_scratch_table(terms.select("term").distinct()), "term"
    )
    return matches.select(*occurrences.columns).distinct()
