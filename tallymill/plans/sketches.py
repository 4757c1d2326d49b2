"""Approximate queries with bounded memory and known error bounds, plus per-key sampling."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analysis.sales import filter_finite_amounts
from tallymill.functions.times import utc_day
from tallymill.operators import sketches
from tallymill.operators.sampling import sample_per_key
from tallymill.operators.words import tokenize
from tallymill.runtime.scratch import unique_scratch_path, write_table
from tallymill.sources.tables import read_table, read_text_lines


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per folder, per day and overall using only stored sketches."""
    lines = read_text_lines(spark, data_dir)
    words = tokenize(lines.withColumn("received_day", utc_day("received_at")))
    sketch_df = sketches.summarize_distinct(words, ["folder", "received_day"], "word")
    stored_df = write_table(
        sketch_df, unique_scratch_path(spark, "vocabulary-summaries")
    )
    grouping_sets = {"folder": ["folder"], "day": ["received_day"], "all": []}
    return sketches.estimate_distinct(stored_df, grouping_sets).withColumnRenamed(
        "n", "n_words"
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely hot keys: words estimated to make up at least 0.1% of all tokens."""
    words = tokenize(read_text_lines(spark, data_dir))
    return sketches.frequent_elements(words, "word", share=0.001, error=0.00025)


def approx_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts of the ``inline_lines`` words from a stored, fixed-size count-min sketch."""
    sketch = sketches.CountMinSketch()
    sketch_df = sketch.build(tokenize(read_text_lines(spark, data_dir)), "word")
    stored_df = write_table(sketch_df, unique_scratch_path(spark, "count-summary"))
    return sketch.estimate(
        stored_df, tokenize(read_table(spark, data_dir, "inline_lines")), "word"
    )


def approx_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of vocabulary shared by each pair of folders."""
    words = tokenize(read_text_lines(spark, data_dir))
    overlap = sketches.estimate_overlap(words, "folder", "word")
    return overlap.withColumnsRenamed({"key_a": "folder_a", "key_b": "folder_b"})


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts for each person."""
    sales = filter_finite_amounts(read_table(spark, data_dir, "person_sales"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.estimate_quantiles(sales, "person", "amount", quantiles)


def sample_values_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 pairs per key to preview a keyed export."""
    pairs = read_table(spark, data_dir, "keyed_pairs").select(
        "pair_id", "data_key", "data_value"
    )
    sample = sample_per_key(pairs, "data_key", "pair_id", size=20, seed=42)
    return sample.withColumnRenamed("n_rows", "n_pairs")
