"""Per-key aggregation queries."""

import hashlib
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallymill.analysis.sales import AmountStatistics, filter_finite_amounts
from tallymill.operators.aggregates import (
    Combiner,
    combine_per_key,
    count_per_element,
    fanout_from_profile,
    merge_lists,
    profile_skew,
    sum_per_key,
)
from tallymill.operators.groups import reduce_sorted_groups, group_in_blocks
from tallymill.operators.user_code import aggregate_per_key
from tallymill.operators.words import count_words, key_by_length
from tallymill.plans.common_sql import WORDS_CTE
from tallymill.sources.tables import read_table

LINE_COUNTS_SQL = "SELECT line, count(*) AS n FROM text_lines GROUP BY line"


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct line."""
    return count_per_element(read_table(spark, data_dir, "text_lines"), "line")


SALES_PER_PERSON_SQL = """
SELECT person, count(*) AS n_rows, round(sum(amount), 2) AS total FROM person_sales GROUP BY person
"""


def sales_total_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each person's raw sales rows, without deduplication, rounded to two decimals."""
    totals = sum_per_key(
        read_table(spark, data_dir, "person_sales"), "person", "amount"
    )
    return totals.withColumn("total", F.round("total", 2))


GROUP_DIGESTS_SQL = """
SELECT data_key, count(*) AS n_values,
       md5(string_agg(data_value, ',' ORDER BY data_value)) AS digest
FROM keyed_pairs WHERE data_value IS NOT NULL GROUP BY data_key
"""


def group_values_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's value count and the MD5 digest of its sorted, comma-separated values."""

    def compute_digest(values: Iterator[str]) -> tuple[int, str]:
        n_values = 0
        md5 = hashlib.md5(usedforsecurity=False)
        for batch in batched(values, 1_000):
            md5.update((("," if n_values else "") + ",".join(batch)).encode())
            n_values += len(batch)
        return n_values, md5.hexdigest()

    pairs = read_table(spark, data_dir, "keyed_pairs").where(
        col("data_value").isNotNull()
    )
    return reduce_sorted_groups(
        pairs,
        "data_key",
        "data_value",
        compute_digest,
        "n_values bigint, digest string",
    )


VALUE_BLOCKS_SQL = """
SELECT data_key, block_no, list(data_value ORDER BY data_value) AS data_values
FROM (SELECT *, (row_number() OVER (PARTITION BY data_key ORDER BY data_value) - 1) // 100
             AS block_no
      FROM keyed_pairs WHERE data_value IS NOT NULL)
GROUP BY data_key, block_no
"""


def group_values_in_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each key's sorted values into blocks of up to 100 to bound row size."""
    pairs = read_table(spark, data_dir, "keyed_pairs").where(
        col("data_value").isNotNull()
    )
    blocks = group_in_blocks(pairs, "data_key", ["data_value"], 100)
    return blocks.select(
        "data_key", "block_no", col("block.data_value").alias("data_values")
    )


MERGED_LISTS_SQL = """
SELECT data_key, count(*) AS n_groups,
       list_sort([v FOR v IN flatten(list(coalesce(data_values, []))) IF v IS NOT NULL])
         AS data_values
FROM keyed_groups GROUP BY data_key
"""


def combine_lists_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each key's partial lists into one sorted list."""
    return merge_lists(
        read_table(spark, data_dir, "keyed_groups"), "data_key", "data_values"
    )


LENGTH_SUMMARY_SQL = f"""
WITH {WORDS_CTE}
SELECT CAST(length(word) AS VARCHAR) AS data_key, count(*) AS n,
       count(DISTINCT word) AS n_distinct, min(word) AS lo, max(word) AS hi
FROM words GROUP BY 1
"""


def combine_hot_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize words by length, salting three hot keys into eight buckets each."""
    counts = key_by_length(count_words(read_table(spark, data_dir, "text_lines")))
    return _summarize_value_counts(
        counts, "word", fanout=when(col("data_key").isin("2", "4", "6"), 8)
    )


SALES_STATISTICS_SQL = """
SELECT person, count(*) AS n, avg(amount) AS mean_amount, var_samp(amount) AS var_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM person_sales WHERE isfinite(amount) GROUP BY person
"""


def user_combiner_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales statistics per person with a user-defined Python aggregate."""
    sales = filter_finite_amounts(read_table(spark, data_dir, "person_sales"))
    return aggregate_per_key(
        sales, "person", "amount", AmountStatistics(), AmountStatistics.schema
    )


KEY_SKEW_SQL = """
SELECT data_key, n_rows, n_bytes, n_rows / total AS row_share,
       CAST((64 * n_rows + total - 1) // total AS INTEGER) AS fanout
FROM (SELECT data_key, count(*) AS n_rows, sum(count(*)) OVER () AS total,
             CAST(coalesce(sum(strlen(data_value)), 0) AS BIGINT) AS n_bytes
      FROM keyed_pairs GROUP BY data_key)
"""


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and byte counts per key, and the fan-out needed to balance 64 workers."""
    pairs = read_table(spark, data_dir, "keyed_pairs")
    return profile_skew(pairs, "data_key", "data_value", workers=64)


VALUE_SUMMARY_SQL = """
SELECT data_key, count(data_value) AS n, count(DISTINCT data_value) AS n_distinct,
       min(data_value) AS lo, max(data_value) AS hi
FROM keyed_pairs WHERE data_value IS NOT NULL GROUP BY data_key
"""


def combine_measured_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize values per key, detecting hot keys from a skew profile instead of a fixed list."""
    pairs = read_table(spark, data_dir, "keyed_pairs").where(
        col("data_value").isNotNull()
    )
    fanout = fanout_from_profile(
        profile_skew(pairs, "data_key", "data_value", workers=64), "data_key"
    )
    return _summarize_value_counts(
        count_per_element(pairs, "data_key", "data_value"), "data_value", fanout
    )


def _summarize_value_counts(
    value_counts: DataFrame, value_col: str, fanout: Column
) -> DataFrame:
    """Compute count, distinct count, min and max per key from one row per key-value pair."""
    combiners = {
        "n": Combiner(F.sum("n"), F.sum),
        "n_distinct": Combiner(count(value_col), F.sum),
        "lo": Combiner(F.min(value_col), F.min),
        "hi": Combiner(F.max(value_col), F.max),
    }
    return combine_per_key(
        value_counts, "data_key", combiners, fanout=fanout, spread_by=value_col
    )
