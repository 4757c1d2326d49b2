from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tallymill.jobs.doubling import double_range, double_ranges
from tallymill.operators.chunks import split_into_chunks
from tallymill.sources.ranges import expand_ranges, number_range
from tallymill.sources.tables import SCHEMAS
from tests.compare import to_row_multiset

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def test_default_range_is_doubled_on_executors(spark):
    count, total = (spark.sparkContext.accumulator(0) for _ in range(2))
    double_range(spark, lambda value: (count.add(1), total.add(value)))
    assert (count.value, total.value) == (99_999, 9_999_900_000)


def test_number_range_uses_requested_partition_count(spark):
    assert number_range(spark, 1, 100, slices=10).rdd.getNumPartitions() == 10
    assert number_range(spark, 1, 100, slices=0).count() == 99


def test_zero_step_is_rejected(spark):
    with pytest.raises(ValueError, match="zero"):
        double_range(spark, step=0)
    ranges_df = spark.createDataFrame(
        [(1, 0, 2, 0, 1), (2, 3, 4, None, 1)], SCHEMAS["number_ranges"]
    )
    result = double_ranges(
        ranges_df, lambda range_id, element, doubled: (doubled,), "twice long"
    )
    assert result.recorded.collect() == [(6,)]
    assert result.rejected.select("range_id", "reason").collect() == [(1, "zero_step")]


def test_expand_ranges_supports_full_int64_range(spark):
    endpoints = [LOWEST, -1, 0, HIGHEST]
    range_specs = list(
        product(endpoints, endpoints, [LOWEST, -(2**62) - 1, 2**60, 2**62 - 1, HIGHEST])
    )
    ranges_df = spark.createDataFrame(range_specs, "start long, end long, step long")
    expanded_df = expand_ranges(ranges_df, col("start"), col("end"), col("step"))
    assert to_row_multiset(expanded_df) == Counter(
        (*spec, value) for spec in range_specs for value in range(*spec)
    )


def test_chunks_of_large_row_are_distributed_across_partitions(spark):
    chunks_df = split_into_chunks(spark.range(1), lit(10**12 + 1), lit(10**6))
    partition_totals = (
        chunks_df.groupBy(spark_partition_id())
        .agg(F.sum("chunk_length").alias("n"))
        .collect()
    )
    assert sum(row.n for row in partition_totals) == 10**12 + 1
    assert max(row.n for row in partition_totals) < 10**12 / 4
