"""Tests for sketches on inputs large enough to produce approximate results."""

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from tallymill.operators import sketches
from tallymill.runtime.session import settings


def test_estimates_overlap_of_large_and_unequal_sets(spark):
    bounds = {
        "a": (0, 300_000),
        "b": (100_000, 400_000),
        "c": (0, 30_000),
        "d": (-9, -1),
    }
    bounds_df = spark.createDataFrame(
        [(key, *bounds[key]) for key in bounds], ["key", "lo", "hi"]
    )
    df = bounds_df.select("key", explode(sequence("lo", "hi")).alias("value"))
    actual = {
        a + b: overlap
        for a, b, overlap in sketches.estimate_overlap(df, "key", "value").collect()
    }
    expected = {"ab": 0.5, "ac": 0.1, "ad": 0, "bc": 0, "bd": 0, "cd": 0}
    assert actual == pytest.approx(expected, abs=0.01)


def test_finds_frequent_elements_concentrated_at_end_of_one_partition(spark):
    position = col("id")
    element = (
        when(position >= 99_000, -1).when(position % 50 == 0, -2).otherwise(position)
    )
    df = spark.range(100_000, numPartitions=3).select(element.alias("element"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        estimates = sketches.frequent_elements(
            df, "element", share=0.01, error=0.002
        ).collect()
    exact_counts = {-1: 1_000, -2: 1_980}
    assert {row.element for row in estimates} == exact_counts.keys()
    assert all(
        0 <= exact_counts[row.element] - row.n_estimate <= 200 for row in estimates
    )
    assert {row.n_total for row in estimates} == {100_000}


def test_count_min_sketches_have_bounded_size_and_merge_exactly(spark):
    sketch = sketches.CountMinSketch(depth=4, width=64)
    partial_sketches = [
        sketch.build(spark.range(start, 5_000, 2), "id") for start in (0, 1)
    ]
    full_sketch = sorted(sketch.build(spark.range(5_000), "id").collect())
    assert len(full_sketch) <= 4 * 64
    assert sorted(sketch.merge(*partial_sketches).collect()) == full_sketch


def test_estimates_quantiles_for_key_spanning_multiple_partitions(spark):
    df = spark.range(300_000, numPartitions=9).withColumn("key", lit("hot"))
    (row,) = sketches.estimate_quantiles(
        df, "key", "id", {"p50": 0.5, "p99": 0.99}
    ).collect()
    assert (row.p50, row.p99) == pytest.approx((150_000, 297_000), abs=300)
