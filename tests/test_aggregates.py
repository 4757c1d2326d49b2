import math
import random
import statistics
from collections import Counter, defaultdict
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tallymill.analysis.sales import AmountStatistics
from tallymill.functions.amounts import format_amount
from tallymill.operators import groups
from tallymill.operators.aggregates import (
    Combiner,
    combine_per_key,
    list_combiner,
    fanout_from_profile,
    profile_skew,
    sum_per_key,
)
from tallymill.operators.sampling import sample_per_key
from tallymill.operators.user_code import aggregate_per_key, flat_map, map_elements
from tallymill.sources.inline import from_lines
from tests.support import SAMPLE_LINES, fail_first_attempt


@pytest.fixture
def skewed(spark):
    is_hot_key = col("id") > 0
    return spark.range(10_001, numPartitions=12).select(
        "id",
        when(is_hot_key, "hot").otherwise("cold").alias("key"),
        when(is_hot_key, 0.5).otherwise(2.0).alias("value"),
    )


def test_sums_are_exact_for_currency_and_preserve_other_doubles(spark):
    values = {
        "a": [1.5, 2.25],
        "b": [-1.0, 1.0],
        "cents": [1e17, 0.01, -1e17],
        "tiny": [1e-20],
    }
    df = spark.createDataFrame(
        [(k, v) for k in values for v in values[k]], "k string, v double"
    )
    totals = {row.k: row.total for row in sum_per_key(df, "k", "v").collect()}
    assert totals == {"a": 3.75, "b": 0.0, "cents": 0.01, "tiny": 1e-20}


def test_format_amount_uses_fixed_point_without_negative_zero(spark):
    amounts = spark.createDataFrame(
        [(-0.0,), (-0.001,), (1.5e13,), (-1234.5,)], "amount double"
    )
    formatted = [row[0] for row in amounts.select(format_amount("amount")).collect()]
    assert formatted == ["0.00", "0.00", "15000000000000.00", "-1234.50"]


@pytest.mark.parametrize(
    ("fanout", "n_groups"),
    [(1, 1), (8, 8), (0, 1), (-2, 1), (None, 1), ("length(key)", 3)],
)
def test_fanout_changes_partial_group_count_but_not_totals(skewed, fanout, n_groups):
    combiners = {
        "total": Combiner(F.sum("value"), F.sum),
        "n": Combiner(count("*"), count),
    }
    fanout = expr(fanout) if isinstance(fanout, str) else fanout
    result = combine_per_key(skewed, "key", combiners, fanout=fanout, spread_by="id")
    assert sorted(result.collect()) == [("cold", 2.0, 1), ("hot", 5000.0, n_groups)]


@pytest.mark.parametrize("hot", ["hot", None])
def test_fanout_from_skew_profile_salts_only_hot_keys(skewed, hot):
    df = skewed.replace("hot", hot, "key")
    fanout = fanout_from_profile(profile_skew(df, "key", "key", workers=6), "key")
    assert dict(df.select("key", fanout).distinct().collect()) == {hot: 6, "cold": 1}


def test_list_combiner_collects_all_values(skewed):
    result = combine_per_key(skewed, "key", {"ids": list_combiner("id")}, fanout=4)
    assert dict(result.collect()) == {"cold": [0], "hot": list(range(1, 10_001))}


@pytest.mark.parametrize("fanout", [None, 4])
def test_applies_user_defined_aggregate_per_key(skewed, many_tasks, fanout):
    aggregate = AmountStatistics()
    result = aggregate_per_key(
        skewed, "key", "value", aggregate, aggregate.schema, fanout=fanout
    )
    assert sorted(result.collect()) == [
        ("cold", 1, 2.0, None, 2.0, 2.0),
        ("hot", 10_000, 0.5, 0.0, 0.5, 0.5),
    ]


@given(st.lists(st.lists(st.floats(-1e100, 1e100), min_size=1), min_size=2))
def test_amount_statistics_are_exact_for_any_partitioning(partitions):
    aggregate = AmountStatistics()
    partials = (
        reduce(aggregate.add, partition, aggregate.start()) for partition in partitions
    )
    amounts = [amount for partition in partitions for amount in partition]
    reference_funcs = len, statistics.mean, statistics.variance, min, max
    assert aggregate.finish(reduce(aggregate.merge, partials)) == tuple(
        f(amounts) for f in reference_funcs
    )


def test_variance_overflow_returns_infinity():
    aggregate = AmountStatistics()
    accumulator = reduce(aggregate.add, [1e300, -1e300], aggregate.start())
    assert aggregate.finish(accumulator) == (2, 0.0, math.inf, -1e300, 1e300)


def test_flat_map_does_not_double_count_retried_tasks(spark):
    def split_line(line, counters):
        counters["lines"] += 1
        if line == SAMPLE_LINES[-1]:
            fail_first_attempt()
        return ((word, len(word)) for word in line.split())

    lines = from_lines(spark, SAMPLE_LINES).coalesce(2)
    outputs, counters = flat_map(
        lines, "line", split_line, "word string, size int", keep=["line"]
    )
    assert counters == {"lines": 4}
    assert outputs.count() == 34
    assert outputs.where("word = 'sea'").collect() == [(SAMPLE_LINES[-1], 7, "sea", 3)]


def test_map_elements_passes_nulls_and_large_integers_unchanged(spark):
    df = spark.createDataFrame([(2**62 + 1,), (None,)], "n long")
    mapped_df = df.select(map_elements(lambda n: repr(n), "string", "n"))
    assert mapped_df.collect() == [(str(2**62 + 1),), ("None",)]


def test_reducer_receives_complete_groups_in_sorted_order(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(groups, "_BUFFERED_VALUES", 8)
    rng = random.Random(3)
    keys = [None, "", *["hot"] * 20, *map(str, range(40))]
    pairs = [(rng.choice(keys), rng.randrange(90)) for _ in range(500)]
    expected = defaultdict(list)
    for key, value in sorted(pairs, key=lambda pair: pair[1]):
        expected[key].append(value)
    df = spark.createDataFrame(pairs, "key string, value int")
    result = groups.reduce_sorted_groups(
        df, "key", "value", lambda values: (list(values),), "all array<int>"
    )
    assert result.count() == len(expected)
    assert dict(result.collect()) == expected


def test_sample_depends_on_seed_but_not_on_partitioning(skewed):
    def collect_sample(df, seed):
        return sorted(sample_per_key(df, "key", "id", size=5, seed=seed).collect())

    baseline = collect_sample(skewed, seed=1)
    assert Counter((row.key, row.n_rows) for row in baseline) == {
        ("hot", 10_000): 5,
        ("cold", 1): 1,
    }
    assert collect_sample(skewed.union(skewed).repartition(5), seed=1) == baseline
    assert collect_sample(skewed, seed=2) != baseline
