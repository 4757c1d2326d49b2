import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    spark_partition_id,
)

from tallymill.operators.ordering import (
    add_lookahead,
    add_row_numbers,
    range_partition,
    add_running_totals,
    top_per_key,
)
from tallymill.plans import vocabulary
from tallymill.runtime.session import settings
from tests.compare import assert_matches_sql, to_row_multiset

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rows(spark):
    rng = random.Random(5)
    keys = [None, None, "hot", "hot", "hot", *"abcd"]
    data = [
        (rng.choice(keys), position, rng.randint(-3, 9))
        for position in rng.sample(range(300), 300)
    ]
    return spark.createDataFrame(data, "key string, at int, weight long")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_function(rows, keys):
    window = Window.partitionBy(*keys).orderBy(desc("at"))
    measures = {"place": lit(1), "total": col("weight")}
    expected_df = rows.withColumns(
        {name: F.sum(expr).over(window) for name, expr in measures.items()}
    )
    assert to_row_multiset(
        add_running_totals(rows, keys, [desc("at")], measures)
    ) == to_row_multiset(expected_df)


def test_duplicate_rows_span_partitions_and_get_unique_row_numbers(spark):
    duplicates_df = spark.range(800, numPartitions=16).select(lit("same").alias("key"))
    partition_sizes = (
        range_partition(duplicates_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) <= 200
    numbered_rows = add_row_numbers(duplicates_df, ["key"], ["key"]).collect()
    assert sorted(row.place for row in numbered_rows) == list(range(1, 801))


@pytest.mark.parametrize("n_rows", [9, 300], ids=["one row per slice", "many"])
def test_lookahead_crosses_partition_boundaries(rows, n_rows):
    array_size = (F.abs("weight") % 2 + 1).cast("int")
    arrays_df = rows.where(col("at") < n_rows).withColumn(
        "items", array_repeat("at", array_size)
    )
    following_window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    expected_df = arrays_df.select(
        "at", F.slice(flatten(collect_list("items").over(following_window)), 1, 3)
    )
    actual_df = add_lookahead(arrays_df, ["key"], ["at"], "items", 3).select(
        "at", "ahead"
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_per_key(spark, rows, threshold):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("at"))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        actual = to_row_multiset(top_per_key(rows, ["key"], ["at"], 3))
    assert actual == to_row_multiset(
        rows.withColumn("place", row_number).where("place <= 3")
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            vocabulary.phrase_counts, vocabulary.PHRASE_COUNTS_SQL, id="phrases"
        ),
        pytest.param(
            vocabulary.inverted_index, vocabulary.INVERTED_INDEX_SQL, id="index"
        ),
        pytest.param(
            vocabulary.word_rank_coverage, vocabulary.WORD_RANKS_SQL, id="ranks"
        ),
    ],
)
def test_queries_match_sql_when_groups_span_partitions(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
