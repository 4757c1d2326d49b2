"""Tests for the physical plan properties that the library relies on to scale."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, translate, when

from tallymill.analysis.search import build_inverted_index, find_keywords
from tallymill.operators import pagerank
from tallymill.operators.user_code import Step, chain_steps
from tallymill.operators.words import count_words
from tallymill.plans import aggregates, vocabulary
from tallymill.runtime.scratch import (
    write_scratch_table_with_metrics,
    release,
    get_shared_root,
    write_scratch_table,
)
from tallymill.runtime.session import settings
from tallymill.runtime.tasks import map_partitions
from tallymill.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.support import fail_first_attempt, get_physical_plan


def test_word_count_prunes_columns_and_shuffles_once_without_python_udfs(
    spark, sample_dir
):
    plan = get_physical_plan(count_words(read_table(spark, sample_dir, "text_lines")))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_hot_key_fanout_adds_shuffle_stage(spark, sample_dir):
    plan = get_physical_plan(aggregates.combine_hot_key_fanout(spark, sample_dir))
    exchanges = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert ["_group" in line for line in exchanges] == [False, True, False]


def test_top_words_applies_partial_limit_before_shuffle(spark, sample_dir):
    assert "10, Partial" in get_physical_plan(
        vocabulary.top_words_per_length(spark, sample_dir)
    )


def test_hot_key_uses_skew_join_when_broadcast_is_disabled(spark, many_tasks):
    unique_word = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    line = when(col("id") > 500, "the").otherwise(unique_word)
    lines_df = spark.range(6_000).select("id", line).toDF("text_id", "line")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        keywords_df = find_keywords(lines_df)
        assert len(keywords_df.collect()) == 6_000
    assert "skew=true" in get_physical_plan(keywords_df)


def get_hash_shuffles(df):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "Exchange hashpartitioning" in line
    ]


def list_stored_files(spark):
    return set(Path(get_shared_root(spark).removeprefix("file:")).rglob("*"))


def test_inverted_index_reshuffles_only_posting_blocks_of_common_words(
    spark, sample_dir
):
    index_df = build_inverted_index(
        read_table(spark, sample_dir, "text_lines"), 3, range_size=7
    )
    assert ["range" in line for line in get_hash_shuffles(index_df)] == [
        False,
        False,
        True,
    ]
    assert_matches_sql(
        index_df, vocabulary.INVERTED_INDEX_SQL.replace("// 100", "// 3"), sample_dir
    )


def test_phrase_counts_shuffles_full_lines_once(spark, sample_dir):
    exchanges = get_hash_shuffles(vocabulary.phrase_counts(spark, sample_dir))
    assert len(exchanges) == 4
    assert sum(" line#" in exchange for exchange in exchanges) == 1


def test_pagerank_iteration_does_not_shuffle_or_sort_edges(spark, monkeypatch):
    plans = []

    def step_spy(*args, original_step=pagerank._step):
        plans.append(get_physical_plan(original_step(*args)))
        return original_step(*args)

    monkeypatch.setattr(pagerank, "_step", step_spy)
    edges_df = spark.range(9).selectExpr("id AS src", "id % 2 AS dst", "1 AS weight")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pagerank.pagerank(spark.range(9).toDF("node"), edges_df, damping=0.1)
    plan_above_scan = (
        plans[-1].partition("SortMergeJoin")[2].partition("InMemoryTableScan")[0]
    )
    assert (
        plan_above_scan
        and "Exchange" not in plan_above_scan
        and "Sort" not in plan_above_scan
    )


def test_chained_steps_run_lazily_in_one_pass_without_materializing(spark):
    files_before = list_stored_files(spark)
    chain_steps(spark.range(3), Step(lambda number: 1 / 0, "never long"))
    expand_step = Step(
        lambda number: [(number, 0), (number, 1)], "number long, extra long"
    )
    add_step = Step(lambda number, extra: [(number + extra,)], "total long")
    counts_df = (
        chain_steps(spark.range(2), expand_step, add_step).groupBy("total").count()
    )
    assert sorted(counts_df.collect()) == [(0, 1), (1, 2), (2, 1)]
    assert get_physical_plan(counts_df).count("MapInArrow") == 1
    assert list_stored_files(spark) <= files_before


def test_release_deletes_scratch_table_files(spark):
    files_before = list_stored_files(spark)
    scratch_df = write_scratch_table(spark.range(3))
    assert not list_stored_files(spark) <= files_before
    release(scratch_df)
    assert list_stored_files(spark) <= files_before


def test_scratch_table_metrics_are_not_double_counted_on_task_retry(spark):
    def fail_after_last_row(rows):
        yield from rows
        fail_first_attempt()

    df = map_partitions(
        spark.range(100, numPartitions=2), fail_after_last_row, "id long", 10
    )
    scratch_df, metrics = write_scratch_table_with_metrics(
        df, n=count("*"), total=F.sum("id")
    )
    assert metrics == {"n": scratch_df.count(), "total": 4950}
    assert write_scratch_table_with_metrics(scratch_df.limit(0), n=count("*"))[1] == {
        "n": 0
    }


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(mock_spark)
