"""Tests that iterative models shuffle their matrix entries only once."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lit, translate, when

from tallymill.analysis.search import build_corpus
from tallymill.models.clusters import EXPLORATION_STEPS, cluster_texts
from tallymill.models.text_matrix import tile_counts
from tallymill.models.topics import learn_topics
from tallymill.models.word_vectors import learn_word_vectors
from tallymill.operators.tiles import (
    UPDATES_PER_CHECKPOINT,
    TiledMatrix,
    partition_into_tiles,
)
from tallymill.runtime import scratch
from tallymill.runtime.session import settings
from tests.support import SAMPLE_LINES, get_physical_plan


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(
        enumerate(SAMPLE_LINES * 5), "text_id long, line string"
    )


@pytest.fixture
def passes(spark, monkeypatch):
    """Disable auto-broadcast and record whether each pass reads the cached tiles without a shuffle."""
    shuffle_free_flags = []

    def write_table_spy(df, location, original_write=scratch.write_table):
        if join_plan := get_physical_plan(df).partition("ShuffledHashJoin [tile")[2]:
            plan_above_scan, cache_scan, _ = join_plan.partition("InMemoryTableScan")
            shuffle_free_flags.append(
                bool(cache_scan) and "Exchange" not in plan_above_scan
            )
        return original_write(df, location)

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffle_free_flags


def test_tiling_preserves_counts_and_splits_long_text_across_tiles(spark):
    word = translate((col("id") % 1_000).cast("string"), "0123456789", "abcdefghij")
    text_id = when(col("id") < 1_000, 0).otherwise(floor(col("id") / 2))
    corpus = build_corpus(
        spark.range(2_000).select(text_id, word).toDF("text_id", "line")
    )
    with tile_counts(corpus) as tiled_counts:
        joined_df = tiled_counts.join(word=corpus.words)
        expected_df = corpus.counts.join(corpus.words, "word")
        assert sorted(joined_df.select(expected_df.columns).collect()) == sorted(
            expected_df.collect()
        )
        tiles_per_text = dict(
            joined_df.groupBy("text_id").agg(count_distinct("tile")).collect()
        )
    assert tiles_per_text.pop(0) == spark.sparkContext.defaultParallelism
    assert set(tiles_per_text.values()) == {1}


def test_topic_model_iterations_do_not_shuffle_word_counts(lines, passes):
    learn_topics(lines, k=2, steps=2)
    assert passes == [True] * (1 + 2 * EXPLORATION_STEPS + 1 + 2)


def test_word_vector_iterations_do_not_shuffle_word_pairs(lines, passes):
    learn_word_vectors(lines, dimensions=2)
    assert passes == [True] * 7


def test_clustering_iterations_do_not_shuffle_word_counts(lines, passes):
    cluster_texts(lines, k=2, max_misplaced=1)
    assert passes == [True] * (1 + 2 * (EXPLORATION_STEPS + 1))


def test_clustering_writes_no_word_updates_after_convergence(lines, monkeypatch):
    word_row_counts = []

    def write_table_spy(df, location, original_write=scratch.write_table):
        written_df = original_write(df, location)
        if "word" in written_df.columns:
            word_row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    assert cluster_texts(lines, k=2, max_misplaced=0).count() == lines.count()
    assert word_row_counts[-1] == 0


def test_evicted_state_is_recomputed_from_last_checkpoint(spark):
    keys_df = spark.range(6)
    n_updates = UPDATES_PER_CHECKPOINT + 2
    with TiledMatrix(partition_into_tiles(keys_df, col("id") % 2, 2), 2) as matrix:
        key_tiles_df = matrix.locate("id", keys_df)
        state = matrix.keep(key_tiles_df.withColumn("n", lit(0)))
        for iteration in range(1, n_updates + 1):
            deltas_df = scratch.write_scratch_table(
                key_tiles_df.withColumn("gain", col("id"))
            )
            state.adopt(deltas_df)
            tile_deltas_df = matrix.send(deltas_df).drop("tiles").hint("shuffle_hash")
            updated_df = state.rows.join(tile_deltas_df, ["tile", "id"]).withColumn(
                "n", col("n") + col("gain")
            )
            assert state.update(updated_df.drop("gain"), total=F.sum("n")) == {
                "total": 15 * iteration
            }
        state.rows.unpersist(blocking=True)
        recovered = dict(state.rows.select("id", "n").collect())
    assert recovered == {key: key * n_updates for key in range(6)}
