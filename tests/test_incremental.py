"""Tests for incremental loads. The corrupt upload is synthetic test data."""

import shutil
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from tallymill.incremental import file_counts
from tallymill.incremental.file_counts import FileWordCounts
from tallymill.incremental.line_counts import LineWordCounts
from tallymill.incremental.loads import split_into_loads
from tallymill.incremental.pruning import MAX_RANGES, compute_covering_ranges, in_ranges
from tallymill.incremental.sales import SalesTotals
from tallymill.incremental.store import MERGE_FACTOR, Store, SummedTable
from tallymill.runtime import storage
from tallymill.runtime.session import settings
from tallymill.sources.tables import SCHEMAS
from tests.odd_tables import START

COUNTS_TABLE = SummedTable("tally", "key string", "n bigint")
LATER = START + timedelta(hours=1)


def make_add_callback(spark, *deltas):
    return lambda load: load.add(
        COUNTS_TABLE, spark.createDataFrame(deltas, COUNTS_TABLE.schema)
    )


def test_load_upserts_and_deletes_exactly_once(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert store.read(COUNTS_TABLE).collect() == []
    assert store.apply("day/1", make_add_callback(spark, ("a", 1), ("b", 2)))
    assert store.apply("day-1", make_add_callback(spark, ("a", 2), ("b", -2), ("c", 1)))
    assert not Store(spark, tmp_path).apply(
        "day/1", make_add_callback(spark, ("a", 100))
    )
    assert sorted(store.read(COUNTS_TABLE).collect()) == [("a", 3), ("c", 1)]


def test_interrupted_load_is_not_committed_and_can_be_retried(spark, tmp_path):
    def add_then_fail(load):
        make_add_callback(spark, ("a", 5))(load)
        raise InterruptedError

    store = Store(spark, tmp_path)
    store.apply(1, make_add_callback(spark, ("a", 1)))
    with pytest.raises(InterruptedError):
        store.apply(2, add_then_fail)
    assert store.read(COUNTS_TABLE).collect() == [("a", 1)]
    store.apply(2, make_add_callback(spark, ("a", 5)))
    assert store.read(COUNTS_TABLE).collect() == [("a", 6)]


def test_store_detects_concurrent_writer(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(RuntimeError, match="another writer"):
        store.apply(
            1, lambda load: Store(spark, tmp_path).apply(2, lambda other_load: None)
        )


def test_compaction_limits_directories_read_after_many_loads(spark, tmp_path):
    store = Store(spark, tmp_path)
    for load_id in range(MERGE_FACTOR**2 + 1):
        store.apply(load_id, make_add_callback(spark, ("a", 1)))
    unused_dirs = store.unused_folders()
    assert len(unused_dirs) == MERGE_FACTOR**2 + MERGE_FACTOR
    for directory in unused_dirs:
        shutil.rmtree(directory.removeprefix("file:"))
    counts_df = store.read(COUNTS_TABLE)
    assert counts_df.collect() == [("a", MERGE_FACTOR**2 + 1)]
    assert len({path.rpartition("/")[0] for path in counts_df.inputFiles()}) == 2


def test_commit_does_not_scan_full_commit_history(spark, tmp_path, monkeypatch):
    store = Store(spark, tmp_path)
    for load_id in range(500):
        store.apply(load_id, lambda load: None)
    monkeypatch.setattr(storage, "file_size", mock.Mock(wraps=storage.file_size))
    monkeypatch.setattr(storage, "_entries", None)
    assert store.apply(500, lambda load: None)
    assert storage.file_size.call_count < 25
    assert not any(store.apply(load_id, pytest.fail) for load_id in (0, 499, 500))


def test_ranges_cover_all_values_and_isolate_outliers(spark):
    values_df = spark.range(10**6, 10**6 + 5_000).union(spark.range(-7, 4, 10))
    assert compute_covering_ranges(values_df, "id") == [(-7, 3), (10**6, 10**6 + 4_999)]
    sparse_df = spark.range(5_000).select(xxhash64("id").alias("id"))
    ranges = compute_covering_ranges(sparse_df, "id")
    assert (
        len(ranges) == MAX_RANGES
        and sparse_df.where(in_ranges("id", ranges)).count() == 5_000
    )


def measure_bytes_read(spark, action):
    def get_total_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    bytes_before = get_total_bytes_read()
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        action()
    return get_total_bytes_read() - bytes_before


def test_merging_new_sales_and_late_correction_avoids_full_scan(spark, tmp_path):
    def make_sales(ids_df, received_at):
        amount = pmod(xxhash64("id", lit(received_at)), lit(10**9)) / 100
        df = ids_df.select("id", lit("ann"), amount, lit(START), lit(received_at))
        return df.toDF("sale_id", "person", "amount", "sold_at", "received_at")

    totals = SalesTotals(spark, tmp_path)
    totals.merge(0, make_sales(spark.range(10**6), START))
    updates_df = make_sales(
        spark.range(10**6, 10**6 + 100).union(spark.range(5, 6)), LATER
    )
    full_scan_bytes = measure_bytes_read(
        spark, lambda: totals.current_sales().agg(F.sum("amount")).first()
    )
    assert (
        measure_bytes_read(spark, lambda: totals.merge(1, updates_df))
        < full_scan_bytes / 10
    )
    assert totals.read().first().n_sales == 10**6 + 100


def test_backlog_is_split_into_consecutive_loads(spark):
    load_dfs = split_into_loads(spark.range(90), "id", 3)
    ids_per_load = [sorted(row.id for row in df.collect()) for df in load_dfs]
    assert sum(ids_per_load, []) == list(range(90))
    assert all(25 <= len(ids) <= 35 for ids in ids_per_load)


def test_redelivered_lines_are_deduplicated_across_loads(spark, tmp_path):
    counts = LineWordCounts(spark, tmp_path)
    first, second = (1, "a b", START), (2, "a", LATER)
    for load_id, lines in enumerate([[first], [first, second, second]]):
        counts.merge(
            load_id, spark.createDataFrame(lines, ["line_id", "line", "received_at"])
        )
    assert sorted(counts.read().select("word", "n").collect()) == [("a", 2), ("b", 1)]


def test_only_changed_files_are_tokenized(spark, tmp_path, monkeypatch):
    file_ids_read = []

    def spy_upload_chunks(uploads_df, upload_chunks=file_counts.upload_chunks):
        file_ids_read.append(sorted(row.file_id for row in uploads_df.collect()))
        return upload_chunks(uploads_df)

    monkeypatch.setattr(file_counts, "upload_chunks", spy_upload_chunks)
    counts = FileWordCounts(spark, tmp_path)
    loads = [
        [
            (1, "same", START, b"a"),
            (2, "newest", LATER, b"a b"),
            (3, "x.gz", START, b"junk"),
        ],
        [(4, "same", LATER, b"a"), (5, "newest", START, b"outdated")],
    ]
    for load_id, uploads in enumerate(loads):
        counts.merge(load_id, spark.createDataFrame(uploads, SCHEMAS["text_files"]))
    assert file_ids_read == [[1, 2, 3], []]
    assert sorted(counts.read().collect()) == [("a", 2, 2), ("b", 1, 1)]
    assert [row.file_path for row in counts.damaged().collect()] == ["x.gz"]


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "correction first"])
def test_correction_retracts_original_sale_exactly(spark, tmp_path, step):
    totals = SalesTotals(spark, tmp_path)
    originals = [(1, "ann", 0.01, None, START), (2, "ann", 1e17, None, START)]
    originals.append((3, "bo", 1.0, None, START))
    corrections = [(2, "cy", 5.0, START, LATER), (3, "bo", None, None, LATER)]
    for load_id, sales in enumerate([originals, corrections][::step]):
        totals.merge(load_id, spark.createDataFrame(sales, SCHEMAS["person_sales"]))
    assert sorted(totals.read().collect()) == [("ann", 1, 0.01), ("cy", 1, 5.0)]
    assert totals.current_sales().count() == 3
