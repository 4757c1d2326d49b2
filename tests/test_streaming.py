import gzip
import os
import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.sources.tables import SCHEMAS
from tallymill.streaming.inputs import backfill, read_file_listing_stream
from tallymill.streaming.sessions import KeySessions
from tallymill.streaming.windows import BlankLineMonitor, TrendingWords, WindowWordCount
from tallymill.streaming.words import NewWords, RunningWordCount, WordsByLengthExport
from tests.odd_tables import START
from tests.support import read_files, write_files


def at(minutes):
    return None if minutes is None else START + timedelta(minutes=minutes)


def lines(spark, *rows):
    """Build a text_lines DataFrame from (id, text, written, received); times are minutes after START."""
    records = [
        (n, 1, "inbox", n, text, at(written), at(received))
        for n, text, written, received in rows
    ]
    return spark.createDataFrame(records, SCHEMAS["text_lines"])


def deliver_and_crash(job, batch_df, input_dir, *, after_commit):
    """Fail a batch just before or after the job's store commits, before Spark checkpoints the commit."""
    original_apply = job.store.apply

    def crash(*_):
        raise InterruptedError

    def apply_and_crash(load_id, process):
        crash(
            original_apply(
                load_id, process if after_commit else lambda load: crash(process(load))
            )
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.store, "apply", apply_and_crash)
        backfill(job, [batch_df], input_dir)


@pytest.mark.parametrize("after_commit", [False, True])
def test_lines_are_processed_exactly_once_after_crash(spark, tmp_path, after_commit):
    job = WindowWordCount(spark, tmp_path / "state")
    input_dir = tmp_path / "inbox"
    first_batch = [(1, "a b", 0, 1), (2, "late", 0, 181), (3, "undated", None, 2)]
    deliver_and_crash(
        job, lines(spark, *first_batch), input_dir, after_commit=after_commit
    )
    backfill(job, [lines(spark, *first_batch, (4, "a", 59, 180))], input_dir)
    assert sorted(job.read().select("word", "n").collect()) == [("a", 2), ("b", 1)]
    assert sorted(job.set_aside().select("line_id", "reason").collect()) == [
        (2, "late"),
        (3, "undated"),
    ]


def test_window_state_is_preserved_on_batch_replay(spark, tmp_path):
    job = BlankLineMonitor(spark, tmp_path / "state")
    input_dir = tmp_path / "inbox"
    deliver_and_crash(job, lines(spark, (1, "\t", 0, 1)), input_dir, after_commit=True)
    backfill(job, [lines(spark, (2, "a", 0, 2))], input_dir)
    assert job.read().drop("window_start").collect() == [("inbox", 2, 1, 0.5)] * 4


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path):
    job = NewWords(spark, tmp_path / "state")
    batches = [lines(spark, (1, "a", 0, 0))]
    backfill(job, batches, tmp_path / "inbox")
    shutil.rmtree(tmp_path / "state" / "_checkpoint")
    with pytest.raises(FileNotFoundError, match="new root"):
        backfill(job, batches, tmp_path / "inbox")


@pytest.mark.parametrize(
    ("kind", "column", "total"),
    [
        (BlankLineMonitor, "total_lines", 12),
        (WindowWordCount, "n", 15),
        (TrendingWords, "n", 15),
    ],
)
def test_future_timestamp_does_not_drop_subsequent_lines(
    spark, tmp_path, kind, column, total
):
    job = kind(spark, tmp_path / "state")
    times = enumerate([365 * 24 * 60, 0, 1])
    backfill(
        job,
        [lines(spark, (n, "a " * 5, minutes, minutes)) for n, minutes in times],
        tmp_path / "inbox",
    )
    assert sum(row[column] for row in job.read().collect()) == total


@pytest.mark.parametrize("after_commit", [False, True])
def test_new_word_is_emitted_exactly_once_after_crash(spark, tmp_path, after_commit):
    job = NewWords(spark, tmp_path / "state")
    input_dir = tmp_path / "inbox"
    deliver_and_crash(
        job, lines(spark, (1, "a", 0, 5)), input_dir, after_commit=after_commit
    )
    backfill(job, [lines(spark, (2, "a b", 0, 0))], input_dir)
    assert sorted(job.read().select("word", "line_id").collect()) == [
        ("a", 1),
        ("b", 2),
    ]


def test_batch_replay_does_not_duplicate_output_files(spark, tmp_path):
    output_dir = tmp_path / "out"
    input_dir = tmp_path / "inbox"
    job = WordsByLengthExport(spark, tmp_path / "state", output_dir)
    deliver_and_crash(
        job, lines(spark, (1, "a a be", 0, 0)), input_dir, after_commit=False
    )
    backfill(job, [lines(spark, (2, "I", 0, 0))], input_dir)
    assert read_files(output_dir) == {
        "len1-b0000000000.txt": b"a\na\n",
        "len2-b0000000000.txt": b"be\n",
        "len1-b0000000001.txt": b"I\n",
    }
    assert sorted(row.file_name for row in job.read().collect()) == sorted(
        read_files(output_dir)
    )


def test_running_job_ingests_new_files_regardless_of_modification_time(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {"first.txt": b"a b"})
    job = RunningWordCount(spark, tmp_path / "state")
    query = job.start(
        read_file_listing_stream(spark, input_dir), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        old_file = write_files(tmp_path, {"old.txt": b"a"}) / "old.txt"
        os.utime(old_file, (0, 0))
        old_file.rename(input_dir / "old [1] 50%.txt")
        query.processAllAvailable()
    finally:
        query.stop()
    job.run(read_file_listing_stream(spark, input_dir))
    assert sorted(job.read().collect()) == [("a", 2), ("b", 1)]


def test_file_backlog_is_processed_in_batches_without_collecting_to_driver(
    spark, tmp_path, monkeypatch
):
    # The corrupt file and the invalid UTF-8 byte are synthetic test data.
    files = {f"{i}.txt": b"a\xffb\r\na" for i in range(38)}
    files |= {"whole.gz": gzip.compress(b"c"), "cut.gz": gzip.compress(b"d")[:-4]}
    collected = []
    dataframe_cls = type(spark.range(0))

    def collect_spy(df, original_collect=dataframe_cls.collect):
        collected.append(original_collect(df))
        return collected[-1]

    job = RunningWordCount(spark, tmp_path / "state")
    monkeypatch.setattr("tallymill.streaming.inputs.FILES_PER_BATCH", 25)
    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    job.run(read_file_listing_stream(spark, write_files(tmp_path / "inbox", files)))
    assert all(len(rows) <= 1 for rows in collected)
    assert job.store.n_loads() == 2
    assert sorted(job.read().collect()) == [("a", 76), ("b", 38), ("c", 1)]
    assert job.damaged().count() == 1


def test_late_event_merges_two_sessions(spark, tmp_path):
    def create_pairs_df(*rows):
        records = [
            (pair_id, 1, key, "é", at(minutes)) for pair_id, key, minutes in rows
        ]
        return spark.createDataFrame(records, SCHEMAS["keyed_pairs"])

    job = KeySessions(spark, tmp_path / "state")
    input_dir = tmp_path / "inbox"
    backfill(
        job,
        [create_pairs_df((1, "k", 0), (2, "k", 60), (3, "k", 9_000), (4, None, 0))],
        input_dir,
    )
    assert job.read().count() == 3
    backfill(
        job, [create_pairs_df((5, "k", 30), (1, "k", 0), (6, "k", None))], input_dir
    )
    assert sorted(job.read().select("n_pairs", "n_bytes").collect()) == [(1, 2), (3, 6)]
    assert sorted(row.reason for row in job.set_aside().collect()) == [
        "null_key",
        "undated",
    ]


def test_late_event_updates_trending_words_for_next_day(spark, tmp_path):
    job = TrendingWords(spark, tmp_path / "state", k=1, min_count=2)
    batches = [lines(spark, (1, "a a a b b", 0, 130)), lines(spark, (2, "a", 0, 110))]
    backfill(job, batches, tmp_path / "inbox")
    assert job.read().drop("received_day").collect() == [(1, "b", 2, 0, 2.0)]
