from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tallymill.incremental.store import Store
from tallymill.plans.exports import VolumeSink
from tallymill.sinks.custom import Sink, Writer, write_to_sink
from tests.compare import to_row_multiset
from tests.support import fail_first_attempt


def test_finalize_receives_each_successful_writer_result_once(spark, tmp_path):
    class FlakyWriter(Writer):
        def __init__(self, uid):
            self.path = tmp_path / "writers" / uid
            self.total = 0

        def write(self, number):
            self.total += number
            if number == 50:
                fail_first_attempt()

        def close(self):
            self.path.write_text("closed")
            return [(self.total,)]

        def abort(self):
            self.path.write_text("aborted")

    class FlakySink(Sink):
        result_schema = "total long"

        def initialize(self):
            (tmp_path / "writers").mkdir()

        def open(self, uid):
            return FlakyWriter(uid)

        def finalize(self, results_df):
            self.received = dict(results_df.collect())

    sink = FlakySink()
    write_to_sink(spark.range(100, numPartitions=3), sink, ["id"])
    statuses = {
        path.name: path.read_text() for path in (tmp_path / "writers").iterdir()
    }
    assert sorted(statuses.values()) == ["aborted", "closed", "closed", "closed"]
    assert sink.received.keys() == {
        uid for uid, status in statuses.items() if status == "closed"
    }
    assert sum(sink.received.values()) == sum(range(100))


def test_validation_runs_before_writing(spark, tmp_path):
    with pytest.raises(TypeError):
        write_to_sink(spark.range(3), VolumeSink(f"file:{tmp_path}/out"), ["id"])
    assert not (tmp_path / "out").exists()


def test_finalize_is_idempotent(spark, tmp_path):
    sink = VolumeSink(f"file:{tmp_path}")
    pairs_df = spark.range(5).select(lit("").alias("key"), lit("é").alias("value"))
    sink.finalize(write_to_sink(pairs_df, sink, ["key", "value"]))
    assert Store(spark, tmp_path).read(sink.table).collect() == [("", 5, 15)]


def test_each_key_is_written_in_one_call_despite_task_retries(spark, many_tasks):
    class CountingWriter(Writer):
        def __init__(self):
            self.calls = []

        def write(self, key, values):
            self.calls.append(
                (key, sum(doubled - number for number, doubled in values))
            )
            fail_first_attempt()

        def close(self):
            return self.calls

    class CountingSink(Sink):
        result_schema = "key long, total long"

        def open(self, uid):
            return CountingWriter()

        def finalize(self, results_df):
            self.received = results_df.collect()

    key = when(col("id") % 3 > 0, col("id") % 20)
    df = spark.range(900, numPartitions=5).withColumns(
        {"key": key, "twice": col("id") * 2}
    )
    write_to_sink(df, sink := CountingSink(), ["id", "twice"], group_by="key")
    assert Counter(row[1:] for row in sink.received) == to_row_multiset(
        df.groupBy("key").sum("id")
    )
    assert len({row.writer_uid for row in sink.received}) > 1
