import os

import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from tallymill.jobs.keyed_import import import_keyed_files
from tallymill.sinks.compaction import compact
from tallymill.sinks.frame import FileFraming
from tallymill.sinks.keyed import KEYED_NAMES
from tallymill.sinks.quarantine import RejectedRowError
from tallymill.sources.exports import read_keyed
from tests.support import read_files, write_files

FRAME = FileFraming("H", "F")
SOURCE_FILES = {
    "key-a%2Fb-b2.txt": b"H\nF\nsecond\nF\n",
    "key-a%2Fb-b1.txt": b"H\nH\nfirst\r\nF\n",
    "key-a%2Fb-b3.txt": b"H\nF\n",
    "key-lone-b2.txt": b"H\n\nF\n",
    "key-50%-b1.txt": b"not one of ours",
    "temp-lone": b"H\n\nF\n",
}
MERGED_FILES = {"key-a%2Fb-b3+merged.txt": b"H\nH\nfirst\r\nF\nsecond\nF\n"}
KEY_VALUE_PAIRS = [
    ("a/b", "F"),
    ("a/b", "H"),
    ("a/b", "first\r"),
    ("a/b", "second"),
    ("lone", ""),
]
# Synthetic test files with a missing footer or header line.
MALFORMED_FILES = {
    "key-x-b1.txt": b"H\nvalue\n",
    "key-x-b2.txt": b"value\nF\n",
    "key-x-b3.txt": b"H\nxF\n",
}


def test_compaction_merges_in_uid_order_and_reports_sources(spark, tmp_path):
    result = compact(spark, write_files(tmp_path, SOURCE_FILES), frame=FRAME)
    assert read_files(tmp_path) == SOURCE_FILES | MERGED_FILES
    assert dict(result.current.select("data_key", "n_sources").collect()) == {
        "a/b": 3,
        "lone": 1,
    }
    assert {row.file_name for row in result.superseded.collect()} == set(
        list(SOURCE_FILES)[:3]
    )


def test_compaction_is_idempotent(spark, tmp_path):
    compact(spark, write_files(tmp_path, SOURCE_FILES), frame=FRAME)
    (tmp_path / "key-a%2Fb-b1.txt").unlink()
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.iterdir()}
    assert compact(spark, tmp_path, frame=FRAME).superseded.count() == 2
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.iterdir()
    } == mtimes_before


def test_lines_are_read_exactly_once_during_source_cleanup(spark, tmp_path):
    sources = {"key-k-r1.txt": b"x\n", "key-k-r2.txt": b"y\n"}
    compact(spark, write_files(tmp_path, sources))
    for name in [*sources, "nothing left"]:
        lines_df = read_keyed(spark, tmp_path, KEYED_NAMES).select("line", "n_files")
        assert sorted(lines_df.collect()) == [("x", 1), ("y", 1)]
        (tmp_path / name).unlink(missing_ok=True)


def test_compaction_appends_later_export_to_merged_file(spark, tmp_path):
    write_files(
        tmp_path, SOURCE_FILES | MERGED_FILES | {"key-a%2Fb-b4.txt": b"H\nlater\nF\n"}
    )
    compact(spark, tmp_path, frame=FRAME)
    assert (
        read_files(tmp_path)["key-a%2Fb-b4+merged.txt"]
        == b"H\nH\nfirst\r\nF\nsecond\nlater\nF\n"
    )


def test_uids_are_sorted_numerically(spark, tmp_path):
    compact(
        spark,
        write_files(
            tmp_path, {"key-a-r9+merged.txt": b"9\n", "key-a-r10.txt": b"10\n"}
        ),
    )
    assert read_files(tmp_path)["key-a-r10+merged.txt"] == b"9\n10\n"


def test_new_file_with_old_uid_raises_instead_of_being_superseded(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"key-a-r2+merged.txt": b"old\n", "key-a-r1.txt": b"new\n"}
    )
    os.utime(input_dir / "key-a-r2+merged.txt", (1, 1))
    with pytest.raises(SparkRuntimeException, match="key-a-r1.txt was exported after"):
        compact(spark, input_dir)
    with pytest.raises(SparkRuntimeException, match="key-a-r1.txt was exported after"):
        import_keyed_files(spark, input_dir, tmp_path / "pairs")


def test_compaction_fails_on_malformed_source(spark, tmp_path):
    with pytest.raises(PythonException, match="lacks its header"):
        compact(
            spark, write_files(tmp_path, SOURCE_FILES | MALFORMED_FILES), frame=FRAME
        )
    assert read_files(tmp_path) == SOURCE_FILES | MALFORMED_FILES


@pytest.mark.parametrize(
    "files", [SOURCE_FILES, SOURCE_FILES | MERGED_FILES], ids=["exported", "compacted"]
)
def test_import_loads_each_data_line_once(spark, tmp_path, files):
    import_keyed_files(
        spark, write_files(tmp_path / "in", files), tmp_path / "pairs", frame=FRAME
    )
    assert (
        sorted(spark.read.parquet(str(tmp_path / "pairs")).collect()) == KEY_VALUE_PAIRS
    )


def test_import_rejects_malformed_files_entirely(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", SOURCE_FILES | MALFORMED_FILES)
    with pytest.raises(RejectedRowError, match="broken_frame"):
        import_keyed_files(spark, input_dir, tmp_path / "pairs", frame=FRAME)
    table_dir = tmp_path / "pairs"
    quarantine_dir = str(tmp_path / "quarantine")
    pairs_df = import_keyed_files(
        spark, input_dir, table_dir, frame=FRAME, quarantine=quarantine_dir
    )
    assert sorted(pairs_df.collect()) == KEY_VALUE_PAIRS
    assert spark.read.parquet(quarantine_dir).count() == len(MALFORMED_FILES)
