import os
from unittest import mock
from urllib.parse import quote

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import coalesce, col, floor, format_string, lit, when

from tallymill.analysis.audits import verify_export
from tallymill.functions.file_names import KeyedNames
from tallymill.jobs.replay import Quarantine
from tallymill.runtime import storage
from tallymill.runtime.session import settings
from tallymill.sinks import assembly, publish
from tallymill.sinks.frame import FileFraming
from tallymill.sinks.keyed import (
    write_groups,
    write_per_key,
    write_repeated,
    write_rolling,
)
from tallymill.sinks.parts import partition_for_write, write_parts
from tallymill.sinks.quarantine import RejectedRowError, extract_run_uid
from tallymill.sources.exports import read_keyed
from tests.odd_tables import KEYS
from tests.support import read_files, fail_first_attempt, write_files

KEY_VALUE_PAIRS = [("1", "a"), ("2", "to"), ("2", "be"), ("2", "be")]
EXPECTED_FILES = {"key-1-r1.txt": b"a\n", "key-2-r1.txt": b"be\nbe\nto\n"}


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def export(spark, out):
    def run_export(pairs, **options):
        df = spark.createDataFrame(pairs, "key string, value string")
        return write_per_key(df, "key", "value", out, order_by=["value"], **options)

    return run_export


def test_export_writes_files_and_manifest(export, out, tmp_path):
    manifest_df = export(KEY_VALUE_PAIRS, staging=tmp_path / "staging").manifest
    assert read_files(out) == EXPECTED_FILES
    assert read_files(tmp_path / "staging") == {}
    entries_df = manifest_df.select(
        "export_uid", "key", "file_path", "n_lines", "n_bytes"
    )
    assert sorted(entries_df.collect()) == [
        ("r1", "1", f"file:{out}/key-1-r1.txt", 1, 2),
        ("r1", "2", f"file:{out}/key-2-r1.txt", 3, 9),
    ]


@pytest.mark.parametrize(
    ("frame", "expected"),
    [
        (FileFraming("H", "F"), b"H\na\nF\n"),
        (FileFraming(header=""), b"\na\n"),
        (FileFraming(footer=""), b"a\n\n"),
    ],
)
def test_header_and_footer(export, out, frame, expected):
    (entry,) = export(KEY_VALUE_PAIRS[:1], frame=frame).manifest.collect()
    assert read_files(out) == {"key-1-r1.txt": expected}
    assert (entry.n_lines, entry.n_bytes) == (expected.count(b"\n"), len(expected))


@pytest.mark.parametrize(
    ("extension", "expected"),
    [
        ("txt", "len1-u7.txt"),
        (".txt", "len1-u7.txt"),
        ("", "len1-u7"),
        (None, "len1-u7"),
    ],
)
def test_extension_is_normalized_with_leading_dot(spark, extension, expected):
    names = KeyedNames(prefix="len", uid="u7", extension=extension)
    assert spark.range(1).select(names.name(lit("1"))).first()[0] == expected


@pytest.mark.parametrize(
    "options",
    [
        {"prefix": "_a"},
        {"prefix": "a/"},
        {"uid": "a-b"},
        {"uid": ""},
        {"extension": "/"},
    ],
)
def test_hidden_or_ambiguous_file_names_are_rejected(options):
    with pytest.raises(ValueError):
        KeyedNames(**options)


def test_edge_case_keys_round_trip_without_prefix(spark, export, out):
    keys = [key for key in KEYS if key and len(key.encode()) <= 64]
    names = KeyedNames(prefix="", extension="gz")
    export([(key, quote(key)) for key in keys], names=names)
    actual = read_keyed(spark, out, names).select("data_key", "line").collect()
    assert sorted(actual) == sorted((key, quote(key)) for key in keys)
    assert len(read_files(out)) == len(keys)


def test_export_supports_non_string_keys_and_values(spark, out):
    df = spark.range(8, 12).withColumn("half", floor(col("id") / 11))
    write_per_key(df, "half", "id", out, order_by=["id"])
    assert read_files(out) == {"key-0-r1.txt": b"8\n9\n10\n", "key-1-r1.txt": b"11\n"}


def test_rerun_overwrites_only_its_own_keys(export, out):
    write_files(out, {"notes.txt": b"keep\n"})
    export(KEY_VALUE_PAIRS)
    export([("2", "or")])
    assert read_files(out) == {
        **EXPECTED_FILES,
        "key-2-r1.txt": b"or\n",
        "notes.txt": b"keep\n",
    }


def test_verify_export_detects_changed_missing_and_unlisted_files(export, out):
    manifest_df = export([(key, "ab") for key in "1234"]).manifest
    write_files(out, {"key-2-r1.txt": b"a\n\n", "key-3-r1.txt": b"a\n", "stray": b"x"})
    (out / "key-4-r1.txt").unlink()
    statuses = [row.status for row in sorted(verify_export(manifest_df, out).collect())]
    assert statuses == ["ok", "changed", "changed", "missing", "unlisted"]


@pytest.mark.parametrize("place", [0, 700, 1_202])
def test_verify_export_detects_single_byte_change(export, out, many_tasks, place):
    manifest_df = export(
        [("k", f"{i:03d}") for i in range(300)], frame=FileFraming("H", "F")
    ).manifest
    content = bytearray((out / "key-k-r1.txt").read_bytes())
    content[place] = 0
    write_files(out, {"key-k-r1.txt": content})
    assert verify_export(manifest_df, out).first().status == "changed"


def test_empty_input_writes_no_files(export, out):
    assert export([]).manifest.count() == 0
    assert read_files(out) == {}


def test_invalid_rows_are_quarantined_with_reason(spark, export, out, tmp_path):
    reason_by_invalid_row = {
        (None, None): "null_key",
        ("", "a"): "empty_key",
        ("é" * 33, "a"): "key_too_long",
        ("3", None): "null_value",
    }
    export(
        [*KEY_VALUE_PAIRS, *reason_by_invalid_row], quarantine=tmp_path / "quarantine"
    )
    quarantined_rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert {
        (row.key, row.value): row.reason for row in quarantined_rows
    } == reason_by_invalid_row
    assert read_files(out) == EXPECTED_FILES


def test_rerun_writes_to_quarantine_only_when_rejects_change(spark, export, tmp_path):
    for value in ("a", "a", "b"):
        assert (
            export(
                [(None, value)], quarantine=tmp_path / "quarantine"
            ).quarantined.count()
            == 1
        )
    quarantined_rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted(row.value for row in quarantined_rows) == ["a", "b"]


def test_identical_rejects_are_quarantined_once_per_export_uid(spark, export, tmp_path):
    for uid in ("mon", "tue", "mon"):
        export(
            [(None, "bad")],
            names=KeyedNames(uid=uid),
            quarantine=tmp_path / "quarantine",
        )
    uids_df = spark.read.parquet(str(tmp_path / "quarantine")).select(
        extract_run_uid("run")
    )
    assert sorted(uids_df.collect()) == [("mon",), ("tue",)]


def test_replay_publishes_repaired_rows_exactly_once_after_failure(
    spark, export, out, tmp_path
):
    quarantine_dir = tmp_path / "quarantine"
    repairs = {"key": coalesce("key", lit("none"))}
    export(
        [*KEY_VALUE_PAIRS, (None, "x"), (None, "x"), ("3", None)],
        quarantine=quarantine_dir,
    )
    quarantine = Quarantine(spark, quarantine_dir, "key", "value")
    (out / "key-none-r1_replay0.txt").mkdir()
    with pytest.raises(PythonException):
        quarantine.replay(repairs, out)
    (out / "key-none-r1_replay0.txt").rmdir()
    for _ in range(2):
        quarantine.replay(repairs, out)
    expected = {**EXPECTED_FILES, "key-none-r1_replay0.txt": b"x\nx\n"}
    assert read_files(out) == expected
    assert quarantine.held().drop("run").collect() == [("3", None, "null_value")]

    quarantine.replay({"value": lit("?")}, out)
    assert read_files(out) == {**expected, "key-3-r1_replay1.txt": b"?\n"}
    assert quarantine.held().isEmpty() and quarantine.published().count() == 2


def test_invalid_row_raises_without_quarantine(export, out):
    with pytest.raises(RejectedRowError, match="empty_key"):
        export([*KEY_VALUE_PAIRS, ("", "a")])
    assert not out.exists()


def test_strict_mode_raises_only_on_null_key(export, out, tmp_path):
    options = {"quarantine": tmp_path / "quarantine", "strict": True}
    with pytest.raises(RejectedRowError):
        export([*KEY_VALUE_PAIRS, (None, "a")], **options)
    assert not out.exists()
    export([*KEY_VALUE_PAIRS, ("", "a")], **options)
    assert read_files(out) == EXPECTED_FILES


def test_arrays_with_same_key_are_written_to_one_file(spark, out, tmp_path):
    groups = [("a", ["x", None]), ("a", ["x"]), ("b", []), ("c", None), (None, [])]
    df = spark.createDataFrame(groups, "key string, values array<string>")
    result = write_groups(df, "key", "values", out, quarantine=tmp_path / "quarantine")
    assert read_files(out) == {"key-a-r1.txt": b"x\nx\n"}
    rejected_df = result.quarantined.select("reason", "key", "element_no")
    assert sorted(rejected_df.collect()) == [
        ("null_key", None, None),
        ("null_value", "a", 2),
    ]


@pytest.fixture(params=["mounted", "concatenating", "sequential"])
def any_storage(spark, request, monkeypatch):
    """Simulate each storage type with local files. Hadoop's RawLocalFileSystem supports concat."""

    def resolve_raw_file_system(
        spark, location, resolve_checksummed=storage._in_hadoop
    ):
        file_system, path = resolve_checksummed(spark, location)
        return file_system.getRawFileSystem(), path

    def spy_concatenate(spark, sources, target, concatenate=storage.concatenate):
        segment_counts.append(len(sources))
        concatenate(spark, sources, target)

    storage_type, segment_counts = request.param, []
    monkeypatch.setattr(assembly, "SEGMENT_BYTES", 4_000)
    assert not storage.supports_offset_writes(spark, "file:/")
    monkeypatch.setattr(storage, "concatenate", spy_concatenate)
    if storage_type == "concatenating":
        monkeypatch.setattr(storage, "_in_hadoop", resolve_raw_file_system)
    with settings(spark, {storage.OFFSET_WRITES: str(storage_type == "mounted")}):
        yield
    assert [n >= 3 for n in segment_counts] == (
        [True] if storage_type == "concatenating" else []
    )


@pytest.mark.parametrize("order_by", [[], ["value"]], ids=["unordered", "ordered"])
def test_hot_key_is_written_by_multiple_tasks(
    spark, many_tasks, any_storage, out, order_by
):
    df = spark.range(3_000, numPartitions=10).select(
        when(col("id") < 2_990, "hot").otherwise("cold").alias("key"),
        format_string("%04d", "id").alias("value"),
    )
    result = write_per_key(
        df, "key", "value", out, frame=FileFraming("H", "F"), order_by=order_by
    )
    assert result.manifest.where("key = 'hot'").first().n_parts >= 5
    header, *values, footer = (out / "key-hot-r1.txt").read_text().splitlines()
    assert (header, footer) == ("H", "F")
    assert (values if order_by else sorted(values)) == [
        f"{i:04d}" for i in range(2_990)
    ]


def test_repeated_value_is_written_by_multiple_tasks(spark, out):
    counts_df = spark.createDataFrame(
        [("3", "the", 500_001), ("1", "a", 0)], ["key", "value", "n"]
    )
    (entry,) = write_repeated(counts_df, "key", "value", "n", out).collect()
    assert entry.n_parts >= 5
    assert read_files(out) == {"key-3-r1.txt": b"the\n" * 500_001}


def test_rolling_files(spark, many_tasks, out):
    def export_rolling(pairs):
        df = spark.createDataFrame(pairs, "key string, value string")
        write_rolling(df, "key", "value", out, order_by=["value"], values_per_file=2)

    expected = {
        "key-1-00000-of-00001.txt": b"a\n",
        "key-2-00000-of-00002.txt": b"be\nbe\n",
        "key-2-00001-of-00002.txt": b"to\n",
    }
    export_rolling(KEY_VALUE_PAIRS)
    export_rolling(KEY_VALUE_PAIRS[:1])
    with pytest.raises(FileExistsError, match="key-2-0000.-of-00002"):
        export_rolling(KEY_VALUE_PAIRS[:2])
    assert read_files(out) == expected


def test_missing_part_file_fails_export_before_publishing(spark, out):
    df = spark.createDataFrame(KEY_VALUE_PAIRS, "file_name string, value string")
    with publish.publishing(spark, out) as publisher:
        parts_df = write_parts(
            partition_for_write(df, ["file_name"]),
            ["file_name"],
            "value",
            publisher.staging,
        )
        os.remove(parts_df.first().part_path.removeprefix("file:"))
        with pytest.raises(PythonException, match="is missing"):
            publisher.publish(parts_df)
    assert read_files(out) == {}


def test_export_tolerates_task_failures_during_write_and_rename(
    spark, many_tasks, monkeypatch, out
):
    def fail_after_write(batches):
        yield from batches
        fail_first_attempt()

    def fail_after_rename(*args, move=publish._move_into_place):
        move(*args)
        fail_first_attempt()

    monkeypatch.setattr(publish, "_move_into_place", fail_after_rename)
    df = spark.range(90).select((col("id") % 3).cast("string").alias("file_name"))
    partitioned_df = partition_for_write(df, ["file_name"]).mapInArrow(
        fail_after_write, df.schema
    )
    with publish.publishing(spark, out) as publisher:
        publisher.publish(
            write_parts(partitioned_df, ["file_name"], lit("x"), publisher.staging)
        )
    assert read_files(out) == dict.fromkeys("012", b"x\n" * 30)


def test_export_stages_inside_output_on_separate_volume(export, out, monkeypatch):
    monkeypatch.setattr(storage, "can_rename_between", lambda src, dst: False)
    export(KEY_VALUE_PAIRS)
    assert read_files(out) == EXPECTED_FILES


@pytest.mark.parametrize(
    ("uri", "volume", "root", "path"),
    [
        ("s3a://bucket/a b/c%2F", "s3://bucket/", "bucket", "bucket/a b/c%2F"),
        ("hdfs://host:8020/a/b", "hdfs://host:8020/", "/", "/a/b"),
    ],
)
def test_remote_uris_are_not_unescaped(monkeypatch, uri, volume, root, path):
    mock_from_uri = mock.Mock(return_value=(mock.sentinel.file_system, root))
    monkeypatch.setattr(storage, "FileSystem", mock.Mock(from_uri=mock_from_uri))
    monkeypatch.setattr(storage, "_connections", {})
    assert storage.locate(uri) == (mock.sentinel.file_system, path)
    mock_from_uri.assert_called_once_with(volume)


def test_arrow_s3_file_system_uses_spark_bucket_config(spark, monkeypatch):
    monkeypatch.setattr(storage, "fs", mock.Mock())
    monkeypatch.setattr(storage, "_connections", {})
    # Dummy endpoint for this test.
    with settings(spark, {"fs.s3a.bucket.books.endpoint": "store.example.org"}):
        storage.configure_arrow_s3(spark, "s3a://books/a")
    assert storage.locate("s3a://books/a") == (
        storage.fs.S3FileSystem.return_value,
        "books/a",
    )
    assert (
        storage.fs.S3FileSystem.call_args.kwargs["endpoint_override"]
        == "store.example.org"
    )
