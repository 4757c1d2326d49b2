import gzip
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import PythonException

from tallymill.cli import main
from tallymill.jobs import word_count, words_by_length
from tallymill.jobs.archives import merge_archive
from tallymill.operators.words import LineCounters
from tallymill.runtime import storage
from tallymill.sinks import publish
from tallymill.sources.inline import from_lines
from tallymill.sources.tables import SCHEMAS
from tests.support import SAMPLE_LINES, read_files, write_files

WORDS_BY_LENGTH = {
    1: "a",
    2: "Or To be be in is of of or to to to",
    3: "The and not sea the the",
    4: "'tis arms mind take that",
    6: "arrows nobler slings suffer",
    7: "Whether against fortune",
    8: "question troubles",
    10: "outrageous",
}


@pytest.fixture
def inbox(spark, tmp_path):
    """Write the sample lines and a blank line across two files, plus a deliberately corrupt file."""
    files = {
        "first.txt": "\r\n".join([*SAMPLE_LINES[:2], "\t"]).encode(),
        "second.txt.gz": gzip.compress("\n".join(SAMPLE_LINES[2:]).encode()),
        "third.gz": b"not gzip",
    }
    return write_files(tmp_path / "inbox", files)


def read_words_by_file(directory):
    files = read_files(directory)
    return {
        name: " ".join(sorted(content.decode().split()))
        for name, content in files.items()
    }


@pytest.mark.parametrize("job", [word_count.count_files, words_by_length.export_files])
def test_missing_output_fails_before_reading_input(job):
    with pytest.raises(ValueError, match="no output"):
        job(None, "no such input")


def test_count_inline_requires_output():
    with pytest.raises(ValueError, match="no output"):
        word_count.count_inline(None, SAMPLE_LINES, None)


def test_count_files_defaults_to_staging_dir_and_is_idempotent(spark, inbox, tmp_path):
    for _ in range(2):
        result = word_count.count_files(spark, inbox, staging=tmp_path / "staging")
        ((name, content),) = read_files(tmp_path / "staging").items()
        assert name == "counts.txt-00000-of-00001"
        assert content.count(b"\n") == 29 and b"to: 3" in content.split(b"\n")
        assert result.counters == LineCounters(total_lines=5, empty_lines=1, n_words=34)
        assert result.damaged.count() == 1


def test_rerun_completes_partially_published_export(spark, inbox, tmp_path):
    output_dir = write_files(tmp_path / "out", {"notes.txt": b"keep\n"})
    staging_dir = tmp_path / "staging"
    expected = {"notes.txt": "keep"} | {
        f"len{n}-r1.txt": words for n, words in WORDS_BY_LENGTH.items()
    }

    (output_dir / "len4-r1.txt").mkdir()
    with pytest.raises(PythonException):
        words_by_length.export_files(spark, inbox, output_dir / "len", staging_dir)
    (output_dir / "len4-r1.txt").rmdir()
    assert read_words_by_file(output_dir).items() < expected.items()

    words_by_length.export_files(spark, inbox, output_dir / "len", staging_dir)
    assert read_words_by_file(output_dir) == expected
    assert read_files(staging_dir) == {}


@pytest.mark.parametrize("other_volume", [False, True])
def test_killed_run_leaves_no_temp_files_in_default_output(
    spark, inbox, tmp_path, monkeypatch, caplog, other_volume
):
    @contextmanager
    def create_temp_dir_without_cleanup(parent, label):
        storage.create_folder(f"{parent}/_{label}-killed")
        yield f"{parent}/_{label}-killed"

    if other_volume:
        monkeypatch.setattr(
            storage, "can_rename_between", lambda uri, _: str(tmp_path) in uri
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publish, "temporary_folder", create_temp_dir_without_cleanup)
        patch.setattr(publish, "for_each", mock.Mock(side_effect=InterruptedError))
        word_count.count_files(spark, inbox, staging=tmp_path / "staging")
    word_count.count_files(spark, inbox, staging=tmp_path / "staging")
    assert list(read_files(tmp_path / "staging")) == ["counts.txt-00000-of-00001"]
    assert "-killed is another run's" in caplog.text


def test_reconcile_detects_mismatched_outputs(spark, tmp_path):
    output_dirs = tmp_path / "counts", tmp_path / "export"
    assert (
        words_by_length.count_and_export(
            from_lines(spark, SAMPLE_LINES), *output_dirs
        ).count()
        == 8
    )
    (tmp_path / "export" / "len7-r1.txt").unlink()
    with pytest.raises(words_by_length.ReconciliationError, match="length 7"):
        words_by_length.reconcile(spark, *output_dirs)


def test_merge_archive_publishes_counts_and_quarantines_invalid_lines(spark, tmp_path):
    rows = [
        (1, 0, 1, "a: 2"),
        (2, 0, 1, "a: 03\r"),
        *[(2, 4, 9, "a: -1")] * 2,
        (3, 0, 1, None),
    ]
    archive_df = spark.createDataFrame(rows, SCHEMAS["archived_counts"])
    merge_archive(archive_df, tmp_path / "out", tmp_path / "quarantine")
    assert b"".join(read_files(tmp_path / "out").values()) == b"a: 5\n"
    assert sorted(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("run").collect()
    ) == [
        (2, 4, 9, "a: -1", "malformed_line"),
        (3, 0, 1, None, "null_line"),
    ]


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run_cli


def test_word_commands(run, inbox, tmp_path):
    stdout = run("count-inline", "--output", f"{tmp_path}/inline/", "a b", "", "a")
    assert stdout == "files=1 totalLines=3 emptyLines=1 words=3"
    assert read_words_by_file(tmp_path / "inline") == {
        "part-00000-of-00001": "1 2 a: b:"
    }

    stdout = run(
        "words-by-length", "--input", inbox, "--staging", tmp_path / "out", "--uid", "u"
    )
    assert stdout == "files=8 totalLines=5 emptyLines=1 words=34 damagedFiles=1"
    assert read_files(tmp_path / "out")["counts.txt1-u.txt"] == b"a\n"

    stdout = run("watch", "--input", inbox, "--state", tmp_path / "state")
    assert stdout == "distinctWords=29 damagedFiles=1"


def test_count_and_watch_treat_only_gz_as_compressed(run, tmp_path):
    names = [
        "notes.bz2",
        "notes.GZ",
        "notes.gzip",
        "notes.deflate",
        "x.zst",
        "10:30.txt",
        "a,b",
    ]
    input_dir = write_files(
        tmp_path / "inbox", {name: b"x" * n for n, name in enumerate(names, 1)}
    )
    stdout = run("count", "--input", input_dir, "--output", tmp_path / "out" / "counts")
    assert stdout == "files=1 totalLines=7 emptyLines=0 words=7 damagedFiles=0"
    stdout = run("watch", "--input", input_dir, "--state", tmp_path / "state")
    assert stdout == "distinctWords=7 damagedFiles=0"


def test_export_compact_and_import_commands(spark, run, tmp_path):
    table_dir = tmp_path / "table"
    export_dir = tmp_path / "files"
    import_dir = tmp_path / "loaded"
    spark.createDataFrame([("a/b", "x")], ["k", "v"]).write.parquet(str(table_dir))
    for uid in ("u1", "u2"):
        options = ["--key", "k", "--value", "v", "--uid", uid, "--header", "H"]
        stdout = run("export", "--input", table_dir, "--output", export_dir, *options)
        assert stdout == "files=1 quarantined=0"
    superseded = run("compact", export_dir, "--header", "H").split()
    assert sorted(superseded) == [
        f"file:{export_dir}/key-a%2Fb-u{n}.txt" for n in (1, 2)
    ]
    assert (
        run("import", "--input", export_dir, "--output", import_dir, "--header", "H")
        == "pairs=2"
    )


def test_replay_and_diff_commands(spark, run, tmp_path):
    table_dir = tmp_path / "table"
    old_dir = tmp_path / "old"
    new_dir = tmp_path / "new"
    spark.createDataFrame([("a", "x"), (None, "y")], ["k", "v"]).write.parquet(
        str(table_dir)
    )
    options = [
        "--key",
        "k",
        "--value",
        "v",
        "--quarantine",
        tmp_path / "held",
        "--output",
        new_dir,
    ]
    assert run("export", "--input", table_dir, *options) == "files=1 quarantined=1"
    assert (
        run("replay", *options, "--set", "k", "nvl(k, 'a')") == "files=1 quarantined=0"
    )
    write_files(old_dir, {"key-a-r1.txt": b"x\n"})
    assert (
        run("diff", old_dir, new_dir, "--output", tmp_path / "diff") == "changedLines=1"
    )


def test_index_and_search_commands(spark, run, tmp_path):
    table_dir = tmp_path / "table"
    index_args = ["--index", tmp_path / "index"]
    spark.createDataFrame(enumerate(SAMPLE_LINES), ["text_id", "line"]).write.parquet(
        str(table_dir)
    )
    assert run("index", "--input", table_dir, *index_args) == "texts=4 distinctWords=29"
    assert run("search", *index_args, "sea", "of", "unheard").split()[::2] == ["3", "2"]


def test_verify_command_fails_on_modified_output(run, inbox, tmp_path):
    output_dir = tmp_path / "out"
    manifest_args = ["--manifest", tmp_path / "manifest"]
    run(
        "words-by-length",
        "--input",
        inbox,
        "--output",
        output_dir / "len",
        *manifest_args,
    )
    assert run("verify", output_dir, *manifest_args) == "ok=8"
    (output_dir / "len1-r1.txt").unlink()
    with pytest.raises(SystemExit):
        run("verify", output_dir, *manifest_args)


def test_query_commands(run, sample_dir, tmp_path):
    assert "top_words_per_length: The ten most frequent words of each length." in run(
        "queries"
    )
    stdout = run(
        "query",
        "blank_line_counter",
        "--tables",
        sample_dir,
        "--output",
        tmp_path / "n",
    )
    assert stdout == "rows=1"


def test_count_command_requires_output_or_staging(capsys):
    with pytest.raises(SystemExit):
        main(["count", "--input", "anything"])
    assert "--output or --staging" in capsys.readouterr().err
