"""Tests for the text file readers. The corrupt files are synthetic test data."""

import gzip
import io
import random
from collections import Counter
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.sources import line_chunks
from tallymill.sources.files import list_folder, read_files
from tallymill.sources.text_files import read_lines, read_numbered_lines
from tests.brute_force import split_lines
from tests.compare import to_row_multiset
from tests.support import write_files

BYTE_FRAGMENTS = [
    b"\n",
    b"\r",
    b"\r\n",
    b"a",
    b"word",
    b"\xef\xbb\xbf",
    "é".encode(),
    b"\x85",
    b"\x0c",
]
LARGE_GZIP = gzip.compress(b"lost\n" * 100_000)
INPUT_FILES = {
    "mixed.txt": b"a\nb\r\nc\rd\n\ne",
    "sub/marked [1] 50%.txt": b"\xef\xbb\xbfx\n",
    "bad.txt": b"ab\xffcd\n",
    "sub/packed [é].txt.gz": gzip.compress(b"g") + gzip.compress(b"z\n"),
    "cut.gz": LARGE_GZIP[:-5],
    "fake.gz": b"lost\n",
    "empty.txt": b"",
    "_hidden.txt": b"lost\n",
    "_also=hidden.txt": b"lost\n",
    ".hidden.txt": b"lost\n",
}


@pytest.mark.parametrize("read", [read_lines, read_numbered_lines])
def test_corrupt_and_hidden_files_are_skipped(spark, tmp_path, read):
    result = read(spark, write_files(tmp_path, INPUT_FILES))
    lines = sorted(row.line for row in result.lines.collect())
    assert lines == [
        "",
        "a",
        "ab\N{REPLACEMENT CHARACTER}cd",
        "b",
        "c",
        "d",
        "e",
        "gz",
        "x",
    ]
    corrupt_paths = sorted(row.file_path for row in result.damaged.collect())
    assert corrupt_paths == [f"file:{tmp_path}/cut.gz", f"file:{tmp_path}/fake.gz"]


def test_glob_matches_uncompressed_and_gzip_files(spark, tmp_path):
    result = read_lines(spark, write_files(tmp_path, INPUT_FILES) / "s*" / "*.txt*")
    assert sorted(result.lines.collect()) == [("gz",), ("x",)]


def test_list_folder_does_not_expand_globs_or_recurse(spark, tmp_path):
    folder = write_files(tmp_path / "out [1] {a}", {"own": b"x", "sub/other": b"x"})
    assert [row.file_name for row in list_folder(spark, folder).collect()] == ["own"]


@pytest.mark.parametrize("verbatim", [False, True])
@pytest.mark.parametrize("block_bytes", [1, 7, 1_000])
def test_lines_and_line_numbers_are_independent_of_block_size(
    spark, tmp_path, block_bytes, verbatim
):
    rng = random.Random(block_bytes)
    files = {str(i): b"".join(rng.choices(BYTE_FRAGMENTS, k=i + 1)) for i in range(40)}
    listing_df = list_folder(spark, write_files(tmp_path, files))
    lines_df = read_files(
        listing_df, verbatim=verbatim, number_by=["file_path"], block_bytes=block_bytes
    )

    def get_expected_lines(content):
        return (
            content.removesuffix(b"\n").split(b"\n")
            if verbatim
            else split_lines(content)
        )

    assert to_row_multiset(lines_df.select("file_name", "line_no", "line")) == Counter(
        (name, line_no, line.decode(errors="replace"))
        for name, content in files.items()
        for line_no, line in enumerate(get_expected_lines(content), 1)
    )


@given(st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join), st.integers(1, 9))
def test_chunks_split_on_line_boundaries(content, chunk_bytes):
    with mock.patch.object(line_chunks, "CHUNK_BYTES", chunk_bytes):
        chunks = list(line_chunks.iter_line_chunks(io.BytesIO(content)))
    assert [line for chunk in chunks for line in chunk.split(b"\n")] == split_lines(
        content
    )


def test_storage_error_is_not_treated_as_corruption():
    failing_stream = mock.Mock(read=mock.Mock(side_effect=TimeoutError))
    with pytest.raises(TimeoutError):
        line_chunks.detect_gzip_corruption(failing_stream)
