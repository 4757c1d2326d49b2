import pytest
from pyspark.sql.functions import col, desc

from tallymill.functions.file_names import ShardNames
from tallymill.sinks.packed import PACK_NAMES, write_packed
from tallymill.sinks.sharded import write_lines, write_shards, write_sorted
from tallymill.sources.exports import read_packed
from tests.support import read_files


def create_numbers_df(spark, n_rows, partitions=4):
    ids_df = spark.range(n_rows, numPartitions=partitions)
    return ids_df.withColumn("line", col("id").cast("string"))


def test_writes_one_file_per_partition(spark, tmp_path):
    write_lines(create_numbers_df(spark, 4, partitions=2), tmp_path)
    assert read_files(tmp_path) == {
        "part-00000-of-00002.txt": b"0\n1\n",
        "part-00001-of-00002.txt": b"2\n3\n",
    }


def test_rerun_restores_missing_files_and_rejects_different_file_count(spark, tmp_path):
    write_lines(create_numbers_df(spark, 0), tmp_path)
    write_lines(create_numbers_df(spark, 30, partitions=3), tmp_path)
    files_before = read_files(tmp_path)
    assert sorted(files_before) == [f"part-0000{i}-of-00003.txt" for i in range(3)]
    (tmp_path / "part-00002-of-00003.txt").unlink()
    write_lines(create_numbers_df(spark, 30, partitions=3), tmp_path)
    for n_lines in (0, 1, 7):
        with pytest.raises(FileExistsError, match="another number of files"):
            write_lines(create_numbers_df(spark, n_lines, partitions=7), tmp_path)
    assert read_files(tmp_path) == files_before


def test_empty_shards_leave_no_gaps_in_file_numbering(spark, tmp_path):
    names = ShardNames(prefix="file", template="-SSS-of-NNN", extension="txt")
    write_shards(
        create_numbers_df(spark, 2),
        tmp_path,
        8,
        shard_by=col("id") * 4 - 1,
        names=names,
    )
    assert read_files(tmp_path) == {
        "file-000-of-002.txt": b"1\n",
        "file-001-of-002.txt": b"0\n",
    }


def test_rerun_rejects_different_shard_count(spark, tmp_path):
    write_shards(create_numbers_df(spark, 9), tmp_path, 3, shard_by="id")
    files_before = read_files(tmp_path)
    with pytest.raises(FileExistsError):
        write_shards(create_numbers_df(spark, 9), tmp_path, 2, shard_by="id")
    assert read_files(tmp_path) == files_before


@pytest.mark.parametrize("template", ["NNN", "S/N", "_S"])
def test_invalid_shard_name_template_is_rejected(template):
    with pytest.raises(ValueError):
        ShardNames(prefix="", template=template)


def test_each_sorted_file_is_written_by_multiple_tasks(spark, tmp_path):
    export = write_sorted(create_numbers_df(spark, 2_000), tmp_path, 2, [desc("id")])
    lines = b"".join(
        content for _, content in sorted(read_files(tmp_path).items())
    ).split()
    assert list(map(int, lines)) == list(reversed(range(2_000)))
    files = export.manifest.collect()
    assert all(file.n_parts > 1 and 800 < file.n_lines < 1_200 for file in files)


def test_packed_index_stores_byte_range_per_key(spark, many_tasks, tmp_path):
    counts_by_key = {
        "": 3,
        "é\nb": 2,
        "hot": 400,
        **{f"key{i}": i % 5 + 1 for i in range(60)},
    }
    pairs = [
        (key, value) for key, count in counts_by_key.items() for value in range(count)
    ]
    df = spark.createDataFrame(pairs, "key string, value long")
    _, index_df = write_packed(
        df, "key", "value", tmp_path / "out", tmp_path / "index", 16
    )
    files = [content for _, content in sorted(read_files(tmp_path / "out").items())]
    assert 2 < len(files) < 16
    for key, shard_no, offset, n_values, n_bytes in index_df.collect():
        _, *values = (
            files[shard_no][offset : offset + n_bytes].decode().split(f"{key}: ")
        )
        assert (
            sorted(map(int, values))
            == list(range(counts_by_key[key]))
            == list(range(n_values))
        )


def test_packed_files_are_not_overwritten_when_index_exists(spark, tmp_path):
    output_dir = tmp_path / "out [1]"
    index_path = tmp_path / "index [1]"
    _, index_df = write_packed(
        create_numbers_df(spark, 30), "id", "line", output_dir, index_path, 2
    )
    with pytest.raises(FileExistsError):
        write_packed(
            create_numbers_df(spark, 90), "id", "line", output_dir, index_path, 2
        )
    assert read_packed(
        index_df.where("id = 27"), "id", output_dir, PACK_NAMES
    ).collect() == [(27, "27: 27")]
