"""Queries that export data to text files and read the output back."""

import zlib
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    max_by,
    min_by,
    regexp_extract,
    url_decode,
)
from pyspark.sql.types import StringType, StructType

from tallymill.analysis.audits import verify_export
from tallymill.functions.file_names import KeyedNames, ShardNames
from tallymill.incremental.store import Store, Table
from tallymill.jobs.sales_report import REPORT_NAMES, publish_daily_reports
from tallymill.operators.aggregates import count_per_element
from tallymill.plans.common_sql import CURRENT_SALES_CTE
from tallymill.runtime import storage
from tallymill.runtime.scratch import unique_scratch_path
from tallymill.runtime.tasks import spread
from tallymill.sinks.custom import Sink, Writer, write_to_sink
from tallymill.sinks.export import ExportResult
from tallymill.sinks.frame import FileFraming
from tallymill.sinks.keyed import (
    KEYED_NAMES,
    ROLLING_NAMES,
    write_groups,
    write_per_key,
    write_rolling,
)
from tallymill.sinks.packed import PACK_NAMES, write_packed
from tallymill.sinks.sharded import SHARD_NAMES, write_lines, write_shards
from tallymill.sources.exports import (
    list_keyed_files,
    add_line_counts,
    read_keyed,
    read_packed,
    read_shards,
)
from tallymill.sources.files import list_folder
from tallymill.sources.tables import read_table

BEGIN_END_FRAMING = FileFraming(header="#begin", footer="#end")

# Key-value pairs that are valid for a keyed export, with each value split into lines.
EXPORTED_CTE = """exported AS (
  SELECT *, string_split(data_value, chr(10)) AS lines, strlen(data_value) + 1 AS size
  FROM keyed_pairs WHERE data_value IS NOT NULL AND strlen(data_key) BETWEEN 1 AND 64)"""


def _make_export_paths(spark: SparkSession, label: str) -> dict[str, str]:
    work_dir = unique_scratch_path(spark, label)
    return {"folder": f"{work_dir}/out", "quarantine": f"{work_dir}/quarantine"}


def _count_lines_per_key(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_keyed(spark, folder, KEYED_NAMES)
    line_counts = count_per_element(lines, "data_key", "line", "n_files")
    return line_counts.select("data_key", "line", "n", "n_files")


WRITTEN_LINES_SQL = """
SELECT line, count(*) AS n
FROM (SELECT unnest(string_split(line, chr(10))) AS line FROM text_lines) GROUP BY line
"""


def sharded_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines with Spark-determined sharding and count each line's occurrences."""
    export = write_lines(
        read_table(spark, data_dir, "text_lines"),
        **_make_export_paths(spark, "sharded"),
    )
    return count_per_element(read_shards(spark, export.folder, SHARD_NAMES), "line")


SHARD_SIZES_SQL = """
SELECT printf('lines-%05d-of-%05d.txt', row_number() OVER (ORDER BY shard) - 1, count(*) OVER ())
         AS file_name, n_lines, n_bytes
FROM (SELECT (text_id % 16 + 16) % 16 AS shard,
             CAST(sum(len(string_split(line, chr(10)))) AS BIGINT) AS n_lines,
             CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes
      FROM text_lines WHERE line IS NOT NULL GROUP BY 1)
"""


def shard_template_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition lines into 16 shards by ``text_id`` and return each file's line and byte counts."""
    export = write_shards(
        read_table(spark, data_dir, "text_lines"),
        n_shards=16,
        shard_by="text_id",
        names=ShardNames(prefix="lines-", template="SSSSS-of-NNNNN", extension=".txt"),
        **_make_export_paths(spark, "template"),
    )
    files = add_line_counts(list_folder(spark, export.folder))
    return files.select("file_name", "n_lines", "n_bytes")


LINES_PER_KEY_SQL = f"""
WITH {EXPORTED_CTE}
SELECT data_key, line, count(*) AS n, CAST(1 AS BIGINT) AS n_files
FROM (SELECT data_key, unnest(lines) AS line FROM exported) GROUP BY data_key, line
"""


def keyed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one file per key and count each line's occurrences per key."""
    pairs = read_table(spark, data_dir, "keyed_pairs")
    export = write_per_key(
        pairs, "data_key", "data_value", **_make_export_paths(spark, "keyed")
    )
    return _count_lines_per_key(spark, export.folder)


GROUP_LINES_PER_KEY_SQL = """
SELECT data_key, line, count(*) AS n, CAST(1 AS BIGINT) AS n_files
FROM (SELECT data_key, unnest(string_split(data_value, chr(10))) AS line
      FROM (SELECT data_key, unnest(data_values) AS data_value FROM keyed_groups))
WHERE strlen(data_key) BETWEEN 1 AND 64 GROUP BY data_key, line
"""


def grouped_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export arrays of values to one file per key and count each line's occurrences per key."""
    groups = read_table(spark, data_dir, "keyed_groups")
    export = write_groups(
        groups, "data_key", "data_values", **_make_export_paths(spark, "grouped")
    )
    return _count_lines_per_key(spark, export.folder)


FRAMED_FILES_SQL = f"""
WITH {EXPORTED_CTE}
SELECT data_key, '#begin' AS first_line, '#end' AS last_line,
       CAST(sum(len(lines)) + 2 AS BIGINT) AS n_lines, CAST(sum(size) + 12 AS BIGINT) AS n_bytes
FROM exported GROUP BY data_key
"""


def keyed_export_header_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export by key with a header and footer; return each file's first line, last line and size."""
    pairs = read_table(spark, data_dir, "keyed_pairs")
    paths = _make_export_paths(spark, "framed")
    export = write_per_key(
        pairs, "data_key", "data_value", frame=BEGIN_END_FRAMING, **paths
    )
    return (
        read_keyed(spark, export.folder, KEYED_NAMES, numbered=True)
        .groupBy("data_key")
        .agg(
            min_by("line", "line_no").alias("first_line"),
            max_by("line", "line_no").alias("last_line"),
            count("*").alias("n_lines"),
            F.max("n_bytes").alias("n_bytes"),
        )
    )


KEY_FILE_NAMES_SQL = f"""
WITH {EXPORTED_CTE}
SELECT 'key-' || replace(url_encode(data_key), '~', '%7E') || '-r1.txt' AS file_name, data_key,
       CAST(sum(len(lines)) AS BIGINT) AS n_lines
FROM exported GROUP BY data_key
"""


def keyed_export_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export by key to a flat folder and return each file's name, decoded key and line count."""
    pairs = read_table(spark, data_dir, "keyed_pairs")
    names = KeyedNames(prefix="key-", uid="r1", extension="txt")
    paths = _make_export_paths(spark, "named")
    export = write_per_key(pairs, "data_key", "data_value", names=names, **paths)
    files = add_line_counts(list_keyed_files(spark, export.folder, names))
    return files.select("file_name", "data_key", "n_lines")


def keyed_export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines to one file per source folder and return the manifest."""
    lines = read_table(spark, data_dir, "text_lines").withColumnRenamed(
        "folder", "data_key"
    )
    export = write_per_key(
        lines, "data_key", "line", **_make_export_paths(spark, "manifest")
    )
    return export.manifest.select(
        "export_uid", "data_key", "file_path", "n_lines", "n_bytes"
    )


VERIFIED_FILES_SQL = f"""
WITH {EXPORTED_CTE}
SELECT 'key-' || replace(url_encode(data_key), '~', '%7E') || '-r1.txt' AS file_name,
       'ok' AS status, CAST(sum(len(lines)) AS BIGINT) AS n_lines,
       CAST(sum(size) AS BIGINT) AS n_bytes
FROM exported GROUP BY data_key
"""


def keyed_export_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export by key and verify each file against the manifest before downstream use."""
    pairs = read_table(spark, data_dir, "keyed_pairs")
    export = write_per_key(
        pairs, "data_key", "data_value", **_make_export_paths(spark, "verified")
    )
    return verify_export(export.manifest, export.folder)


LAST_BATCH_PER_KEY_SQL = f"""
WITH {EXPORTED_CTE},
kept AS (SELECT * FROM exported QUALIFY batch_no = max(batch_no) OVER (PARTITION BY data_key))
SELECT data_key, line, count(*) AS n, CAST(1 AS BIGINT) AS n_files
FROM (SELECT data_key, unnest(lines) AS line FROM kept) GROUP BY data_key, line
"""


def keyed_export_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export batches in order to one folder, rerun the last, and count line occurrences per key."""
    pairs = read_table(spark, data_dir, "keyed_pairs")
    paths = _make_export_paths(spark, "rerun")
    batch_numbers = sorted(
        row.batch_no for row in pairs.select("batch_no").distinct().collect()
    )
    for batch_no in [*batch_numbers, max(batch_numbers, default=0)]:
        batch = pairs.where(col("batch_no") == batch_no)
        write_per_key(batch, "data_key", "data_value", **paths)
    return _count_lines_per_key(spark, paths["folder"])


ORDERED_LINES_SQL = f"""
WITH {EXPORTED_CTE},
placed AS (
  SELECT data_key, place, unnest(lines) AS line, generate_subscripts(lines, 1) AS within
  FROM (SELECT *, row_number() OVER (ORDER BY emitted_at NULLS LAST, pair_id) AS place
        FROM exported))
SELECT data_key, row_number() OVER (PARTITION BY data_key ORDER BY place, within) AS line_no, line
FROM placed
"""


def keyed_export_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each key's values in event-time order and return the numbered lines."""
    pairs = read_table(spark, data_dir, "keyed_pairs")
    sort_keys = [asc_nulls_last("emitted_at"), "pair_id"]
    paths = _make_export_paths(spark, "ordered")
    export = write_per_key(pairs, "data_key", "data_value", order_by=sort_keys, **paths)
    lines = read_keyed(spark, export.folder, KEYED_NAMES, numbered=True)
    return lines.select("data_key", "line_no", "line")


ROLLING_FILES_SQL = f"""
WITH {EXPORTED_CTE},
sharded AS (
  SELECT *, (row_number() OVER (PARTITION BY data_key ORDER BY pair_id) - 1)
            // ((count(*) OVER () + 63) // 64) AS shard
  FROM exported)
SELECT data_key, CAST(shard AS INTEGER) AS shard_no,
       CAST(count(*) OVER (PARTITION BY data_key) AS INTEGER) AS n_shards,
       CAST(sum(len(lines)) AS BIGINT) AS n_lines, CAST(sum(size) AS BIGINT) AS n_bytes
FROM sharded GROUP BY data_key, shard
"""


def keyed_export_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export to rolling files, each capped at 1/64 of all values, and return per-file stats."""
    pairs = read_table(spark, data_dir, "keyed_pairs")
    paths = _make_export_paths(spark, "rolling")
    write_rolling(
        pairs, "data_key", "data_value", order_by=["pair_id"], even_parts=64, **paths
    )
    encoded_key, shard_no, n_shards = (
        regexp_extract("file_name", ROLLING_NAMES.keyed_pattern, group)
        for group in (1, 2, 3)
    )
    return add_line_counts(list_folder(spark, paths["folder"])).select(
        url_decode(encoded_key).alias("data_key"),
        shard_no.cast("int").alias("shard_no"),
        n_shards.cast("int").alias("n_shards"),
        "n_lines",
        "n_bytes",
    )


def _export_packed_sales(
    spark: SparkSession, data_dir: str
) -> tuple[ExportResult, DataFrame]:
    return write_packed(
        read_table(spark, data_dir, "person_sales"),
        "person",
        "sale_id",
        index_table=unique_scratch_path(spark, "packed-index"),
        max_files=16,
        **_make_export_paths(spark, "packed"),
    )


def keyed_export_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack sale IDs by person into at most 16 files and return the index."""
    _, index = _export_packed_sales(spark, data_dir)
    return index


PACKED_LINES_SQL = """
SELECT person, unnest(string_split(person || ': ' || sale_id, chr(10))) AS line FROM person_sales
"""


def packed_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each person's lines back from a packed export using the indexed byte ranges."""
    export, index = _export_packed_sales(spark, data_dir)
    return read_packed(index, "person", export.folder, PACK_NAMES)


DAILY_REPORT_LINES_SQL = f"""
WITH {CURRENT_SALES_CTE},
counted AS (
  SELECT sale_day, person, CAST(amount AS DECIMAL(38, 6)) AS amount FROM current_sales
  WHERE person IS NOT NULL AND amount IS NOT NULL AND sold_at IS NOT NULL),
entries AS (
  SELECT DISTINCT sale_day, 0 AS section, '' AS person, '# ' || sale_day AS entry FROM counted
  UNION ALL
  SELECT sale_day, 1, person, person || ': ' || round(sum(amount), 2)
  FROM counted GROUP BY sale_day, person
  UNION ALL
  SELECT sale_day, 2, '', '# total: ' || round(sum(amount), 2) FROM counted GROUP BY sale_day),
placed AS (
  SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS within
  FROM (SELECT *, string_split(entry, chr(10)) AS lines FROM entries))
SELECT sale_day,
       row_number() OVER (PARTITION BY sale_day ORDER BY section, person, within) AS line_no, line
FROM placed
"""


def sales_daily_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily sales reports and return their numbered lines."""
    sales = read_table(spark, data_dir, "person_sales")
    export = publish_daily_reports(sales, **_make_export_paths(spark, "daily-reports"))
    lines = read_keyed(spark, export.folder, REPORT_NAMES, numbered=True)
    return lines.select(
        col("data_key").cast("date").alias("sale_day"), "line_no", "line"
    )


class VolumeWriter(Writer):
    """Writer that counts the values and their serialized size in bytes for each key."""

    def __init__(self) -> None:
        self._values, self._bytes = Counter(), Counter()

    def write(self, key: str, value: str) -> None:
        self._values[key] += 1
        self._bytes[key] += len(value.encode()) + 1

    def close(self) -> Iterator[tuple]:
        return (
            (key, n_values, self._bytes[key]) for key, n_values in self._values.items()
        )


class VolumeSink(Sink):
    """Sink for string pairs that saves per-key value and byte counts to the store at ``root``."""

    result_schema = "data_key string, n_values bigint, n_bytes bigint"
    table = Table("volumes", "data_key string", "n_values bigint, n_bytes bigint")

    def __init__(self, root: str) -> None:
        self._root = root

    def validate(self, schema: StructType) -> None:
        if [field.dataType for field in schema] != [StringType(), StringType()]:
            raise TypeError(
                f"expected a key and a value, both strings: {schema.simpleString()}"
            )

    def initialize(self) -> None:
        storage.create_folder(self._root)

    def open(self, uid: str) -> Writer:
        return VolumeWriter()

    def finalize(self, results: DataFrame) -> None:
        totals = results.groupBy("data_key").agg(
            F.sum("n_values").alias("n_values"), F.sum("n_bytes").alias("n_bytes")
        )
        store = Store(results.sparkSession, self._root)
        store.apply("sums", lambda load: load.add(self.table, totals))


KEY_VOLUMES_SQL = """
SELECT data_key, count(*) AS n_values, CAST(sum(strlen(data_value) + 1) AS BIGINT) AS n_bytes
FROM keyed_pairs WHERE data_key IS NOT NULL AND data_value IS NOT NULL GROUP BY data_key
"""


def user_sink_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write key-value pairs to a :class:`VolumeSink` and return the committed totals."""
    paths = _make_export_paths(spark, "volumes")
    pairs = spread(read_table(spark, data_dir, "keyed_pairs"))
    columns = ["data_key", "data_value"]
    sink = VolumeSink(paths["folder"])
    write_to_sink(
        pairs, sink, columns, required=columns, quarantine=paths["quarantine"]
    )
    return Store(spark, paths["folder"]).read(sink.table)


class DigestWriter(Writer):
    """Writer that computes the value count, byte count and checksum of each complete group."""

    def __init__(self) -> None:
        self._records = []

    def write(self, key: str, values: Iterator[str]) -> None:
        n_values = n_bytes = checksum = 0
        for value in map(str.encode, values):
            n_values += 1
            n_bytes += len(value) + 1
            checksum += zlib.crc32(value)
        self._records.append((key, n_values, n_bytes, checksum % 2**32))

    def close(self) -> list[tuple]:
        return self._records


class DigestSink(VolumeSink):
    """Sink for grouped strings that stores writer results without further aggregation."""

    result_schema = "data_key string, n_values bigint, n_bytes bigint, checksum bigint"
    table = Table(
        "digests",
        "data_key string",
        "writer_uid string, n_values bigint, n_bytes bigint, checksum bigint",
    )

    def open(self, uid: str) -> Writer:
        return DigestWriter()

    def finalize(self, results: DataFrame) -> None:
        store = Store(results.sparkSession, self._root)
        store.apply("records", lambda load: load.add(self.table, results))


def user_sink_whole_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each key's values to a single :class:`DigestSink` writer; return the stored digests."""
    paths = _make_export_paths(spark, "digests")
    sink = DigestSink(paths["folder"])
    write_to_sink(
        read_table(spark, data_dir, "keyed_pairs"),
        sink,
        ["data_value"],
        group_by="data_key",
        required=["data_key", "data_value"],
        quarantine=paths["quarantine"],
    )
    return Store(spark, paths["folder"]).read(sink.table)
