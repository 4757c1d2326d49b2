"""Schemas and readers for the Parquet tables used by the built-in queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime.storage import Location
from tallymill.runtime.tasks import spread

SCHEMAS = {
    # Lines from a corpus of texts. Rows with the same line_id are exact duplicates.
    "text_lines": (
        "line_id bigint, text_id bigint, folder string, line_no bigint, line string, "
        "written_at timestamp, received_at timestamp"
    ),
    # Manually assigned labels for some of those texts, at most one per text.
    "text_genres": "text_id bigint, genre string",
    # File store uploads, keyed by file_id. Paths are not unique; null raw_bytes marks a deletion.
    "text_files": "file_id bigint, file_path string, uploaded_at timestamp, raw_bytes binary",
    # A short list of lines passed to a job by its caller.
    "inline_lines": "list_pos bigint, line string",
    # "word: n" lines from previous word count runs, including malformed and duplicate rows.
    "archived_counts": "count_run_id bigint, shard_no int, line_no bigint, line string",
    # Key-value pairs to export to a file per key. Rows with the same pair_id are exact duplicates.
    "keyed_pairs": (
        "pair_id bigint, batch_no int, data_key string, data_value string, emitted_at timestamp"
    ),
    # Values pre-grouped into arrays. A key may have multiple arrays.
    "keyed_groups": "group_id bigint, data_key string, data_values array<string>",
    # Raw sales records. Rows with the same sale_id are duplicates or corrections.
    "person_sales": (
        "sale_id bigint, person string, amount double, sold_at timestamp, received_at timestamp"
    ),
    # Writer reports from past exports. Rows with the same report_id are exact duplicates.
    "writer_results": (
        "report_id bigint, export_id bigint, output_prefix string, file_ext string, "
        "closed_at timestamp, "
        "file_results array<struct<bundle_uid: string, file_name: string, data_key: string>>"
    ),
    # A storage listing of the temporary files from those exports.
    "staged_files": "file_name string, size_bytes bigint, modified_at timestamp",
    # Integer ranges to expand; range_end is exclusive.
    "number_ranges": (
        "range_id bigint, range_start bigint, range_end bigint, range_step bigint, n_slices int"
    ),
    # Full documents, one per row.
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{os.fspath(data_dir)}/{name}.parquet"
    )


def read_text_lines(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Read ``text_lines``, partitioned so tokenization uses all cores even for one small file."""
    return spread(read_table(spark, data_dir, "text_lines"))
