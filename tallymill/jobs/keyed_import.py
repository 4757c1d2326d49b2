"""Import a folder of per-key text files into a table of key-value pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, udf

from tallymill.functions.file_names import KeyedNames
from tallymill.runtime import storage
from tallymill.runtime.scratch import materialize, write_table
from tallymill.runtime.session import parallelism
from tallymill.sinks.frame import NO_FRAMING, FileFraming
from tallymill.sinks.keyed import KEYED_NAMES
from tallymill.sinks.quarantine import ExportRun, quarantine_invalid_rows
from tallymill.sources.exports import list_current_keyed_files
from tallymill.sources.files import read_files


def import_keyed_files(
    spark: SparkSession,
    folder: storage.Location,
    table_path: storage.Location,
    *,
    names: KeyedNames = KEYED_NAMES,
    frame: FileFraming = NO_FRAMING,
    quarantine: storage.Location | None = None,
) -> DataFrame:
    """Write each file's body lines to a new ``data_key``, ``data_value`` table and return it.

    Files that do not match ``names``, such as temporary copies, are ignored, as are files
    superseded by compaction. A file missing its header or footer is treated as truncated: it is
    skipped entirely and listed in ``quarantine``.
    """

    @udf("boolean", useArrow=True)
    def has_valid_framing(path):
        with storage.open_file(path) as file:
            return frame.encloses(file)

    files = materialize(
        list_current_keyed_files(spark, folder, names)
        .repartition(parallelism(spark))
        .select(
            "data_key",
            "file_path",
            "n_bytes",
            has_valid_framing("file_path").alias("framed"),
        )
    )
    checks = {"broken_frame": ~col("framed")}
    valid_files, _ = quarantine_invalid_rows(
        files, checks, quarantine, ExportRun(table_path, names)
    )
    body_end = col("n_bytes") - len(frame.tail)
    lines = read_files(valid_files, verbatim=True, start=len(frame.head), end=body_end)
    return write_table(
        lines.select("data_key", col("line").alias("data_value")), table_path
    )
