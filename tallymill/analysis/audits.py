"""Report-only file audits, run before ingestion and before or after publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    is_valid_utf8,
    length,
    lit,
    posexplode,
    regexp_count,
    struct,
    when,
    zeroifnull,
)

from tallymill.functions.file_names import normalize_extension, is_hidden
from tallymill.functions.text import VISIBLE_PATTERN, WORD_PATTERN
from tallymill.runtime.scratch import write_scratch_table
from tallymill.runtime.storage import Location
from tallymill.sinks.checksums import find_checksum_mismatches
from tallymill.sources.exports import add_line_counts
from tallymill.sources.files import list_folder
from tallymill.sources.uploads import upload_chunks


def check_uploads(uploads: DataFrame) -> DataFrame:
    """Return a ``status`` for each upload, with line and word counts for readable files."""
    text = col("text")
    n_lines = regexp_count(text, lit("\n")) + 1
    n_nonblank_lines = regexp_count(text, lit(VISIBLE_PATTERN + r"[^\n]*"))
    counts = {
        "n_lines": n_lines,
        "empty_lines": n_lines - n_nonblank_lines,
        "n_words": regexp_count(text, lit(WORD_PATTERN)),
    }
    precheck_status = (
        when(col("raw_bytes").isNull(), "deleted")
        .when(is_hidden("file_path"), "hidden")
        .when(length("raw_bytes") == 0, "empty")
    )
    file_stats = (
        upload_chunks(
            uploads.select(
                "file_id", "file_path", "raw_bytes", precheck_status.alias("evident")
            )
        )
        .groupBy("file_id", "evident")
        .agg(
            bool_or(col("damage").isNotNull()).alias("damaged"),
            bool_or(~is_valid_utf8(text)).alias("ill_formed"),
            *(zeroifnull(F.sum(count)).alias(name) for name, count in counts.items()),
        )
    )
    content_status = when(col("damaged"), "damaged").when(col("ill_formed"), "bad_utf8")
    status = coalesce("evident", content_status, lit("ok"))
    is_readable = ~status.isin("deleted", "hidden", "damaged")
    return file_stats.select(
        "file_id",
        status.alias("status"),
        *(when(is_readable, col(name)).alias(name) for name in counts),
    )


def manifest_of_reports(reports: DataFrame) -> DataFrame:
    """List every file in the writer reports with its final name and a name collision flag.

    These writers concatenate key and uid without a separator, so final names can collide.
    """
    final_name = concat(
        "output_prefix",
        "file.data_key",
        "file.bundle_uid",
        normalize_extension("file_ext"),
    )
    entries = write_scratch_table(
        _reported_files(reports)
        .select(
            "report_id",
            "entry_no",
            "export_id",
            "file.data_key",
            col("file.file_name").alias("temp_name"),
            final_name.alias("final_name"),
        )
        .distinct()
    )
    name_collisions = write_scratch_table(
        entries.groupBy("final_name")
        .agg((F.count("final_name") > 1).alias("name_clash"))
        .where("name_clash")
    )
    return entries.join(name_collisions, "final_name", "left").select(
        *entries.columns, col("name_clash").isNotNull().alias("name_clash")
    )


def reconcile_staged_files(reports: DataFrame, listing: DataFrame) -> DataFrame:
    """Reconcile the writer reports against the storage listing by file name."""
    reported_files = (
        _reported_files(reports)
        .select("report_id", "entry_no", "file.file_name")
        .where(col("file_name").isNotNull())
        .distinct()
    )
    file_stats = (
        reported_files.unionByName(
            listing.select("file_name", "size_bytes"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            F.count("report_id").alias("n_claims"),
            F.max("size_bytes").alias("size_bytes"),
        )
    )
    status = (
        when(col("size_bytes").isNull(), "missing")
        .when(col("n_claims") == 0, "orphan")
        .when(col("n_claims") > 1, "overwritten")
        .when(col("size_bytes") == 0, "empty")
        .otherwise("ok")
    )
    return file_stats.withColumn("status", status)


def verify_export(manifest: DataFrame, folder: Location) -> DataFrame:
    """Validate a folder against its export manifest and return a ``status`` for each file.

    The status is ``missing``, ``unlisted``, ``changed`` (any byte differs) or ``ok``. ``n_lines``
    and ``n_bytes`` are the actual values in storage. Empty files count as absent on both sides.
    """
    files = list_folder(manifest.sparkSession, folder)
    mismatches = find_checksum_mismatches(
        files.join(manifest.select("file_name", "checksums"), "file_name")
    )
    actual = add_line_counts(files).join(mismatches, "file_name", "left")
    expected = manifest.where(col("n_bytes") > 0).select(
        "file_name", struct("n_lines", "n_bytes").alias("listed")
    )
    count_differs = [
        col(name) != col("listed")[name] for name in ("n_lines", "n_bytes")
    ]
    status = (
        when(col("n_bytes").isNull(), "missing")
        .when(col("listed").isNull(), "unlisted")
        .when(count_differs[0] | count_differs[1] | col("altered"), "changed")
        .otherwise("ok")
    )
    joined = actual.join(expected, "file_name", "full")
    return joined.select("file_name", status.alias("status"), "n_lines", "n_bytes")


def _reported_files(reports: DataFrame) -> DataFrame:
    entries = reports.select("*", posexplode("file_results").alias("entry_no", "file"))
    return entries.withColumn("entry_no", col("entry_no") + 1)
