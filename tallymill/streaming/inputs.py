"""Streaming file sources and backfill support."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.runtime import storage
from tallymill.sources.files import to_file_listing
from tallymill.streaming.job import StreamJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_SOURCE_OPTIONS = {
    # By default, Spark skips files that arrive with a modification time more than a week old.
    "maxFileAge": "36500d",
}
# Process a backlog in micro-batches of this size, each committed as it completes.
BYTES_PER_BATCH = 256 << 30
# Spark fetches all file statuses for a batch at once, and again for the last batch on restart.
FILES_PER_BATCH = 50_000


def read_table_stream(
    spark: SparkSession, input_dir: storage.Location, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    reader = spark.readStream.options(
        **_FILE_SOURCE_OPTIONS, maxBytesPerTrigger=BYTES_PER_BATCH
    ).schema(schema)
    return reader.parquet(storage.qualify_uri(spark, input_dir))


def read_file_listing_stream(
    spark: SparkSession, input_dir: storage.Location
) -> DataFrame:
    """Stream a recursive listing of new files in a folder. Files must be complete on arrival."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(**_FILE_SOURCE_OPTIONS, maxFilesPerTrigger=FILES_PER_BATCH)
    return to_file_listing(
        reader.load(storage.qualify_uri(spark, input_dir), recursiveFileLookup=True)
    )


def backfill(
    job: StreamJob, batches: Iterable[DataFrame], input_dir: storage.Location
) -> None:
    """Append each batch to the job's input folder, running the job to completion after each one."""
    for batch in batches:
        batch.write.mode("append").parquet(
            storage.qualify_uri(batch.sparkSession, input_dir)
        )
        job.run(read_table_stream(batch.sparkSession, input_dir, batch.schema))
