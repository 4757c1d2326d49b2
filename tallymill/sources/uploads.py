"""Read files stored in a table as ``file_id``, ``file_path`` and ``raw_bytes``.

Null ``raw_bytes`` marks a deletion. File name rules match :mod:`tallymill.sources.text_files`.
"""

import gzip
import io
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    spark_partition_id,
    split_part,
    when,
)

from tallymill.functions.file_names import is_gzip, is_hidden
from tallymill.runtime import storage
from tallymill.runtime.tasks import for_each, map_partitions
from tallymill.sources.line_chunks import (
    CHUNKS_PER_BATCH,
    detect_gzip_corruption,
    iter_line_chunks,
)


def upload_chunks(uploads: DataFrame) -> DataFrame:
    """Replace ``raw_bytes`` with ``text`` (chunks of complete lines joined by LF) and ``damage``.

    Decompression is streamed, so a small upload that expands to gigabytes does not exhaust memory.
    Invalid UTF-8 is preserved in ``text``. A deleted, hidden, empty or corrupt upload has no lines
    and produces one row with a null ``text``.
    """
    metadata_cols = [name for name in uploads.columns if name != "raw_bytes"]

    def extract_chunks(partition: Iterator[tuple]) -> Iterator[tuple]:
        for *row, compressed, content in partition:
            gzip_error = (
                detect_gzip_corruption(io.BytesIO(content)) if compressed else None
            )
            stream = io.BytesIO(b"" if gzip_error else content)
            chunks = iter_line_chunks(gzip.open(stream) if compressed else stream)
            yield *row, next(chunks, None), gzip_error
            yield from ((*row, chunk, None) for chunk in chunks)

    content = coalesce(when(~is_hidden("file_path"), col("raw_bytes")), lit(b""))
    schema = (
        uploads.select(*metadata_cols)
        .schema.add("text", "binary")
        .add("damage", "string")
    )
    chunks = map_partitions(
        uploads.select(
            *metadata_cols,
            is_gzip("file_path").alias("_gzip"),
            content.alias("_content"),
        ),
        extract_chunks,
        schema,
        CHUNKS_PER_BATCH,
    )
    return chunks.withColumn("text", col("text").cast("string"))


def restore_uploads(uploads: DataFrame, folder: storage.Location) -> str:
    """Write the uploads to files, byte for byte, and return the folder's URI.

    Upload paths are untrusted and not unique, so files are named by ``file_id``, preserving their
    extension and hidden status. Each task writes to its own subfolder.
    """
    root = storage.qualify_uri(uploads.sparkSession, folder)
    storage.create_folder(root)

    def write_upload(partition_id: int, file_name: str, content: bytes) -> None:
        storage.create_folder(f"{root}/{partition_id}")
        temp_path = f"{root}/{partition_id}/.{uuid.uuid4().hex}"
        with storage.create_file(temp_path) as file:
            file.write(content)
        storage.rename(temp_path, f"{root}/{partition_id}/{file_name}")

    file_name = concat(
        when(is_hidden("file_path"), "_upload.").otherwise("upload."),
        col("file_id").cast("string"),
        regexp_extract("file_path", r"\.[A-Za-z0-9]{1,16}\z", 0),
    )
    with_content = uploads.where(col("raw_bytes").isNotNull())
    for_each(
        with_content.select(
            spark_partition_id().alias("task"), file_name.alias("name"), "raw_bytes"
        ),
        write_upload,
    )
    return root


def restored_file_id(file_name: Column | str) -> Column:
    """Extract the ``file_id`` from the name of a file written by :func:`restore_uploads`."""
    return split_part(file_name, lit("."), lit(2)).cast("bigint")
