"""Schemas and readers for the Parquet tables used by the corpus queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime.storage import Location, get_size_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if the table is too small to split."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        get_size_bytes(spark, _table_path(data_dir, "documents"))
        < cores * _BYTES_PER_CORE
    )
    return docs.repartition(cores) if is_small else docs


def _table_path(data_dir: Location, name: str) -> str:
    return f"{os.fspath(data_dir)}/{name}.parquet"
