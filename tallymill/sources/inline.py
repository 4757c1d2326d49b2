"""Create DataFrames from in-memory data."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.runtime.tasks import to_struct_type, rows_to_batches


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows via Arrow, so that reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))
    table = pa.Table.from_batches(rows_to_batches(rows, arrow_schema), arrow_schema)
    return spark.createDataFrame(
        table if table.num_rows else arrow_schema.empty_table()
    )


def from_lines(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one ``line`` row per element, keeping duplicates."""
    return from_rows(spark, zip(lines), "line string")
