"""Split rows that represent large workloads into chunks for parallel processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from tallymill.functions.numbers import ceil_div
from tallymill.runtime.session import parallelism

_SPLITS_PER_TASK = 4


def split_into_chunks(df: DataFrame, n_items: Column, chunk_size: Column) -> DataFrame:
    """Split each row representing ``n_items`` items into rows of at most ``chunk_size`` items.

    Adds ``chunk_start``, the 0-based index of the chunk's first item, and ``chunk_length``. Rows
    with no items are dropped. Rows are split coarsely before the shuffle and finely after it, so
    even a trillion-item row is distributed across the cluster without building a large array.
    """
    n_tasks = parallelism(df.sparkSession)
    total, step, stride, split_start = map(
        col, ("_total", "_step", "_stride", "_piece")
    )
    split_end = least(split_start + stride, total)
    return (
        df.withColumns(
            {"_total": n_items.cast("bigint"), "_step": chunk_size.cast("bigint")}
        )
        .where(total > 0)
        .withColumn(
            "_stride", ceil_div(total, step * n_tasks * _SPLITS_PER_TASK) * step
        )
        .withColumn("_piece", explode(sequence(lit(0), total - 1, stride)))
        .repartition(n_tasks)
        .withColumn("chunk_start", explode(sequence(split_start, split_end - 1, step)))
        .withColumn("chunk_length", least(step, total - col("chunk_start")))
        .drop("_total", "_step", "_stride", "_piece")
    )
