"""Skew-resistant window functions for groups of any size.

A standard window sorts each group in a single task. Here rows are range-partitioned by both group
and sort keys, which splits a large group into consecutive *slices*. Windows are evaluated per
slice, and state is carried across slice boundaries separately. Only a slice's first and last group
can span a boundary, so the carry-over is at most one row per task and is broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallymill.runtime.scratch import materialize
from tallymill.runtime.session import parallelism

Order = Sequence[Column | str]


def range_partition(
    df: DataFrame, order_by: Order, n_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows, breaking ties by source partition ID so equal keys are spread too."""
    tagged = df.withColumn("_source", spark_partition_id())
    partition_args = [] if n_partitions is None else [n_partitions]
    return tagged.repartitionByRange(*partition_args, *order_by, "_source").drop(
        "_source"
    )


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry of ``totals``.

    If ``keys`` is empty, all rows form one group. Rows that tie on ``order_by`` are ordered
    arbitrarily, so they should be interchangeable. The output has one partition per slice, in
    sort order.
    """
    running_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n_slices = parallelism(df.sparkSession)
    sliced = materialize(_assign_range_slices(df, keys, order_by, n_slices))
    running_sums = {
        name: F.sum(expr).over(running_window) for name, expr in totals.items()
    }
    slice_results = _repartition_by_slice(sliced, n_slices).withColumns(running_sums)

    carry_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = struct(*(F.sum(name).over(carry_window).alias(name) for name in totals))
    carry_df = (
        sliced.groupBy("_slice", *keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in totals.items()))
        .withColumn("_carry", when(count("*").over(carry_window) > 0, carry))
    )
    return (
        _join_carry(slice_results, carry_df, keys)
        .withColumns(
            {name: col(name) + zeroifnull(col("_carry")[name]) for name in totals}
        )
        .drop("_carry")
    )


def add_row_numbers(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``place``, the 1-based row number within each group."""
    return add_running_totals(df, keys, order_by, {"place": lit(1)})


def add_lookahead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    array_col: Column | str,
    size: int,
    min_slices: int = 1,
) -> DataFrame:
    """Add ``ahead``, the first ``size`` array elements from the following rows of the group.

    ``array_col`` must be a non-empty array in every row. It is evaluated after the shuffles.
    """

    def concat_and_truncate(*arrays: Column) -> Column:
        return F.slice(
            concat(*(coalesce(array, F.array()) for array in arrays)), 1, size
        )

    def build_lookahead(window: WindowSpec) -> Column:
        return concat_and_truncate(
            *(lead("_head", i + 1).over(window) for i in range(size))
        )

    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    n_slices = max(parallelism(df.sparkSession), min_slices)
    slice_results = materialize(
        _repartition_by_slice(
            _assign_range_slices(df, keys, order_by, n_slices), n_slices
        )
        .withColumn("_head", F.slice(array_col, 1, size))
        .withColumns(
            {
                "ahead": build_lookahead(slice_window),
                "_first": F.row_number().over(slice_window) == 1,
            }
        )
    )
    carry_df = (
        slice_results.where("_first")
        .withColumn("_head", concat_and_truncate(col("_head"), col("ahead")))
        .withColumn(
            "_carry", build_lookahead(Window.partitionBy(*keys).orderBy("_slice"))
        )
        .where(array_size("_carry") > 0)
    )
    return (
        _join_carry(slice_results, carry_df, keys)
        .withColumn("ahead", concat_and_truncate(col("ahead"), col("_carry")))
        .drop("_head", "_first", "_carry")
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based row number as ``place``.

    Each task shuffles at most ``k`` rows per group. Spark applies this limit automatically up to
    ``windowGroupLimitThreshold``; for larger ``k``, each source partition is pre-filtered.
    """

    def keep_top_k(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).where(col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        tagged = df.withColumn("_source", spark_partition_id())
        df = keep_top_k(tagged, "_source", *keys).drop("_source")
    return keep_top_k(df, *keys)


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Order, n_slices: int
) -> DataFrame:
    """Add ``_slice``. Range bounds are sampled, so materialize the result before reusing it."""
    partitioned = range_partition(df, [*keys, *order_by], n_slices)
    return partitioned.withColumn("_slice", spark_partition_id())


def _repartition_by_slice(sliced: DataFrame, n_slices: int) -> DataFrame:
    """Put each slice in its own partition; a window's hash shuffle could give one task several."""
    return sliced.repartitionById(n_slices, "_slice")


def _join_carry(
    slice_results: DataFrame, carry_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join each slice's single ``_carry`` value to the rows of the matching group."""
    # Wrap the keys in a struct for null-safe equality.
    group_key = struct(*keys)
    carry_lookup = carry_df.where(col("_carry").isNotNull()).select(
        "_slice", "_carry", group_key.alias("_to")
    )
    joined = slice_results.join(broadcast(carry_lookup), "_slice", "left")
    matched_carry = when(
        col("_to").isNotNull() & (col("_to") == group_key), col("_carry")
    )
    return joined.withColumn("_carry", matched_carry).drop("_slice", "_to")
