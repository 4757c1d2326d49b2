"""Per-key aggregations built from column expressions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymill.functions.amounts import stable_sum
from tallymill.functions.numbers import ceil_div


@dataclass(frozen=True)
class Combiner:
    """An aggregate that supports partial aggregation.

    ``partial`` aggregates rows, ``merge`` aggregates partial results and must be order-independent,
    and ``finish`` converts the merged result to the output value.
    """

    partial: Column
    merge: Callable[[Column], Column]
    finish: Callable[[Column], Column] = lambda merged: merged


def list_combiner(column: Column | str) -> Combiner:
    """Return a combiner that collects non-null values into a sorted array, keeping duplicates."""
    return Combiner(
        collect_list(column), lambda lists: flatten(collect_list(lists)), sort_array
    )


def count_per_element(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count ``n`` for each distinct combination of ``columns``."""
    return df.groupBy(*columns).agg(count("*").alias("n"))


def sum_per_key(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's ``n_rows`` and the order-independent ``total`` of its non-null doubles."""
    return df.groupBy(key).agg(
        count("*").alias("n_rows"), stable_sum(value_col).alias("total")
    )


def salt_bucket(spread_by: Column | str, fanout: Column | int | None) -> Column:
    """Assign a row to one of ``fanout`` salt buckets; a null or non-positive fan-out means one.

    The salt is a hash rather than a random number, so it is deterministic across task retries.
    """
    return pmod(xxhash64(spread_by), greatest(lit(fanout), lit(1)))


def combine_per_key(
    df: DataFrame,
    key: str,
    combiners: Mapping[str, Combiner],
    *,
    fanout: Column | int | None = 1,
    spread_by: Column | str | None = None,
) -> DataFrame:
    """Aggregate each key in ``fanout`` salt buckets, then merge the partial results.

    ``fanout`` may be an expression of the key, so that only hot keys are salted. Rows with the same
    ``spread_by`` value share a bucket, which makes distinct counts of that column additive. By
    default rows are salted by their source partition ID.
    """
    salt = salt_bucket(spark_partition_id() if spread_by is None else spread_by, fanout)
    partials = (
        df.withColumn("_group", salt)
        .groupBy(key, "_group")
        .agg(*(combiner.partial.alias(name) for name, combiner in combiners.items()))
    )
    return partials.groupBy(key).agg(
        *(
            combiner.finish(combiner.merge(col(name))).alias(name)
            for name, combiner in combiners.items()
        )
    )


def merge_lists(df: DataFrame, key: str, array_col: str) -> DataFrame:
    """Merge each key's arrays into one sorted array without nulls; ``n_groups`` counts the inputs.

    Duplicates are shuffled and sorted as a single (value, count) pair. Each key's result must fit
    in one row; :func:`~tallymill.operators.groups.group_in_blocks` and
    :func:`~tallymill.operators.groups.reduce_sorted_groups` have no such limit.
    """
    elements = df.select(key, posexplode_outer(array_col).alias("_place", "_value"))
    value_counts = elements.groupBy(key, "_value").agg(
        count("*").alias("_n"),
        count_if(coalesce("_place", lit(0)) == 0).alias("n_groups"),
    )
    entry = when(col("_value").isNotNull(), struct("_value", "_n"))
    runs = transform(
        sort_array(collect_list(entry)),
        lambda run: array_repeat(run["_value"], run["_n"].cast("int")),
    )
    return value_counts.groupBy(key).agg(
        F.sum("n_groups").alias("n_groups"), flatten(runs).alias(array_col)
    )


def profile_skew(df: DataFrame, key: str, value_col: str, workers: int) -> DataFrame:
    """Compute each key's ``n_rows``, ``n_bytes``, ``row_share`` and recommended ``fanout``.

    With that fan-out, no salt bucket exceeds one worker's even share of the rows.
    """
    key_sizes = df.groupBy(key).agg(
        count("*").alias("n_rows"),
        coalesce(F.sum(octet_length(value_col)), lit(0)).alias("n_bytes"),
    )
    total_rows = df.agg(count("*")).scalar()
    return key_sizes.withColumns(
        {
            "row_share": col("n_rows") / total_rows,
            "fanout": ceil_div(col("n_rows") * workers, total_rows).cast("int"),
        }
    )


def fanout_from_profile(profile: DataFrame, key: str) -> Column:
    """Build a ``fanout`` expression from the result of :func:`profile_skew`.

    Only keys exceeding one worker's share are collected, so there are fewer of them than workers.
    """
    hot_keys = profile.where(col("fanout") > 1).select(key, "fanout").collect()
    cases = (
        when(col(key).eqNullSafe(lit(value)), fanout) for value, fanout in hot_keys
    )
    return coalesce(*cases, lit(1))
