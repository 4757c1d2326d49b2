"""Helpers for splitting and deduplicating incremental loads."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import TimestampType

from tallymill.incremental.pruning import compute_covering_ranges, in_ranges
from tallymill.incremental.store import Load, Table
from tallymill.runtime.scratch import materialize

SEEN_LINES = Table(
    "seen_lines", "line_id bigint", "arrival bigint", ordered_by="arrival"
)
_QUANTILE_RELATIVE_ERROR = 0.01


def split_into_loads(df: DataFrame, column: str, n_loads: int) -> list[DataFrame]:
    """Split a backlog into ordered loads of similar size by a non-null timestamp or numeric column.

    Rows with the same value stay in one load, so a load may be empty.
    """
    fractions = [i / n_loads for i in range(1, n_loads)]
    if not fractions:
        return [df]
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    numeric_col = unix_micros(column) if is_timestamp else col(column)
    quantiles = df.agg(
        percentile_approx(numeric_col, fractions, int(1 / _QUANTILE_RELATIVE_ERROR))
    ).first()[0]
    bounds = [
        timestamp_micros(lit(q)) if is_timestamp else lit(q) for q in quantiles or []
    ]
    cumulative_filters = [
        lit(False),
        *(col(column) <= bound for bound in bounds),
        lit(True),
    ]
    return [
        df.where(~previous & current)
        for previous, current in pairwise(cumulative_filters)
    ]


def deduplicate_across_loads(load: Load, seen: Table, df: DataFrame) -> DataFrame:
    """Deduplicate rows within and across loads, and record the new keys in ``seen``.

    Duplicates are identical, so they share a value in the non-null numeric sort column of ``seen``.
    Only the ranges this load touches are scanned, and there is no cutoff for late-arriving rows.
    """
    range_filter = in_ranges(
        seen.ordered_by, compute_covering_ranges(df, seen.ordered_by)
    )
    new_rows = materialize(
        df.distinct().join(load.read(seen).where(range_filter), seen.key_names, "anti")
    )
    load.add(seen, new_rows)
    return new_rows


def deduplicate_new_lines(load: Load, lines: DataFrame) -> DataFrame:
    """Return the distinct lines whose ``line_id`` has not appeared in an earlier load."""
    lines_with_arrival = lines.withColumn("arrival", unix_seconds("received_at"))
    return deduplicate_across_loads(load, SEEN_LINES, lines_with_arrival)
