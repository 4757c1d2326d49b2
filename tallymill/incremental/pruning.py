"""Range pruning, to read only the parts of a stored table that a load can affect.

The load's values are summarized as a few ranges. Filtering on these literal bounds lets Parquet
skip files, row groups and pages when the table is sorted by that column.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

MAX_RANGES = 128
_CELL_BITS = 13

Range = tuple[int, int]


def compute_covering_ranges(df: DataFrame, column: Column | str) -> list[Range]:
    """Return up to ``MAX_RANGES`` ranges covering all non-null values, split at the widest gaps.

    Outliers therefore get their own small ranges instead of widening the others.
    """
    values = df.select(column).toDF("value").dropna()
    bounds = F.min("value"), F.max("value")
    min_value, max_value = values.agg(*bounds).first()
    if min_value is None:
        return []
    shift = max((max_value - min_value).bit_length() - _CELL_BITS, 0)
    buckets = sorted(values.groupBy(shiftright("value", shift)).agg(*bounds).collect())
    gaps = {i: buckets[i][1] - buckets[i - 1][2] for i in range(1, len(buckets))}
    split_candidates = sorted(
        (i for i in gaps if gaps[i] > 1 << shift), key=gaps.get, reverse=True
    )
    split_indices = [0, *sorted(split_candidates[: MAX_RANGES - 1]), len(buckets)]
    return [
        (buckets[start][1], buckets[end - 1][2])
        for start, end in pairwise(split_indices)
    ]


def in_ranges(column: str, ranges: Sequence[Range]) -> Column:
    """Check whether an integer column falls within any of the inclusive ranges."""
    return any_of(
        [f"`{column}` >= {low}L AND `{column}` <= {high}L" for low, high in ranges]
    )


def any_of(conditions: Sequence[str]) -> Column:
    """Combine SQL conditions with OR, which Spark's parser builds as a balanced tree."""
    return expr(" OR ".join(f"({condition})" for condition in conditions) or "false")
