"""Approximate aggregations using mergeable sketches whose size does not grow with the input."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.runtime.scratch import materialize
from tallymill.runtime.session import parallelism

_BATCHES_PER_MERGE = 16


def summarize_distinct(
    df: DataFrame, keys: Sequence[str], column: str, precision: int = 14
) -> DataFrame:
    """Compute the exact count ``n`` and a HyperLogLog ``sketch`` of ``column`` for each group.

    The standard error is about ``2 ** (-precision / 2)``, or 0.8% by default.
    """
    return df.groupBy(*keys).agg(
        count(column).alias("n"), hll_sketch_agg(column, precision).alias("sketch")
    )


def estimate_distinct(
    sketches: DataFrame, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Merge sketches into ``n`` and ``n_distinct`` for each ``scope``, a named grouping set."""
    keys = list(dict.fromkeys(key for scope in scopes.values() for key in scope))
    grouping_sets = (
        struct(
            lit(name).alias("scope"),
            *(when(lit(key in scope), col(key)).alias(key) for key in keys),
        )
        for name, scope in scopes.items()
    )
    return (
        sketches.select(inline(array(*grouping_sets)), "n", "sketch")
        .groupBy("scope", *keys)
        .agg(
            F.sum("n").alias("n"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def estimate_overlap(
    df: DataFrame, key: str, column: str, precision: int = 15
) -> DataFrame:
    """Estimate the Jaccard ``overlap`` of the values for each key pair ``key_a`` < ``key_b``.

    Rows are reduced to one theta sketch per key, with a standard error below 0.003 by default.
    The output has one row per pair, so this suits low-cardinality keys such as folders. Keys are
    hashed into tiles, and the self-join is partitioned by tile pair.
    """
    sketches = materialize(
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(theta_sketch_agg(column, precision).alias("sketch"))
    )
    n_tiles = math.isqrt(parallelism(df.sparkSession)) + 1

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return sketches.select(
            col(key).alias(f"key_{side}"),
            col("sketch").alias(side),
            pmod(F.hash(key), lit(n_tiles)).alias(f"tile_{side}"),
            explode(sequence(lit(0), lit(n_tiles - 1))).alias(f"tile_{other_side}"),
        ).repartition(n_tiles**2, "tile_a", "tile_b")

    union = theta_union("a", "b", precision)
    # Intersect with the union so the numerator and denominator use the same sample.
    intersection = theta_intersection(theta_intersection("a", "b"), union)
    jaccard = try_divide(
        theta_sketch_estimate(intersection), theta_sketch_estimate(union)
    )
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["tile_a", "tile_b"])
        .where(col("key_a") < col("key_b"))
        .select("key_a", "key_b", jaccard.alias("overlap"))
    )


def estimate_quantiles(
    df: DataFrame,
    key: str,
    column: str,
    probabilities: Mapping[str, float],
    error: float = 0.001,
) -> DataFrame:
    """Compute each key's exact count ``n`` and an approximate quantile per named probability.

    Each quantile is one of the key's values, with a rank error of at most ``error * n``.
    """
    quantiles = percentile_approx(
        column, list(probabilities.values()), math.ceil(1 / error)
    )
    return df.groupBy(key).agg(
        count(column).alias("n"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def frequent_elements(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find non-null heavy hitters with a relative frequency of at least ``share``, in one pass.

    There are no false negatives, and no false positives below ``share - error``. ``n_estimate``
    undercounts by at most ``error * n_total``. Each task keeps ``1 / error`` counters (Misra and
    Gries, 1982), so memory use and shuffle size do not grow with cardinality.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and smaller than the share")
    capacity = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partition's counters, plus a null-keyed row with the total discarded count."""
        retained, n_seen = [], 0
        for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_MERGE)):
            n_seen += len(chunk)
            chunk_counts = pa.table(pc.value_counts(chunk[0]).flatten(), [column, "n"])
            retained = [
                _merge_and_prune_counters(
                    pa.concat_tables([*retained, chunk_counts]), column, capacity
                )
            ]
        for counters in retained:
            n_discarded = n_seen - pc.sum(counters["n"], min_count=0).as_py()
            yield from counters.to_batches()
            yield pa.record_batch([[None], [n_discarded]], schema=counters.schema)

    elements = df.select(column).where(col(column).isNotNull())
    schema = f"`{column}` {elements.dtypes[0][1]}, n bigint"
    counters = materialize(
        elements.mapInArrow(summarize_partition, schema)
        .groupBy(column)
        .agg(F.sum("n").alias("n_estimate"))
    )
    return counters.withColumn(
        "n_total", counters.agg(F.sum("n_estimate")).scalar()
    ).where(
        col(column).isNotNull()
        & (col("n_estimate") >= col("n_total") * (share - error))
    )


def _merge_and_prune_counters(
    counters: pa.Table, column: str, capacity: int
) -> pa.Table:
    """Sum counters per element, then decrement them all until at most ``capacity`` remain."""
    summed = counters.group_by(column, use_threads=False).aggregate([("n", "sum")])
    counts = summed["n_sum"].to_numpy()
    if len(counts) > capacity:
        counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
    return pa.table({column: summed[column], "n": counts}).filter(counts > 0)


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table of cells.

    Estimates never undercount. The probability of overcounting by more than ``e / width`` of the
    total is below ``exp(-depth)``. Query a sketch with the same depth and width used to build it.
    """

    depth: int = 6
    width: int = 32_768

    def build(self, df: DataFrame, column: str) -> DataFrame:
        """Build a sketch of ``column`` with at most ``depth * width`` rows of ``cell`` and ``n``."""
        cells = df.select(self._cells(column))
        return cells.groupBy("cell").agg(count("*").alias("n"))

    def merge(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Merge two sketches by summing their cell counts."""
        return left.unionByName(right).groupBy("cell").agg(F.sum("n").alias("n"))

    def estimate(self, sketch: DataFrame, queries: DataFrame, column: str) -> DataFrame:
        """Estimate counts for the distinct elements of ``queries``; ``n_total`` is the sketch total."""
        total = (
            sketch.where(col("cell") < self.width).agg(zeroifnull(F.sum("n"))).scalar()
        )
        return (
            queries.select(column)
            .distinct()
            .select(column, self._cells(column))
            .join(sketch, "cell", "left")
            .groupBy(column)
            .agg(F.min(zeroifnull("n")).alias("n_estimate"))
            .withColumn("n_total", total)
        )

    def _cells(self, column: str) -> Column:
        cells = (
            row * self.width + pmod(xxhash64(lit(row), column), lit(self.width))
            for row in range(self.depth)
        )
        return explode(array(*cells)).alias("cell")
